"""Phrases against a plain count of all of them."""

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from pulsebook.llm.phrases import CountTransducer, _from_arrow, _to_arrow, collocations

COMMON = ["of", "the", "old", "man", "sea", "and"]


def plain_collocations(rows, least, top):
    """Every phrase counted and scored on its own, with exact integers."""
    found, words = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            run = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(run)
            found.update((lang or "und", tuple(run[i:i + n])) for n in range(1, 5) for i in range(len(run) - n + 1))
    inner = {(lang, p[i:i + n]) for (lang, p), a in found.items() if a >= least for n in range(2, len(p))
             for i in range(len(p) - n + 1) if 100 * a >= 80 * found[lang, p[i:i + n]]}
    best = defaultdict(list)
    for (lang, p), a in found.items():
        if a >= least and len(p) > 1 and (lang, p) not in inner:
            parts = [(found[lang, p[:k]], found[lang, p[k:]]) for k in range(1, len(p))]
            score, k = min((2_000_000 * a // (left + right), k) for k, (left, right) in enumerate(parts))
            best[lang].append((-score, -a, " ".join(p).encode(), *parts[k]))
    return {(lang, rank, p.decode(), -a, left, right, words[lang], -score)
            for lang, all_of in best.items() for rank, (score, a, p, left, right) in enumerate(sorted(all_of)[:top], 1)}


def test_phrases_equal_a_plain_count(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(COMMON, 60, p=[.3, .3, .1, .1, .1, .1])) + rng.choice([".", " New\tYork, NEW york\r", "\n"]) for _ in range(90)]
    rows = [(["en", "fr", None][i % 3], t) for i, t in enumerate(texts)] + [("en", None), ("en", ""), ("xx", " .. ")]
    table = spark.createDataFrame([(*r, "x") for r in rows], "lang string, text string, phrase string").repartition(5)
    assert {tuple(r) for r in collocations(table, least=5, top=40).collect()} == plain_collocations(rows, 5, 40)
    assert collocations(table.limit(0)).count() == 0


@pytest.mark.parametrize("length", [1, 2, 4])
def test_union_adds_the_counts_of_equal_phrases(length):
    rng = np.random.default_rng(length)
    parts, total = [], Counter()
    for _ in range(3):
        words = list(rng.permutation(COMMON))
        codes, counts = rng.integers(0, 6, (50, length)), rng.integers(1, 9, 50)
        for row, n in zip(codes, counts, strict=True):
            total[tuple(words[c] for c in row)] += int(n)
        parts.append(CountTransducer.build(pa.array(words, pa.large_string()), codes, counts))
    united = CountTransducer.union(parts)
    names = united.words.to_pylist()
    assert {tuple(names[c] for c in row): n for row, n in zip(united.phrases(), united.counts, strict=True)} == total


def test_automata_travel_in_few_bytes():
    random = np.random.default_rng(5)
    words = pa.array([f"w{i}" for i in range(200)], pa.large_string())
    built = [CountTransducer.build(words, random.integers(0, 200, (5000, 3)), None) for _ in range(2)]
    batch = _to_arrow([("de", 0, built[0]), ("fr", 1, built[1])])
    for row, transducer in enumerate(built):
        back = _from_arrow(batch, row)
        assert (back.phrases() == transducer.phrases()).all() and (back.counts == transducer.counts).all()
    states = sum(len(level) for t in built for level in t.labels)
    assert batch.nbytes < states + sum(len(t.counts) for t in built) + states / 8 + 8000
