"""Secret scan: find strings that look like credentials, and remove false positives with a random forest.

A candidate is any value assigned to a name, quoted or not, and any other run of at least ``MIN_LENGTH`` characters of keys and
tokens. That also finds settings, order numbers, checksums and file names. A forest learnt from labelled findings tells them apart by the candidate's length, how its
characters change between small letters, capitals, digits and signs, how much of it dictionary words cover, the path it was
found under, and the words beside it.
"""

from __future__ import annotations

import json
import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebook.llm.packing import tokenizer_file
from pulsebook.llm.words import slices
from pulsebook.session import written

MIN_LENGTH = 16
CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=\-]{{{MIN_LENGTH},}}")
#: What stands between a name and its value, and the value: in quotes, or up to white space or a quote.
ASSIGNS = re.compile(r"(?:(?<=[\w\"'\])])|(?<=[\w\"'\])][ \t]))(?::=|=>|[=:](?![=:]|//))[ \t]*(?:(?:bearer|basic|token)[ \t]+)?|\bbearer[ \t]+", re.I)
VALUE = re.compile(r""""((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|([^\s"']+)""")
CONTEXT = 60
WORD_BUCKETS, PATH_BUCKETS = 32, 8
#: Labelled findings that the forest is learnt from, at most.
LABELLED_SAMPLE = 50_000
FINDING = "start long, length long, before string, after string, features array<double>"


def dictionary(path: str | None = None) -> frozenset[str]:
    """Whole words of four letters or more in a tokenizer's vocabulary."""
    with open(path or tokenizer_file(), encoding="utf-8") as file:
        vocabulary = json.load(file)["model"]["vocab"]
    return frozenset(w for t in vocabulary if t.endswith("</w>") and len(w := t[:-4]) > 3 and w.isalpha())


def _kind(c: str) -> int:
    return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3


def coverage(value: str, words: frozenset[str]) -> float:
    """Share of the characters that dictionary words cover, taking the longest word at each place."""
    low, at, covered = value.lower(), 0, 0
    while at < len(low):
        step = next((n for n in range(min(12, len(low) - at), 3, -1) if low[at:at + n] in words), 0)
        covered += step
        at += step or 1
    return covered / len(value)


def features(value: str, before: str, after: str, path: str, words: frozenset[str]) -> list[float]:
    """The numbers that the forest sees of one candidate."""
    kinds = [_kind(c) for c in value]
    changes = np.bincount([4 * a + b for a, b in zip(kinds, kinds[1:], strict=False)], minlength=16) / max(1, len(value) - 1)
    shares = [n / len(value) for n in Counter(value).values()]
    near = np.zeros(WORD_BUCKETS)
    for word in re.findall(r"[^\W\d_]+", before.lower())[-2:] + re.findall(r"[^\W\d_]+", after.lower())[:1]:
        near[zlib.crc32(word.encode()) % WORD_BUCKETS] = 1
    place = np.zeros(PATH_BUCKETS)
    place[zlib.crc32(re.sub(r"\d+", "", path).encode()) % PATH_BUCKETS] = 1
    return [len(value), -sum(p * math.log2(p) for p in shares), coverage(value, words), before[-1:] in ("'", '"'),
            "=" in before[-4:] or ":" in before[-4:], *changes, *near, *place]


def candidates(text: str) -> list[tuple[int, int]]:
    """(start, end) of every candidate, in order."""
    found, at, free = set(), 0, 0
    while assigned := ASSIGNS.search(text, at):
        at = assigned.end()
        if value := VALUE.match(text, at):
            start, end = value.span(value.lastindex)
            if value.lastindex == 3:
                end = start + len(value[3].rstrip(",;")) or end
            found.add((start, end))
            # A quoted value may hold names and values itself.
            at = value.end() if value.lastindex == 3 else start
            if start >= free and not re.search(r"\s", text[start:end]):
                found.update(run.span() for run in CANDIDATE.finditer(text, free, start))
                free = end
    found.update(run.span() for run in CANDIDATE.finditer(text, free))
    return sorted(span for span in found if span[0] < span[1])


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", path_col: str = "source",
                    vocabulary: str | None = None) -> DataFrame:
    """(doc_id, start, length, before, after, features) of every candidate in every whole text. ``start`` counts from 0."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = dictionary(vocabulary)
        for batch in slices(batches, "text"):
            rows = []
            for ident, text, path in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                for start, end in candidates(text or ""):
                    value, before, after = text[start:end], text[max(0, start - CONTEXT):start], text[end:end + CONTEXT]
                    rows.append((ident, start, end - start, before, after,
                                 [float(x) for x in features(value, before, after, path or "", words)]))
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in rows], schema)

    ident = docs.select(F.col(f"`{id_col}`").cast("string").alias("doc_id"), F.col(f"`{text_col}`").alias("text"),
                        F.col(f"`{path_col}`").cast("string").alias("path"))
    schema = pa.schema([("doc_id", pa.string()), ("start", pa.int64()), ("length", pa.int64()), ("before", pa.string()),
                        ("after", pa.string()), ("features", pa.list_(pa.float64()))])
    kind = docs.select(F.col(f"`{id_col}`")).schema[0].dataType
    return ident.mapInArrow(scan, f"doc_id string, {FINDING}").withColumn("doc_id", F.col("doc_id").cast(kind))


def learn(labelled: DataFrame, seed: int = 11) -> RandomForestClassificationModel | None:
    """A forest from findings with ``features`` and ``is_secret``; None unless both kinds are there."""
    sample = written(labelled.where("is_secret IS NOT NULL")
                     .select("features", F.col("is_secret").cast("double").alias("label"))
                     .orderBy(F.xxhash64("features", "label")).limit(LABELLED_SAMPLE), "labelled-findings")
    if sample.select("label").distinct().count() < 2:
        return None
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=seed)
    return forest.fit(sample.select(array_to_vector("features").alias("features"), "label"))


def scan_secrets(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 path_col: str = "source", vocabulary: str | None = None) -> DataFrame:
    """(doc_id, start, length, probability, is_secret) of every candidate in ``docs``.

    ``labelled`` holds findings of ``find_candidates`` with ``is_secret``. Without labels of both kinds every candidate
    stays a secret of probability 1. Null and empty texts have none; repeated rows repeat their findings.
    """
    found = find_candidates(docs, id_col, text_col, path_col, vocabulary)
    model = learn(labelled)
    if model is None:
        scored = found.withColumn("probability", F.lit(1.0))
    else:
        scored = (model.transform(found.withColumn("features", array_to_vector("features")))
                  .withColumn("probability", vector_to_array("probability")[1]))
    return scored.select("doc_id", "start", "length", "probability", (F.col("probability") >= 0.5).alias("is_secret"))
