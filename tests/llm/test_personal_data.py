"""Personal data against plain patterns and on made-up texts. All numbers and addresses are made up for these tests."""

import random
import re
import time

import numpy as np

from pulsebook.llm import boosting, personal_data
from pulsebook.llm.personal_data import find_personal_data, label, luhn, redact, strict_spans

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
VALID = {"email": lambda v, d: True, "ip": lambda v, d: max(map(int, v.split("."))) < 256,
         "card": lambda v, d: 16 <= len(d) <= 19 and luhn(d), "phone": lambda v, d: 8 <= len(d) <= 15}
CARD = "4539 5787 6362 1486"


def test_strict_spans_are_those_of_the_plain_patterns():
    rng = random.Random(1)
    for n in range(6000):
        text = "".join(rng.choice("0123456789 -.+" if n % 3 else "ab@@..--+1  24(5)%_ü0") for _ in range(rng.randint(0, 60)))
        plain = [(k, *m.span()) for k, p in PATTERNS.items() for m in re.finditer(p, text) if VALID[k](m[0], re.sub("[^0-9]", "", m[0]))]
        assert strict_spans(text) == plain, text


def test_long_runs_are_read_in_one_go():
    for run in ("a" * 300_000, "1" * 300_000, "+" * 300_000, "@" * 300_000, "a1%" * 100_000):
        start = time.process_time()
        assert strict_spans(run) == []
        assert time.process_time() - start < 5


def test_trees_learn_a_rule_of_two_features():
    rows = np.random.default_rng(0).random((4000, 3))
    truth = ((rows[:, 0] > 0.5) & (rows[:, 2] < 0.3)).astype(float)
    trees = boosting.fit(rows[:3000], truth[:3000])
    assert ((trees.probability(rows[3000:]) > 0.5) == truth[3000:]).mean() > 0.97


def known_rows() -> list[tuple]:
    rng, rows = random.Random(4), []
    for _ in range(900):
        text, spans = "some words ", []
        for _ in range(3):
            card = "".join(rng.choice("0123456789") for _ in range(16))
            phone = f"+1 ({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"
            kind, value = rng.choice([("card" if luhn(card) else None, card), ("phone", phone), (None, "2024-05-17"), ("card", CARD)])
            spans += [(kind, len(text), len(text) + len(value))] if kind else []
            text += value + " "
        rows.append((text, spans))
    return rows


def test_numbers_side_by_side_are_told_apart(spark):
    labelled = label(spark.createDataFrame(known_rows(), f"text string, spans {personal_data.SPAN}"))
    text = f"Call +1 (212) 555-0199 {CARD} on 2024-05-17 or write to me@a.example"
    docs = spark.createDataFrame([(1, text, "x"), (2, None, None), (3, "", None), (1, text, "x")], "doc_id long, text string, added_spans string")
    rows = find_personal_data(docs, labelled, redacted=True).collect()
    assert [r.text for r in rows] == [redacted := "Call [phone] [card] on 2024-05-17 or write to [email]", None, "", redacted]
    assert [tuple(s) for s in rows[0].strict_spans] == [("email", 69, 81)] and rows[1].strict_spans == rows[2].added_spans == []
    assert find_personal_data(docs.limit(0), labelled).count() == 0
    assert [tuple(s) for s in find_personal_data(docs, labelled.limit(0)).first().added_spans] == []


def test_overlapping_spans_are_blacked_out_once():
    assert redact("ab 12 34 cd", [("card", 3, 8), ("phone", 6, 8)]) == "ab [card] cd"
