"""Personal data: find e-mail addresses, IP addresses, card and phone numbers, and black them out.

Strict patterns find the plain forms. They miss what stands close to other numbers, what is written without a country code,
and addresses in disguise. So generous generators propose every span that could be personal data, overlapping ones included,
and boosted trees judge each by its format and its neighbours. A kind's threshold is the lowest at which nearly all choices are
right on labelled spans kept back from learning. Of overlapping choices the likeliest stays.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebook.llm import boosting
from pulsebook.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
#: Labelled spans that the trees and thresholds are learnt from, at most.
LABELLED_SAMPLE = 20_000
PRECISION = 0.99
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9]){15,}+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: A stretch of numbers and what may stand between their groups.
NUMBERS = re.compile(r"[+(]?[0-9][0-9 ().+/-]{5,}")
GROUP = re.compile(r"[^ ]+")
DISGUISED = re.compile(r"(?<![\w.+-])[\w.+-]{1,64} ?[(\[{]at[)\]}] ?[\w-]{1,63}(?: ?(?:\.|[(\[{]dot[)\]}]) ?[\w-]{1,63}){1,5}", re.I)
LONG_IP = re.compile(r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])")
#: Groups of numbers that one proposal may span.
MOST_GROUPS = 6
CONTEXT_BUCKETS = 16
SPAN = "array<struct<kind: string, start: int, end: int>>"
Span = tuple[str, int, int]


def luhn(number: str) -> bool:
    """Whether the check digit of a card number is right."""
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0


def _digits(text: str) -> int:
    return sum(map(text.count, "0123456789"))


def _emails(text: str) -> Iterator[Span]:
    """Every address, looking at each @ once, so that long runs of letters cost no more than others."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield "email", start, free
        at = text.find("@", free)


def strict_spans(text: str) -> list[Span]:
    """What the strict patterns find: by kind, then by place."""
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(int(p[-4:]) < 256 and not p[:-4].strip("0") for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if _digits(m[0]) <= 19 and luhn(m[0])]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 8 <= _digits(m[0]) <= 15]
    return found


def proposals(text: str, taken: list[Span]) -> list[Span]:
    """Every span that could be personal data and touches none that is taken."""
    found = [("email", *m.span()) for m in DISGUISED.finditer(text)] if re.search(r"[(\[{]at[)\]}]", text, re.I) else []
    found += [("ip", *m.span()) for m in LONG_IP.finditer(text)]
    for numbers in NUMBERS.finditer(text):
        groups = [m.span() for m in GROUP.finditer(text, *numbers.span())]
        for i, (start, _) in enumerate(groups):
            for _, end in groups[i:i + MOST_GROUPS]:
                end = start + len(text[start:end].rstrip(".(-/+"))
                count = _digits(text[start:end])
                if count > 19:
                    break
                if 7 <= count <= 15:
                    found.append(("phone", start, end))
                if count >= 13:
                    found.append(("card", start, end))
    busy = sorted((start, end) for _, start, end in taken)
    starts, ends = np.array([s for s, _ in busy]), np.maximum.accumulate([e for _, e in busy]) if busy else np.zeros(0)
    free = lambda start, end: (before := int(np.searchsorted(starts, end))) == 0 or ends[before - 1] <= start
    return [span for span in dict.fromkeys(found) if free(*span[1:])]


def features(text: str, span: Span) -> list[float]:
    """What the trees see of a proposal: its format, and what stands beside it."""
    kind, start, end = span
    value, before, after = text[start:end], text[max(0, start - 40):start], text[end:end + 20]
    groups = [len(g) for g in re.findall(r"[0-9]+", value)] or [0]
    words = re.findall(r"[^\W\d_]+", before.lower())[-2:]
    near = np.zeros(CONTEXT_BUCKETS)
    for word in words:
        near[zlib.crc32(word.encode()) % CONTEXT_BUCKETS] = 1
    tight = lambda c: float(c.isalnum() or c == "_")
    return [KINDS.index(kind), len(value), sum(groups), len(groups), min(groups), max(groups), groups[0], groups[-1],
            luhn(value) and sum(groups) > 0, value[0] == "+", value[0] == "0", value.count("("), value.count("(") == value.count(")"),
            value.count(" "), value.count("-"), value.count("."), value.count("/"), tight(before[-1:]), tight(after[:1]),
            before[-1:] in ("+", "-", ".", "/", "("), after[:1] in ("-", "/", ")"), bool(re.search(r"[0-9)] ?$", before)),
            bool(re.match(r" ?[0-9(]", after)), *near]


@dataclass
class SpanModel:
    """Trees that judge proposals, and the probability from which each kind is chosen."""

    trees: boosting.BoostedTrees
    thresholds: dict[str, float]

    def choose(self, text: str, taken: list[Span]) -> list[Span]:
        """The chosen proposals, none overlapping another."""
        options = proposals(text, taken)
        if not options:
            return []
        likely = self.trees.probability(np.array([features(text, s) for s in options], float))
        chosen: list[Span] = []
        busy: set[int] = set()
        for number in np.lexsort(([s[1] - s[2] for s in options], -likely)):
            kind, start, end = options[number]
            if likely[number] >= self.thresholds[kind] and busy.isdisjoint(range(start, end)):
                chosen.append(options[number])
                busy.update(range(start, end))
        return chosen


def label(texts: DataFrame) -> DataFrame:
    """(kind, features, is_personal) of all proposals in texts whose personal data is known: ``text`` and ``spans``."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            kinds, rows, truths = [], [], []
            for text, spans in zip(*(batch.column(c).to_pylist() for c in ("text", "spans")), strict=True):
                truth = {(s["kind"], s["start"], s["end"]) for s in spans or []}
                for span in proposals(text or "", []):
                    kinds.append(span[0])
                    rows.append([float(x) for x in features(text, span)])
                    truths.append(span in truth)
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.string()), pa.array(rows, pa.list_(pa.float64())), pa.array(truths, pa.bool_())],
                                             ["kind", "features", "is_personal"])

    return texts.select("text", F.col("spans").cast(SPAN).alias("spans")).mapInArrow(
        judge, "kind string, features array<double>, is_personal boolean")


def learn(labelled: DataFrame) -> SpanModel | None:
    """Trees and thresholds from labelled proposals, a fourth of them kept for the thresholds; None unless both classes are there."""
    order = F.xxhash64("features", "is_personal")
    sample = labelled.where("is_personal IS NOT NULL").orderBy(order).limit(LABELLED_SAMPLE).toPandas()
    truth = sample.is_personal.to_numpy(float)
    held = np.arange(len(sample)) % 4 == 3
    if len(np.unique(truth[~held])) < 2:
        return None
    rows = np.array(sample.features.tolist(), float)
    trees = boosting.fit(rows[~held], truth[~held])
    likely, thresholds = trees.probability(rows[held]), {}
    for kind in KINDS:
        own = sample.kind.to_numpy()[held] == kind
        order = np.argsort(-likely[own], kind="stable")
        right = np.cumsum(truth[held][own][order]) / np.arange(1, len(order) + 1)
        good = np.flatnonzero(right >= PRECISION)
        thresholds[kind] = max(0.5, float(likely[own][order][good[-1]])) if len(good) else np.inf
    return SpanModel(trees, thresholds)


def redact(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1:]):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def find_personal_data(docs: DataFrame, labelled: DataFrame | None, text_col: str = "text", redacted: bool = False) -> DataFrame:
    """``docs`` with ``strict_spans`` and ``added_spans``: (kind, start, end) in characters from 0, by kind and place. With
    ``redacted`` the text comes without its personal data.

    ``labelled`` comes from ``label``; without it, or without labels of both classes, no spans are added. Null and empty texts
    have no spans and stay as they are; repeated rows are judged alike; columns of the new names are replaced.
    """
    model = learn(labelled) if labelled is not None else None
    own = docs.drop("strict_spans", "added_spans")
    width, at = len(own.columns), own.columns.index(text_col)
    named = own.toDF(*(f"_{i}" for i in range(width)))
    span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, f"_{at}"):
            columns, strict, added, clean = batch.columns, [], [], []
            for text in batch.column(at).to_pylist():
                base = strict_spans(text or "")
                more = sorted(model.choose(text, base), key=lambda s: (KINDS.index(s[0]), s[1])) if text and model else []
                strict.append(base)
                added.append(more)
                clean.append(redact(text, base + more) if redacted and text else text)
            if redacted:
                columns[at] = pa.array(clean, columns[at].type)
            as_array = lambda found: pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in f] for f in found], span)
            yield pa.RecordBatch.from_arrays([*columns, as_array(strict), as_array(added)], [*batch.schema.names, "strict_spans", "added_spans"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in named.schema)
    return named.mapInArrow(search, f"{schema}, strict_spans {SPAN}, added_spans {SPAN}").toDF(*own.columns, "strict_spans", "added_spans")
