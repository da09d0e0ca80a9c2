"""Quality rules: keep documents that read like trusted text.

Two multinomials over hashed n-grams (three bytes of a word with its edges) are counted, one on
documents labelled good, one on the whole corpus. A document scores the mean log-likelihood ratio of its n-grams
between the two, so its length does not matter. The threshold is the one that best tells labelled good from labelled
bad documents, and every document above it stays.

Plain rules come first: too few words, or mostly repeated three-word windows, fail a document
whatever its score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsebook.llm.words import mix64, slices, split_words, sums, window_hashes

BUCKETS = 1 << 14
#: Labelled documents that the target multinomial and the threshold are learnt from, at most.
LABELLED_SAMPLE = 20_000
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SYMBOLS = r"[#*$%&|<>]"
METRICS = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, quality_score double")


def _grams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bucket, word) of every n-gram of every distinct word."""
    edge, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
    padded = pc.binary_join_element_wise(edge, vocabulary, edge, space).cast(pa.large_binary())
    offsets = np.frombuffer(padded.buffers()[1], np.int64, len(padded) + 1, padded.offset * 8)
    data = np.frombuffer(padded.buffers()[2] or b"", np.uint8).astype(np.uint64)
    starts = np.arange(offsets[0], max(offsets[0], offsets[-1] - 2))
    word = np.searchsorted(offsets, starts, side="right") - 1
    inside = starts + 2 < offsets[word + 1]
    starts, word = starts[inside], word[inside]
    gram = data[starts] << np.uint64(16) | data[starts + 1] << np.uint64(8) | data[starts + 2]
    return (mix64(gram) % np.uint64(BUCKETS)).astype(np.int64), word


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    target, corpus = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for batch in slices(batches, "text"):
        codes, offsets, vocabulary = split_words(batch.column("text"))
        bucket, word = _grams(vocabulary)
        good = np.repeat(pc.fill_null(batch.column("good"), False).to_numpy(zero_copy_only=False), np.diff(offsets))
        corpus += np.bincount(bucket, np.bincount(codes, minlength=len(vocabulary))[word], BUCKETS)
        target += np.bincount(bucket, np.bincount(codes[good], minlength=len(vocabulary))[word], BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(target), pa.array(corpus)],
                                     ["bucket", "target", "corpus"])


def repeated_words(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a three-word window found at least twice in that text."""
    text = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(offsets))
    hashes, starts = window_hashes(codes.astype(np.uint64) << np.uint64(32) | text, offsets, 3)
    _, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
    again = starts[times[which] > 1]
    covered = np.zeros(len(codes), np.int64)
    for i in range(3):
        covered[again + i] = 1
    return sums(covered, offsets)


def _duplicate_lines(text: str | None) -> int:
    lines = [line for line in (text or "").split("\n") if line.strip(" \t\x0b\f\r")]
    return len(lines) - len(set(lines))


def _metrics(texts: pa.Array, ratio: np.ndarray) -> pd.DataFrame:
    codes, offsets, vocabulary = split_words(texts)
    bucket, word = _grams(vocabulary)
    per_word = np.bincount(word, ratio[bucket], len(vocabulary))
    grams = sums(np.bincount(word, minlength=len(vocabulary))[codes], offsets)
    of_words = lambda values: sums(values.to_numpy(zero_copy_only=False).astype(np.int64)[codes], offsets)
    n_words = np.diff(offsets)
    out = pd.DataFrame({"n_words": n_words, "word_chars": of_words(pc.utf8_length(vocabulary)),
                        "n_symbols": of_words(pc.count_substring_regex(vocabulary, SYMBOLS)),
                        "n_dup_lines": [_duplicate_lines(t) for t in texts.to_pylist()],
                        "n_repeat_words": repeated_words(codes, offsets)})
    out["base_failed"] = (n_words < MIN_WORDS) | (100 * out.n_repeat_words > MAX_REPEATED_PERCENT * n_words)
    out["quality_score"] = sums(per_word[codes], offsets) / np.maximum(grams, 1)
    return out


def _with_metrics(docs: DataFrame, text_col: str, ratio: np.ndarray) -> DataFrame:
    """``docs`` and the columns of ``METRICS``, by position, so that any column names will do."""
    width = len(docs.columns)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "_text"):
            found = _metrics(batch.column("_text"), ratio)
            yield pa.RecordBatch.from_arrays([*batch.columns[:width], *(pa.array(found[c]) for c in found)],
                                             [*(f"_{i}" for i in range(width)), *found])

    named = docs.toDF(*(f"_{i}" for i in range(width)))
    text = named.columns[docs.columns.index(text_col)]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in named.schema)
    return named.withColumn("_text", F.col(text)).mapInArrow(add, f"{schema}, {METRICS}")


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> tuple[np.ndarray, float]:
    """(log-likelihood ratio of each bucket, threshold) from ``labels`` with doc_id, quality and toxic.

    Good are documents of quality 1 that are not toxic, bad those of quality 0. Without any of either
    kind there is nothing to tell apart: then the threshold lets all documents pass.
    """
    known = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL")
             .select(F.col("doc_id").alias("_id"), ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"),
                     (F.col("quality") == 0).alias("bad"))
             .where("good OR bad").orderBy(F.xxhash64("_id"), "_id").limit(LABELLED_SAMPLE))
    texts = docs.select(F.col(f"`{id_col}`").alias("_id"), F.col(f"`{text_col}`").alias("text"))
    counts = (texts.join(F.broadcast(known), "_id", "left").select("text", "good")
              .mapInArrow(_count, "bucket long, target double, corpus double")
              .groupBy("bucket").agg(F.sum("target").alias("target"), F.sum("corpus").alias("corpus"))
              .toPandas().sort_values("bucket"))
    if counts.target.sum() == 0:
        return np.zeros(BUCKETS), -np.inf
    share = lambda c: np.log((c + 1.0) / (c.sum() + BUCKETS))
    ratio = (share(counts.target) - share(counts.corpus)).to_numpy()
    scored = (_with_metrics(texts.join(F.broadcast(known), "_id").select("good", "text"), "text", ratio)
              .where("NOT base_failed").select(F.col("_0").alias("good"), F.col("quality_score").alias("score")).toPandas())
    return ratio, best_threshold(scored.score.to_numpy(), scored.good.to_numpy(bool))


def best_threshold(score: np.ndarray, good: np.ndarray) -> float:
    """The midpoint between two scores that gives the highest mean share of good documents above and bad ones
    below it; of equal ones the lowest. Minus infinity if either kind is missing."""
    if good.all() or not good.any():
        return -np.inf
    order = np.argsort(score, kind="stable")
    score, good = score[order], good[order]
    gain = np.concatenate([[0], np.cumsum(~good) / (~good).sum() - np.cumsum(good) / good.sum()])
    gain[1:-1][score[1:] == score[:-1]] = -1
    edges = np.concatenate([[-np.inf], (score[1:] + score[:-1]) / 2, [np.inf]])
    return float(edges[int(np.argmax(gain))])


def judge(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the measures of ``METRICS`` and ``kept``. Columns of those names are replaced.

    A null or empty text has no words, fails the plain rules and is not kept. Repeated rows are judged alike.
    """
    ratio, threshold = fit(docs, labels, id_col, text_col)
    added = [c.split()[0] for c in METRICS.split(", ")]
    own = docs.drop(*added, "kept")
    judged = _with_metrics(own, text_col, ratio)
    return judged.toDF(*own.columns, *added).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality_score") > F.lit(threshold)))
