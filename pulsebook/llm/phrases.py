"""Phrase mining: phrases of up to four words that occur together more often than their parts suggest.

Phrases are counted by length, shortest first. Every slice of texts becomes a count transducer, an acyclic automaton over
words that shares the beginnings of its sorted phrases and carries a count for each of them. Transducers travel by groups of
beginnings, and those of one group are united by adding their counts. A phrase is at most as frequent as its parts, so
longer ones are only counted where both parts one word shorter may be frequent. A bitmap of fixed size tells: it may let rare
phrases through, which their counts remove later, but never stops a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsebook.llm.words import mix64, slices, split_words, word_hashes
from pulsebook.session import written

MIN_COUNT = 30
MAX_WORDS = 4
#: A phrase goes if a longer one around it has at least this share of its occurrences, in percent.
ABSORBED_PERCENT = 80
SCORE_SCALE = 2_000_000
#: What ends a run of words that phrases are taken from.
BREAKS = "[.,;:!?\n-\r]+"
BREAK = "."
BITMAP_BITS = 1 << 26
SLICE_BYTES = 6 << 20
#: Phrases of one group that may wait to be united.
UNITE_AT = 1 << 18
#: Every state has a successor and they are in order, so one bit for each state tells whether it starts the next parent.
#: Words are joined by spaces, and numbers take as few bytes as the largest needs.
TRANSDUCER = "lang string, part int, words string, labels array<binary>, starts array<binary>, counts binary"
COUNTED = "lang string, phrase string, n_words int, a long, bucket long"


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the place of each key among them."""
    if len(keys) and keys.max() < 4 * len(keys):
        there = np.bincount(keys) > 0
        return np.flatnonzero(there), (np.cumsum(there) - 1)[keys]
    return np.unique(keys, return_inverse=True)


@dataclass
class CountTransducer:
    """Phrases of equal length with counts. State i at depth d is reached from state ``parents[d][i]`` of the depth before
    by the word ``words[labels[d][i]]``; states are in the order of their phrases."""

    words: pa.Array | range
    labels: list[np.ndarray]
    parents: list[np.ndarray]
    counts: np.ndarray

    @staticmethod
    def build(words: pa.Array | range, phrases: np.ndarray, counts: np.ndarray | None) -> CountTransducer:
        """From one row of word numbers for each phrase; rows that are equal add up, and count one each without ``counts``."""
        state, labels, parents = np.zeros(len(phrases), np.int64), [], []
        for column in phrases.T:
            arcs, state = _distinct(state * len(words) + column)
            parents.append(arcs // len(words))
            labels.append(arcs % len(words))
        if counts is None:
            return CountTransducer(words, labels, parents, np.bincount(state))
        total = np.zeros(len(labels[-1]), np.int64)
        np.add.at(total, state, counts)
        return CountTransducer(words, labels, parents, total)

    def phrases(self) -> np.ndarray:
        """One row of word numbers for each phrase, in order."""
        state, columns = np.arange(len(self.counts)), []
        for label, parent in zip(reversed(self.labels), reversed(self.parents), strict=True):
            columns.append(label[state])
            state = parent[state]
        return np.stack(columns[::-1], axis=1)

    @staticmethod
    def union(parts: list[CountTransducer]) -> CountTransducer:
        """All phrases of the parts, each with the sum of its counts."""
        if len(parts) == 1:
            return parts[0]
        merged = pa.concat_arrays([p.words for p in parts]).dictionary_encode()
        codes, starts = merged.indices.to_numpy(), np.cumsum([0, *(len(p.words) for p in parts)])
        rows = [codes[start:][p.phrases()] for p, start in zip(parts, starts, strict=False)]
        return CountTransducer.build(merged.dictionary, np.concatenate(rows), np.concatenate([p.counts for p in parts]))


def _phrase_hashes(words: np.ndarray, langs: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from every place on, and of their language."""
    count = len(words) - length + 1
    found = langs[:count]
    for i in range(length):
        found = mix64(found * np.uint64(0x9E3779B97F4A7C15) + words[i:count + i])
    return found


def _in_bitmap(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bucket = hashes % np.uint64(BITMAP_BITS)
    return (bitmap[(bucket >> np.uint64(6)).astype(np.int64)] >> (bucket & np.uint64(63)) & np.uint64(1)).astype(bool)


def _count_slice(texts: pa.Array, langs: pa.Array, length: int, bitmap: np.ndarray | None, groups: int) -> pa.RecordBatch:
    """The transducers of a slice, one for each language and group of beginnings."""
    codes, offsets, words = split_words(pc.replace_substring_regex(pc.ascii_lower(texts), BREAKS, f" {BREAK} "))
    langs = langs.dictionary_encode()
    ends = codes == pc.index(words, BREAK).as_py()
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    run, codes = (np.cumsum(ends) + text)[~ends], codes[~ends].astype(np.int64)
    lang = langs.indices.to_numpy()[text[~ends]]
    starts = np.flatnonzero(run[:max(0, len(run) - length + 1)] == run[length - 1:])
    hashes, lang_hashes = word_hashes(words), word_hashes(langs.dictionary)
    if bitmap is not None and len(starts):
        shorter = _in_bitmap(bitmap, _phrase_hashes(hashes[codes], lang_hashes[lang], length - 1))
        starts = starts[shorter[starts] & shorter[starts + 1]]
    if not len(starts):
        return _to_arrow([])
    # Languages are the first step of one transducer for all, which is then parted.
    whole = CountTransducer.build(range(max(len(words), len(langs.dictionary))), np.column_stack(
        [lang[starts], *(codes[starts + i] for i in range(length))]), None)
    lang, found = whole.phrases()[:, 0], whole.phrases()[:, 1:]
    head = lang_hashes[lang]
    for column in found.T[:2]:
        head = mix64(head + hashes[column])
    key = lang * groups + (head % np.uint64(groups)).astype(np.int64)
    order = np.argsort(key, kind="stable")
    rows = []
    for places in np.split(order, np.flatnonzero(np.diff(key[order])) + 1):
        used, own = np.unique(found[places], return_inverse=True)
        built = CountTransducer.build(words.take(pa.array(used)), own.reshape(-1, length), whole.counts[places])
        rows.append((langs.dictionary[key[places[0]] // groups].as_py(), key[places[0]] % groups, built))
    return _to_arrow(rows)


def _to_arrow(rows: list[tuple[str, int, CountTransducer]]) -> pa.RecordBatch:
    ends = pa.array(np.cumsum([0, *(len(t.labels) for _, _, t in rows)]), pa.int32())
    labels = [level.astype(np.min_scalar_type(len(t.words))).tobytes() for _, _, t in rows for level in t.labels]
    starts = [np.packbits(np.diff(level, prepend=-1) > 0).tobytes() for _, _, t in rows for level in t.parents]
    return pa.RecordBatch.from_arrays(
        [pa.array([lang for lang, _, _ in rows], pa.string()), pa.array([part for _, part, _ in rows], pa.int32()),
         pa.array([" ".join(t.words.to_pylist()) for _, _, t in rows], pa.string()),
         pa.ListArray.from_arrays(ends, pa.array(labels, pa.binary())), pa.ListArray.from_arrays(ends, pa.array(starts, pa.binary())),
         pa.array([t.counts.astype(np.min_scalar_type(t.counts.max())).tobytes() for _, _, t in rows], pa.binary())],
        ["lang", "part", "words", "labels", "starts", "counts"])


def _from_arrow(batch: pa.RecordBatch, row: int) -> CountTransducer:
    words = pa.array(batch.column("words")[row].as_py().split(" "), pa.large_string())
    labels = [np.frombuffer(level.as_buffer(), np.min_scalar_type(len(words))).astype(np.int64) for level in batch.column("labels")[row].values]
    starts = [np.frombuffer(level.as_buffer(), np.uint8) for level in batch.column("starts")[row].values]
    parents = [np.cumsum(np.unpackbits(bits, count=len(level)), dtype=np.int64) - 1 for bits, level in zip(starts, labels, strict=True)]
    counts = batch.column("counts")[row].as_buffer()
    return CountTransducer(words, labels, parents, np.frombuffer(counts, f"u{counts.size // len(labels[-1])}").astype(np.int64))


def _counted(lang: str, total: CountTransducer, length: int, least: int) -> pa.RecordBatch:
    """The phrases of a finished group that are frequent, and in a row without a phrase the sum of all counts."""
    often = total.counts >= least
    phrases, counts = total.phrases()[often], total.counts[often]
    text = pc.binary_join_element_wise(*(total.words.take(pa.array(c)) for c in phrases.T), pa.scalar(" ", pa.large_string()))
    hashes = word_hashes(total.words)[phrases].reshape(-1)
    bucket = _phrase_hashes(hashes, np.repeat(word_hashes(pa.array([lang])), len(hashes)), length)[::length] % np.uint64(BITMAP_BITS)
    langs, lengths = [lang] * (len(counts) + 1), [length] * len(counts) + [0]
    return pa.RecordBatch.from_arrays(
        [pa.array(langs, pa.string()), pa.concat_arrays([text.cast(pa.string()), pa.nulls(1, pa.string())]),
         pa.array(lengths, pa.int32()), pa.array([*counts, total.counts.sum()], pa.int64()),
         pa.array([*bucket.astype(np.int64), 0], pa.int64())], ["lang", "phrase", "n_words", "a", "bucket"])


def _count_length(texts: DataFrame, length: int, bitmap: np.ndarray | None, groups: int, least: int) -> DataFrame:
    """Frequent phrases of one length, and the number of all that were counted, by language and group."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            yield _count_slice(batch.column("text"), batch.column("lang"), length, bitmap, groups)

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting = None, []
        for batch in batches:
            keys = zip(batch.column("lang").to_pylist(), batch.column("part").to_pylist(), strict=True)
            for row, key in enumerate(keys):
                if key != current:
                    if waiting:
                        yield _counted(current[0], CountTransducer.union(waiting), length, least)
                    current, waiting = key, []
                waiting.append(_from_arrow(batch, row))
                if len(waiting) > 1 and sum(len(t.counts) for t in waiting[1:]) > UNITE_AT:
                    waiting = [CountTransducer.union(waiting)]
        if waiting:
            yield _counted(current[0], CountTransducer.union(waiting), length, least)

    return (texts.mapInArrow(count, TRANSDUCER).repartition(groups, "lang", "part").sortWithinPartitions("lang", "part")
            .mapInArrow(unite, COUNTED))


def _bitmap(counted: DataFrame) -> np.ndarray:
    """One bit for each bucket that holds a frequent phrase; ``BITMAP_BITS`` of them whatever the size of the corpus."""
    bits = (counted.where("phrase IS NOT NULL").groupBy(F.shiftright("bucket", 6).alias("place"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(bucket & 63 AS int))")).alias("bits")).toPandas())
    found = np.zeros(BITMAP_BITS >> 6, np.uint64)
    found[bits.place.to_numpy(np.int64)] = bits.bits.to_numpy(np.int64).view(np.uint64)
    return found


def count_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = MIN_COUNT,
                  max_words: int = MAX_WORDS) -> DataFrame:
    """(lang, phrase, n_words, a) of every phrase found at least ``least`` times in its language, and for each language
    a row without a phrase that counts all its words.

    Documents without a language count as ``und``; null texts hold no phrase; repeated rows count each time.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"),
                        F.coalesce(F.col(f"`{lang_col}`"), F.lit("und")).alias("lang"))
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    levels, bitmap = [], None
    for length in range(1, max_words + 1):
        level = written(_count_length(texts, length, bitmap, groups, least), f"phrases-of-{length}")
        levels.append(level if length == 1 else level.where("phrase IS NOT NULL"))
        bitmap = _bitmap(level) if length < max_words else None
    found = reduce(DataFrame.unionAll, levels)
    totals = found.where("phrase IS NULL").groupBy("lang", "phrase", "n_words").agg(F.sum("a").alias("a"))
    return found.where("phrase IS NOT NULL").drop("bucket").unionAll(totals)


def _part(first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice("words", first, count), " ")


def collocations(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", top: int = 2000, least: int = MIN_COUNT,
                 max_words: int = MAX_WORDS) -> DataFrame:
    """The ``top`` phrases of each language by how much of its parts' occurrences a phrase takes up: lang, rank, phrase,
    its count a, the counts l and r of the two parts of its weakest cut, the language's words n, and score.

    A phrase that mostly occurs inside a longer one is left out. Ties go to the more frequent phrase, then to the first in
    byte order. An empty table gives no rows.
    """
    counted = written(count_phrases(docs, lang_col, text_col, least, max_words), "phrases")
    phrases = counted.where("phrase IS NOT NULL").withColumn("words", F.split("phrase", " "))
    exact = lambda column: F.col(column).cast("decimal(19,0)")
    parts = counted.where("phrase IS NOT NULL").select("lang", "phrase", "a")
    cuts = (phrases.where("n_words > 1").select("*", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("k"))
            .withColumns({"first": _part(1, F.col("k")), "rest": _part(F.col("k") + 1, F.col("n_words") - F.col("k"))})
            .join(parts.toDF("lang", "first", "l"), ["lang", "first"]).join(parts.toDF("lang", "rest", "r"), ["lang", "rest"])
            .withColumn("score", F.expr(f"CAST({SCORE_SCALE} AS decimal(7,0)) * CAST(a AS decimal(19,0)) div "
                                        "(CAST(l AS decimal(19,0)) + CAST(r AS decimal(19,0)))")))
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = (phrases.where("n_words > 2").select("*", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)).alias("size"))
             .select("*", F.explode(F.sequence(F.lit(1), F.col("n_words") - F.col("size") + 1)).alias("start"))
             .select("lang", _part(F.col("start"), F.col("size")).alias("phrase"), F.col("a").alias("longer"))
             .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = weakest.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (exact("longer") * 100 < exact("a") * ABSORBED_PERCENT))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    totals = counted.where("phrase IS NULL").select("lang", F.col("a").alias("n"))
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
