"""Language identification with hyperdimensional profiles.

Every letter owns a random vector of +1 and -1. A trigram is the product of its letters' vectors, each
shifted by its place, so that "abc" and "cba" are unrelated. The sum of a document's trigram vectors is its
profile; the sum of the unit profiles of known documents is their language's prototype. A
document gets the language whose prototype has the largest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsebook.llm.columns import keeps_columns
from pulsebook.llm.tokens import take_runs
from pulsebook.llm.words import mix64, slices, split_words

DIMENSIONS = 1024
#: Labelled documents that prototypes are learnt from, at most.
LABELLED_SAMPLE = 20_000
UNKNOWN = "und"
PROFILE_BATCH_BYTES = 2 << 20


def _letters(code_points: np.ndarray) -> np.ndarray:
    """The vector of each letter, the same in every process."""
    words = np.arange(DIMENSIONS // 64, dtype=np.uint64)
    bits = mix64(mix64(code_points.astype(np.uint64) + np.uint64(1))[:, None] + words * np.uint64(0x9E3779B97F4A7C15))
    return np.unpackbits(bits.view(np.uint8), axis=1).astype(np.int8) * 2 - 1


def _trigrams(vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(vectors of the distinct trigrams, trigrams of all words in turn, how many each word has)."""
    words = pc.replace_substring_regex(pc.utf8_lower(vocabulary), r"\PL+", "").to_pylist()
    points = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32).astype(np.int64)
    space = points == 32
    middle = np.flatnonzero(~space[1:-1]) + 1
    word = np.cumsum(space)[middle] - 1
    which, place = np.unique(points[middle - 1] << 42 | points[middle] << 21 | points[middle + 1], return_inverse=True)
    letters, at = np.unique(np.stack([which >> 42, which >> 21 & 0x1FFFFF, which & 0x1FFFFF]), return_inverse=True)
    vectors, at = _letters(letters), at.reshape(3, -1)
    bound = np.roll(vectors, 2, axis=1)[at[0]] * np.roll(vectors, 1, axis=1)[at[1]] * vectors[at[2]]
    return bound.astype(np.float32), place, np.bincount(word, minlength=len(words))


def profiles(texts: pa.Array) -> np.ndarray:
    """The unit profile of each text; zeros for a text without letters."""
    codes, offsets, vocabulary = split_words(texts)
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    if not len(codes):
        return out
    vectors, grams, lengths = _trigrams(vocabulary)
    starts = np.cumsum(lengths) - lengths
    for i in range(len(texts)):
        words = codes[offsets[i]:offsets[i + 1]]
        own, times = np.unique(take_runs(grams, starts[words], lengths[words]), return_counts=True)
        if len(own):
            profile = times.astype(np.float32) @ vectors[own]
            out[i] = profile / max(float(np.linalg.norm(profile)), 1e-9)
    return out


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for batch in slices(batches, "text", PROFILE_BATCH_BYTES):
        found, langs = profiles(batch.column("text")), np.array(batch.column("lang").to_pylist(), object)
        for lang in set(langs):
            total[lang] = total.get(lang, 0) + found[langs == lang].sum(axis=0, dtype=np.float64)
    for lang, vector in total.items():
        yield pa.RecordBatch.from_pydict({"lang": [lang] * DIMENSIONS, "place": np.arange(DIMENSIONS), "value": vector})


def learn(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> tuple[list[str], np.ndarray]:
    """(languages, their unit prototypes) from at most ``LABELLED_SAMPLE`` documents, picked by hash."""
    ident = F.col(f"`{id_col}`")
    picked = (docs.where(F.col(f"`{lang_col}`").isNotNull() & ident.isNotNull()).select(ident.alias("_id"))
              .orderBy(F.xxhash64("_id"), "_id").limit(LABELLED_SAMPLE).distinct())
    known = (docs.where(F.col(f"`{lang_col}`").isNotNull()).join(F.broadcast(picked), ident == F.col("_id"))
             .select(F.col(f"`{text_col}`").alias("text"), F.col(f"`{lang_col}`").alias("lang")))
    sums = (known.mapInArrow(_bundle, "lang string, place long, value double")
            .groupBy("lang", "place").agg(F.sum("value").alias("value")).toPandas())
    table = sums.pivot(index="lang", columns="place", values="value").sort_index()
    vectors = table.to_numpy().reshape(len(table), DIMENSIONS if len(table) else 0)
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return list(table.index), (vectors / np.maximum(lengths, 1e-9)).astype(np.float32)


@keeps_columns
def identify(docs: DataFrame, known: DataFrame, text_col: str = "text", id_col: str = "doc_id",
             lang_col: str = "lang") -> DataFrame:
    """``docs`` with lang_pred and score, the cosine with that language's prototype (0 at least).

    ``known`` holds documents whose language is given. A text that is null or has no letter is ``und`` with score 0;
    so is every text if nothing is known. Of equal cosines the first language by code point wins.
    """
    langs, prototypes = learn(known, id_col, text_col, lang_col)

    def predict(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = pa.RecordBatch.from_arrays([pa.array(part, pa.string())], ["text"])
            pred, score = [], []
            for batch in slices(iter([texts]), "text", PROFILE_BATCH_BYTES):
                found = profiles(batch.column("text"))
                cosines = found @ prototypes.T if langs else np.zeros((len(found), 1))
                best = cosines.argmax(axis=1)
                seen = found.any(axis=1) & bool(langs)
                pred += [langs[b] if s else UNKNOWN for b, s in zip(best, seen, strict=True)]
                score += np.where(seen, np.clip(cosines.max(axis=1), 0, 1), 0.0).tolist()
            yield pd.DataFrame({"lang_pred": pred, "score": score})

    predict = F.pandas_udf(predict, "lang_pred string, score double")
    return (docs.withColumn("_found", predict(F.col(f"`{text_col}`")))
            .withColumns({"lang_pred": F.col("_found.lang_pred"), "score": F.col("_found.score")}).drop("_found"))


def in_fold(ident: Column, fold: int, folds: int = 5) -> Column:
    """Whether a document belongs to one of ``folds`` parts, by the CRC-32 of its id as text."""
    return F.crc32(ident.cast("string").cast("binary")) % folds == fold
