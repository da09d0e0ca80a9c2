"""A log-bilinear neural language model over whole texts.

Words are counted over all training texts. The probability of a word is that of its group given the words before it, times the
word's smoothed share of its group. The most frequent words are groups of their own; all others are grouped by their
ending. The groups are what the neural model predicts: the vectors of the last ``CONTEXT`` groups, each scaled by its place,
add up to a predicted vector, and its products with all groups' vectors give normalised log-probabilities in
one matrix product for thousands of tokens.

Training is noise-contrastive: the model learns to tell the group that follows from groups drawn by frequency, which needs no
normalisation. Every task trains on all of its texts from the same start, and the models are averaged by tokens.

Probabilities of any context add up to one over all known words and one unknown word in each group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsebook.llm.columns import keeps_columns
from pulsebook.llm.words import mix64, slices, split_words, sums
from pulsebook.session import written

END = "\n"
#: Most frequent words that every task knows; the counts of all others are joined.
COMMON_WORDS = 1 << 18
OWN_GROUP, ENDINGS = 96, 160
GROUPS = OWN_GROUP + ENDINGS
CONTEXT, SIZE = 4, 16
NOISE, TRAIN_TOKENS, SCORE_TOKENS = 48, 2048, 8192
RATE = 0.1
LM_BATCH_BYTES = 3 << 20


@dataclass
class Model:
    """What every task needs to know: the common words with their counts, and the network."""

    words: pa.Array
    counts: np.ndarray
    log_share: np.ndarray
    context: np.ndarray
    places: np.ndarray
    target: np.ndarray
    bias: np.ndarray


def _ending(words: pa.Array) -> np.ndarray:
    """The group of each word by its last three bytes."""
    words = words.cast(pa.large_binary())
    offsets = np.frombuffer(words.buffers()[1], np.int64, len(words) + 1, words.offset * 8)
    data = np.frombuffer(words.buffers()[2] or b"", np.uint8).astype(np.uint64)
    last = np.zeros(len(words), np.uint64)
    for i in range(1, 4):
        there = np.flatnonzero(offsets[1:] - i >= offsets[:-1])
        last[there] = last[there] << np.uint64(8) | data[offsets[1:][there] - i]
    return OWN_GROUP + (mix64(last) % np.uint64(ENDINGS)).astype(np.int64)


def _groups(words: pa.Array, common: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(group, place among the common words or -1) of each word."""
    place = pc.fill_null(pc.index_in(words, common), -1).to_numpy(zero_copy_only=False).astype(np.int64)
    return np.where((place >= 0) & (place < OWN_GROUP), place, _ending(words)), place


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """As ``split_words`` of the texts in lower case, with an end behind each text."""
    codes, offsets, words = split_words(pc.ascii_lower(texts.cast(pa.large_string())))
    text = np.repeat(np.arange(len(texts)), np.diff(offsets))
    out = np.full(len(codes) + len(texts), len(words), np.int64)
    out[np.arange(len(codes)) + text] = codes
    return out, offsets + np.arange(len(offsets)), pa.concat_arrays([words.cast(pa.large_string()), pa.array([END], pa.large_string())])


def _before(groups: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The groups of the ``CONTEXT`` tokens before each token; ``GROUPS`` stands for what is before a text."""
    start = np.repeat(offsets[:-1], np.diff(offsets))
    at = np.arange(len(groups))
    return np.stack([np.where(at - i >= start, groups[np.maximum(at - i, 0)], GROUPS) for i in range(1, CONTEXT + 1)])


def _scatter(groups: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    return np.stack([np.bincount(groups, column, size) for column in rows.T], axis=1)


def _train(model: Model, groups: np.ndarray, before: np.ndarray, steps: dict[str, np.ndarray], rng: np.random.Generator) -> None:
    """One pass of noise-contrastive estimation over tokens in random order, with Adagrad steps."""
    chance = np.exp(model.log_share)
    order = rng.permutation(len(groups))
    for first in range(0, len(order), TRAIN_TOKENS):
        some = order[first:first + TRAIN_TOKENS]
        target, context = groups[some], before[:, some]
        noise = rng.choice(GROUPS, NOISE, p=chance)
        inputs = model.context[context]
        predicted = np.einsum("pts,ps->ts", inputs, model.places)
        real = (predicted * model.target[target]).sum(axis=1) + model.bias[target] - model.log_share[target] - np.log(NOISE)
        fake = predicted @ model.target[noise].T + model.bias[noise] - model.log_share[noise] - np.log(NOISE)
        up, down = 1 / (1 + np.exp(real)), -1 / (1 + np.exp(-fake))
        pull = up[:, None] * model.target[target] + down @ model.target[noise]
        slope = {"target": _scatter(target, up[:, None] * predicted, GROUPS),
                 "bias": np.bincount(target, up, GROUPS) + np.bincount(noise, down.sum(axis=0), GROUPS),
                 "context": sum(_scatter(context[i], pull * model.places[i], GROUPS + 1) for i in range(CONTEXT)),
                 "places": np.einsum("pts,ts->ps", inputs, pull)}
        np.add.at(slope["target"], noise, down.T @ predicted)
        for name, change in slope.items():
            change = change / len(some)
            steps[name] += change**2
            getattr(model, name).__iadd__(RATE * change / np.sqrt(steps[name] + 1e-8))


def _start(words: pa.Array, counts: np.ndarray, totals: np.ndarray) -> Model:
    rng = np.random.default_rng(5)
    log_share = np.log((totals + 1) / (totals.sum() + GROUPS))
    log_share -= np.log(np.exp(log_share).sum())
    return Model(words, counts, log_share, rng.normal(0, 0.1, (GROUPS + 1, SIZE)), np.ones((CONTEXT, SIZE)) / CONTEXT,
                 rng.normal(0, 0.1, (GROUPS, SIZE)), log_share.copy())


NETWORK = ("context", "places", "target", "bias")


def count_words(docs: DataFrame, text_col: str) -> DataFrame:
    """(word, count) over all texts, ends included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", LM_BATCH_BYTES):
            codes, _, words = _tokens(batch.column("text"))
            times = np.bincount(codes, minlength=len(words))
            yield pa.RecordBatch.from_arrays([words.cast(pa.string()), pa.array(times)], ["word", "count"]).filter(pa.array(times > 0))

    return (docs.select(F.col(f"`{text_col}`").alias("text")).mapInArrow(count, "word string, count long")
            .groupBy("word").agg(F.sum("count").alias("count")))


def fit(docs: DataFrame, text_col: str = "text") -> tuple[Model, np.ndarray, np.ndarray, DataFrame]:
    """(model, tokens and distinct words of each group, counts of all words) from the whole texts of ``docs``."""
    counts = written(count_words(docs, text_col), "word-counts")
    common = counts.orderBy(F.desc("count"), "word").limit(COMMON_WORDS).toArrow()
    words = common.column("word").combine_chunks().cast(pa.large_string())

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups, _ = _groups(batch.column("word").cast(pa.large_string()), words[:OWN_GROUP])
            totals = np.bincount(groups, batch.column("count").to_numpy(), GROUPS)
            yield pa.RecordBatch.from_pydict({"place": np.arange(GROUPS), "total": totals, "kinds": np.bincount(groups, minlength=GROUPS)})

    sizes = (counts.mapInArrow(group, "place long, total double, kinds long")
             .groupBy("place").agg(F.sum("total").alias("total"), F.sum("kinds").alias("kinds")).toPandas().set_index("place")
             .reindex(range(GROUPS), fill_value=0))
    totals, kinds = sizes.total.to_numpy(float), sizes.kinds.to_numpy(float)
    start = _start(words, common.column("count").to_numpy().astype(np.int64), totals)

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, seen, rng = _start(words[:OWN_GROUP], start.counts[:OWN_GROUP], totals), 0, np.random.default_rng(7)
        steps = {name: np.zeros_like(getattr(model, name)) for name in NETWORK}
        for batch in slices(batches, "text", LM_BATCH_BYTES):
            codes, offsets, vocabulary = _tokens(batch.column("text"))
            groups = _groups(vocabulary, model.words)[0][codes]
            _train(model, groups, _before(groups, offsets), steps, rng)
            seen += len(groups)
        flat = np.concatenate([getattr(model, name).ravel() for name in NETWORK])
        yield pa.RecordBatch.from_pydict({"place": np.arange(len(flat) + 1), "value": np.append(flat, 1.0) * seen})

    if totals.sum():
        mean = (docs.select(F.col(f"`{text_col}`").alias("text")).mapInArrow(train, "place long, value double")
                .groupBy("place").agg(F.sum("value").alias("value")).toPandas().sort_values("place").value.to_numpy())
        mean, at = mean[:-1] / mean[-1], 0
        for name in NETWORK:
            old = getattr(start, name)
            setattr(start, name, mean[at:at + old.size].reshape(old.shape))
            at += old.size
    return start, totals, kinds, counts


def group_log_probabilities(model: Model, groups: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """log10 of each token's group given the tokens before it, normalised over all groups."""
    inputs = [(model.context * place).astype(np.float32) for place in model.places]
    target, bias = model.target.T.astype(np.float32), model.bias.astype(np.float32)
    before, out = _before(groups, offsets), np.empty(len(groups))
    for first in range(0, len(groups), SCORE_TOKENS):
        part = slice(first, first + SCORE_TOKENS)
        scores = sum(vectors[before[i, part]] for i, vectors in enumerate(inputs)) @ target + bias
        own = scores[np.arange(len(scores)), groups[part]]
        top = scores.max(initial=0)
        out[part] = own - top - np.log(np.exp(scores - top).sum(axis=1))
    return out / np.log(10)


@keeps_columns
def score(docs: DataFrame, known: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with n_tokens, n_known, train_tokens, base_score and score; ``known`` holds the texts to learn from.

    ``score`` is the model's log10 probability of the text with its end, ``base_score`` that of smoothed word frequencies.
    A null or empty text is just its end. Without texts to learn from, all words are unknown. Columns of those names are replaced.
    """
    model, totals, kinds, counts = fit(known, text_col)
    room = np.log10(totals + 0.5 * (kinds + 1))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", LM_BATCH_BYTES):
            codes, offsets, vocabulary = _tokens(batch.column("text"))
            group, place = _groups(vocabulary, model.words)
            groups, common = group[codes], place >= 0
            log_count = np.where(common, np.log10(np.append(model.counts, 0)[place] + 0.5), 0.0)
            rare = np.flatnonzero(~common[codes])
            ends = np.searchsorted(rare, offsets)
            words = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), vocabulary.cast(pa.string()).take(pa.array(codes[rare])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(np.diff(offsets)), pa.array(sums(common[codes].astype(np.int64), offsets)),
                 pa.array(sums(log_count[codes], offsets)),
                 pa.array(sums(group_log_probabilities(model, groups, offsets) - room[groups], offsets)), words],
                ["row", "n_tokens", "common", "counts", "groups", "rare"])

    row = F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns))
    texts = docs.select(row.alias("row"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    found = written(texts.mapInArrow(measure, "row long, n_tokens long, common long, counts double, groups double, rare array<string>")
                    .dropDuplicates(["row"]), "scores")
    rare = (found.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
            .groupBy("row").agg(F.count("count").alias("known"), F.sum(F.log10(F.coalesce("count", F.lit(0)) + 0.5)).alias("rest")))
    logs = F.col("counts") + F.coalesce("rest", F.lit(0.0))
    all_room = float(np.log10(totals.sum() + 0.5 * (kinds.sum() + 1)))
    scored = found.join(rare, "row", "left").select(
        F.col("row").alias("_row"), "n_tokens", (F.col("common") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(int(totals.sum())).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * all_room).alias("base_score"), (logs + F.col("groups")).alias("score"))
    own: Column = F.col("_own")
    return (docs.drop("n_tokens", "n_known", "train_tokens", "base_score", "score").withColumn("_own", row)
            .join(scored, own == F.col("_row")).drop("_own", "_row"))
