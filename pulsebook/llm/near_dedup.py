"""Near-duplicate documents by DartMinHash signatures.

A document is the weighted set of its five-word shingles, each weighing as often as it occurs. Every shingle owns an endless
random field of darts over (weight, rank), the same in all documents. A document sees the darts that lie under its
shingles' weights; each dart belongs to one coordinate of the signature, and the earliest dart by rank wins
it. Two documents agree in a coordinate with a probability equal to their weighted Jaccard similarity. Only
ranks low enough to fill the signature are thrown, so a document costs about as much as its words.

Documents that agree in all ``ROWS`` coordinates of a band share a bucket. In each bucket two members that differ from
band to band lead, all others are compared with them on their full texts, and pairs of similarity
``MIN_SIMILARITY`` or more are linked. That settles every bucket whose members are then connected.

The others hold documents that are nearly, but not quite, similar enough, such as many fillings of one template, and two near copies
among them may have met no common leader. First all those are compared that share a shingle which few others have. Near copies
still apart then share only common shingles, so a document whose rare ones weigh too much has no near copy left to find. The
rest are divided anew by trees over their common shingles alone. Each tree asks for more and more coordinates in an order of
its own until a part is small enough to compare all its texts. A document goes through further trees until a near copy of it
would have been missed by all of them only once in ten thousand times. With 32
bands the same holds outside such crowds, for pairs at a similarity of exactly 0.8; above, misses are far rarer. Groups are
what the links connect.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsebook.llm.columns import keeps_columns
from pulsebook.operators.components import connected_components
from pulsebook.llm.words import mix64, slices, split_words, window_hashes, word_hashes
from pulsebook.session import written

SHINGLE = 5
MIN_SIMILARITY = 0.8
BANDS, ROWS = 32, 6
COORDINATES = BANDS * ROWS
#: Darts a document throws on the first try, enough to fill all coordinates nearly always.
DARTS = COORDINATES * (np.log(COORDINATES) + 4)
DART_BATCH_BYTES = 4 << 20
DART_BATCH_SHINGLES = 1 << 19
#: Trees that divide a crowd at a time, the coordinates they have asked for at each level, and the texts of a part that are all compared.
TREES, PART = 32, 32
DEPTHS = (6, 8, 10, 12, 15, 18, 22, 27, 34, 48, 80, COORDINATES)
MISSED = 1e-4
#: Tasks that share the texts of one kind, which may be most of a crowd.
SALTS = 16


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle hash, occurrences), sorted by text. A text of fewer than five words is one shingle."""
    codes, offsets, vocabulary = split_words(texts)
    words = word_hashes(vocabulary)[codes]
    hashes, starts = window_hashes(words, offsets, SHINGLE)
    text = np.searchsorted(offsets, starts, side="right") - 1
    for width in range(1, SHINGLE):
        short = np.flatnonzero(np.diff(offsets) == width)
        whole = np.zeros(len(short), np.uint64)
        for i in range(width):
            whole = mix64(whole + words[offsets[short] + i] + np.uint64(width))
        hashes, text = np.concatenate([hashes, whole]), np.concatenate([text, short])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])])[: len(hashes)]
    first = np.flatnonzero(new)
    return text[first], hashes[first], np.diff(np.append(first, len(hashes)))


def _uniform(x: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1) from 64-bit hashes."""
    return ((x >> np.uint64(12)).astype(np.float64) + 0.5) * 2.0**-52


def dart_signatures(text: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """The winning dart of each coordinate, a row a text; 0 where a text has no element.

    An element's weight axis is cut at powers of two. The darts over a piece of width d come in order of
    rank, at exponential distances of mean 1 / d.
    """
    signature = np.zeros(texts * COORDINATES, np.uint64)
    mass = np.bincount(text, weight, texts)
    most = np.divide(DARTS, mass, out=np.zeros(texts), where=mass > 0)
    todo = mass > 0
    while todo.any():
        best = np.full(texts * COORDINATES, np.inf)
        for level in range(int(np.ceil(np.log2(weight.max()))) + 1):
            low, width = (0.0, 1.0) if level == 0 else (2.0 ** (level - 1), 2.0 ** (level - 1))
            use = np.flatnonzero((weight > low) & todo[text])
            rank, dart = np.zeros(len(use)), mix64(element[use] + np.uint64(level + 1))
            while len(use):
                dart = mix64(dart + np.uint64(0x9E3779B97F4A7C15))
                rank = rank - np.log(_uniform(dart)) / width
                stay = rank <= most[text[use]]
                use, rank, dart = use[stay], rank[stay], dart[stay]
                other = mix64(~dart)
                under = low + width * _uniform(other) <= weight[use]
                at = text[use[under]] * COORDINATES + (mix64(other[under]) % np.uint64(COORDINATES)).astype(np.int64)
                np.minimum.at(best, at, rank[under])
                won = best[at] == rank[under]
                signature[at[won]] = dart[under][won]
        todo &= np.isinf(best.reshape(texts, COORDINATES)).any(axis=1)
        most = most * 2
    return signature.reshape(texts, COORDINATES)


def _band_keys(signature: np.ndarray) -> np.ndarray:
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(signature), BANDS))
    for i in range(ROWS):
        keys = mix64(keys * np.uint64(0x9E3779B97F4A7C15) + signature[:, i::ROWS])
    return keys


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", DART_BATCH_BYTES):
        texts = len(batch)
        text, element, weight = shingles(batch.column("text"))
        keys = _band_keys(dart_signatures(text, element, weight, texts)).view(np.int64)
        bands = np.where(np.bincount(text, minlength=texts) > 0, BANDS, 0)
        arrays = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(bands)]).astype(np.int32)),
                                          pa.array(keys[bands > 0].ravel()))
        yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("same"), arrays], ["id", "same", "bands"])


def similarity(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the shingles of each pair of texts."""
    sides = [shingles(left), shingles(right)]
    pair, element = (np.concatenate([s[i] for s in sides]) for i in (0, 1))
    weight = np.concatenate([sides[0][2], sides[1][2]])
    order = np.lexsort((element, pair))
    pair, element, weight = pair[order], element[order], weight[order]
    both = np.flatnonzero((pair[1:] == pair[:-1]) & (element[1:] == element[:-1]))
    shared = np.bincount(pair[both], np.minimum(weight[both], weight[both + 1]), len(left))
    return shared / np.maximum(np.bincount(pair, weight, len(left)) - shared, 1)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for some in slices(batches, "text", DART_BATCH_BYTES):
        for batch in slices(iter([some]), "other", DART_BATCH_BYTES):
            alike = similarity(batch.column("text"), batch.column("other")) >= MIN_SIMILARITY
            yield batch.select(["a", "b"]).filter(pa.array(alike))


def _similar(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough. Both joins read the same shuffle of texts by id."""
    return (pairs.join(docs.select(F.col("id").alias("a"), "text"), "a")
            .join(docs.select(F.col("id").alias("b"), F.col("text").alias("other")), "b")
            .select("a", "b", "text", "other").mapInArrow(_compare, "a long, b long"))


def links(docs: DataFrame, signed: DataFrame) -> DataFrame:
    """(a, b): documents of different texts found similar, b being a leader of a bucket that holds a. An a has at most two
    rows a band. ``signed`` has one row (id, bands) for each text."""
    members = signed.select("id", F.explode("bands").alias("key"))
    # Mixed with its bucket's key, another member comes out smallest in each band.
    order = F.col("id").bitwiseXOR(F.xxhash64("key"))
    leaders = (members.groupBy("key").agg(F.min(order).alias("low"), F.max(order).alias("high"))
               .where("low <> high")
               .select("key", F.explode(F.array("low", "high")).alias("mixed"))
               .select("key", F.col("mixed").bitwiseXOR(F.xxhash64("key")).alias("leader")))
    # Two that lead each other make one pair.
    found = (members.join(leaders, "key").where("id <> leader")
             .groupBy(F.least("id", "leader").alias("low"), F.greatest("id", "leader").alias("high"))
             .agg(F.min("id").alias("a")))
    pairs = written(found.select("a", F.when(F.col("a") == F.col("low"), F.col("high")).otherwise(F.col("low")).alias("b")),
                    "pairs")
    return _similar(pairs, docs)


def _paths(turn: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each text and tree, in a row of its own, the keys of the parts that hold the text, level by level. Each turn has
    signatures and trees of its own."""
    order = np.random.default_rng(turn).permuted(np.tile(np.arange(COORDINATES), (TREES, 1)), axis=1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "common", DART_BATCH_SHINGLES):
            common = batch.column("common")
            text = np.repeat(np.arange(len(batch)), common.value_lengths().to_numpy(zero_copy_only=False))
            element, weight = (x.to_numpy(zero_copy_only=False) for x in common.flatten().flatten())
            element = mix64(element.view(np.uint64) ^ mix64(np.array([turn], np.uint64)))
            signature = dart_signatures(text, element, weight, len(batch))
            keys = np.broadcast_to(np.arange(TREES, dtype=np.uint64), (len(batch), TREES))
            levels = []
            for i in range(COORDINATES):
                keys = mix64(keys * np.uint64(0x9E3779B97F4A7C15) + signature[:, order[:, i]])
                if i + 1 in DEPTHS:
                    levels.append(keys)
            ends = np.arange(0, keys.size * len(DEPTHS) + 1, len(DEPTHS), dtype=np.int32)
            path = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.stack(levels, axis=2).view(np.int64).ravel()))
            kept, each = ["id", "component", "rare", "alike"], pa.array(np.repeat(np.arange(len(batch)), TREES))
            yield pa.RecordBatch.from_arrays([*(batch.column(c).take(each) for c in kept), path], [*kept, "path"])

    return run


def _divided(paths: DataFrame) -> DataFrame:
    """(id, component, alike, key, level, mixed, lead): for each text and tree the largest part that needs no more division,
    because it is small (``mixed`` is null), or connected already, or its texts agree in everything common. Of the latter the
    one with the least rare weight leads: whoever is similar to any of them is similar to it.

    A part lies within one part of each level above, so all levels are counted over a single shuffle and sort by path.
    """
    keys = [f"key{level}" for level in range(len(DEPTHS))]
    rows = paths.select("id", "component", "alike", *[F.get("path", F.lit(i)).alias(key) for i, key in enumerate(keys)],
                        F.col("component").alias("low"), F.col("component").alias("high"),
                        F.struct("rare", "id").alias("lead")).repartition("key0")
    for level in reversed(range(len(DEPTHS))):
        within = Window.partitionBy(*keys[:level + 1])
        # The least and the most of a part are those of the parts below it, which keeps the windows in the order of the sort.
        rows = rows.withColumns({"size": F.count("low").over(within), "low": F.min("low").over(within),
                                 "high": F.max("high").over(within), "lead": F.min("lead").over(within)})
        large, mixed = F.col("size") > PART, F.col("low") < F.col("high")
        part = F.struct(F.col(keys[level]).alias("key"), F.lit(level).alias("level"), F.when(large, mixed).alias("mixed"),
                        F.when(large, F.col("lead.id")).alias("lead"))
        rows = rows.withColumn("part", part if level == len(DEPTHS) - 1 else F.when(large & mixed, F.col("part")).otherwise(part))
    return written(rows.select("id", "component", "alike", "part.*"), "parts")


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct shingles of each text and how often it has them."""
    for batch in slices(batches, "text", DART_BATCH_BYTES):
        text, element, weight = shingles(batch.column("text"))
        ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(batch)))]).astype(np.int32)
        pairs = pa.StructArray.from_arrays([pa.array(element.view(np.int64)), pa.array(weight.astype(np.int64))], ["key", "weight"])
        kept = ["id", "row", "component"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, kept), pa.ListArray.from_arrays(pa.array(ends), pairs)],
                                         [*kept, "elements"])


def _near(members: DataFrame) -> DataFrame:
    """(a, b): all pairs of different components in groups (key, id, component) of at most ``PART`` members. Groups of
    the same members count once."""
    return (members.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("component", "id"))).alias("near")).select("near")
            .where(F.get("near", F.lit(0))["component"] < F.element_at("near", -1)["component"]).distinct()
            .select(F.explode("near").alias("one"), "near")
            .select("one", F.explode(F.filter("near", lambda other: other["component"] > F.col("one.component"))).alias("other"))
            .select(F.col("one.id").alias("a"), F.col("other.id").alias("b")))


def _joined(pairs: DataFrame, texts: DataFrame, crowd: DataFrame) -> DataFrame:
    """(a, b): the components of those pairs whose texts are similar enough."""
    of = crowd.select("id", "component")
    return written(_similar(written(pairs.distinct(), "pairs"), texts).join(of.toDF("a", "x"), "a").join(of.toDF("b", "y"), "b")
                   .where("x <> y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "crowd-links")


def _merged(crowd: DataFrame, joined: DataFrame) -> DataFrame:
    if joined.isEmpty():
        return written(crowd, "crowd")
    merged = connected_components(joined).toDF("component", "merged")
    return written(crowd.join(merged, "component", "left")
                   .select("id", F.coalesce("merged", "component").alias("component"), "trust"), "crowd")


def _undecided(members: DataFrame, counts: DataFrame) -> DataFrame:
    """(id, common, kind, rare, alike): the texts that may still have a near copy, once all that share a rare shingle are compared.

    ``common`` holds the shingles of more than ``PART`` texts and ``rare`` is the weight of all others. A near copy still to be found
    shares none of those, so what both have in common is at most the common weight. Beyond a quarter of that, the
    rare weight alone keeps the similarity below 0.8. Up to there, the common shingles of two near copies
    are at least ``alike`` similar. Texts of one ``kind`` have the same common shingles.
    """
    kind = members.join(counts.where(F.col("size") > PART).select("key", F.lit(True).alias("often")), "key", "left")
    texts = (kind.groupBy("id", "row")
             .agg(F.collect_list(F.when(F.col("often"), F.struct("key", "weight"))).alias("common"),
                  F.sum(F.when(F.col("often"), F.col("weight")).otherwise(0)).alias("shared"),
                  F.sum(F.when(F.col("often"), 0).otherwise(F.col("weight"))).alias("rare")))
    most = 1 / MIN_SIMILARITY
    return (texts.where((F.col("shared") > 0) & (F.col("rare") <= F.col("shared") * (most - 1)))
            .select("id", "common", F.xxhash64(F.array_sort("common")).alias("kind"), "rare", (1 / (most - F.col("rare") / F.col("shared"))).alias("alike")))


def _leaders(undecided: DataFrame) -> DataFrame:
    """(id, lead): for each text the one of its kind with the least rare weight. A text similar to any of its kind is similar to
    that one, and whatever is similar to another text of the kind is similar to it too, so it alone has to be compared further."""
    leads = (undecided.groupBy("kind").agg(F.min_by("id", F.struct("rare", "id")).alias("lead"))
             .select("kind", "lead", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("salt")))
    return (undecided.select("id", "kind", F.pmod("id", F.lit(SALTS)).cast("int").alias("salt"))
            .join(leads, ["kind", "salt"]).select("id", "lead"))


def crowd_links(texts: DataFrame, crowd: DataFrame) -> DataFrame | None:
    """(a, b): components that similar texts of a crowd connect; None if there is no crowd.

    ``crowd`` has the (id, component) of its documents and ``texts`` their (id, text).
    """
    crowd = written(crowd.withColumn("trust", F.lit(0.0)), "crowd")
    if crowd.isEmpty():
        return None
    elements = written(texts.join(crowd.select("id", "component"), "id").select("id", F.xxhash64("text").alias("row"), "component", "text")
                       .mapInArrow(_elements, "id long, row long, component long, elements array<struct<key:long,weight:long>>"), "elements")
    members = elements.select("id", "row", "component", F.inline("elements"))
    counts = written(members.groupBy("key").agg(F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
                     .where(f"size > {PART} OR low < high"), "shingle-counts")
    rare = counts.where(f"size <= {PART}").select("key")
    undecided = written(_undecided(members, counts), "undecided")
    leaders = written(_leaders(undecided), "leaders")
    pairs = _near(members.join(rare, "key", "left_semi")).unionAll(leaders.where("id <> lead").toDF("a", "b"))
    found, turn = _joined(pairs, texts, crowd), 0
    crowd = _merged(crowd.join(leaders.where("id = lead"), "id", "left_semi"), found)
    while not crowd.isEmpty():
        turn += 1
        paths = (undecided.join(crowd.select("id", "component"), "id").select("id", "component", "rare", "alike", "common")
                 .mapInArrow(_paths(turn), "id long, component long, rare long, alike double, path array<long>"))
        parts = _divided(paths)
        near = _near(parts.where("mixed IS NULL"))
        same = parts.where("mixed AND id <> lead").select(F.col("id").alias("a"), F.col("lead").alias("b"))
        joined = _joined(near.unionAll(same), texts, crowd)
        found = found.unionAll(joined)
        # How surely a near copy shares one of the parts so far, as -log of the chance that it shares none.
        depth = F.element_at(F.array(*map(F.lit, DEPTHS)), F.col("level") + 1)
        # Texts that no coordinate tells apart have nothing left to divide them.
        shares = F.when(F.col("level") == len(DEPTHS) - 1, 1 - MISSED).otherwise(F.least(F.pow("alike", depth), F.lit(1 - MISSED)))
        more = parts.groupBy("id").agg(F.sum(-F.log1p(-shares)).alias("more"))
        left = (crowd.join(more, "id").withColumn("trust", F.col("trust") + F.col("more")).drop("more")
                .where(F.col("trust") < -np.log(MISSED)))
        crowd = _merged(left, joined)
    return found


def thinned(links: DataFrame) -> DataFrame:
    """Fewer links (a, b) that connect the same documents.

    Each a and its partners are tied to the smallest partner instead. The members of a large group have their
    leaders in common, so nearly all of the new links are the same ones and fall together.
    """
    near = links.groupBy("a").agg(F.collect_set("b").alias("near"))
    return (near.select(F.explode(F.concat(F.array("a"), "near")).alias("a"), F.array_min("near").alias("b"))
            .where("a <> b").distinct())


def group_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, group_id) for every row: the smallest id among the documents that exact or near copies connect.

    ``id_col`` holds whole numbers. Equal texts always share a group, empty and null ones (which count as equal) too. Rows
    that share an id are one document. A row without an id gets the group of its text, or null
    if no row with an id is like it.
    """
    rows = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"))
    rows = rows.withColumn("same", F.unhex(F.md5("text")))
    signed = written(rows.mapInArrow(_sign, "id long, same binary, bands array<long>"), "signatures")
    first = written(signed.groupBy("same").agg(F.min("id").alias("id")), "texts")
    one = signed.join(first, ["same", "id"], "left_semi").dropDuplicates(["same", "id"])
    found = written(thinned(links(rows, one)), "near-links")
    twice = signed.join(first.withColumnRenamed("id", "b"), "same").where("id <> b").select(F.col("id").alias("a"), "b")
    again = signed.groupBy("id").agg(F.min("same").alias("x"), F.max("same").alias("y")).where("x <> y").select("id")
    more = twice.join(again.withColumnRenamed("id", "a"), "a", "left_semi")
    groups = connected_components(found.unionAll(more))
    of_text = first.join(groups, F.col("id") == F.col("node"), "left").select("same", "id", F.coalesce("component", "id").alias("group_id"))
    # Up to three members of a bucket have all been compared.
    members = (one.join(of_text.select("same", F.col("group_id").alias("component")), "same")
               .select("id", "component", F.explode("bands").alias("key")))
    crowded = (members.groupBy("key").agg(F.count("*").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
               .where("size > 3 AND low < high").select("key"))
    crowd = written(members.join(crowded, "key", "left_semi").groupBy("id").agg(F.min("component").alias("component")), "crowded")
    if not crowd.isEmpty():
        texts = written(rows.join(crowd.select("id"), "id", "left_semi").dropDuplicates(["id", "same"]).select("id", "text"), "crowd-texts")
        merged = connected_components(crowd_links(texts, crowd)).toDF("group_id", "merged")
        of_text = of_text.join(merged, "group_id", "left").withColumn("group_id", F.coalesce("merged", "group_id"))
    of_text = of_text.select("same", "group_id")
    return signed.select("id", "same").join(of_text, "same", "left").select(F.col("id").alias(id_col), "group_id")


@keeps_columns
def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the documents that are near copies of one with a smaller id. Rows without an id stay."""
    groups = group_near_duplicates(docs, id_col, text_col)
    copies = groups.where(F.col("group_id") < F.col(f"`{id_col}`")).select(F.col(f"`{id_col}`").alias("_copy")).distinct()
    return docs.join(copies, docs[id_col] == F.col("_copy"), "left_anti")
