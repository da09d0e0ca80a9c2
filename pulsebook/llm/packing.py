"""Best-fit packing of documents into training sequences of fixed length.

Each document becomes token ids with a separator behind it; only documents longer than a sequence are cut.
How pieces combine depends on their lengths alone, so the packing is worked out on the number of pieces of each
length, which never has more entries than a sequence has tokens:

1. Dominance reduction after Martello and Toth: two pieces that fill a sequence exactly, and a piece beside
   which only one more fits with the longest such partner, are at least as good as any other way to place them. They are
   fixed for good and leave the instance.
2. What remains is packed best-fit, longest first.

Pieces then find their place by their rank among those of their length, counted in slices.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsebook.session import written
from pulsebook.llm.tokens import shared_tokenizer
from pulsebook.llm.words import slices

SEPARATOR = 0
TOKEN_BATCH_BYTES = 4 << 20
SLICE_ROWS = 100_000

#: Pieces of one kind of sequence: (length, how many) in order.
Content = tuple[tuple[int, int], ...]


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """The named file in the folder that TOKENIZER_DIR names in this process."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def cut_pieces(docs: DataFrame, id_col: str, text_col: str, size: int, with_ids: bool = False,
               tokenizer: str | None = None) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32) of every document, and its ``ids`` if asked for."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = shared_tokenizer(tokenizer or tokenizer_file())
        for batch in slices(batches, "text", TOKEN_BATCH_BYTES):
            ids, offsets = words.encode(batch.column("text"))
            lengths = np.diff(offsets) + 1
            text = np.repeat(np.arange(len(lengths)), lengths - 1)
            full = np.full(int(lengths.sum()), SEPARATOR, "<u4")
            full[np.arange(len(ids)) + text] = ids
            pieces = -(-lengths // size)
            doc = np.repeat(np.arange(len(lengths)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(lengths[doc] - piece * size, size)
            at = np.repeat(np.cumsum(lengths) - lengths, pieces) + piece * size
            crc = [zlib.crc32(full[a:a + n]) for a, n in zip(at, length, strict=True)]
            columns = [batch.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(piece * size, pa.int64()),
                       pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
            if with_ids:
                ends = np.concatenate([at, [len(full)]]).astype(np.int32)
                columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(full.astype(np.int32))))
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    kind = docs.select(F.col(f"`{id_col}`")).schema[0].dataType.simpleString()
    return docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text")).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def reduce_by_dominance(counts: np.ndarray) -> list[tuple[Content, int]]:
    """Sequences (content, how many) that some best packing holds; their pieces are taken from ``counts``,
    where ``counts[n]`` is the number of pieces of length n and the last n is a whole sequence."""
    size, fixed = len(counts) - 1, []

    def fix(lengths: list[int], times: int) -> None:
        if times:
            content = tuple((n, lengths.count(n)) for n in sorted(set(lengths), reverse=True))
            fixed.append((content, int(times)))
            for n in lengths:
                counts[n] -= times

    fix([size], counts[size])
    for n in range(size - 1, (size - 1) // 2, -1):
        fix([n, size - n], counts[n] // 2 if 2 * n == size else min(counts[n], counts[size - n]))
    for n in range(size - 1, 0, -1):
        while counts[n]:
            rest = counts.copy()
            rest[n] -= 1
            present = np.flatnonzero(rest)
            smallest = [m for m in present[:2] for _ in range(min(2, int(rest[m])))][:2]
            if len(smallest) == 2 and sum(smallest) <= size - n:
                break
            partners = present[present <= size - n]
            if not len(partners):
                fix([n], counts[n])
            else:
                other = int(partners[-1])
                fix([n, other], counts[n] // 2 if other == n else min(counts[n], counts[other]))
    return fixed


def best_fit(counts: np.ndarray) -> list[tuple[Content, int]]:
    """Sequences for all pieces of ``counts``, longest first, each into the fullest sequence that has room."""
    size = len(counts) - 1
    room: dict[int, list[tuple[Content, int]]] = defaultdict(list)
    for n in range(size, 0, -1):
        left = int(counts[n])
        while left:
            free = min((r for r, kinds in room.items() if r >= n and kinds), default=size)
            content, times = room[free].pop() if room[free] else ((), left)
            each = min(free // n, left)
            used = min(times, left // each)
            if times > used and content:
                room[free].append((content, times - used))
            room[free - each * n].append(((*content, (n, each)), used))
            left -= each * used
    return [kind for kinds in room.values() for kind in kinds]


def places(kinds: list[tuple[Content, int]], size: int) -> np.ndarray:
    """Columns (length, first rank, first sequence, pieces a sequence, offset), sorted by length and rank."""
    rank, sequence, rows = [0] * (size + 1), 0, []
    for content, times in kinds:
        offset = 0
        for n, each in content:
            rows.append((n, rank[n], sequence, each, offset))
            rank[n] += each * times
            offset += n * each
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 2048, with_ids: bool = False,
         tokenizer: str | None = None) -> DataFrame:
    """A row for each piece of each document: where it starts in the document, and the sequence and offset it goes to.

    A null or empty text is a single separator. Rows that share an id are packed each for itself. An empty table
    gives no pieces. ``with_ids`` adds the token ids, which then travel with the pieces. ``tokenizer`` is a
    path that every executor can open; by default each looks in its own TOKENIZER_DIR.
    """
    pieces = written(cut_pieces(docs, id_col, text_col, size, with_ids, tokenizer), "pieces")
    counts = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy("length").count().toLocalIterator():
        counts[row["length"]] = row["count"]
    parts = 64 + int(counts.sum()) // SLICE_ROWS
    fixed = reduce_by_dominance(counts)
    table = places(fixed + best_fit(counts), size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = table[:, 0] << 48 | table[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, first, sequence, each, offset = table[np.searchsorted(keys, length << 48 | rank, side="right") - 1].T
            sequence, offset = sequence + (rank - first) // each, offset + (rank - first) % each * length
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence), pa.array(offset)],
                                             [*batch.schema.names[:-1], "sequence_id", "offset"])

    part = F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(parts)).alias("part")
    sliced = pieces.withColumn("part", part)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy("length", "part").count()
              .select("length", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before")))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    ranked = (sliced.withColumn("number", F.row_number().over(own)).join(starts, ["length", "part"])
              .select(*pieces.columns, (F.col("before") + F.col("number") - 1).alias("rank")))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(place, f"{schema}, sequence_id long, offset long")
