"""Words of many texts at once, as numbers.

A word is a run of characters other than ASCII white space (space and U+0009 to U+000D). The
words of an Arrow array of texts become integer codes into the distinct words of that array, so
that whatever is costly is done once for each distinct word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 4 << 20


def slices(batches: Iterator[pa.RecordBatch], column: str, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``most`` bytes of text (of a list column: items), or of one row."""
    for batch in batches:
        length = pc.list_value_length if pa.types.is_list(batch.schema.field(column).type) else pc.binary_length
        sizes = pc.fill_null(length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < len(ends):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, side="right")))
            yield batch.take(pa.array(np.arange(start, stop)))
            start = stop


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(codes, offsets, vocabulary): text i has the words ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.
    A null or blank text has none."""
    texts = pc.ascii_trim_whitespace(texts.cast(pa.large_string()))
    texts = pc.if_else(pc.equal(texts, ""), pa.scalar(None, pa.large_string()), texts)
    parts = pc.ascii_split_whitespace(texts)
    counts = pc.fill_null(pc.list_value_length(parts), 0).to_numpy(zero_copy_only=False)
    words = parts.flatten().dictionary_encode()
    offsets = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    return words.indices.to_numpy(zero_copy_only=False), offsets, words.dictionary


def mix64(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers one to one, so that nearby inputs give unrelated outputs."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def word_hashes(vocabulary: pa.Array) -> np.ndarray:
    """A 64-bit hash of each word; the same word has the same hash in every process."""
    import xxhash

    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in vocabulary.cast(pa.large_binary()).to_pylist()),
                       np.uint64, len(vocabulary))


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each text's values, one value a word; 0 for a text without words."""
    total = np.concatenate([np.zeros(1, np.result_type(values.dtype, np.int64)), np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def window_hashes(word_ids: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, starts) of every run of ``width`` words inside one text. ``word_ids`` has 64 bits a word."""
    if len(word_ids) < width:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    starts = np.flatnonzero(text[: len(text) - width + 1] == text[width - 1:])
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(width):
        hashes = mix64(hashes * np.uint64(0x9E3779B97F4A7C15) + word_ids[starts + i])
    return hashes, starts
