"""Token ids of many texts, encoding each distinct word once for a Python worker, whose tasks share what it has met.

For tokenizers whose tokens never cross white space and whose words end in a marked token. A word with
punctuation behind it is encoded as two words, which gives the same ids.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pulsebook.llm.words import split_words, sums

END_OF_WORD = "</w>"
#: Words a worker keeps with their ids. Beyond so many, or eight times as many ids, it starts anew.
WORDS_KEPT = 600_000
WORDS_AT_ONCE = 1000


def take_runs(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``values[s:s + n]`` for every s and n, one after another."""
    before = np.cumsum(lengths) - lengths
    return values[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


class WordTokenizer:
    """The tokenizer of a ``tokenizers`` file, with the ids of words it has met."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        # Spark runs a task for each core already.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.ends = np.zeros(max(self.tokenizer.get_vocab().values()) + 1, bool)
        with open(path, encoding="utf-8") as file:
            for token, number in json.load(file)["model"]["vocab"].items():
                self.ends[number] = token.endswith(END_OF_WORD)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.starts, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, ids of each word). Words are encoded as one text if the marked ends show where each stops."""
        joined = self.tokenizer.encode_batch_fast([" ".join(words)], add_special_tokens=False)[0].ids
        ids = np.array(joined, np.uint32)
        stops = np.flatnonzero(self.ends[ids]) + 1
        if len(stops) == len(words) and stops[-1] == len(ids) and all(map(str.isalpha, words)):
            return ids, np.diff(stops, prepend=0)
        each = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        return np.array([i for e in each for i in e], np.uint32), np.array([len(e) for e in each], np.int64)

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Places of words in ``starts`` and ``lengths``."""
        if max(len(self.known), len(self.ids) // 8) > WORDS_KEPT:
            self._forget()
        words = words.to_numpy(zero_copy_only=False)
        place = np.fromiter(map(self.known.get, words, repeat(-1)), np.int64, len(words))
        unknown = np.flatnonzero(place < 0)
        letters = np.fromiter(map(str.isalpha, words[unknown]), bool, len(unknown))
        unknown = np.concatenate([unknown[~letters], unknown[letters]])
        new = words[unknown].tolist()
        found = [self._encode(new[i:i + WORDS_AT_ONCE]) for i in range(0, len(new), WORDS_AT_ONCE)]
        if found:
            lengths = np.concatenate([n for _, n in found])
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, *(i for i, _ in found)])
            place[unknown] = np.arange(len(self.known), len(self.known) + len(new))
            self.known.update(zip(new, place[unknown].tolist(), strict=True))
        return place

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, offsets): text i has ``ids[offsets[i]:offsets[i + 1]]``."""
        codes, offsets, vocabulary = split_words(texts)
        lower = pc.ascii_lower(vocabulary)
        cut = pc.replace_substring_regex(lower, r"([\pL\pN])([.,!?;:]+)$", r"\1 \2")
        # The small letter of \u0130 ends in a dot of its own, which goes with the punctuation behind it.
        cut = pc.if_else(pc.match_substring(vocabulary, "\u0130"), lower, cut)
        part_codes, part_offsets, parts = split_words(cut)
        place = self._look_up(parts)[part_codes]
        words = take_runs(self.ids, self.starts[place], self.lengths[place])
        lengths = sums(self.lengths[place], part_offsets)
        ids = take_runs(words, (np.cumsum(lengths) - lengths)[codes], lengths[codes])
        return ids, np.concatenate([[0], np.cumsum(sums(lengths[codes], offsets))])


@lru_cache(maxsize=1)
def _opened(path: str, changed: int) -> WordTokenizer:
    return WordTokenizer(path)


def shared_tokenizer(path: str) -> WordTokenizer:
    """The tokenizer of a file, the same one for all tasks of this process until the file changes."""
    return _opened(path, os.stat(path).st_mtime_ns)
