"""Token ids of whole texts against the tokenizer itself."""

import os
import random
import shutil

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pulsebook.llm import tokens
from pulsebook.llm.packing import tokenizer_file
from pulsebook.llm.tokens import WordTokenizer

PIECES = ["İ", "İstanbul", "i̇", "é", "A", "b7", "don't", "中", "ß", "ǅ", "ﬁ", "\U0001f600", "​", " ",
          ".", ",", "!?", ";:", "-", "'s", " ", " ", " ", "\n", "\t", "\x0b"]


def test_random_texts_have_the_tokenizers_ids():
    rng, plain = random.Random(8), Tokenizer.from_file(tokenizer_file())
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 12))) for _ in range(3000)] + ["İ,", "Dİ.", ""]
    texts += ["".join(chr(rng.choice([rng.randrange(32, 0x250), rng.randrange(0x250, 0xD7FF)])) for _ in range(8)) for _ in range(2000)]
    ids, offsets = WordTokenizer(tokenizer_file()).encode(pa.array(texts))
    for i, text in enumerate(texts):
        assert list(ids[offsets[i]:offsets[i + 1]]) == plain.encode(text, add_special_tokens=False).ids, repr(text)


def test_tasks_share_the_words_met_until_the_file_changes(tmp_path, monkeypatch):
    path = str(shutil.copy(tokenizer_file(), tmp_path / "words.json"))
    texts = pa.array(["Some words, some more", "b7 words!"])
    ids, offsets = tokens.shared_tokenizer(path).encode(texts)
    monkeypatch.setattr(WordTokenizer, "_encode", lambda self, words: pytest.fail(f"encoded again: {words}"))
    again = tokens.shared_tokenizer(path).encode(texts)
    assert [x.tolist() for x in again] == [ids.tolist(), offsets.tolist()]
    first = tokens.shared_tokenizer(path)
    os.utime(path, ns=(1, 1))
    assert tokens.shared_tokenizer(path) is not first


def test_forgotten_words_get_the_same_ids(monkeypatch):
    texts = [pa.array(["some words"]), pa.array(["more words, 12 of them"]), pa.array(["some words"])]
    monkeypatch.setattr(tokens, "WORDS_KEPT", 1)
    one, plain = WordTokenizer(tokenizer_file()), Tokenizer.from_file(tokenizer_file())
    for text in texts:
        assert one.encode(text)[0].tolist() == plain.encode(text[0].as_py(), add_special_tokens=False).ids
