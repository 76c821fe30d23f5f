"""Merging by a pair index against the tokenizers library, which reads the same definition."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landfall.llm import pair_bpe


@pytest.fixture(scope="module")
def definition():
    return pair_bpe.load_definition()


def odd_texts() -> list[str]:
    """Random characters of many scripts with white space, contractions and added tokens between them."""
    rng = random.Random(1)
    often = [" ", "\n", "\r\n", "\x85", "\x1c", "　", "'s", "'", "a", "1", "<|endoftext|>"]
    characters = [*map(chr, range(0x3000)), *map(chr, range(0x1F300, 0x1F700)), *often * 400]
    return ["".join(rng.choices(characters, k=rng.randrange(60))) for _ in range(5000)]


def test_ids_and_texts_equal_those_of_the_library(definition):
    library, own = Tokenizer.from_str(definition), pair_bpe.Encoder(definition)
    texts = [*odd_texts(), "aaaa" * 2000, " " * 500 + "b", "<|endoftext", "x<|endoftext|><|endoftext|> y", ""]
    coded = own.encode(texts)
    for text, ids, expected in zip(texts, coded, library.encode_batch(texts, add_special_tokens=False)):
        assert ids.tolist() == expected.ids, ascii(text)
        assert own.vocabulary.decode(ids.tolist()) == library.decode(expected.ids, skip_special_tokens=False)


def test_ids_that_split_characters_decode_as_in_the_library(definition):
    library, own = Tokenizer.from_str(definition), pair_bpe.Vocabulary(definition)
    rng = random.Random(2)
    for _ in range(500):
        ids = [rng.randrange(len(own.table)) for _ in range(20)]
        assert own.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_columns(documents, definition):
    table = documents((1, None), (1, None), (2, ""), (None, "It's 12 o'clock."), (3, "word " * 50_000))
    both, encode = pair_bpe.round_trip(definition), pair_bpe.encoder(definition)
    coded = table.select("text", both("text").alias("both"), encode("text").alias("ids"))
    rows = coded.select("*", pair_bpe.decoder(definition)("ids").alias("back")).collect()
    assert len(rows) == 5
    for row in rows:
        assert row.both.decoded == row.back == (row.text or "")
        assert row.both.ids == row.ids
    assert not table.limit(0).select(F.size(encode("text"))).collect()


def test_forgetting_changes_nothing(definition, monkeypatch):
    texts = odd_texts()[:300]
    expected = [ids.tolist() for ids in pair_bpe.Encoder(definition).encode(texts)]
    monkeypatch.setattr(pair_bpe, "REMEMBERED", 10)
    own = pair_bpe.Encoder(definition)
    assert [own.encode([text])[0].tolist() for text in texts] == expected
