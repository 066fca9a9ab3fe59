"""Encoding through a trie against the tokenizers library; all texts are made up for the test."""

import json
import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ridemart.llm import bpe_codec


@pytest.fixture(scope="module")
def content():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def texts():
    rng = random.Random(5)
    signs = "aaabbcdeth nigors   \n\t'sé漢字😀1239.,-_\x1c\x85\xa0"
    made = ["".join(rng.choice(signs) for _ in range(rng.randint(0, 80))) for _ in range(1500)]
    return [None, "", " ", "   \n\n  ", "<|endoftext|>", "a<|endoftext|> b<|endoftext|><|endoftext|>", "a" * 700, "ab" * 3000, "!" * 333, " " * 500,
            "the then there theory thesis", "the then there theory thesis", "don't we'll I'M", "é​﻿\x00", *made]


def test_ids_and_texts_equal_the_library(spark, content):
    library, rows = Tokenizer.from_str(content), [*enumerate(texts()), (None, "a bike"), (None, None)]
    docs = spark.createDataFrame([(*row, "i", "t") for row in rows], "doc_id long, text string, ids string, tokens string").repartition(3)
    found = bpe_codec.decode(bpe_codec.encode(docs, content), content)
    assert found.columns == ["doc_id", "ids", "text"]
    want = []
    for doc_id, text in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        want.append((doc_id, np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)))
    assert sorted(map(repr, ((row.doc_id, bytes(row.ids), row.text) for row in found.collect()))) == sorted(map(repr, want))


def test_forgetting_words_changes_nothing(content, monkeypatch):
    own = [text or "" for text in texts()]
    whole = bpe_codec.TrieEncoder(content).encode(own)
    monkeypatch.setattr(bpe_codec, "REMEMBERED_WORDS", 10)
    monkeypatch.setattr(bpe_codec, "REMEMBERED_PAIRS", 10)
    encoder = bpe_codec.TrieEncoder(content)
    assert [ids for at in range(0, len(own), 50) for ids in encoder.encode(own[at:at + 50])] == whole


def test_ids_that_cut_a_character_decode_as_in_the_library(spark, content):
    library = Tokenizer.from_str(content)
    ids = library.encode("漢字😀", add_special_tokens=False).ids
    cut = [ids[:-1], ids[1:], ids[::-1]]
    rows = spark.createDataFrame([(k, np.array(own, "<u4").tobytes()) for k, own in enumerate(cut)] + [(9, None)], "doc_id long, ids binary")
    found = {row.doc_id: row.text for row in bpe_codec.decode(rows, content).collect()}
    assert found == {**{k: library.decode(own, skip_special_tokens=False) for k, own in enumerate(cut)}, 9: ""}


def test_empty_table_and_other_tokenizers(spark, content):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert bpe_codec.decode(bpe_codec.encode(none, content), content).collect() == []
    with pytest.raises(ValueError):
        bpe_codec.Vocabulary(json.dumps(json.loads(content) | {"normalizer": {"type": "NFC"}}))
