"""Byte-level BPE encoding through a trie of words, and decoding.

In byte-pair encoding, a word's tokens without the last one are the encoding of
what precedes it. So each prefix of a word needs one fact only, its last token:
the one token at its end that merging would leave apart from the last token of
what comes before. A batch's distinct words are put into a trie, which is
walked depth first; the last token of every prefix is found once, whichever
words go on from there, and a word's encoding is read off backwards.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ridemart.llm.common import in_slices, texts_in, type_of
from ridemart.llm.token_counts import byte_symbols

#: How byte-level tokenizers cut text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
REMEMBERED_WORDS, REMEMBERED_PAIRS = 1_000_000, 1_000_000
TEXTS_AT_ONCE = 100
NEVER = 1 << 60


class Vocabulary:
    """Tokens and merges of a tokenizer file of byte-level BPE without normalizer; others raise ValueError."""

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        model, words = spec["model"], spec["pre_tokenizer"] or {}
        plain = not any([spec["normalizer"], spec["post_processor"], words.get("add_prefix_space"), model["continuing_subword_prefix"],
                         model["end_of_word_suffix"], model["dropout"], model.get("ignore_merges")])
        if not (plain and model["type"] == "BPE" and words.get("type") == "ByteLevel" and words["use_regex"]):
            raise ValueError("unsupported tokenizer: byte-level BPE without normalizer or affixes is expected")
        bytes_of = {letter: bytes([byte]) for byte, letter in enumerate(byte_symbols())}
        self.content = {token: b"".join(bytes_of[letter] if letter in bytes_of else letter.encode() for letter in text)
                        for text, token in model["vocab"].items()}
        self.special = {added["content"]: added["id"] for added in spec["added_tokens"]}
        self.content |= {token: text.encode() for text, token in self.special.items()}
        self.ids = {letter: model["vocab"][text] for text, letter in bytes_of.items() if text in model["vocab"]}
        self.ranks: dict[tuple[int, int], int] = {}
        #: How each token is formed: (rank, left part, right part).
        self.formed: dict[int, tuple[int, int, int]] = {}
        self.pairs: dict[tuple[int, int], bool] = {}
        pairs = [(model["vocab"][a], model["vocab"][b], model["vocab"][a + b]) for a, b in model["merges"]]
        self.ranks = {(left, right): rank for rank, (left, right, _) in enumerate(pairs)}
        for rank, (left, right, token) in enumerate(pairs):
            if self.crossing(left, right) == (left, right):  # else other merges always come first
                self.formed[token] = (rank, left, right)
                self.ids[self.content[token]] = token
        if not all(bytes([byte]) in self.ids for byte in range(256)):
            raise ValueError("unsupported tokenizer: a token for every byte is expected")
        #: Tokens by content, and -1 for what only begins tokens.
        self.begun = {content[:size]: -1 for content in self.ids for size in range(1, len(content))} | self.ids

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The tokens that stand at one side of a token while it is formed, each with the rank of the merge that ends it."""
        found, until = [(token, NEVER)], None
        while token in self.formed:
            until, token = self.formed[token][0], self.formed[token][side]
            found.append((token, until))
        return found[::-1]

    def crossing(self, left: int, right: int) -> tuple[int, int] | None:
        """The two tokens that merging would join across the border of ``left`` and ``right``; None if they stay apart."""
        ahead, behind = iter(self.edge(left, 2)), iter(self.edge(right, 1))
        (a, a_until), (b, b_until) = next(ahead), next(behind)
        while True:
            rank = self.ranks.get((a, b), NEVER)
            if rank < a_until and rank <= b_until and rank < NEVER:
                return a, b
            if a_until == b_until == NEVER:
                return None
            if a_until <= b_until:
                a, a_until = next(ahead)
            else:
                b, b_until = next(behind)


class TrieEncoder:
    """Token ids of texts as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str) -> None:
        self.vocabulary = Vocabulary(tokenizer_json)
        self.known: dict[str, bytes] = {}
        special = sorted(self.vocabulary.special, key=len, reverse=True)
        self.special = re.compile(f"({'|'.join(map(re.escape, special))})") if special else None

    def learn(self, words: set[str]) -> None:
        """Encode distinct words by one walk through their trie.

        In ascending order words follow each other as in the trie, depth first:
        each leaves the previous one's path where their common prefix ends. For
        every prefix on the current path, ``last`` holds its last token, ``sizes``
        that token's bytes, and ``begun`` how many bytes at its end begin a token.
        """
        known, pairs, crossing = self.vocabulary.begun, self.vocabulary.pairs, self.vocabulary.crossing
        last, sizes, begun, path = [0], [0], [0], b""
        for content, word in sorted((word.encode(), word) for word in words):
            shared = 0
            for own, other in zip(content, path):
                if own != other:
                    break
                shared += 1
            del last[shared + 1:], sizes[shared + 1:], begun[shared + 1:]
            for end in range(shared + 1, len(content) + 1):
                start, begins = end - begun[-1] - 1, 0
                while True:
                    token = known.get(content[start:end])
                    if token is not None:
                        begins = begins or end - start
                        if token >= 0:
                            if not start:
                                break
                            pair = (last[start], token)
                            if (apart := pairs.get(pair)) is None:
                                apart = pairs[pair] = crossing(*pair) is None
                            if apart:
                                break
                    start += 1
                last.append(token)
                sizes.append(end - start)
                begun.append(begins)
            path, end, found = content, len(content), []
            while end:
                found.append(last[end])
                end -= sizes[end]
            self.known[word] = struct.pack(f"<{len(found)}I", *reversed(found))

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of whole texts; the string of a special token gives its id."""
        if len(self.known) > REMEMBERED_WORDS:
            self.known.clear()
        if len(self.vocabulary.pairs) > REMEMBERED_PAIRS:
            self.vocabulary.pairs.clear()
        parts = [self.special.split(text) if self.special else [text] for text in texts]
        words = [[WORDS.findall(part) for part in own[::2]] for own in parts]
        self.learn({word for own in words for part in own for word in part} - self.known.keys())
        find, encoded = self.known.__getitem__, []
        for own, found in zip(parts, words):
            pieces = [b"".join(map(find, found[0]))]
            for mark, part in zip(own[1::2], found[1:]):
                pieces += [struct.pack("<I", self.vocabulary.special[mark]), *map(find, part)]
            encoded.append(b"".join(pieces))
        return encoded


def encode(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """(doc_id, ids): the token ids of every row's text as little-endian unsigned 32-bit integers.

    ``tokenizer_json`` is the content of a tokenizer file. No begin or end
    tokens are added. A NULL or empty text has no ids. Repeated rows and NULL
    ids stay; other columns are not read; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer_json})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = shared.value  # one per worker process, so the words it knows serve the next task too
        if "encoder" not in state:
            state["encoder"] = TrieEncoder(state["tokenizer"])
        for batch in in_slices(batches, TEXTS_AT_ONCE):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(state["encoder"].encode(texts_in(batch)), pa.binary())],
                                             names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {type_of(docs, 'doc_id')}, ids binary")


def decode(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """(doc_id, ids, text): the text that each row's ids stand for, special tokens included.

    Bytes that form no valid UTF-8 become U+FFFD. NULL counts as no ids. Raises
    KeyError for ids outside the vocabulary.
    """
    shared = encoded.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer_json})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = shared.value
        if "content" not in state:
            state["content"] = Vocabulary(state["tokenizer"]).content
        find = state["content"].__getitem__
        for batch in in_slices(batches, TEXTS_AT_ONCE):
            texts = [b"".join(map(find, np.frombuffer(ids or b"", "<u4").tolist())).decode("utf-8", "replace")
                     for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([*map(batch.column, ("doc_id", "ids")), pa.array(texts, pa.string())], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {type_of(encoded, 'doc_id')}, ids binary, text string")
