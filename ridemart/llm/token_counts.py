"""Token counts by byte-pair merging, without producing token ids.

A word starts as one symbol per UTF-8 byte. Its adjacent pairs wait in a heap
by merge rank; the lowest is popped and joined, neighbours are found through a
linked list, and the pairs that the joined symbol forms are pushed. The number
of tokens is the number of starting symbols less the number of merges.

Tokens never cross white space, so a text's count is the sum over its pieces
between white space. Counts of pieces are remembered per worker process, in a
table that is emptied once it reaches a fixed size.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from ridemart.llm.common import in_slices, texts_in, type_of

REMEMBERED_PIECES = 1_500_000
#: Python splits at these separators, the tokenizer's patterns do not.
SEPARATORS = re.compile("[\x1c-\x1f]")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(byte) if byte in printable else chr(next(others)) for byte in range(256)]


class PairMerger:
    """Counts tokens as a byte-level BPE tokenizer file with word-end symbols defines them.

    Supports the normalizers NFC, Replace of white space and Lowercase, and a
    Split pattern that keeps its matches; other parts raise ValueError.
    """

    def __init__(self, tokenizer_json: str) -> None:
        spec = json.loads(tokenizer_json)
        normalizers = [step["type"] for step in (spec["normalizer"] or {}).get("normalizers", [])]
        splits = [step for step in spec["pre_tokenizer"].get("pretokenizers", []) if step["type"] == "Split"]
        if normalizers != ["NFC", "Replace", "Lowercase"] or len(splits) != 1 or spec["model"]["type"] != "BPE":
            raise ValueError("unsupported tokenizer: NFC, white space, lower case and one split pattern are expected")
        self.words = regex.compile(splits[0]["pattern"]["Regex"])
        self.word_end = spec["model"]["end_of_word_suffix"] or ""
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(spec["model"]["merges"])}
        self.symbols = byte_symbols()
        special = [token["content"] for token in spec["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.pieces: dict[str, int] = {}
        self.seen_words: dict[str, int] = {}

    def word_tokens(self, word: str) -> int:
        """Tokens of one word: starting symbols less merges."""
        symbols = [self.symbols[byte] for byte in word.encode()]
        symbols[-1] += self.word_end
        size, ranks, merges = len(symbols), self.ranks, 0
        after, before = list(range(1, size + 1)), list(range(-1, size - 1))
        heap = [(ranks[pair], at, *pair) for at, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
        heapq.heapify(heap)
        while heap:
            _, at, left, right = heapq.heappop(heap)
            other = after[at]
            if symbols[at] != left or other >= size or symbols[other] != right:
                continue  # one of the two has been merged since
            symbols[at], symbols[other] = left + right, ""
            merges += 1
            after[at] = following = after[other]
            if following < size:
                before[following] = at
                pair = (symbols[at], symbols[following])
                if pair in ranks:
                    heapq.heappush(heap, (ranks[pair], at, *pair))
            if (previous := before[at]) >= 0:
                pair = (symbols[previous], symbols[at])
                if pair in ranks:
                    heapq.heappush(heap, (ranks[pair], previous, *pair))
        return size - merges

    def piece_tokens(self, piece: str) -> int:
        """Tokens of a stretch without white space."""
        text = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
        total, known = 0, self.seen_words
        for word in self.words.findall(text):
            if word not in known:
                known[word] = self.word_tokens(word)
            total += known[word]
        return total

    def text_tokens(self, text: str) -> int:
        """Tokens of a whole text; a special token's string counts as one token."""
        if self.special and "<" in text and (parts := self.special.split(text))[1:]:
            return len(parts) - 1 + sum(map(self.text_tokens, parts))
        pieces = regex.split(r"\s+", text) if SEPARATORS.search(text) else text.split()
        known = self.pieces
        try:
            return sum(map(known.__getitem__, pieces))
        except KeyError:
            pass
        if len(known) + len(self.seen_words) > REMEMBERED_PIECES:
            known.clear()
            self.seen_words.clear()
        total = 0
        for piece in pieces:
            if (count := known.get(piece)) is None:
                count = known[piece] = self.piece_tokens(piece)
            total += count
        return total


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 2048) -> DataFrame:
    """UTF-8 bytes and tokens of every text, and whether it has over ``limit`` tokens.

    ``tokenizer_json`` is the content of a tokenizer file. One row per input
    row, repeated rows and NULL ids included; a NULL or empty text has no
    tokens; other columns are not read. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer_json})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = shared.value  # one per worker process, so what it has counted serves the next task too
        if "merger" not in state:
            state["merger"] = PairMerger(state["tokenizer"])
        merger = state["merger"]
        for batch in in_slices(batches):
            texts = texts_in(batch)
            tokens = [merger.text_tokens(text) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(text.encode()) for text in texts], pa.int64()),
                 pa.array(tokens, pa.int64()), pa.array([n > limit for n in tokens], pa.bool_())],
                names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    schema = f"doc_id {type_of(docs, 'doc_id')}, n_bytes long, n_tokens long, over_limit boolean"
    return docs.select("doc_id", "text").mapInArrow(count, schema)
