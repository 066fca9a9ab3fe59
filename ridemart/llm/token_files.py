"""Token ids of a corpus, stored as Huffman-coded files in document order.

``write_token_files`` tokenizes every text, counts ids over the whole corpus,
and stores a folder with

* ``code``: (id, length), the canonical Huffman code of the ids that occur;
* ``blocks``: one row for a run of documents in ascending doc_id order, with the
  documents' ids and token counts, the bit stream of all their token ids, and
  the bit offset of every 512th id.

Both are Parquet tables, so they live wherever Spark can write, and a lost
executor's part is written again. ``read_token_files`` decodes them.
"""

from __future__ import annotations

import json
import re
import struct
import zlib
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer

from ridemart.llm import huffman
from ridemart.llm.common import in_slices, texts_in, type_of
from ridemart.llm.token_counts import byte_symbols
from ridemart.session import new_run_folder

#: Bits of the longest code; raised for vocabularies that need more.
CODE_LIMIT = 18
#: Ids in one row of the stored blocks at most, unless a single document has more.
IDS_PER_ROW = 2_000_000
REMEMBERED_PIECES = 1_000_000
#: White space that may form tokens of several characters.
WIDE_SPACE = re.compile(r"\s\s(?:\s|\Z)")
#: How byte-level tokenizers cut text into words.
BYTE_LEVEL_WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


class PieceTokenizer:
    """Token ids of texts as bytes, from a tokenizer of the tokenizers library.

    Byte-level tokenizers whose words take one leading space along never join
    tokens across a space or a line's end, so the pieces between these go to the
    tokenizer's model once and are remembered. Texts with wider white space or a
    special token's string, and all texts of other tokenizers, go to the library
    whole.
    """

    def __init__(self, tokenizer_json: str, kind: str) -> None:
        self.tokenizer, self.kind = Tokenizer.from_str(tokenizer_json), kind
        self.model, self.pieces = self.tokenizer.model, {}
        self.letters = dict(enumerate(byte_symbols()))
        spec = json.loads(tokenizer_json)
        words = spec["pre_tokenizer"] or {}
        self.in_pieces = (words.get("type") == "ByteLevel" and words["use_regex"] and not words["add_prefix_space"]
                          and spec["normalizer"] is None and spec["post_processor"] is None)
        self.marks = ["\0", *(token["content"] for token in spec["added_tokens"])]

    def whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, self.kind).tobytes()

    def piece(self, piece: str) -> bytes:
        """The ids of a stretch that goes on to the next space or line's end and may begin with a space."""
        if (found := self.pieces.get(piece)) is not None:
            return found
        stem = piece.rstrip(punctuation)
        if stem != piece and stem[-1:].isalpha():  # no token joins a letter and the signs after it
            ids = self.piece(stem) + self.piece(piece[len(stem):])
        else:
            words = [piece] if piece.removeprefix(" ").isalpha() else BYTE_LEVEL_WORDS.findall(piece)
            found = [token.id for word in words for token in self.model.tokenize(self.spelled(word))]
            ids = struct.pack(f"<{len(found)}{'H' if self.kind == '<u2' else 'I'}", *found)
        self.pieces[piece] = ids
        return ids

    def spelled(self, word: str) -> str:
        """A word in the characters that stand for its bytes."""
        if word.removeprefix(" ").isalpha() and word.isascii():
            return word.replace(" ", self.letters[32])
        return word.encode().decode("latin-1").translate(self.letters)

    def text(self, text: str) -> bytes:
        """The ids of a whole text."""
        if not self.in_pieces or WIDE_SPACE.search(text) or any(mark in text for mark in self.marks):
            return self.whole(text)
        pieces, known = text.replace("\n", "\0\n\0").replace(" ", "\0 ").split("\0"), self.pieces
        try:
            return b"".join(map(known.__getitem__, pieces))
        except KeyError:
            pass
        if len(known) > REMEMBERED_PIECES:
            known.clear()
        return b"".join(map(self.piece, pieces))


def token_ids(docs: DataFrame, tokenizer_json: str, end_id: int, kind: str) -> DataFrame:
    """(doc_id, ids): every text's token ids and the end id, as little-endian integers of ``kind``."""
    shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": tokenizer_json})
    end = np.array([end_id], kind).tobytes()

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = shared.value  # one per worker process, so its pieces serve the next task too
        if "pieces" not in state:
            state["pieces"] = PieceTokenizer(state["tokenizer"], kind)
        for batch in in_slices(batches):
            ids = [state["pieces"].text(text) + end for text in texts_in(batch)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(tokenize, f"doc_id {type_of(docs, 'doc_id')}, ids binary")


def count_ids(ids: DataFrame, kind: str) -> DataFrame:
    """(id, n): how often each id occurs in the corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in in_slices(batches):
            found = np.bincount(np.frombuffer(b"".join(batch.column("ids").to_pylist()), kind))
            total = np.pad(total, (0, max(0, len(found) - len(total))))
            total[:len(found)] += found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int64()), pa.array(total[seen], pa.int64())], names=["id", "n"])

    return ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0) -> str:
    """Tokenize, code and store all texts under ``path``, a new folder; returns ``path``.

    A NULL or empty text has the end id alone. Documents come in ascending
    doc_id order, NULL first; rows that share an id are ordered by their token
    ids. Other columns are not read. An empty table gives empty files.
    """
    spark = docs.sparkSession
    size = max(Tokenizer.from_str(tokenizer_json).get_vocab_size(with_added_tokens=True), end_id + 1)
    kind = "<u2" if size <= 1 << 16 else "<u4"
    stored = new_run_folder(spark, "token-ids")
    token_ids(docs, tokenizer_json, end_id, kind).write.option("compression", "zstd").parquet(stored)
    ids = spark.read.parquet(stored)

    counts = count_ids(ids, kind).orderBy("id").toPandas()  # as long as the vocabulary at most
    limit = max(CODE_LIMIT, size.bit_length() + 1)
    lengths = huffman.code_lengths(counts["n"].to_numpy(), limit) if len(counts) else np.empty(0, np.int64)
    code = huffman.Code(counts["id"].to_numpy(), lengths)
    spark.createDataFrame([(int(i), int(n)) for i, n in zip(code.ids, code.lengths)], "id int, length int").coalesce(1).write.parquet(f"{path}/code")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, row = huffman.encoding_table(code) if len(code.ids) else None, TaskContext.get().partitionId(), 0
        for batch in batches:
            content = batch.column("ids").to_pylist()
            sizes = np.array([len(ids) for ids in content], np.int64) // np.dtype(kind).itemsize
            rows = np.cumsum(sizes) // IDS_PER_ROW
            for start, end in zip(*(np.searchsorted(rows, np.unique(rows), side) for side in ("left", "right"))):
                stream, offsets = huffman.encode(np.frombuffer(b"".join(content[start:end]), kind), table)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int32()), pa.array([row], pa.int32()), pa.array([sizes[start:end].sum()], pa.int64()),
                     pa.array([batch.column("doc_id").slice(start, end - start).to_pylist()], pa.list_(batch.schema.field("doc_id").type)),
                     pa.array([sizes[start:end]], pa.list_(pa.int64())), pa.array([offsets], pa.list_(pa.int64())), pa.array([stream], pa.binary())],
                    names=["part", "row", "n_ids", "doc_ids", "sizes", "offsets", "stream"])
                row += 1

    schema = (f"part int, row int, n_ids long, doc_ids array<{type_of(docs, 'doc_id')}>, sizes array<long>, "
              "offsets array<long>, stream binary")
    (ids.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "ids").mapInArrow(pack, schema)
     .write.option("compression", "uncompressed").parquet(f"{path}/blocks"))
    return path


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32, ids) of every stored document.

    start: ids of all documents before it. ids_crc32: checksum of its ids, each
    as a little-endian unsigned 32-bit integer; ids: those bytes.
    """
    blocks = spark.read.parquet(f"{path}/blocks")
    stored = spark.read.parquet(f"{path}/code").orderBy("id").toPandas()  # as long as the vocabulary at most
    code = huffman.Code(stored["id"].to_numpy(np.int64), stored["length"].to_numpy(np.int64))
    # One small row for up to two million ids, so that a single task can number them.
    before = F.sum("n_ids").over(Window.orderBy("part", "row").rowsBetween(Window.unboundedPreceding, -1))
    starts = blocks.select("part", "row", F.coalesce(before, F.lit(0)).alias("before"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = huffman.decoding_table(code) if len(code.ids) else None
        for batch in in_slices(batches, 1):
            row = batch.to_pylist()[0]
            ids = huffman.decode(row["stream"], np.array(row["offsets"]), row["n_ids"], table).astype("<u4").tobytes()
            sizes = np.array(row["sizes"], np.int64)
            ends = np.cumsum(sizes)
            starts = ends - sizes
            content = [ids[4 * start:4 * end] for start, end in zip(starts.tolist(), ends.tolist())]
            same = [pa.array(np.full(len(sizes), row[name]), pa.int32()) for name in ("part", "row")]
            yield pa.RecordBatch.from_arrays(
                [*same, pa.array(row["doc_ids"], batch.schema.field("doc_ids").type.value_type), pa.array(starts), pa.array(sizes),
                 pa.array([zlib.crc32(own) for own in content], pa.int64()), pa.array(content, pa.binary())],
                names=["part", "row", "doc_id", "at", "n_tokens", "ids_crc32", "ids"])

    kind = blocks.schema["doc_ids"].dataType.elementType.simpleString()
    schema = f"part int, row int, doc_id {kind}, at long, n_tokens long, ids_crc32 long, ids binary"
    return (blocks.drop("n").mapInArrow(unpack, schema).join(starts, ["part", "row"])
            .select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32", "ids"))
