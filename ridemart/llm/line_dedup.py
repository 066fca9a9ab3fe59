"""Removal of lines that other documents hold too, with two Bloom filters.

A first pass notes the hash of every line in one of two filters: seen once, or
seen again. The filters of all tasks are merged, and the second one is sent to
every task: its size is fixed. In a second pass only lines that it knows are
shuffled, as 16-byte digests, to confirm exactly which ones several documents
hold and which document has the least id. The filters never miss a repeat;
when they fill up, more lines are shuffled and the result stays the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.llm.common import cut_lineage, in_slices, join_counted, texts_in, type_of

#: Bits of each filter, as a power of two: 8 MB.
FILTER_BITS = 26
CHUNK_BITS = 20
BLANKS = b" \t\n\v\f\r"
LAST_ID = 2**63 - 1


def line_keys(text: str, least_length: int) -> list[bytes | None]:
    """The key of each line: blanks stripped, A-Z lower-cased; None for keys of fewer characters."""
    keys = [line.strip(BLANKS).lower() for line in text.encode().split(b"\n")]
    return [key if len(key) >= least_length and (len(key) >= 4 * least_length or len(key.decode()) >= least_length)
            else None for key in keys]


def digest(key: bytes) -> bytes:
    return hashlib.blake2b(key, digest_size=16).digest()


def positions(keys: list[bytes]) -> np.ndarray:
    """Two filter positions for each key."""
    hashes = np.array([xxhash.xxh3_64_intdigest(key) for key in keys], np.uint64)
    mask = np.uint64((1 << FILTER_BITS) - 1)
    return np.stack([hashes & mask, hashes >> np.uint64(32) & mask], axis=1).astype(np.int64)


def repeated_filter(docs: DataFrame, least_length: int) -> bytes:
    """The filter of lines that were seen again, over all documents, as packed bits."""
    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = (np.zeros(1 << FILTER_BITS, np.uint8) for _ in range(2))
        for batch in in_slices(batches):
            keys = [key for text in texts_in(batch) for key in {*line_keys(text, least_length)} - {None}]
            places, counts = np.unique(positions(keys), axis=0, return_counts=True) if keys else (np.empty((0, 2), np.int64), 0)
            again[places[(counts > 1) | once[places].all(axis=1)]] = 1
            once[places] = 1
        pack = zstandard.ZstdCompressor(level=1).compress
        for chunk, (a, b) in enumerate(zip(*(np.packbits(bits).reshape(-1, 1 << CHUNK_BITS >> 3) for bits in (once, again)))):
            if a.any():
                yield pa.RecordBatch.from_pydict({"chunk": pa.array([chunk], pa.int32()), "once": [pack(a.tobytes())], "again": [pack(b.tobytes())]})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, list[np.ndarray]] = {}
        unpack = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for row in batch.to_pylist():
                once, again = (np.frombuffer(unpack(row[name]), np.uint8) for name in ("once", "again"))
                own = merged.setdefault(row["chunk"], [np.zeros_like(once), np.zeros_like(once)])
                own[1] |= again | (own[0] & once)
                own[0] |= once
        for chunk, (_, again) in merged.items():
            yield pa.RecordBatch.from_pydict({"chunk": pa.array([chunk], pa.int32()), "again": [zstandard.compress(again.tobytes(), 1)]})

    chunks = (docs.select("text").mapInArrow(note, "chunk int, once binary, again binary")
              .repartition("chunk").mapInArrow(merge, "chunk int, again binary").collect())  # 8 MB at most
    whole = np.zeros((1 << FILTER_BITS - CHUNK_BITS, 1 << CHUNK_BITS >> 3), np.uint8)
    for row in chunks:
        whole[row.chunk] = np.frombuffer(zstandard.decompress(bytes(row.again)), np.uint8)
    return whole.tobytes()


def drop_repeated_lines(docs: DataFrame, least_length: int = 10) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped): every row's text without lines that an earlier document holds.

    Lines are compared without blanks at their ends and without the case of A-Z.
    A line of at least ``least_length`` characters that several documents hold
    stays, each time it occurs, in the one with the least doc_id only. NULL and
    empty texts are one empty line. Rows that share a doc_id count as one
    document; a NULL doc_id counts as the greatest. Other columns are not read;
    an empty table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("place"))
    known = spark.sparkContext.broadcast(repeated_filter(docs, least_length))

    def suspect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(known.value, np.uint8)
        for batch in in_slices(batches):
            keys, places = [], []
            for text, place in zip(texts_in(batch), batch.column("place").to_pylist()):
                own = list({*line_keys(text, least_length)} - {None})
                keys += own
                places += [place] * len(own)
            if keys:
                at = positions(keys)
                hits = np.flatnonzero((bits[at >> 3] >> (7 - (at & 7)) & 1).all(axis=1)).tolist()
                yield pa.RecordBatch.from_arrays([pa.array([digest(keys[k]) for k in hits], pa.binary()),
                                                  pa.array([places[k] for k in hits], pa.int64())], names=["line", "place"])

    suspects = cut_lineage(docs.select("text", "place").mapInArrow(suspect, "line binary, place long"))
    shared = (suspects.groupBy("line").agg(F.min("place").alias("first"), F.max("place").alias("last"), F.count("*").alias("n"))
              .where("first < last").select("line", "first", "n"))
    dropped = join_counted(suspects, shared, "line").where("place > first").groupBy("place").agg(F.collect_set("line").alias("lines"))

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            texts, sizes, removed = [], [], []
            for text, gone in zip(texts_in(batch), batch.column("lines").to_pylist()):
                lines = text.split("\n")
                kept = lines
                if gone:
                    gone = set(gone)
                    kept = [line for line, key in zip(lines, line_keys(text, least_length)) if key is None or digest(key) not in gone]
                texts.append("\n".join(kept))
                sizes.append(len(lines))
                removed.append(len(lines) - len(kept))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(sizes, pa.int64()),
                                              pa.array(removed, pa.int64())], names=["doc_id", "text", "n_lines", "n_dropped"])

    return (docs.join(dropped, "place", "left").select("doc_id", "text", "lines")
            .mapInArrow(rebuild, f"doc_id {type_of(docs, 'doc_id')}, text string, n_lines long, n_dropped long"))
