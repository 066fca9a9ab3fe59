"""Benchmark items that documents contain, found by SimHash over item-sized windows.

A document is read through windows as long as each benchmark item. A window's
fingerprint is looked up among the items of its length: fingerprints are cut
into blocks, and within the radius at least one block differs in very few bits,
so an index over all such variants of each block misses nothing. Candidates are
verified by the exact similarity of their word shingles, weighted by how often
they occur. A document shorter than an item is one window as a whole.

Only windows that could pass are fingerprinted: enough of their shingles must
occur in some item of their length. This rules out no match, and almost every
window of ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.llm.common import cut_lineage, in_slices, texts_in, type_of
from ridemart.llm.simhash import bits_of, majority

SHINGLE_WORDS = 5
#: Fingerprints are cut into 8 blocks of 8 bits, each looked up with up to 2 differing bits: 23 in all are found.
BLOCKS, BLOCK_RADIUS = 8, 2
RADIUS = BLOCKS * (BLOCK_RADIUS + 1) - 1
#: Benchmark words that one pass over the documents looks for at most; more are searched in several passes.
WORDS_PER_PASS = 2_000_000
#: ASCII letters and digits in lower case; other ASCII characters separate words.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
STEP = np.uint64(0x9E3779B97F4A7C15)


def word_hashes(text: str) -> np.ndarray:
    words = text.encode().translate(FOLD).split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingles(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` words in a row."""
    total = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        total = (total + words[k:k + len(total)]) * STEP
        total ^= total >> np.uint64(29)
    return total


def among(hashes: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each hash is in an ascending array."""
    return ordered[np.minimum(np.searchsorted(ordered, hashes), len(ordered) - 1)] == hashes


def numbered(hashes: np.ndarray) -> np.ndarray:
    """Shingles told apart by their first, second, ... occurrence, so that sets of them keep their weights."""
    ordered = np.sort(hashes)
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return ordered + (np.arange(len(ordered)) - np.repeat(starts, np.diff(np.append(starts, len(ordered))))).astype(np.uint64) * STEP


def described(windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Fingerprint and numbered shingles of windows, given as rows of shingle hashes."""
    counts = bits_of(windows.reshape(-1)).reshape(*windows.shape, 64).sum(axis=1, dtype=np.int64)
    return majority(counts, windows.shape[1]).view(np.int64), [numbered(window).view(np.int64) for window in windows]


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """(item_id, n_words, print, shingles) of every item that has words."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            for item, text in zip(batch.column("item_id"), texts_in(batch)):
                if len(words := word_hashes(text)):
                    prints, own = described(shingles(words, min(SHINGLE_WORDS, len(words)))[None])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([item.as_py()], item.type), pa.array([len(words)], pa.int32()), pa.array(prints), pa.array(own, pa.list_(pa.int64()))],
                        names=["item_id", "n_words", "print", "shingles"])

    return benchmark.select("item_id", "text").mapInArrow(
        describe, f"item_id {type_of(benchmark, 'item_id')}, n_words int, print long, shingles array<long>")


def similar_windows(docs: DataFrame, sought: dict[int, np.ndarray], similarity: float) -> DataFrame:
    """(doc_id, first_word, n_words, print, shingles) of windows that share enough shingles with items of n_words words.

    Windows have n_words words too, or those of the whole document if it has fewer.
    ``sought``: the items' shingle hashes by the items' number of words.
    """
    widths = {width: [n for n in sought if min(n, SHINGLE_WORDS) == width] for width in {min(n, SHINGLE_WORDS) for n in sought}}
    sieves, wanted = {}, {width: np.unique(np.concatenate([sought[n] for n in lengths])) for width, lengths in widths.items()}
    for width, lengths in widths.items():
        sieves[width] = np.zeros(1 << 22, bool)
        for n in lengths:
            sieves[width][sought[n] >> np.uint64(42)] = True

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            found: list[tuple] = []
            for row, text in enumerate(texts_in(batch)):
                words = word_hashes(text)
                for width, lengths in widths.items():
                    own = shingles(words, width)
                    maybe = np.flatnonzero(sieves[width][own >> np.uint64(42)])
                    if len(maybe):
                        maybe = maybe[among(own[maybe], wanted[width])]
                    for n in lengths if len(maybe) else ():
                        size = min(n - width + 1, len(own))
                        hits = maybe[among(own[maybe], sought[n])]
                        # This many shingles of a window and an item are common at the least similarity.
                        need = ceil(similarity * (size + n - width + 1) / (1 + similarity) - 1e-9)
                        if len(hits) < need:
                            continue
                        before = np.zeros(len(own) + 1, np.int64)
                        before[hits + 1] = 1
                        before = np.cumsum(before)
                        starts = np.flatnonzero(before[size:] - before[:-size] >= need)
                        for at in range(0, len(starts), 500):
                            some = starts[at:at + 500]
                            prints, sets = described(own[some[:, None] + np.arange(size)])
                            found += [(row, first, n, *rest) for first, *rest in zip(some.tolist(), prints.tolist(), sets)]
            if found:
                rows, firsts, sizes, prints, sets = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(rows)), pa.array(firsts, pa.int64()), pa.array(sizes, pa.int32()),
                     pa.array(prints, pa.int64()), pa.array(sets, pa.list_(pa.int64()))],
                    names=["doc_id", "first_word", "n_words", "print", "shingles"])

    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {type_of(docs, 'doc_id')}, first_word long, n_words int, print long, shingles array<long>")


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, similarity, first_word, n_words): documents with a passage that repeats a benchmark item.

    One row per document and item, with the most similar window, the first of
    equals. Words are compared without case (A-Z) and punctuation (ASCII), in
    shingles of five, items of fewer words as a whole. Fingerprints may differ
    in up to 23 of 64 bits, far beyond what this similarity brings about.
    NULL or empty texts match nothing; rows that share an id are reported as
    one. A document shorter than an item is compared as a whole, and n_words is
    its own number of words. Other columns are not read.
    """
    items = cut_lineage(benchmark_items(benchmark))
    passes = ceil((items.agg(F.sum("n_words")).first()[0] or 0) / WORDS_PER_PASS)
    part = F.pmod(F.xxhash64("print"), F.lit(max(1, passes)))
    variants = [sum(1 << bit for bit in bits) for n in range(BLOCK_RADIUS + 1) for bits in combinations(range(64 // BLOCKS), n)]
    width = 64 // BLOCKS
    cut = F.posexplode(F.array(*[F.shiftrightunsigned("print", width * k).bitwiseAND(F.lit((1 << width) - 1)) for k in range(BLOCKS)])).alias("block", "bits")
    index = (items.select("*", cut).withColumn("variant", F.explode(F.lit(variants)))
             .select("item_id", "n_words", F.col("print").alias("item_print"), F.col("shingles").alias("item_shingles"), "block",
                     F.col("bits").bitwiseXOR(F.col("variant")).alias("bits")).hint("merge"))
    found = None
    for k in range(max(1, passes)):
        sought: dict[int, list[int]] = {}
        for row in items.where(part == k).select("n_words", "shingles").toLocalIterator():
            sought.setdefault(row.n_words, []).extend(row.shingles)
        windows = similar_windows(docs, {n: np.unique(np.array(own, np.int64).view(np.uint64)) for n, own in sought.items()}, similarity)
        found = windows if found is None else found.union(windows)
    common = F.size(F.array_intersect("shingles", "item_shingles"))
    close = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    matches = (found.select("*", cut).join(index, ["n_words", "block", "bits"]).where(close)
               .withColumn("similarity", common / (F.size("shingles") + F.size("item_shingles") - common))
               .where(F.col("similarity") >= similarity))
    n_words = F.size("shingles") + F.least("n_words", F.lit(SHINGLE_WORDS)) - 1
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("back"), n_words.alias("n_words")))
    return matches.groupBy("doc_id", "item_id").agg(best.alias("best")).select(
        "doc_id", "item_id", "best.similarity", (-F.col("best.back")).alias("first_word"), "best.n_words")
