"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

Equal fingerprints are merged first. Two fingerprints that differ in at most r
of 64 bits agree on at least s - r of s segments, so they meet in the bucket of
some choice of s - r segments; this brings together all pairs that can link
without comparing everything. Inside a bucket, each fingerprint has a table of
its Hamming distances to a set of reference fingerprints, the pivots. By the
triangle inequality a pair is discarded if any of these distances differs by
more than r; the true distance of the survivors is computed.

A bucket gives no more links than hold it together, so a large group of near
copies is not written out as pairs. Groups are the connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridemart.llm.common import cut_lineage, in_slices, join_counted, texts_in, type_of
from ridemart.llm.components import components
from ridemart.llm.simhash import SEED, fingerprint, shingle_hashes, words_of

PIVOTS = 16
#: Buckets up to this size are compared many at a time; larger ones are searched one by one.
SMALL_BUCKET = 32
#: Moving a fingerprint to one more bucket takes about as long as comparing it with so many others.
COPY_COST = 50


def pivot_table(prints: np.ndarray) -> np.ndarray:
    """Hamming distances of every fingerprint to the pivots, which are drawn with a fixed seed."""
    pivots = np.random.default_rng(SEED).integers(0, 2**64, PIVOTS, np.uint64)
    return np.bitwise_count(prints[:, None] ^ pivots).astype(np.int8)


def near(table_a: np.ndarray, a: np.ndarray, table_b: np.ndarray, b: np.ndarray, radius: int) -> np.ndarray:
    """Positions at which a and b are within the radius: pivot distances first, then the bits themselves."""
    kept = np.flatnonzero(np.abs(table_a - table_b).max(axis=1) <= radius)
    return kept[np.bitwise_count((a if a.ndim == 0 else a[kept]) ^ b[kept]) <= radius]


def search_bucket(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that hold together whatever is linked within one bucket: fewer than it has members."""
    table, waiting = pivot_table(prints), np.arange(len(prints))
    froms, tos = [], []
    while len(waiting):
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            at = reached.pop()
            hits = near(table[at], prints[at], table[waiting], prints[waiting], radius)
            if len(hits):
                found = waiting[hits]
                froms.append(np.full(len(found), prints[at]))
                tos.append(prints[found])
                reached.extend(found.tolist())
                waiting = np.delete(waiting, hits)
    none = np.empty(0, np.uint64)
    return np.concatenate([none, *froms]), np.concatenate([none, *tos])


def search_buckets(keys: np.ndarray, prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each of many whole buckets; ``keys`` are sorted."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    froms, tos = [], []
    for start, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
        a, b = search_bucket(prints[start:start + size], radius)
        froms.append(a)
        tos.append(b)
    paired = np.repeat((sizes > 1) & (sizes <= SMALL_BUCKET), sizes)
    keys, prints = keys[paired], prints[paired]
    table = pivot_table(prints)
    for shift in range(1, SMALL_BUCKET):
        at = np.flatnonzero(keys[shift:] == keys[:-shift])
        if not len(at):
            break
        hits = at[near(table[at], prints[at], table[at + shift], prints[at + shift], radius)]
        froms.append(prints[hits])
        tos.append(prints[hits + shift])
    none = np.empty(0, np.uint64)
    return np.concatenate([none, *froms]), np.concatenate([none, *tos])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fingerprint) for every row: the SimHash of its word shingles as a signed long."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            prints = [fingerprint(shingle_hashes(words_of(text), shingle_words)) for text in texts_in(batch)]
            signed = pa.array(np.array(prints, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), signed], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(compute, f"doc_id {type_of(docs, 'doc_id')}, fingerprint long")


def segments_for(n: int, radius: int) -> int:
    """The number of segments that costs least for n fingerprints: more of them mean more copies, but smaller buckets."""
    def cost(segments: int) -> float:
        return comb(segments, radius) * (COPY_COST + n / 2 ** (64 * (segments - radius) / segments))

    return min(range(radius + 2, radius + 6), key=cost)


def fingerprint_links(prints: DataFrame, radius: int = 4, segments: int = 6) -> DataFrame:
    """(a, b): links between distinct fingerprints that differ in at most ``radius`` bits.

    Every linked pair is connected through the returned links, not necessarily
    directly. ``segments`` must exceed ``radius``; more of them give smaller
    buckets and more copies of each fingerprint.
    """
    cuts = [round(64 * k / segments) for k in range(segments + 1)]
    masks = [sum((1 << cuts[k + 1]) - (1 << cuts[k]) for k in chosen)
             for chosen in combinations(range(segments), segments - radius)]
    signed = np.array(masks, np.uint64).view(np.int64).tolist()
    column = F.col("fingerprint")
    bucket = F.explode(F.array(*[F.xxhash64(F.lit(k), column.bitwiseAND(F.lit(mask))) for k, mask in enumerate(signed)]))

    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        a, b = search_buckets(keys, prints, radius)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []  # pieces of one bucket that may go on
        for batch in batches:
            if not batch.num_rows:
                continue
            held.append((batch.column("bucket").to_numpy(), batch.column("fingerprint").to_numpy().view(np.uint64)))
            if held[0][0][0] != held[-1][0][-1]:
                keys, prints = map(np.concatenate, zip(*held))
                whole = int(np.searchsorted(keys, keys[-1]))
                yield links(keys[:whole], prints[:whole])
                held = [(keys[whole:], prints[whole:])]
        if held:
            yield links(*map(np.concatenate, zip(*held)))

    return (prints.select("fingerprint").distinct().select(bucket.alias("bucket"), "fingerprint")
            .repartition("bucket").sortWithinPartitions("bucket", "fingerprint")
            .mapInArrow(search, "a long, b long").distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, radius: int = 4, segments: int | None = None) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row; component_id is the least doc_id of its group.

    Fingerprints link at ``radius`` or fewer differing bits, and links carry
    over. NULL and empty texts have fingerprint 0 and are linked like any other.
    Repeated rows keep their ids and share a group. A NULL doc_id counts as the
    greatest: it names a group only if all its ids are NULL. Other columns are
    not read; an empty table gives no rows. ``segments`` follows from the number
    of rows unless given; it changes the work, not the groups.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words))
    linked = components(fingerprint_links(prints, radius, segments or segments_for(prints.count(), radius)))
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    named = least.join(linked, least.fingerprint == linked.node, "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    groups = named.groupBy("component").agg(F.min("least").alias("component_id"), F.count("*").alias("n"))
    of_print = join_counted(named, groups, "component").select("fingerprint", "component_id")
    return prints.join(of_print, "fingerprint").select("doc_id", "fingerprint", "component_id")
