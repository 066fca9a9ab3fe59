"""Exact top-k inner products by a three-phase uniform threshold.

Vectors are cut into slices of components, and an inner product is the sum of
its slices' partial scores.

1. Every slice gathers a list of its highest partial scores per query. The true
   scores of what is listed give a cutoff: the k-th highest of them, which the
   final result cannot fall below.
2. The cutoff goes back to all slices. A vector that reaches it has a partial
   score of at least cutoff / slices in some slice, so each slice collects its
   entries from there on, and nothing that belongs to the result is missed.
3. Entries known from every slice are added up; the scores of the rest are
   computed from the vectors.

Queries and vectors meet in packed blocks: a block of queries is copied to every
lane, and each block of vectors lies in one lane. Equal vectors are searched for
once, under their smallest id: a large group of copies would otherwise fill the
lists of all its members with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridemart.llm.common import cut_lineage, join_counted

SLICES = 2
#: Entries that a slice lists per query in the first phase.
LISTED = 50
BLOCK_ROWS, QUERY_ROWS = 16_384, 512
#: Lanes are as many as blocks, up to this number; very many vectors get a lane for every LANE_ROWS of them.
LANES, LANE_ROWS = 64, 1 << 20
EXACT = 2**53


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(id, v): floor(scale * x) of every component, without vectors that are NULL or hold NULL or non-finite ones."""
    usable = F.col("embedding").isNotNull() & F.col("vec_id").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    grid = F.transform("embedding", lambda x: F.floor(F.lit(float(scale)) * x.cast("double")).cast("long"))
    return vectors.where(usable).select(F.col("vec_id").alias("id"), grid.alias("v")).groupBy("id").agg(F.min("v").alias("v"))


def packed(rows: DataFrame, width: int, size: int) -> DataFrame:
    """(slice, block, ids, matrix, cutoffs): rows of (id, v, cutoff) packed by blocks, one row for each slice."""
    cuts = [round(width * k / SLICES) for k in range(SLICES + 1)]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                part = batch.slice(at, size)
                matrix = np.zeros((part.num_rows, width), np.int64)
                for own, v in zip(matrix, part.column("v").to_pylist()):
                    own[:len(v)] = v
                ids, cutoffs = (part.column(name).to_numpy().tobytes() for name in ("id", "cutoff"))
                yield pa.RecordBatch.from_pydict({
                    "slice": pa.array(range(SLICES), pa.int32()), "block": pa.array([block] * SLICES, pa.int64()),
                    "ids": [ids] * SLICES, "matrix": [matrix[:, a:b].tobytes() for a, b in zip(cuts, cuts[1:])], "cutoffs": [cutoffs] * SLICES})
                block += 1

    return rows.select("id", "v", "cutoff").mapInArrow(pack, "slice int, block long, ids binary, matrix binary, cutoffs binary")


def partial_scores(queries: DataFrame, vectors: DataFrame, width: int, lanes: int, listed: int | None) -> DataFrame:
    """(query_id, slice, id, partial): each slice's ``listed`` highest entries of a lane, or all from its share of the cutoff on."""
    left = packed(queries, width, QUERY_ROWS).withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    right = packed(vectors.withColumn("cutoff", F.lit(0).cast("long")), width, BLOCK_ROWS).select(
        "slice", F.pmod(F.xxhash64("block"), F.lit(lanes)).cast("int").alias("lane"), F.col("ids").alias("own_ids"), F.col("matrix").alias("own_matrix"))

    def entries(part: int, query_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(query_ids), pa.array(np.full(len(ids), part), pa.int32()), pa.array(ids), pa.array(scores)],
                                          names=["query_id", "slice", "id", "partial"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, highest = None, None  # the highest entries so far of one block of queries, which meets its lane's vectors in turn
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                ids, own = np.frombuffer(row["ids"], np.int64), np.frombuffer(row["own_ids"], np.int64)
                a, b = (np.frombuffer(row[name], np.int64).reshape(n, -1) for name, n in (("matrix", len(ids)), ("own_matrix", len(own))))
                if a.shape[1] and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < EXACT:
                    scores = (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
                else:
                    scores = a @ b.T
                if listed is None:
                    cutoffs = np.frombuffer(row["cutoffs"], np.int64)
                    q, c = np.nonzero(scores >= -(-cutoffs // SLICES)[:, None])
                    yield entries(row["slice"], ids[q], own[c], scores[q, c])
                    continue
                own = np.broadcast_to(own, scores.shape)
                if place == (row["slice"], row["block"]):
                    own, scores = np.hstack([highest[1], own]), np.hstack([highest[2], scores])
                elif place:
                    yield entries(place[0], *[part.ravel() for part in highest])
                if listed < scores.shape[1]:
                    kept = np.argpartition(scores, -listed, axis=1)[:, -listed:]
                    own, scores = np.take_along_axis(own, kept, axis=1), np.take_along_axis(scores, kept, axis=1)
                place, highest = (row["slice"], row["block"]), (np.broadcast_to(ids[:, None], scores.shape), own, scores)
        if place:
            yield entries(place[0], *[part.ravel() for part in highest])

    return left.join(right.hint("merge"), ["slice", "lane"]).drop("lane").mapInArrow(score, "query_id long, slice int, id long, partial long")


def true_scores(pairs: DataFrame, queries: DataFrame, vectors: DataFrame) -> DataFrame:
    """(query_id, id, score) of given pairs, computed from the vectors."""
    product = F.aggregate(F.zip_with("q", "v", lambda x, y: F.coalesce(x * y, F.lit(0))), F.lit(0).cast("long"), lambda total, x: total + x)
    return (pairs.join(vectors.select("id", "v"), "id").join(queries.select(F.col("id").alias("query_id"), F.col("v").alias("q")), "query_id")
            .select("query_id", "id", product.alias("score")))


def best(scores: DataFrame, k: int, by: list[str], order: str) -> DataFrame:
    """The k highest rows of each group with their rank, ties to the smaller id."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(order), "id"))
    return scores.withColumn("rank", rank).where(F.col("rank") <= k)


def distinct_vectors(vectors: DataFrame, ids: int) -> DataFrame:
    """(id, v, ids): every different vector with its smallest ids, and the least of them as its own."""
    first = vectors.withColumn("place", F.row_number().over(Window.partitionBy("v").orderBy("id"))).where(F.col("place") <= ids)
    return first.groupBy("v").agg(F.sort_array(F.collect_list("id")).alias("ids")).select(F.col("ids")[0].alias("id"), "v", "ids")


def best_vectors(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """(query_id, id, score, rank): the k vectors with the highest scores for each query, itself included."""
    width, rows = vectors.agg(F.coalesce(F.max(F.size("v")), F.lit(0)), F.count("*")).first()
    lanes = max(min(-(-rows // BLOCK_ROWS), LANES), rows // LANE_ROWS, 1)
    lists = best(partial_scores(queries.withColumn("cutoff", F.lit(0).cast("long")), vectors, width, lanes, LISTED), LISTED, ["query_id", "slice"], "partial")
    listed = true_scores(lists.select("query_id", "id").distinct(), queries, vectors)
    cutoffs = best(listed, k, ["query_id"], "score").where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("cutoff"))
    lowest = F.lit(-(2**63) + SLICES)  # fewer than k candidates: everything is collected
    with_cutoff = queries.join(cutoffs, "id", "left").withColumn("cutoff", F.coalesce("cutoff", lowest))
    entries = cut_lineage(partial_scores(with_cutoff, vectors, width, lanes, None).groupBy("query_id", "id").agg(F.sum("partial").alias("score"), F.count("*").alias("known")))
    complete = entries.where(F.col("known") == SLICES).select("query_id", "id", "score")
    rest = true_scores(entries.where(F.col("known") < SLICES), queries, vectors)
    return best(complete.union(rest), k, ["query_id"], "score")


def top_scores(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """(query_id, rank, vec_id, score): the k vectors with the highest integer inner product for each query.

    Components are scaled and rounded down to whole numbers. ``is_query`` is a
    condition on ``id``. A query is no candidate of its own; ties go to the
    smaller vec_id; with fewer candidates all are returned. Vectors that are
    NULL, or hold NULL or non-finite components, take no part, nor do NULL ids.
    Shorter vectors count as filled up with zeros; of rows that share a vec_id
    the least vector is used. Scores must fit a long. Other columns are not read.
    """
    own = cut_lineage(whole_vectors(vectors, scale))
    asking = own.where(is_query)
    # One place more than asked for: a query leaves itself out at the end.
    distinct = cut_lineage(distinct_vectors(own, k + 1))
    queries = cut_lineage(asking.groupBy("v").agg(F.count("*").alias("n")).join(distinct.select("v", "id"), "v"))
    ranked = best_vectors(queries.select("id", "v"), distinct.select("id", "v"), k + 1)
    copies = ranked.select("query_id", "id", "score").join(distinct.select("id", "ids"), "id").select("query_id", "score", F.explode("ids").alias("id"))
    lists = best(copies, k + 1, ["query_id"], "score").groupBy("query_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("found"))
    answers = queries.join(lists, queries.id == lists.query_id).select("v", "n", "found")
    others = F.slice(F.filter("found", lambda entry: entry["id"] != F.col("id")), 1, k)
    rows = join_counted(asking, answers, "v").select(F.col("id").alias("query_id"), F.posexplode(others).alias("place", "entry"))
    return rows.select("query_id", (F.col("place") + 1).alias("rank"), F.col("entry.id").alias("vec_id"), "entry.score")
