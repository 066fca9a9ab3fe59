"""Ranked lexical search over a corpus: MaxScore with bounds for pairs of terms.

A term counts for a document by how rare it is and how often the document holds
it for its length. A first pass over the texts notes which sought terms each
document holds, and what the whole corpus says of them. A second one scores
documents in blocks, with an index for each block: the documents of every term
with the most that the term adds to any of them, and for pairs of terms that
queries share, the documents that hold both with the most that the two add.

A query's terms are taken in pairs. The two of a pair rarely reach their maxima
in the same document, so the bounds of pairs rule out more than those of single
terms: a document is scored only if a term of its own, or a pair that it holds
as a whole, can lift it over the worst result so far.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from math import ceil, floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridemart.llm.common import ascii_lower, cut_lineage, in_slices, stored, texts_in

#: ASCII letters and digits, and everything beyond ASCII.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: The same for bytes: A-Z become lower case, all that separates terms a space.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
#: Terms of all queries that one pass over the documents looks for at most, on average; more are searched in several passes.
TERMS_PER_PASS = 1_000_000
BLOCK_ROWS = 4000
LANES = 256
LAST_ID = 2**63 - 1
NO_DOCS = np.empty(0, np.int64)


def query_terms(queries: DataFrame) -> DataFrame:
    """(number, item_id, terms): the distinct terms of every item that has some."""
    terms = queries.select("item_id", F.explode(F.regexp_extract_all(ascii_lower("text"), F.lit(TERM), F.lit(0))).alias("term")).distinct()
    return cut_lineage(terms.groupBy("item_id").agg(F.sort_array(F.collect_list("term")).alias("terms"))
                       .select(F.monotonically_increasing_id().alias("number"), "item_id", "terms"))


def term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """(doc_id, n_terms, terms, counts) of every document with terms: which sought ones it holds, and how often."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = shared.value.get
        for batch in in_slices(batches):
            sizes, terms, counts = [], [], []
            for text in texts_in(batch):
                words = text.encode().translate(FOLD).split()
                own = Counter(map(find, words))
                own.pop(None, None)
                sizes.append(len(words))
                terms.append(np.fromiter(own.keys(), np.int32, len(own)).tobytes())
                counts.append(np.fromiter(own.values(), np.int32, len(own)).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(terms, pa.binary()), pa.array(counts, pa.binary())],
                                             names=["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, n_terms long, terms binary, counts binary").where("n_terms > 0")


def documents_with(counted: DataFrame, n_sought: int) -> np.ndarray:
    """How many documents hold each sought term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_sought, np.int64)
        for batch in in_slices(batches):
            total += np.bincount(np.frombuffer(b"".join(batch.column("terms").to_pylist()), np.int32), minlength=n_sought)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["term", "n"])

    found = np.zeros(n_sought, np.int64)
    for row in counted.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
        found[row.term] = row.n
    return found


class Block:
    """An index of some documents: what each sought term, and each pair of terms, adds to them."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_words: int, pairs: set[tuple[int, int]]) -> None:
        ids = batch.column("doc_id").fill_null(LAST_ID).to_numpy()
        terms, counts = (batch.column(name).to_pylist() for name in ("terms", "counts"))
        docs = np.repeat(np.arange(len(ids)), [len(own) // 4 for own in terms])
        terms, counts = (np.frombuffer(b"".join(content), np.int32).astype(np.int64) for content in (terms, counts))
        length = 50 + 50 * batch.column("n_terms").to_numpy() * n_docs // n_words
        order = np.argsort(terms, kind="stable")
        docs, terms, counts = docs[order], terms[order], counts[order]
        added = weights[terms] * (1_000_000_000 * counts // (1000 * counts + 20 * length[docs]))
        starts = np.flatnonzero(np.diff(terms, prepend=-1))
        ends = np.append(starts[1:], len(terms))
        self.ids = ids
        self.terms = {term: (docs[start:end], added[start:end]) for term, start, end in zip(terms[starts].tolist(), starts.tolist(), ends.tolist())}
        self.most = dict(zip(terms[starts].tolist(), np.maximum.reduceat(added, starts).tolist() if len(starts) else []))
        #: Documents that hold both terms of a pair, and the most that the two add to one of them.
        self.pairs = {pair: self.both(*pair) for pair in pairs if pair[0] in self.terms and pair[1] in self.terms}

    def both(self, a: int, b: int) -> tuple[np.ndarray, int]:
        (docs_a, added_a), (docs_b, added_b) = self.terms[a], self.terms[b]
        at = np.minimum(np.searchsorted(docs_b, docs_a), len(docs_b) - 1)
        hits = np.flatnonzero(docs_b[at] == docs_a)
        return docs_a[hits], int((added_a[hits] + added_b[at[hits]]).max()) if len(hits) else 0

    def search(self, pairs: list[tuple[int, int]], least: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all documents that reach ``least`` for a query, given as pairs of its terms."""
        bounds = []
        for pair in pairs:
            singles = [self.most.get(term, 0) for term in pair]
            docs, joint = self.pairs.get(pair, (NO_DOCS, 0))
            if any(singles):
                bounds.append((max(joint, *singles), pair, singles, docs, joint))
        bounds.sort(key=lambda bound: bound[0])
        below, before = 0, []
        wanted = np.zeros(len(self.ids), bool)
        for most, pair, singles, docs, joint in bounds:
            before.append(below)  # the most that all pairs up to here add without this one
            alone = [term for term, single in zip(pair, singles) if single and below + single >= least]
            for term in alone:
                wanted[self.terms[term][0]] = True
            if not alone and below + joint >= least:
                wanted[docs] = True
            below += most
        found = np.flatnonzero(wanted)
        scores = np.zeros(len(found), np.int64)
        for (_, pair, *_), rest in zip(reversed(bounds), reversed(before)):
            if not len(found):
                break
            for term in pair:
                if term in self.terms:
                    docs, added = self.terms[term]
                    at = np.minimum(np.searchsorted(docs, found), len(docs) - 1)
                    scores += np.where(docs[at] == found, added[at], 0)
            kept = scores + rest >= least
            found, scores = found[kept], scores[kept]
        return self.ids[found], scores


def in_pairs(terms: list[int], weights: np.ndarray) -> list[tuple[int, int]]:
    """A query's terms two by two, the rarest together; a last one is paired with itself as -1."""
    ordered = sorted(terms, key=lambda term: (-weights[term], term))
    return list(zip(ordered[::2], [*ordered[1::2], -1] if len(ordered) % 2 else ordered[1::2]))


def best_documents(counted: DataFrame, queries: dict[int, list[int]], weights: np.ndarray, n_docs: int, n_words: int, k: int) -> DataFrame:
    """(number, doc_id, score, lane): the k best documents of every query, as each task finds them among its own."""
    paired = {number: in_pairs(terms, weights) for number, terms in queries.items()}
    shared = counted.sparkSession.sparkContext.broadcast((paired, {pair for pairs in paired.values() for pair in pairs}, weights))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paired, pairs, weights = shared.value
        best = {number: (NO_DOCS, NO_DOCS) for number in paired}
        for batch in in_slices(batches, BLOCK_ROWS):
            block = Block(batch, weights, n_docs, n_words, pairs)
            for number, (ids, scores) in best.items():
                found, reached = block.search(paired[number], int(scores[-1]) if len(scores) == k else 1)
                if len(found):
                    ids, scores = np.concatenate([ids, found]), np.concatenate([scores, reached])
                    first = np.lexsort((ids, -scores))[:k]
                    best[number] = ids[first], scores[first]
        for number, (ids, scores) in best.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(ids), number)), pa.array(ids), pa.array(scores)], names=["number", "doc_id", "score"])

    return counted.mapInArrow(run, "number long, doc_id long, score long").withColumn("lane", F.spark_partition_id() % LANES)


def search(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the k documents that fit each query best, of those with a score above zero.

    ``queries`` has item_id and text; rows that share an item_id, NULL included,
    are one query. Each distinct term counts once. Terms are runs of ASCII
    letters and digits and of characters beyond ASCII, compared without the case
    of A-Z. Equal scores go to the smaller doc_id, which must be an integer; a
    NULL one comes last. Rows that share an id are ranked each on their own.
    NULL and empty texts hold no terms and match nothing. Other columns are not
    read. Scores are whole numbers, so every run gives the same ranks.
    """
    items = query_terms(queries)
    passes = max(1, ceil((items.agg(F.sum(F.size("terms"))).first()[0] or 0) / TERMS_PER_PASS))
    found = None
    for turn in range(passes):
        vocabulary: dict[bytes, int] = {}
        sought = {row.number: [vocabulary.setdefault(term.encode(), len(vocabulary)) for term in row.terms]
                  for row in items.where(F.pmod(F.xxhash64("number"), F.lit(passes)) == turn).toLocalIterator()}
        counted = stored(term_counts(docs, vocabulary), "term-counts")
        n_docs, n_words = counted.agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        holding = documents_with(counted, len(vocabulary))
        weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)
        best = best_documents(counted, sought, weights, n_docs, n_words, k)
        found = best if found is None else found.union(best)
    order = [F.desc("score"), "doc_id"]
    ranked = found
    for keys in (["number", "lane"], ["number"]):  # so that no task ranks what all others have found
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return ranked.join(items.select("number", "item_id"), "number").select(
        "item_id", F.col("rank").cast("int"), F.nullif("doc_id", F.lit(LAST_ID)).alias("doc_id"), "score")
