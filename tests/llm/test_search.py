"""Ranked search against a version that scores every document; all texts are made up for the test."""

import math
import random
import re
from collections import Counter

import pytest

from ridemart.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, score string, rank string, lane string"


def terms(text):
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def brute_force(docs, queries, k):
    """(item_id, rank, doc_id, score) by plain arithmetic; NULL ids come last among equals."""
    counted = [(doc_id, Counter(own)) for doc_id, text in docs if (own := terms(text))]
    n_docs, n_words = len(counted), sum(sum(own.values()) for _, own in counted)
    holding = Counter(term for _, own in counted for term in own)
    wanted = {}
    for item, text in queries:
        wanted.setdefault(item, set()).update(terms(text))
    ranked = []
    for item, sought in wanted.items():
        scores = []
        for doc_id, own in counted:
            m = 50 + (50 * sum(own.values()) * n_docs) // n_words
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[term] + 1))) * ((10**9 * own[term]) // (1000 * own[term] + 20 * m))
                        for term in sought & own.keys())
            if score > 0:
                scores.append((-score, doc_id is None, doc_id or 0, doc_id))
        ranked += [(item, rank, doc_id, -score) for rank, (score, _, _, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return ranked


def prose(rng, size):
    """Words of very different frequency, so that some terms are in nearly every text."""
    return " ".join(f"w{int(rng.paretovariate(0.5)) % 300}" for _ in range(size))


def rows():
    rng = random.Random(7)
    texts = [prose(rng, rng.choice([1, 5, 40, 300])) for _ in range(400)]
    odd = [None, "", " .,; ", "Été w1 ÉTÉ été", "W1-w1_W1", "w2 " * 20_000, *texts[:5], *[texts[9]] * 60]
    docs = [*enumerate([*texts, *odd]), (None, texts[3]), (None, texts[4]), (3, texts[3])]
    queries = [*enumerate([prose(rng, 30) for _ in range(12)]), (50, None), (51, "?!"), (52, "nowhere"), (53, "w1 w1 W1"), (None, "été w7"),
               (60, texts[9]), (61, "w1"), (61, "w250 w2")]
    return docs, queries


@pytest.mark.parametrize("block_rows, per_pass", [(4000, 1_000_000), (16, 100)])
def test_the_same_ranks_as_scoring_everything(spark, monkeypatch, block_rows, per_pass):
    monkeypatch.setattr(search, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(search, "TERMS_PER_PASS", per_pass)
    docs, queries = rows()
    frame = spark.createDataFrame([(*row, "s", "r", "l") for row in docs], SCHEMA).repartition(3)
    found = search.search(frame, spark.createDataFrame(queries, "item_id long, text string"), k=10)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, brute_force(docs, queries, 10)))


def test_pair_bounds_leave_documents_out():
    """Of 1000 documents only those with both terms can reach the sum of two; the bounds say so."""
    import numpy as np
    import pyarrow as pa

    def packed(values):
        return np.array(values, np.int32).tobytes()

    held = [packed([0, 1] if k % 100 == 0 else [k % 2]) for k in range(1000)]
    batch = pa.RecordBatch.from_pydict({"doc_id": pa.array(range(1000)), "n_terms": pa.array([2] * 1000), "terms": held,
                                        "counts": [packed([1] * (len(own) // 4)) for own in held]})
    block = search.Block(batch, np.array([1000, 1000]), 1000, 2000, {(0, 1)})
    docs, joint = block.pairs[0, 1]
    assert docs.tolist() == list(range(0, 1000, 100))
    ids, scores = block.search([(0, 1)], joint)
    assert ids.tolist() == docs.tolist() and set(scores.tolist()) == {joint}


@pytest.mark.parametrize("docs, queries", [([], [(1, "w1")]), ([(1, "w1")], []), ([], [])])
def test_empty_tables(spark, docs, queries):
    found = search.search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(queries, "item_id long, text string"))
    assert found.collect() == []
