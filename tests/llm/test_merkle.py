"""The manifest's trees against plain recursion; all rows are made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from ridemart.llm import merkle

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place string, path string, root string"


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if value is None else f"{len(str(value).encode())}:{value}" for value in row])


def grow(nodes, arity):
    """The root over (digest, members) nodes, and for every member the digests beside its nodes."""
    beside = {member: [] for _, members in nodes for member in members}
    while len(nodes) > 1:
        runs = [nodes[at:at + arity] for at in range(0, len(nodes), arity)]
        for run in runs:
            for k, (_, members) in enumerate(run):
                for member in members:
                    beside[member] += [own for other, (own, _) in enumerate(run) if other != k]
        nodes = [(digest(*[own for own, _ in run]), [member for _, members in run for member in members]) for run in runs]
    return nodes[0][0], beside


def brute_force(rows, arity=2):
    """(leaf, subroot, root, digest of the siblings) for every row, by its place in ``rows``."""
    groups = {}
    for at, row in enumerate(rows):
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(row), at))
    subroots, paths = [], {}
    for group in sorted(groups, key=lambda name: (name is not None, (name or "").encode())):
        subroot, beside = grow([(own, [at]) for _, _, own, at in sorted(groups[group])], arity)
        paths |= beside
        subroots.append((subroot, [at for *_, at in groups[group]]))
    root, above = grow(subroots, arity)
    of = {at: subroot for subroot, members in subroots for at in members}
    return [(leaf(row), of[at], root, digest(*paths[at], *above[at])) for at, row in enumerate(rows)]


def made_rows():
    langs = ["en"] * 9 + ["de", None, "", "é", "zz", "de", "fr"]
    rows = [(7 * k % 101, [None, "web"][k % 2], langs[k % 16], None if k % 5 == 0 else k, [None, "", "Été\n", "x" * 9000][k % 4]) for k in range(90)]
    return rows + [rows[1], rows[1], (None, None, None, None, None), (None, "a", "en", 1, "b"), (rows[2][0], "other", rows[2][2], 5, "same id")]


@pytest.mark.parametrize("arity", [2, 3, 5])
def test_trees_equal_plain_recursion(spark, arity):
    rows = made_rows()
    docs = spark.createDataFrame([(*row, "p", "q", "r") for row in rows], SCHEMA).repartition(5)
    leaves = docs.select("doc_id", "lang", "place", merkle.row_digest(*map(F.col, FIELDS)).alias("leaf"))
    found = merkle.manifest(leaves, "lang", "doc_id", "leaf", arity)
    assert found.columns == ["doc_id", "lang", "place", "leaf", "subroot", "root", "path"]
    got = found.select("leaf", "subroot", "root", merkle.path_digest(F.col("path")), merkle.folded(F.col("leaf"), F.col("path")) == F.col("root"))
    assert sorted(map(tuple, got.collect())) == sorted((*row, True) for row in brute_force(rows, arity))


def test_audit_finds_changed_rows_only(spark):
    rows = made_rows()
    docs = spark.createDataFrame([(*row, "p", "q", "r") for row in rows], SCHEMA)
    found = docs.withColumn("found", F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars")))
    audited = merkle.audit(found, FIELDS, ["doc_id", "source", "lang", "found", "text"], "lang", "doc_id")
    assert audited.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    changed = {leaf(row) for row in rows if row[0] is not None and row[0] % 3 == 0 and row[3] is not None}
    for row in audited.collect():
        assert row.verified == (row.leaf not in changed) == (row.folded_root == row.root)


@pytest.mark.parametrize("rows", [[], [(1, "a", "en", 1, "b")], [(1, "a", None, 1, "b"), (2, "a", "en", 1, "b")]])
def test_very_small_tables(spark, rows):
    docs = spark.createDataFrame([(*row, "p", "q", "r") for row in rows], SCHEMA)
    got = merkle.audit(docs, FIELDS, FIELDS, "lang", "doc_id").select("leaf", "subroot", "root", "proof_sha256").collect()
    assert sorted(map(tuple, got)) == sorted(brute_force(rows) if rows else [])
