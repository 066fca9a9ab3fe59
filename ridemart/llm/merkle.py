"""A Merkle manifest: one digest for a whole dataset, and a proof for each of its rows.

Every row is a leaf. The leaves of a group form a tree in the order of their
ids, and the groups' roots form another one, whose root stands for the dataset.
At every level the nodes are joined to their siblings, whose indexes follow from
their own: a run's slots are shifted round, which for runs of two is an XOR with
one. Rows in slot zero then give the parents. On the way back down, each node
adds its siblings to the path of its parent, so a level moves as many paths as
it has nodes.

Everything here is plain DataFrame functions. Digests are SHA-256 in lowercase
hexadecimal, taken over the text of their inputs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridemart.llm.common import stored

ROW_BITS = 33  # of monotonically_increasing_id, below the number of the partition


def digest(*texts: Column) -> Column:
    """SHA-256 of texts, one after the other."""
    return F.sha2(F.concat(*texts).cast("binary"), 256)


def row_digest(*values: Column) -> Column:
    """The leaf of a row: each value with its length in bytes before it, NULL as a dash."""
    texts = [value.cast("string") for value in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts])


def group_key(group: Column) -> Column:
    """A text in the order of the groups' names, NULL before all of them."""
    return F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))


def placed(rows: DataFrame, *order: str) -> DataFrame:
    """Rows with ``place``, from 0 on in the given order within their ``tree``, and ``size``, the tree's rows.

    Rows are sorted across all tasks, and only one row for each task and tree
    is needed to number them, so a tree that holds most rows is no burden.
    """
    ordered = stored(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                     .withColumn("row", F.monotonically_increasing_id()), "leaves")
    part = F.shiftright("row", ROW_BITS)
    runs = ordered.groupBy("tree", part.alias("part")).agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    runs = runs.select("tree", "part", (F.col("first") - F.coalesce(before, F.lit(0))).alias("shift"), F.sum("n").over(tree).alias("size"))
    return ordered.withColumn("part", part).join(runs, ["tree", "part"]).withColumn("place", F.col("row") - F.col("shift")).drop("row", "part", "shift")


def with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Nodes of one level with the digests ``left`` and ``right`` of them in their run, empty at its ends."""
    slot = F.col("place") % arity
    joined = nodes
    for offset in range(1, arity):
        shifted = F.col("place") - slot + F.pmod(slot - offset, F.lit(arity))
        joined = joined.join(nodes.select("tree", shifted.alias("place"), F.col("digest").alias(f"sibling_{offset}")), ["tree", "place"], "left")
    siblings = F.array(*[F.coalesce(f"sibling_{offset}", F.lit("")) for offset in range(1, arity)])

    def beside(at: int) -> Column:
        return F.get(siblings, (F.pmod(F.lit(at) - slot, F.lit(arity)) - 1).cast("int"))

    left = F.concat(*[F.when(slot > at, beside(at)).otherwise("") for at in range(arity)])
    right = F.concat(*[F.when(slot < at, beside(at)).otherwise("") for at in range(arity)])
    return joined.withColumns({"left": left, "right": right}).drop(*[f"sibling_{offset}" for offset in range(1, arity)])


def grown(leaves: DataFrame, arity: int) -> list[DataFrame]:
    """All levels of the trees, from the leaves to one root for each; a tree that has its root early takes it along.

    ``leaves``: (tree, place, size, digest), and any other columns, which stay at the first level.
    """
    size = leaves.agg(F.max("size")).first()[0] or 0
    levels = [stored(with_siblings(leaves, arity), "nodes")]
    while size > 1:
        size = -(-size // arity)
        parents = levels[-1].where(F.col("place") % arity == 0).select(
            "tree", F.floor(F.col("place") / arity).alias("place"), F.ceil(F.col("size") / arity).alias("size"),
            F.when(F.col("size") > 1, digest(F.col("digest"), F.col("right"))).otherwise(F.col("digest")).alias("digest"))
        levels.append(stored(with_siblings(parents, arity), "nodes"))
    return levels


def with_paths(levels: list[DataFrame], tops: DataFrame, arity: int) -> DataFrame:
    """The leaves with the columns of their tree in ``tops``, and with the siblings on the way to its root before ``path``."""
    names = [name for name in tops.columns if name not in ("tree", "path")]
    above = levels[-1].join(tops, "tree")
    for level in reversed(levels[:-1]):
        parents = stored(above, "paths").select("tree", F.col("place").alias("parent"), *names, F.col("path").alias("above"))
        step = F.when(F.col("size") > 1, F.array(F.struct("left", "right"))).otherwise(F.array())
        above = (level.withColumn("parent", F.floor(F.col("place") / arity)).join(parents, ["tree", "parent"])
                 .withColumn("path", F.concat(step, "above")).drop("parent", "above"))
    return above


def manifest(rows: DataFrame, group: str, order: str, leaf: str, arity: int = 2) -> DataFrame:
    """The rows with ``subroot``, the root of their group's tree, ``root``, that of the dataset, and ``path``.

    ``leaf`` names the column with the rows' digests. Leaves ascend by
    ``order``, NULL first; rows that share it are ordered by their digests, so
    the result doesn't depend on how rows are stored. Groups ascend by name, a
    NULL group first. Every ``arity`` nodes in a row give a parent, the last
    ones of a level fewer. ``path`` lists the digests ``left`` and ``right`` of
    a row's nodes from its leaf to the root; ``folded`` leads a leaf along it.
    Other columns are kept, but for names used here. An empty table gives no rows.
    """
    own = rows.select(F.struct(*rows.columns).alias("content"), group_key(F.col(group)).alias("tree"),
                      F.col(order).alias("key"), F.col(leaf).alias("digest"))
    levels = grown(placed(own, "key", "digest"), arity)
    roots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("digest"))
    upper = grown(placed(roots, "group"), arity)
    top = upper[-1].select("tree", F.col("digest").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    groups = with_paths(upper, top, arity).select(F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "path")
    return with_paths(levels, stored(groups, "paths"), arity).select(
        *[F.col("content")[name].alias(name) for name in rows.columns], "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to along a path; the manifest's root if neither was changed."""
    return F.aggregate(path, leaf, lambda own, step: digest(step["left"], own, step["right"]))


def path_digest(path: Column) -> Column:
    """One digest for all siblings of a path, from the leaf to the root."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""))


def audit(rows: DataFrame, recorded: list[str], found: list[str], group: str, order: str) -> DataFrame:
    """(order, leaf, subroot, root, proof_sha256, folded_root, verified): whether each row is still what the manifest covers.

    ``recorded`` names the columns that the manifest is made of, ``found`` those
    with the values read since, one for one. ``folded_root`` is where the row as
    found leads along the recorded siblings, and ``verified`` tells if that is
    the root.
    """
    leaves = rows.select(F.col(order).alias("order"), F.col(group).alias("group"),
                         row_digest(*map(F.col, recorded)).alias("leaf"), row_digest(*map(F.col, found)).alias("found"))
    proven = manifest(leaves, "group", "order", "leaf").withColumn("folded_root", folded(F.col("found"), F.col("path")))
    return proven.select(F.col("order").alias(order), "leaf", "subroot", "root", path_digest(F.col("path")).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))
