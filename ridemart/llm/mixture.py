"""Mixing sources to target weights, in blocks of words.

The words of each source, document after document, are packed into blocks of
fixed length, shorter ones for small sources. A source gives as many blocks to
the mix as its target asks for; every one of these slots draws its output shard
at random, so the number of a source's blocks in each shard is multinomial while
its total stays on target.
Slots find their block through a pseudorandom permutation of the source's block
indexes, one for each pass over the source, and are joined to the documents by
block index. All random choices are hashes, so every run draws the same mix.

Everything here is plain DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridemart.llm.common import cut_lineage

BLANK = r"\x20\x09-\x0D"
WORD = f"[^{BLANK}]+"
#: Weights of the sources in order of their names, over and over.
WEIGHTS = (5, 2, 1)
#: A source gives at most so many times its words.
MOST_REPEATS = 3
#: Words in a block at most, and the blocks that a source or its target has at least, if it has as many words.
BLOCK_WORDS, LEAST_BLOCKS = 128, 64
#: Blocks in an output shard, on average.
SHARD_BLOCKS = 65_536
#: A source's documents are numbered in so many groups at a time, so that a large source takes many tasks.
GROUPS = 1024
SLOTS_AT_ONCE = 16_384
ROUNDS = 12


def source_key(source: Column) -> Column:
    """A text that tells sources apart, NULL included."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def source_targets(sized: DataFrame) -> DataFrame:
    """(key, source_size, target, block_words, n_blocks, n_slots) per source, from rows of (key, source, size).

    Sources share the words of all of them by weight. None gets over
    MOST_REPEATS times its own; the excess is shared again by weight among the
    others. With sources in order of the level at which they are full, the final
    level per unit of weight is the highest that any source would set.
    """
    sizes = sized.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on.
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int"))
    full = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * MOST_REPEATS)
    by_level = Window.orderBy(F.col("most") / F.col("weight"), "key")
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, 0)) + F.col("most")
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    level = full.withColumn("level", left / open_weight)
    target = F.least(F.col("most").cast("double"), F.max("level").over(everything) * F.col("weight"))
    block_words = F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(F.least("source_size", "target") / LEAST_BLOCKS))).cast("long")
    n_blocks = F.ceil(F.col("source_size") / F.col("block_words"))
    n_slots = F.coalesce(F.round(F.try_divide(F.col("target") * F.col("n_blocks"), F.col("source_size"))).cast("long"), F.lit(0).cast("long"))
    return (level.withColumn("target", target).withColumn("block_words", block_words).withColumn("n_blocks", n_blocks)
            .select("key", "source_size", "target", "block_words", "n_blocks", n_slots.alias("n_slots")))


def permuted(index: Column, size: Column, *key: Column) -> Column:
    """A pseudorandom permutation of 0 .. size - 1: rounds that swap pairs of indexes or leave them, by hash."""
    def swap_or_not(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(*key, turn), size) - at, size)
        return F.when(F.xxhash64(*key, turn, F.greatest(at, partner)) % 2 == 0, partner).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index, swap_or_not)


def mixed_blocks(targets: DataFrame) -> DataFrame:
    """(key, block, shard): one row for each slot of the mix."""
    shards = F.ceil(F.sum("n_slots").over(Window.partitionBy()) / SHARD_BLOCKS)
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # stated, since a few rows grow into many
    groups = (targets.withColumn("shards", shards).where("n_slots > 0")
              .withColumn("first", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_slots") - 1, F.lit(SLOTS_AT_ONCE).cast("long"))))
              .repartition(tasks, "key", "first"))
    slots = groups.withColumn("slot", F.explode(F.sequence("first", F.least(F.col("first") + SLOTS_AT_ONCE, "n_slots") - 1)))
    turn = F.floor(F.col("slot") / F.col("n_blocks"))
    block = permuted(F.col("slot") % F.col("n_blocks"), F.col("n_blocks"), F.col("key"), turn)
    return slots.select("key", block.alias("block"), F.pmod(F.xxhash64("key", "slot"), "shards").alias("shard"))


def mixture(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken, pieces) for every row.

    size: words of the text. target: words that the row's source should give.
    taken: words of this row in the mix, repeats counted, at most three times
    its size. pieces: (first, words, draws, shards) for each stretch of its words,
    how often the mix takes it and into which shards. NULL and empty texts have
    no words. A NULL source is a source of its own, the last. Repeated rows count
    as documents of their own. Other columns are not read; an empty table gives
    no rows.
    """
    sized = cut_lineage(docs.select("doc_id", "source", source_key(F.col("source")).alias("key"),
                                    F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = cut_lineage(source_targets(sized))
    grouped = sized.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(GROUPS)))
    earlier = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = grouped.groupBy("key", "part").agg(F.sum("size").alias("words")).select(
        "key", "part", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before")).join(targets.select("key", "block_words"), "key")
    own = Window.partitionBy("key", "part").orderBy("doc_id", "size")
    placed = (grouped.withColumn("row", F.row_number().over(own))
              .withColumn("end", F.sum("size").over(own.rowsBetween(Window.unboundedPreceding, 0)))
              .join(parts, ["key", "part"]).withColumn("end", F.col("end") + F.col("before"))
              .withColumn("start", F.col("end") - F.col("size")))
    first, last = (F.floor(at / F.col("block_words")) for at in (F.col("start"), F.greatest("start", F.col("end") - 1)))
    stretches = placed.withColumn("block", F.explode(F.sequence(first, last)))
    begin = F.greatest("start", F.col("block") * F.col("block_words"))
    stretches = stretches.withColumn("first", begin - F.col("start")).withColumn(
        "words", F.least("end", (F.col("block") + 1) * F.col("block_words")) - begin)
    draws = mixed_blocks(targets).groupBy("key", "block").agg(F.sort_array(F.collect_list("shard")).alias("shards")).hint("merge")  # as long as the mix
    shards = F.coalesce(F.when(F.col("words") > 0, F.col("shards")), F.array().cast("array<long>"))
    piece = F.struct("first", "words", F.size(shards).alias("draws"), shards.alias("shards"))
    taken = (stretches.join(draws, ["key", "block"], "left").groupBy("key", "part", "row", "doc_id", "source", "size")
             .agg(F.sum(F.col("words") * F.size(shards)).alias("taken"), F.sort_array(F.collect_list(piece)).alias("pieces")))
    return taken.join(targets, "key").select("doc_id", "source", "size", "source_size", "target", "taken", "pieces")


def mixed_shards(mixed: DataFrame) -> DataFrame:
    """(shard, source, doc_id, first, words): what each output shard takes, from the rows of ``mixture``.

    A stretch that a shard draws more than once has as many rows.
    """
    drawn = mixed.select("source", "doc_id", F.explode("pieces").alias("piece"))
    return drawn.select(F.explode("piece.shards").alias("shard"), "source", "doc_id", "piece.first", "piece.words")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents as the mix takes them, with all their columns and, if there is one, n_chars of the new text.

    A text keeps the stretches that are drawn, in order; stretches drawn again
    follow on new lines. Documents of which nothing is drawn are left out. Rows
    that share doc_id, source and size are cut alike.
    """
    words = F.regexp_extract_all("text", F.lit(f"[{BLANK}]*{WORD}"), F.lit(0))

    def copy(turn: int) -> Column:
        drawn = F.filter("pieces", lambda piece: piece["draws"] >= turn)
        cut = F.transform(drawn, lambda piece: F.array_join(F.slice("words", (piece["first"] + 1).cast("int"), piece["words"].cast("int")), ""))
        return F.when(F.size(drawn) > 0, F.array_join(cut, ""))

    plan = (mixture(docs).where("taken > 0").groupBy(F.col("doc_id").alias("id"), source_key(F.col("source")).alias("key"), F.col("size").alias("n"))
            .agg(F.max("pieces").alias("pieces")))
    whole = docs.select(F.struct(*[F.col(name) for name in docs.columns if name != "text"]).alias("row"), "text",
                        F.regexp_count("text", F.lit(WORD)).alias("size"))
    same = F.col("row.doc_id").eqNullSafe(F.col("id")) & (source_key(F.col("row.source")) == F.col("key")) & (F.col("size") == F.col("n"))
    text = F.concat_ws("\n", *[copy(turn) for turn in range(1, MOST_REPEATS + 1)])
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    # Texts are cut into words after the join, since they take half the room of their words.
    return whole.join(plan, same).select("row", "pieces", words.alias("words")).select("row", text.alias("text")).select(
        *[new.get(name, F.col("row")[name]).alias(name) for name in docs.columns])
