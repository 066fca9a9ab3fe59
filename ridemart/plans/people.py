"""People behind rider accounts: ids that share a name and a birthday or address belong to one person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from ridemart.operators.aggregates import sort_by
from ridemart.session import checkpoint_root


def _said(name: str) -> Column:
    """Text for comparison: lower case without outer spaces, NULL if empty."""
    return F.nullif(F.lower(F.trim(name)), F.lit(""))


def shared_traits(riders: DataFrame) -> DataFrame:
    """``(trait, rider_id)`` for names with a birthday or an address that several rider ids have."""
    first, last = _said("first"), _said("last")
    kinds = [F.when(first.isNotNull() & last.isNotNull() & other.isNotNull(), F.struct(F.lit(kind).alias("kind"), first.alias("first"), last.alias("last"), other.alias("value")))
             for kind, other in (("birthday", F.col("birthday").cast("string")), ("address", _said("address")))]
    traits = riders.where("rider_id IS NOT NULL").select(F.explode(F.array(*kinds)).alias("trait"), "rider_id").where("trait IS NOT NULL").distinct()
    shared = traits.groupBy("trait").agg(F.min("rider_id").alias("least"), F.max("rider_id").alias("greatest")).where("least < greatest")
    return traits.join(shared.select("trait"), "trait")


def linked_ids(links: DataFrame) -> DataFrame:
    """``(rider_id, person_id)``: the least id that each id is linked to through traits, over any number of steps.

    Every id points at a smaller one or itself. In each turn an id, and the one
    it points at, move on to the least id that those sharing a trait have
    reached, two pointers ahead. Pointers only ever fall, so their sum tells when
    all have arrived. Chains shrink by a factor each turn.
    """
    checkpoint_root(links.sparkSession)
    links = links.checkpoint()
    pointers, before = links.select("rider_id", F.col("rider_id").alias("person_id")).distinct().checkpoint(), None
    while (total := pointers.agg(F.sum(F.col("person_id").cast("decimal(38,0)"))).first()[0]) != before:
        before = total
        ahead = pointers.join(pointers.select(F.col("rider_id").alias("person_id"), F.col("person_id").alias("ahead")), "person_id")
        least = links.join(ahead, "rider_id").groupBy("trait").agg(F.min("ahead").alias("reached"))
        reached = links.join(least, "trait").groupBy("rider_id").agg(F.min("reached").alias("reached"))
        moves = ahead.join(reached, "rider_id").select(F.inline(F.array(
            F.struct("rider_id", F.least("ahead", "reached").alias("person_id")), F.struct(F.col("person_id").alias("rider_id"), F.col("reached").alias("person_id")))))
        pointers = moves.groupBy("rider_id").agg(F.min("person_id").alias("person_id")).checkpoint()
    return pointers


def rider_accounts_per_person(riders: DataFrame) -> DataFrame:
    """``(rider_id, person_id, accounts)`` per rider id: the person's smallest id, and how many ids the person has.

    Two typed rider rows are one person's if their id is equal, or if first and
    last name are equal and birthday or address is too, however many others lie
    between them. Case and outer spaces don't matter; NULL and empty text equal
    nothing.
    """
    linked = linked_ids(shared_traits(riders))
    people = linked.groupBy("person_id").agg(F.count(F.lit(1)).alias("accounts"))
    ids = riders.where("rider_id IS NOT NULL").select("rider_id").distinct()
    found = ids.join(linked.join(people, "person_id"), "rider_id", "left")
    return sort_by(found.select("rider_id", F.coalesce("person_id", "rider_id").alias("person_id"), F.coalesce("accounts", F.lit(1).cast("long")).alias("accounts")), "rider_id")
