"""Erasing the personal data of riders who left long ago from a stored warehouse.

A rider is due once every silver row with the rider's id has an account end
before the cut-off date. Names, address and birthday then become NULL in the
bronze, silver and gold rider tables and in the stored records of uploaded
archives. Ids, account dates and all fact rows stay, so rides and payments can
still be counted.

All tables change together, and the rows they held before are then erased from
disk. After a stop, start the erasure again: it also erases what the stopped run
left. A refresh from the original feeds brings the erased values back; run the
erasure after each.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ridemart.functions.parsing import parse_int
from ridemart.model import BRONZE
from ridemart.plans.ingest import STAGED, STAGING, read_records, staged_loads
from ridemart.sources.tables import Change, table_scan

PERSONAL = ("first", "last", "address", "birthday")
CUT_OFF = datetime.date(2020, 1, 1)


def due_riders(riders: DataFrame, cut_off: datetime.date = CUT_OFF) -> DataFrame:
    """The distinct ids, as ``due_id``, of typed riders whose rows all have an account end before the cut-off."""
    closed = F.coalesce(F.col("account_end") < F.lit(cut_off), F.lit(False))
    return (riders.where(F.col("rider_id").isNotNull()).groupBy(F.col("rider_id").alias("due_id"))
            .agg(F.bool_and(closed).alias("closed")).where("closed").select("due_id"))


def erase(rows: DataFrame, due: DataFrame, rider_id: Column) -> DataFrame:
    """All rows and columns of a rider table, personal columns NULL where ``rider_id`` is due."""
    kept = [F.when(F.col("due_id").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c) for c in rows.columns]
    return rows.join(due, rider_id == F.col("due_id"), "left").select(*kept)


def erase_records(records: DataFrame, due: DataFrame) -> DataFrame:
    """All stored archive records, personal fields NULL in records of the riders feed whose rider is due."""
    columns = BRONZE["riders"].fieldNames()
    places = [columns.index(name) for name in PERSONAL]
    rider = F.when(F.col("feed") == "riders", parse_int(F.get("fields", F.lit(columns.index("rider_id")))))
    erased = F.transform("fields", lambda value, at: F.when(~at.isin(places), value))
    fields = F.when(F.col("due_id").isNull(), F.col("fields")).otherwise(erased)
    return records.join(due, rider == F.col("due_id"), "left").withColumn("fields", fields).drop("due_id")


def erase_due_riders(spark: SparkSession, root: str, cut_off: datetime.date = CUT_OFF, fmt: str = "parquet") -> DataFrame:
    """Erase all due riders from the warehouse under ``root``; returns its rider dimension afterwards."""
    tables = [("bronze", "riders"), ("silver", "riders"), ("gold", "dim_riders")]
    loads = staged_loads(spark, root)
    change = Change(spark, root, [*tables, *((STAGING, name) for name in loads)], fmt)
    due = due_riders(table_scan(spark, root, "silver", "riders", fmt), cut_off)
    for layer, name in tables:
        rider_id = parse_int("rider_id") if layer == "bronze" else F.col("rider_id")
        change.write(erase(table_scan(spark, root, layer, name, fmt), due, rider_id), layer, name)
    for name in loads:
        change.write(erase_records(read_records(spark, root, name), due), STAGING, name, STAGED, partition_by=["part"])
    change.commit()
    return table_scan(spark, root, "gold", "dim_riders", fmt)
