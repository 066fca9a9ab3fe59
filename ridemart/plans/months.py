"""Trips stored by the month in which they started, so that months are read and replaced one by one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ridemart.model import SILVER
from ridemart.sources.tables import Change, SchemaMismatch, part_paths, schema_mismatch, table_states

TRIPS = ("silver", "trips_by_month")
#: Stands for the month of trips without a start.
NO_MONTH = "none"
STORED = T.StructType([*SILVER["trips"].fields, T.StructField("month", T.StringType())])


def month_of(part: str) -> str:
    """The month of a stored part, such as ``2021-07``."""
    return part.split("month=")[-1]


def write_months(change: Change, table: tuple[str, str], rows: DataFrame, schema: T.StructType, keep: Sequence[str]) -> DataFrame:
    """Write rows into one part for each value of their column ``month``; returns them as stored."""
    stored = change.write(rows, *table, schema, partition_by=["month"])
    months = [row.month for row in stored.select(F.col("month").cast("string")).distinct().collect()]
    change.parts[table] = [*keep, *(f"{change.part}/month={month}" for month in sorted(months))]
    return stored


def replace_months(trips: DataFrame, root: str, months: Sequence[str] | None = None) -> None:
    """Store typed trips in place of all stored ones that started in ``months``, or of all trips if none are named.

    Trips that started at any other time, and those of another schema, are
    refused. Files of other months are not touched, and all months change at
    once. Months of which nothing is delivered are empty afterwards.
    """
    problem = schema_mismatch(trips.schema, SILVER["trips"])
    if problem:
        raise SchemaMismatch(f"trips by month: {problem}")
    dated = trips.withColumn("month", F.coalesce(F.date_format("started_at", "yyyy-MM"), F.lit(NO_MONTH)))
    if months is not None and not dated.where(~F.col("month").isin(*months)).isEmpty():
        raise ValueError("the delivery holds trips of other months")
    change = Change(trips.sparkSession, root, [TRIPS])
    keep = [part for part in change.parts[TRIPS] if months is not None and month_of(part) not in months]
    write_months(change, TRIPS, dated, STORED, keep)
    change.commit()


def trips_of_months(spark: SparkSession, root: str, months: Sequence[str] | None = None) -> DataFrame:
    """The stored trips that started in some months, or all; no other month's files are read."""
    paths = [path for path in part_paths(table_states(spark, root), root, *TRIPS) if months is None or month_of(path) in months]
    return spark.read.schema(SILVER["trips"]).parquet(*paths) if paths else spark.createDataFrame([], SILVER["trips"])
