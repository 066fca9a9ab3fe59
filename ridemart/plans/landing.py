"""Incremental refreshes: files that have landed since the last one go through all layers.

A landing folder holds CSV files of a feed in a folder named after it, and zip
archives anywhere. Each refresh reads the files that no earlier one has loaded,
adds their rows to bronze and silver, and brings the star up to date:

* Dates, minutes and bike types are numbered in order, so an early one among
  the new rows moves the ids of later ones. Stored facts then get their new
  ids through a small table of old and new ones.
* New rider rows change the rides of their riders, which are built again from
  silver. If neither happens, new facts are only added to the stored ones.

All tables and the list of loaded files change in one step. After a stop, they
are as before, and the next refresh loads the same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ridemart.model import BRONZE, FEEDS, GOLD_TABLES
from ridemart.operators import conform, dimensional
from ridemart.plans.ingest import REJECTED, REJECTS, STAGED, STAGING, feed_records, in_feed_parts, rejected_archives
from ridemart.plans.star import Feeds, facts, materialized_dimensions
from ridemart.session import checkpoint_root
from ridemart.sources.archives import archive_records, feed_of
from ridemart.sources.delimited import csv_scan
from ridemart.sources.tables import Change

LOADED = ("ledger", "loaded_files")
LOADED_SCHEMA = T.StructType([T.StructField("path", T.StringType())])
#: Fact columns that hold ids of a numbered dimension, with its id and value.
NUMBERED = {
    "dim_bikes": ("bike_id", "rideable_type", ["bike_id"]),
    "dim_dates": ("date_id", "date", ["started_date_id", "ended_date_id", "date_id"]),
    "dim_times": ("time_id", "time", ["started_time_id", "ended_time_id"]),
}


def new_files(spark: SparkSession, landing: str, change: Change) -> list[str]:
    """Paths of the CSV and zip files below the landing folder that were not loaded before."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.{csv,zip}").load(landing).select("path")
    if change.parts[LOADED]:
        files = files.join(change.scan(*LOADED), "path", "left_anti")
    return sorted(row.path for row in files.collect())  # paths alone


def landed_records(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The records of landed archives, as ``archive_records`` gives them, with their feed."""
    files = spark.read.format("binaryFile").load(paths)
    archives = files.select(F.element_at(F.split("path", "/"), -1).alias("archive_name"), F.lit(None).cast("string").alias("entry_name"),
                            F.col("content").alias("payload"))
    return archive_records(archives).withColumn("feed", feed_of(F.col("entry_name")))


def add_feeds(spark: SparkSession, paths: list[str], change: Change) -> Feeds:
    """Add the rows of new files to bronze and silver; returns the new silver rows."""
    archives = [path for path in paths if path.endswith(".zip")]
    staged = None
    if archives:
        table = (STAGING, "landed_archives")
        staged = change.write(in_feed_parts(landed_records(spark, archives)), *table, STAGED, keep=change.parts[table], partition_by=["part"])
        rejects = (REJECTS, "archives")
        change.write(rejected_archives(staged), *rejects, REJECTED, keep=change.parts[rejects])
    typed = {}
    for feed in FEEDS:
        files = [path for path in paths if path.endswith(".csv") and feed in (path.split("/")[-2], path.split("/")[-1].removesuffix(".csv"))]
        rows = csv_scan(spark, files, BRONZE[feed], line_breaks=True) if files else spark.createDataFrame([], BRONZE[feed])
        if staged is not None:
            rows = rows.unionByName(feed_records(staged, feed))
        bronze = change.write(rows, "bronze", feed, keep=change.parts["bronze", feed])
        typed[feed] = change.write(conform.SILVER_TYPERS[feed](bronze), "silver", feed, keep=change.parts["silver", feed])
    return Feeds(**typed)


def moved_ids(old: DataFrame, new: DataFrame, id_name: str, value: str) -> DataFrame:
    """(old_id, new_id) of the dimension values whose ids have changed."""
    pairs = old.select(F.col(id_name).alias("old_id"), value).join(new.select(F.col(id_name).alias("new_id"), value), value)
    return pairs.where("old_id != new_id").select("old_id", "new_id")


def with_moved_ids(fact: DataFrame, moved: dict[str, DataFrame], rows: dict[str, int]) -> DataFrame:
    """Stored fact rows with the ids that the dimensions have now."""
    names = fact.columns
    for name, (_, _, columns) in NUMBERED.items():
        for column in set(columns) & set(names):
            ids = dimensional.broadcast_if_small(moved[name], rows[name])
            fact = fact.join(ids, F.col(column) == F.col("old_id"), "left").withColumn(column, F.coalesce("new_id", column)).drop("old_id", "new_id")
    return fact.select(*names)


def rides_of(riders: DataFrame, trips: DataFrame) -> DataFrame:
    """The trips of some riders, given by their ids.

    New riders mostly have higher ids than those before them. With the range of
    their ids, parts of stored trips that hold other riders only are not read.
    """
    lowest, highest = riders.agg(F.min("rider_id"), F.max("rider_id")).first()
    return trips.where(F.col("rider_id").between(lowest, highest)).join(riders, "rider_id", "left_semi")


def update_star(fresh: Feeds, change: Change) -> None:
    """Bring the gold tables up to date with rows that are new in silver."""
    before = {name: change.scan("gold", name) for name in GOLD_TABLES if change.parts["gold", name]}
    change.write(dimensional.dim_riders(fresh.riders), "gold", "dim_riders", keep=change.parts["gold", "dim_riders"])
    change.write(dimensional.dim_stations(fresh.stations), "gold", "dim_stations", keep=change.parts["gold", "dim_stations"])
    known = None
    if before:
        none = F.lit(None)
        known = (before["dim_bikes"].select(F.lit("bike").alias("kind"), F.col("rideable_type").alias("text"), none.cast("date").alias("date"))
                 .union(before["dim_times"].select(F.lit("time"), "time", none.cast("date")))
                 .union(before["dim_dates"].select(F.lit("date"), none.cast("string"), "date")))
    dims, rows = materialized_dimensions(fresh, known)
    dims = {name: change.write(df, "gold", name) for name, df in dims.items()}
    riders = change.scan("silver", "riders")
    if not before:
        for name, df in facts(Feeds(fresh.trips, fresh.payments, riders, fresh.stations), dims, rows).items():
            change.write(df, "gold", name)
        return

    moved = {name: moved_ids(before[name], dims[name], *columns[:2]) for name, columns in NUMBERED.items()}
    shifted = {name for name, ids in moved.items() if not ids.isEmpty()}
    arrived = fresh.riders.where("rider_id IS NOT NULL").select("rider_id").distinct()
    again = [part for part in change.parts["silver", "trips"] if part != change.part]
    path = f"{change.root}/silver/trips"
    earlier = rides_of(arrived, change.spark.read.format(change.fmt).load([f"{path}/{part}" for part in again]))
    touched = not earlier.isEmpty()
    trips = fresh.trips.unionByName(earlier) if touched else fresh.trips
    built = facts(Feeds(trips, fresh.payments, riders, fresh.stations), dims, rows)
    for name, df in built.items():
        keep = change.parts["gold", name]
        if shifted & ({"dim_dates"} if name == "fact_payments" else {*NUMBERED}) or (touched and name == "fact_trips"):
            old = before[name].join(arrived, "rider_id", "left_anti").select(*df.columns) if touched and name == "fact_trips" else before[name]
            df, keep = df.unionByName(with_moved_ids(old, moved, rows)), []
        change.write(df, "gold", name, keep=keep)


def refresh_from_landing(spark: SparkSession, landing: str, root: str, fmt: str = "parquet") -> int:
    """Load all files that are new in the landing folder into the warehouse; returns their number.

    The fifteen tables are then those of a full refresh from all files loaded so
    far. Archives that cannot be read to their end add no rows, are listed in
    ``rejects/archives`` and not tried again.
    """
    checkpoint_root(spark)
    tables = [("bronze", name) for name in FEEDS] + [("silver", name) for name in FEEDS] + [("gold", name) for name in GOLD_TABLES]
    change = Change(spark, root, [*tables, LOADED, (STAGING, "landed_archives"), (REJECTS, "archives")], fmt)
    paths = new_files(spark, landing, change)
    if paths:
        update_star(add_feeds(spark, paths, change), change)
        change.write(spark.createDataFrame([(path,) for path in paths], LOADED_SCHEMA).coalesce(1), *LOADED, LOADED_SCHEMA, keep=change.parts[LOADED])
    change.commit()
    return len(paths)
