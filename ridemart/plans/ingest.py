"""Loading uploaded zip drops into the bronze layer.

All archives are unpacked in one distributed pass and the records written to
a staging table first: that cuts the lineage (a lost executor recomputes from
the stored records, not by decompressing again) and lets each feed's bronze
table and the list of unreadable archives be written from one stored copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ridemart.model import BRONZE, FEEDS
from ridemart.sources.archives import RECORDS_SCHEMA, archive_records, bind_fields, feed_of
from ridemart.sources.tables import Change, overwrite_all, part_paths, row_counts, table_overwrite, table_scan, table_states

STAGING = "staging"
REJECTS = "rejects"
STAGED = T.StructType([*RECORDS_SCHEMA.fields, T.StructField("feed", T.StringType()), T.StructField("part", T.StringType())])
REJECTED = T.StructType([T.StructField(name, T.StringType()) for name in ("archive_name", "entry_name", "reason")])


def in_feed_parts(records: DataFrame) -> DataFrame:
    """Archive records with the ``part`` of the stored table they belong to: one for each feed, so that one is read without the others."""
    return records.withColumn("part", F.when(F.col("feed").isin(*FEEDS), F.col("feed")).otherwise("other"))


def read_records(spark: SparkSession, root: str, name: str = "archive_records") -> DataFrame:
    """The stored archive records of one load, with the ``part`` they are in."""
    return spark.read.schema(STAGED).parquet(*part_paths(table_states(spark, root), root, STAGING, name))


def staged_loads(spark: SparkSession, root: str) -> list[str]:
    """The names of the tables of archive records that loads have stored."""
    return sorted(name for layer, name in table_states(spark, root) if layer == STAGING)


def stage_archive_records(archives: DataFrame, root: str, name: str = "archive_records") -> DataFrame:
    """Unpack every archive into a stored staging table and return it read back."""
    spark = archives.sparkSession
    change = Change(spark, root, [(STAGING, name)])
    change.write(in_feed_parts(archive_records(archives).withColumn("feed", feed_of(F.col("entry_name")))), STAGING, name, STAGED, partition_by=["part"])
    change.commit()
    return read_records(spark, root, name)


def feed_records(staged: DataFrame, feed: str) -> DataFrame:
    """The bronze rows of one feed from staged archive records."""
    rows = staged.where(F.col("record_no").isNotNull() & (F.col("part") == F.lit(feed)))
    return bind_fields(rows, BRONZE[feed].fieldNames())


def rejected_archives(staged: DataFrame) -> DataFrame:
    """Archives that did not open, or whose entry names no known feed: ``(archive_name, entry_name, reason)``."""
    unreadable = staged.where(~F.col("readable")).select(
        "archive_name", "entry_name", F.lit("not a readable zip archive").alias("reason"))
    unknown = staged.where(F.col("readable") & F.col("record_no").isNull() & ~F.col("feed").isin(*FEEDS)).select(
        "archive_name", "entry_name", F.lit("entry names no known feed").alias("reason")).distinct()
    return unreadable.unionByName(unknown)


def archive_bronze_load(archives: DataFrame, root: str, fmt: str = "parquet") -> DataFrame:
    """Store each feed's archive records as its bronze table; list rejected archives.

    Returns ``(table_name, row_count)`` for every feed found in a readable archive.
    """
    spark: SparkSession = archives.sparkSession
    staged = stage_archive_records(archives, root)
    found = [r["feed"] for r in staged.where(F.col("readable") & F.col("record_no").isNull() & F.col("feed").isin(*FEEDS))
             .select("feed").distinct().collect()]
    feeds = [f for f in FEEDS if f in found]
    writes = [(feed_records(staged, feed), "bronze", feed) for feed in feeds]
    overwrite_all(writes, root, fmt)
    table_overwrite(rejected_archives(staged), root, REJECTS, "archives", REJECTED)
    if not feeds:
        return spark.createDataFrame([], "table_name string, row_count bigint")
    return row_counts(spark, root, [("bronze", f) for f in feeds], fmt)


def read_rejected_archives(spark: SparkSession, root: str) -> DataFrame:
    """The archives listed as rejected by the last load into ``root``."""
    return table_scan(spark, root, REJECTS, "archives")
