"""Loading zip drops into bronze as they are uploaded, each archive once.

Uploads arrive as Parquet files of ``(archive_name, entry_name, modified,
payload)`` rows in a landing folder, read oldest first. Each micro-batch
unpacks its archives exactly as the batch load does and appends their
records to the bronze table of each feed. Appends are written per batch id
into a ``load_batch`` partition with dynamic partition overwrite, and every
loaded archive is recorded in a ledger table the same way: when a batch is
replayed after a failure it rewrites its own partitions instead of adding
copies. Archives already in the ledger from an earlier batch are skipped, so
a re-uploaded name is not loaded twice; within one batch the earliest upload
of a name wins. Unreadable archives are recorded in
the ledger with ``readable`` false and are not retried.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from ridemart.model import FEEDS
from ridemart.plans.ingest import feed_records, stage_archive_records
from ridemart.sources.tables import table_path

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("archive_name", T.StringType(), True),
    T.StructField("entry_name", T.StringType(), True),
    T.StructField("modified", T.TimestampType(), True),
    T.StructField("payload", T.BinaryType(), True),
])

LEDGER = ("ledger", "loaded_archives")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    (df.withColumn("load_batch", F.lit(batch_id)).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("load_batch").parquet(path))


LEDGER_SCHEMA = T.StructType([
    T.StructField("archive_name", T.StringType(), True),
    T.StructField("entry_name", T.StringType(), True),
    T.StructField("readable", T.BooleanType(), True),
    T.StructField("feed", T.StringType(), True),
    T.StructField("records", T.LongType(), True),
    T.StructField("load_batch", T.LongType(), True),
])


def read_ledger(spark: SparkSession, root: str) -> DataFrame | None:
    """Archives loaded so far, or None before the first batch."""
    try:
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(table_path(root, *LEDGER))
        ledger.schema  # resolving the relation fails when the table does not exist yet
        return ledger
    except AnalysisException:
        return None


def load_archive_batch(batch: DataFrame, batch_id: int, root: str) -> None:
    """Load one micro-batch of uploads into bronze and record them in the ledger."""
    spark = batch.sparkSession
    ledger_path = table_path(root, *LEDGER)
    first = Window.partitionBy("archive_name").orderBy(F.col("modified").asc_nulls_last(),
                                                       F.col("entry_name").asc_nulls_last())
    uploads = batch.withColumn("__upload", F.row_number().over(first)).where(F.col("__upload") == 1).drop("__upload")
    ledger = read_ledger(spark, root)
    if ledger is not None:
        earlier = ledger.where(F.col("load_batch") < batch_id).select("archive_name")
        uploads = uploads.join(earlier, "archive_name", "left_anti")
    staged = stage_archive_records(uploads, root, f"stream_batch={batch_id}")
    for feed in FEEDS:
        _write_batch(feed_records(staged, feed), table_path(root, "bronze", feed), batch_id)
    loaded = staged.groupBy("archive_name", "entry_name", "readable", "feed").agg(
        F.count("record_no").alias("records"))
    _write_batch(loaded.select("archive_name", "entry_name", "readable", "feed",
                               F.col("records").cast(T.LongType())), ledger_path, batch_id)


def archive_upload_stream(spark: SparkSession, landing_dir: str, file_glob: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Uploaded archives as a streaming DataFrame, oldest upload files first."""
    reader = spark.readStream.schema(ARCHIVE_SCHEMA).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return reader.parquet(landing_dir).select(*ARCHIVE_SCHEMA.fieldNames())


def start_archive_loading(uploads: DataFrame, root: str, checkpoint_path: str,
                          available_now: bool = True, interval: str = "30 seconds") -> StreamingQuery:
    """Start loading upload batches into bronze under ``root``."""
    writer = uploads.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(
        lambda df, batch_id: load_archive_batch(df, batch_id, root))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def bronze_feed_counts(spark: SparkSession, root: str) -> DataFrame:
    """``(table_name, row_count)`` of the stream-loaded bronze tables, for feeds found in readable archives."""
    ledger = read_ledger(spark, root)
    empty = spark.createDataFrame([], "table_name string, row_count bigint")
    if ledger is None:
        return empty
    found = [r["feed"] for r in ledger.where(F.col("readable") & F.col("feed").isin(*FEEDS))
             .select("feed").distinct().collect()]
    out = empty
    for feed in (f for f in FEEDS if f in found):
        out = out.unionByName(read_stream_bronze(spark, root, feed).agg(
            F.lit(feed).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    return out


def read_stream_bronze(spark: SparkSession, root: str, feed: str) -> DataFrame:
    """A stream-loaded bronze table without its batch partition column."""
    return spark.read.parquet(table_path(root, "bronze", feed)).drop("load_batch")
