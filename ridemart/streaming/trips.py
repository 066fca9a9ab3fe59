"""Typing the trips feed as a stream into the silver trips table.

The feed is a folder that receives Parquet (or CSV) files of raw trip rows.
Each micro-batch is typed exactly like the batch silver job and appended to
the silver table by Spark's file sink. The sink's commit log and the query's
checkpoint record progress durably: a stopped job restarted with the same
checkpoint resumes after the last committed batch, and a batch that was cut
short is rewritten, so every input row lands exactly once. Typing is a
stateless projection, so late rows need no watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ridemart.model import BRONZE, SILVER
from ridemart.operators.conform import silver_trips
from ridemart.sources.delimited import CSV_OPTIONS


def trip_feed_stream(spark: SparkSession, source_dir: str, file_glob: str | None = None, fmt: str = "parquet",
                     files_per_batch: int | None = None) -> DataFrame:
    """The raw trips feed as a streaming DataFrame of text columns, oldest files first."""
    reader = spark.readStream.schema(BRONZE["trips"]).option("latestFirst", "false")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    return reader.format(fmt).load(source_dir).select(*BRONZE["trips"].fieldNames())


def start_trip_typing(raw_stream: DataFrame, silver_path: str, checkpoint_path: str,
                      available_now: bool = True, interval: str = "10 seconds") -> StreamingQuery:
    """Start appending typed trips to ``silver_path``; progress is kept in ``checkpoint_path``."""
    writer = (silver_trips(raw_stream).writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_path).option("path", silver_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()


def ingest_available_trips(spark: SparkSession, source_dir: str, silver_path: str, checkpoint_path: str,
                           file_glob: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Type every trip file not yet ingested, wait until done, return the silver table."""
    query = start_trip_typing(trip_feed_stream(spark, source_dir, file_glob, fmt), silver_path, checkpoint_path)
    query.awaitTermination()
    return spark.read.schema(SILVER["trips"]).parquet(silver_path)
