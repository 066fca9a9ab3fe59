"""Rides, riders and minutes of each day, kept up to date while trips stream in.

A ride counts once, however often and however late it is sent again. Instead of
holding every ride id in the query's state, each batch is compared with the
stored rides of the months it concerns, and only days that get new rides are
counted again. Rides, report and the number of the batch change in one step,
so a batch that is repeated after a stop changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from ridemart.functions.calendar import date_of, elapsed_minutes
from ridemart.operators.conform import silver_trips
from ridemart.plans.months import month_of, write_months
from ridemart.sources.tables import Change, table_path, table_scan, table_states

RIDES, ACTIVITY, BATCHES = ("live", "rides"), ("live", "daily_activity"), ("ledger", "activity_batches")
RIDES_SCHEMA = T.StructType([
    T.StructField("trip_id", T.StringType()), T.StructField("date", T.DateType()), T.StructField("rider_id", T.IntegerType()),
    T.StructField("minutes", T.IntegerType()), T.StructField("month", T.StringType()),
])
ACTIVITY_SCHEMA = T.StructType([
    T.StructField("date", T.DateType()), T.StructField("rides", T.LongType()), T.StructField("riders", T.LongType()), T.StructField("minutes", T.LongType()),
])
BATCH_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType())])


def count_batch(raw: DataFrame, batch_id: int, root: str) -> None:
    """Add one batch of raw trips to the stored rides and to the report of their days."""
    spark = raw.sparkSession
    change = Change(spark, root, [RIDES, ACTIVITY, BATCHES])
    if change.parts[BATCHES] and not change.scan(*BATCHES).where(F.col("batch_id") >= batch_id).isEmpty():
        return change.commit()
    typed = silver_trips(raw).where("started_at IS NOT NULL")
    rides = typed.select("trip_id", date_of("started_at").alias("date"), "rider_id", elapsed_minutes("started_at", "ended_at").alias("minutes"),
                         F.date_format("started_at", "yyyy-MM").alias("month")).dropDuplicates(["trip_id"])
    months = {row.month for row in rides.select("month").distinct().collect()}
    parts, path = change.parts[RIDES], table_path(change.root, *RIDES)
    same_months = [f"{path}/{part}" for part in parts if month_of(part) in months]  # a ride sent again has the same start
    stored = spark.read.schema(T.StructType(RIDES_SCHEMA.fields[:-1])).parquet(*same_months) if same_months else None
    if stored is not None:
        rides = rides.join(stored.select("trip_id"), "trip_id", "left_anti")
    added = write_months(change, RIDES, rides.select(*RIDES_SCHEMA.fieldNames()), RIDES_SCHEMA, keep=parts).drop("month")
    days = added.select("date").distinct()
    together = added if stored is None else added.unionByName(stored.join(days, "date", "left_semi"))
    report = together.groupBy("date").agg(F.count("*").alias("rides"), F.count_distinct("rider_id").alias("riders"),
                                          F.coalesce(F.sum("minutes"), F.lit(0)).cast("long").alias("minutes"))
    if change.parts[ACTIVITY]:
        report = report.unionByName(change.scan(*ACTIVITY).join(days, "date", "left_anti"))
    change.write(report, *ACTIVITY, ACTIVITY_SCHEMA)
    change.write(spark.createDataFrame([(batch_id,)], BATCH_SCHEMA), *BATCHES, BATCH_SCHEMA)
    change.commit()


def start_counting(raw_stream: DataFrame, root: str, checkpoint_path: str, available_now: bool = True, interval: str = "30 seconds") -> StreamingQuery:
    """Start keeping the report under ``root`` current; a restart with the same checkpoint goes on where it stopped."""
    writer = raw_stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(lambda df, batch_id: count_batch(df, batch_id, root))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """``(date, rides, riders, minutes)`` as of the last batch."""
    return table_scan(spark, root, *ACTIVITY) if ACTIVITY in table_states(spark, root) else spark.createDataFrame([], ACTIVITY_SCHEMA)
