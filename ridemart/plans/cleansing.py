"""The trips feed made fit for analysis: one row per ride, and rides that can't be used set aside with a reason."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from ridemart.functions.parsing import parse_int, parse_timestamp
from ridemart.model import SILVER, TRIP_TIME_FORMAT
from ridemart.session import checkpoint_root
from ridemart.sources.tables import overwrite_all, scan_tables

#: Spellings of a time that the feed is known to hold.
TIME_SPELLINGS = (TRIP_TIME_FORMAT, "dd/MM/yyyy HH:mm:ss", "yyyy-MM-dd HH:mm:ss")
LAYER, CLEAN, ASIDE = "clean", "trips", "trips_set_aside"
TABLES = {(LAYER, CLEAN): SILVER["trips"], (LAYER, ASIDE): T.StructType([*SILVER["trips"], T.StructField("reason", T.StringType())])}


def _tidy(name: str, letters: str, instead: str) -> Column:
    """Text without outer spaces and with some letters replaced; NULL if nothing is left."""
    return F.nullif(F.translate(F.trim(name), letters, instead), F.lit("")).alias(name)


def _time(name: str) -> Column:
    return F.coalesce(*[parse_timestamp(name, spelling) for spelling in TIME_SPELLINGS]).alias(name)


def cleanse_trips(raw: DataFrame) -> DataFrame:
    """Typed rides of the raw feed, re-sent ones once, with ``reason``: why a ride can't be used, else NULL."""
    lower, upper = string.ascii_lowercase, string.ascii_uppercase
    rides = raw.select(
        "trip_id", _tidy("rideable_type", upper, lower), _time("started_at"), _time("ended_at"), _tidy("start_station_id", lower, upper),
        _tidy("end_station_id", lower, upper), parse_int("rider_id").alias("rider_id")).dropDuplicates(["trip_id"])
    reason = (F.when(F.col("started_at").isNull(), "no start").when(F.col("ended_at").isNull(), "no end")
              .when(F.col("ended_at") <= F.col("started_at"), "not after start"))
    return rides.withColumn("reason", reason)


def store_clean_trips(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Store clean rides as ``clean/trips`` and the others as ``clean/trips_set_aside``; returns both together."""
    checkpoint_root(spark)
    rides = cleanse_trips(raw).checkpoint()  # both tables are filled from it
    clean = rides.where("reason IS NULL").drop("reason")
    overwrite_all([(clean, LAYER, CLEAN), (rides.where("reason IS NOT NULL"), LAYER, ASIDE)], root, schemas=TABLES)
    stored = scan_tables(spark, root, LAYER, (CLEAN, ASIDE))
    return stored[CLEAN].unionByName(stored[ASIDE], allowMissingColumns=True)
