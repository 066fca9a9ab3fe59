"""Declared schemas of the warehouse: four feeds and seven gold tables.

Every field is nullable. Bronze schemas are derived from silver: the same
column names in the same order, all text, because the feeds are headerless CSV
files whose fields bind by position.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

FEEDS = ("trips", "payments", "riders", "stations")
DIMENSIONS = ("dim_riders", "dim_stations", "dim_bikes", "dim_dates", "dim_times")
FACTS = ("fact_trips", "fact_payments")
GOLD_TABLES = ("fact_trips", "fact_payments") + DIMENSIONS
LAYERS = ("bronze", "silver", "gold")

MONEY = T.DecimalType(18, 2)

# Day-first wall-clock format of trip start and end times in the trips feed.
TRIP_TIME_FORMAT = "dd/MM/yyyy HH:mm"


_TYPES = {
    "string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType(), "float": T.FloatType(),
    "double": T.DoubleType(), "boolean": T.BooleanType(), "date": T.DateType(), "timestamp": T.TimestampType(),
}


def parse_type(name: str) -> T.DataType:
    """A simple type name such as ``int`` or ``decimal(18,2)`` as a Spark type."""
    name = name.strip().lower()
    match = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", name)
    if match:
        return T.DecimalType(int(match.group(1)), int(match.group(2)))
    return _TYPES[name]


def _schema(spec: str) -> T.StructType:
    """A schema from ``name type, name type, ...``; every field nullable."""
    fields = []
    for part in re.split(r",\s*(?![^()]*\))", spec):
        name, dtype = part.strip().split(None, 1)
        fields.append(T.StructField(name, parse_type(dtype), True))
    return T.StructType(fields)


SILVER = {
    "trips": _schema(
        "trip_id string, rideable_type string, started_at timestamp, ended_at timestamp, "
        "start_station_id string, end_station_id string, rider_id int"
    ),
    "payments": _schema("payment_id int, date date, amount decimal(18,2), rider_id int"),
    "riders": _schema(
        "rider_id int, first string, last string, address string, birthday date, "
        "account_start date, account_end date, is_member boolean"
    ),
    "stations": _schema("station_id string, name string, longitude float, latitude float"),
}


def bronze_schema(feed: str) -> T.StructType:
    """All-text schema of a feed, with the silver column names in file order."""
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in SILVER[feed].fields])


BRONZE = {feed: bronze_schema(feed) for feed in FEEDS}

GOLD = {
    "fact_trips": _schema(
        "trip_id string, rider_id int, bike_id int, start_station_id string, end_station_id string, "
        "started_date_id int, started_time_id int, ended_date_id int, ended_time_id int, "
        "trip_duration int, rider_age int"
    ),
    "fact_payments": _schema("payment_id int, rider_id int, date_id int, amount decimal(18,2)"),
    "dim_riders": SILVER["riders"],
    "dim_stations": SILVER["stations"],
    "dim_bikes": _schema("bike_id int, rideable_type string"),
    "dim_dates": _schema("date_id int, date date"),
    "dim_times": _schema("time_id int, time string"),
}

SCHEMAS = {"bronze": BRONZE, "silver": SILVER, "gold": GOLD}


def declared(layer: str, name: str) -> T.StructType:
    """The declared schema of a stored table."""
    return SCHEMAS[layer][name]
