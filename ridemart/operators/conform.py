"""Typing of the raw feeds (bronze text to silver types).

Typing is a single projection per table: it keeps every row and every column,
trims and deduplicates nothing, and turns text that does not parse into NULL.
It needs no shuffle, so it scales with the number of input splits.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, functions as F, types as T

from ridemart.functions.parsing import parse_by_type
from ridemart.model import SILVER, TRIP_TIME_FORMAT, parse_type


def cast_by_position(df: DataFrame, schema: T.StructType, timestamp_pattern: str = TRIP_TIME_FORMAT) -> DataFrame:
    """Convert column i to the type of field i; the input column names are kept."""
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"expected {len(schema.fields)} columns, got {len(df.columns)}")
    return df.select(*[
        parse_by_type(F.col(name), field.dataType, timestamp_pattern).alias(name)
        for name, field in zip(df.columns, schema.fields)
    ])


def cast_by_name(df: DataFrame, types: Mapping[str, T.DataType | str],
                 timestamp_pattern: str = TRIP_TIME_FORMAT) -> DataFrame:
    """Convert the named columns to their types; other columns and the order stay."""
    resolved = {name: (parse_type(t) if isinstance(t, str) else t) for name, t in types.items()}
    unknown = set(resolved) - set(df.columns)
    if unknown:
        raise ValueError(f"unknown columns: {sorted(unknown)}")
    return df.select(*[
        parse_by_type(F.col(name), resolved[name], timestamp_pattern).alias(name) if name in resolved else F.col(name)
        for name in df.columns
    ])


def type_feed(bronze: DataFrame, feed: str, timestamp_pattern: str = TRIP_TIME_FORMAT) -> DataFrame:
    """Silver table of a feed: the bronze rows cast by position to the declared schema."""
    schema = SILVER[feed]
    typed = cast_by_position(bronze, schema, timestamp_pattern)
    return typed.toDF(*[f.name for f in schema.fields])


def silver_trips(bronze: DataFrame, timestamp_pattern: str = TRIP_TIME_FORMAT) -> DataFrame:
    """Typed trips: day-first start and end times, integer rider id."""
    return type_feed(bronze, "trips", timestamp_pattern)


def silver_payments(bronze: DataFrame) -> DataFrame:
    """Typed payments: integer ids, ISO date, amount as decimal(18,2)."""
    return type_feed(bronze, "payments")


def silver_riders(bronze: DataFrame) -> DataFrame:
    """Typed riders: integer id, three ISO dates, membership flag."""
    return type_feed(bronze, "riders")


def silver_stations(bronze: DataFrame) -> DataFrame:
    """Typed stations: coordinates as 32-bit floats."""
    return type_feed(bronze, "stations")


SILVER_TYPERS = {
    "trips": silver_trips,
    "payments": silver_payments,
    "riders": silver_riders,
    "stations": silver_stations,
}


def parse_rejects(bronze: DataFrame, feed: str, columns: Iterable[str], key: str,
                  timestamp_pattern: str = TRIP_TIME_FORMAT) -> DataFrame:
    """Raw values that typing turns into NULL: one row per (input row, column).

    A side report next to the silver table; rows that type cleanly give nothing.
    Built with ``stack`` in one pass over the input, so no shuffle is needed.
    """
    schema = SILVER[feed]
    types = {f.name: f.dataType for f in schema.fields}
    columns = list(columns)
    pairs = []
    for name in columns:
        raw = F.col(name)
        rejected = raw.isNotNull() & parse_by_type(raw, types[name], timestamp_pattern).isNull()
        pairs.append(F.when(rejected, raw))
    stacked = bronze.select(
        F.col(key),
        F.inline(F.array(*[
            F.struct(F.lit(name).alias("column"), value.alias("value")) for name, value in zip(columns, pairs)
        ])),
    )
    return stacked.where(F.col("value").isNotNull()).select(key, "column", "value")
