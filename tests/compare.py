"""Helpers that compare Spark results with DuckDB results as multisets."""

from __future__ import annotations

import datetime
import decimal
import math
import os
from collections import Counter

import duckdb

from ridemart.plans.sql import reference_sql

FEEDS = ("trips", "payments", "riders", "stations")


def duckdb_rows(feeds_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in FEEDS:
        path = os.path.join(feeds_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def reference_rows(feeds_dir: str, name: str):
    return duckdb_rows(feeds_dir, reference_sql(name))


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, datetime.datetime):
        return value.replace(tzinfo=None)
    return value


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def assert_same_rows(spark_df, expected_names, expected_rows):
    assert spark_df.columns == expected_names, (spark_df.columns, expected_names)
    got = normalise(spark_df.collect())
    want = normalise(expected_rows)
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
