"""Each data check has a passing and a failing case, and failures are reported, not raised."""

from pyspark.sql import functions as F

from ridemart.model import GOLD, SILVER
from ridemart.operators.checks import (
    check_all_rows, check_equal_counts, check_no_rows, check_row_count, check_schema, check_total,
)
from ridemart.plans import quality
from ridemart.plans.star import build_star, type_feeds

from .fixture import raw_feeds


def result(df):
    return [tuple(r) for r in df.collect()]


def test_schema_check(spark):
    ok = spark.createDataFrame([], GOLD["dim_bikes"])
    assert result(check_schema(spark, "s", ok.schema, GOLD["dim_bikes"]))[0][3] is True
    bad = ok.select("rideable_type", "bike_id")
    row = result(check_schema(spark, "s", bad.schema, GOLD["dim_bikes"]))[0]
    assert row == ("s", "bike_id:int,rideable_type:string", "rideable_type:string,bike_id:int", False)


def test_count_checks(spark):
    df = spark.createDataFrame([(1,), (7,), (None,)], "v int")
    assert result(check_row_count(df, "n", 3)) == [("n", "3", "3", True)]
    assert result(check_row_count(df, "n", 4)) == [("n", "4", "3", False)]
    assert result(check_all_rows(df, "a", F.col("v") < 10)) == [("a", "3", "2", False)]
    assert result(check_all_rows(df.where("v is not null"), "a", F.col("v") < 10)) == [("a", "2", "2", True)]
    assert result(check_no_rows(df, "b", F.col("v") > 5)) == [("b", "0", "1", False)]
    assert result(check_no_rows(df, "b", F.col("v") > 50)) == [("b", "0", "0", True)]
    assert result(check_equal_counts(df, df.limit(2), "c")) == [("c", "3", "2", False)]


def test_total_check(spark):
    df = spark.createDataFrame([(0.1,), (0.2,), (None,)], "v double")
    assert result(check_total(df, "t", "v", "0.30")) == [("t", "0.30", "0.30", True)]
    assert result(check_total(df, "t", "v", "0.31")) == [("t", "0.31", "0.30", False)]
    assert result(check_total(df.where("v is null"), "t", "v", "1.00")) == [("t", "1.00", "NULL", False)]


def test_warehouse_checks_report_every_failure(spark):
    star = build_star(type_feeds(raw_feeds(spark)))
    rows = {r["check_name"]: r for r in quality.warehouse_checks(spark, star).collect()}
    assert len(rows) == 21
    assert all(rows[f"schema_{t}"]["passed"] for t in GOLD)
    assert rows["rows_duration_by_weekday"]["observed"] == "5" and not rows["rows_duration_by_weekday"]["passed"]
    assert rows["duration_by_hour_hours_below_24"]["expected"] == "4"
    assert rows["duration_by_hour_hours_below_24"]["observed"] == "3"
    assert rows["spend_by_quarter_total"]["observed"] == "20.75"
    assert rows["duration_by_rider_age_no_age_below_5"]["passed"]


def test_duplicate_rider_ids(spark):
    rows = [(1, "A", "B", None, None, None, None, True), (1, "A", "B", None, None, None, None, True),
            (2, "C", "D", None, None, None, None, True), (2, "C", "D", None, None, None, None, False),
            (3, "E", "F", None, None, None, None, True), (None, "G", "H", None, None, None, None, None),
            (None, "G", "H", None, None, None, None, None)]
    df = spark.createDataFrame(rows, SILVER["riders"])
    assert result(quality.check_duplicate_rider_ids(df)) == [(1, 2, 1), (2, 2, 2)]


def test_orphan_references(spark):
    silver = type_feeds(raw_feeds(spark))
    got = {r[0]: tuple(r[1:]) for r in result(quality.orphan_trip_references(silver.trips, silver.riders,
                                                                            silver.stations))}
    assert got == {"rider_id": (0, 1, 1), "start_station_id": (0, 1, 1), "end_station_id": (0, 0, 0)}


def test_orphan_references_on_no_trips(spark):
    silver = type_feeds(raw_feeds(spark))
    none = silver.trips.limit(0)
    got = result(quality.orphan_trip_references(none, silver.riders, silver.stations))
    assert got == [("rider_id", 0, 0, 0), ("start_station_id", 0, 0, 0), ("end_station_id", 0, 0, 0)]
