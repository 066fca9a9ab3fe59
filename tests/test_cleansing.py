"""Cleansing of the trips feed on made-up rows with every known spelling."""

import datetime

from ridemart.model import BRONZE
from ridemart.plans import cleansing
from ridemart.sources.tables import table_scan

ROWS = [
    ("A", " Classic_Bike ", "01/03/2021 08:05", "2021-03-01 08:15:30", " sn00001", "SN00002 ", " 7 "),
    ("A", "classic_bike", "01/03/2021 08:05", "2021-03-01 08:15:30", "SN00001", "SN00002", "7"),
    ("B", "  ", "01/03/2021 08:05:09", "01/03/2021 08:05:10", "", None, "guest"),
    ("C", None, "31/02/2021 08:05", "bad", None, None, None),
    ("D", "É_BIKE", "01/03/2021 08:05", "2021-03-01 08:15", None, None, None),
    ("E", "x", "01/03/2021 08:05", "2021-03-01 08:05:00", None, None, None),
]


def test_rides_are_unified_or_set_aside(spark, scratch):
    both = cleansing.store_clean_trips(spark, spark.createDataFrame(ROWS, BRONZE["trips"]), scratch)
    found = {row.trip_id: tuple(row)[1:] for row in both.collect()}
    start = datetime.datetime(2021, 3, 1, 8, 5)
    assert both.count() == len(found)
    assert found == {
        "A": ("classic_bike", start, datetime.datetime(2021, 3, 1, 8, 15, 30), "SN00001", "SN00002", 7, None),
        "B": (None, start.replace(second=9), start.replace(second=10), None, None, None, None),
        "C": (None, None, None, None, None, None, "no start"),
        "D": ("É_bike", start, None, None, None, None, "no end"),
        "E": ("x", start, start, None, None, None, "not after start"),
    }
    assert {row.trip_id for row in table_scan(spark, scratch, "clean", "trips").collect()} == {"A", "B"}
    assert {row.reason for row in table_scan(spark, scratch, "clean", "trips_set_aside").collect()} == {"no start", "no end", "not after start"}


def test_a_feed_without_rows_gives_empty_tables(spark, scratch):
    assert cleansing.store_clean_trips(spark, spark.createDataFrame([], BRONZE["trips"]), scratch).count() == 0
