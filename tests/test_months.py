"""Months of stored trips are read and replaced on their own. All trips are made up."""

import datetime
import os
from collections import Counter

import pytest

from ridemart.model import SILVER
from ridemart.plans import months
from ridemart.sources.tables import SchemaMismatch


def trip(trip_id, month, minutes=5):
    start = datetime.datetime(*month, 1, 8) if month else None
    return trip_id, "classic", start, start and start + datetime.timedelta(minutes=minutes), "S1", "S2", 1


def frame(spark, rows):
    return spark.createDataFrame(rows, SILVER["trips"])


def files(root):
    return {os.path.join(folder, name) for folder, _, names in os.walk(f"{root}/silver") for name in names if name.endswith(".parquet")}


def test_a_correction_touches_its_months_only(spark, scratch):
    rows = [trip("A", (2021, 6)), trip("B", (2021, 7)), trip("B", (2021, 7)), trip("C", (2021, 8)), trip("C", (2021, 8)), trip("D", None)]
    months.replace_months(frame(spark, rows), scratch)
    assert Counter(map(tuple, months.trips_of_months(spark, scratch).collect())) == Counter(rows)
    other = {path for path in files(scratch) if "2021-07" not in path}
    for _ in range(2):  # delivering the same again changes nothing
        months.replace_months(frame(spark, [trip("B", (2021, 7), 9)]), scratch, ["2021-07", "2022-03"])
        stored = months.trips_of_months(spark, scratch)
        assert stored.columns == SILVER["trips"].fieldNames()
        assert Counter(map(tuple, stored.collect())) == Counter([rows[0], trip("B", (2021, 7), 9), *rows[3:]])
    assert other <= files(scratch)
    july = months.trips_of_months(spark, scratch, ["2021-07"])
    assert all("2021-07" in path for path in july.inputFiles()) and july.count() == 1
    assert months.trips_of_months(spark, scratch, ["1999-01"]).count() == 0


def test_wrong_deliveries_are_refused(spark, scratch):
    rows = [trip("A", (2021, 6))]
    months.replace_months(frame(spark, rows), scratch)
    with pytest.raises(ValueError):
        months.replace_months(frame(spark, [trip("B", (2021, 7))]), scratch, ["2021-06"])
    with pytest.raises(SchemaMismatch):
        months.replace_months(frame(spark, rows).drop("rider_id"), scratch, ["2021-06"])
    assert list(map(tuple, months.trips_of_months(spark, scratch).collect())) == rows
