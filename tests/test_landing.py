"""Refreshes from a landing folder end with the tables of one full refresh. All rows are made up."""

import io
import os
import zipfile
from collections import Counter

import pytest

from ridemart.model import BRONZE, FEEDS, GOLD_TABLES, SCHEMAS
from ridemart.plans import landing, refresh
from ridemart.plans.ingest import read_rejected_archives
from ridemart.plans.star import Feeds
from ridemart.sources.tables import table_scan

from .fixture import PAYMENTS, RIDERS, STATIONS, TRIPS

#: Later uploads: an earlier ride and payment, a rider whose rides came first, a second row for a known rider, a first NULL end.
LATER = {
    "trips": [("U1", "bmx", "01/01/2020 00:01", "01/01/2020 00:09", "S1", "S2", "99"), TRIPS[0],
              ("U2", "classic", "03/04/2021 12:10", None, "S1", 'two\nlines, "quoted"\\', "1")],
    "payments": [("9", "2012-05-05", "1.00", "2")],
    "riders": [("99", "Di", "Four", "4 Fir\nRoad", "1999-01-01", "2020-01-01", None, "True"), ("1", "Ada", "One", None, "2000-03-05", "2019-01-10", "2022-01-01", "False")],
    "stations": [("S9", "Late", "1.5", "2.5")],
}
FIRST = {"trips": TRIPS, "payments": PAYMENTS, "riders": RIDERS, "stations": STATIONS}


def csv_text(rows):
    return "".join(",".join('"' + value.replace('"', '""') + '"' if value and set(value) & set(',"\n\r') else value or "" for value in row) + "\n" for row in rows)


def land(folder, name, content):
    os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
    with open(f"{folder}/{name}", "wb") as file:
        file.write(content)


def zipped(feed, rows):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        archive.writestr(f"{feed}.csv", csv_text(rows))
    return out.getvalue()


def tables(spark, root):
    return {(layer, name): Counter(map(tuple, table_scan(spark, root, layer, name).collect())) for layer in SCHEMAS for name in SCHEMAS[layer]}


def full(spark, root, *uploads):
    feeds = {feed: spark.createDataFrame([row for upload in uploads for row in upload.get(feed, [])], BRONZE[feed]) for feed in FEEDS}
    refresh.warehouse_refresh(Feeds(**feeds), root)
    return tables(spark, root)


def test_uploads_one_by_one_equal_a_full_refresh(spark, scratch, monkeypatch):
    folder, root = f"{scratch}/landing", f"{scratch}/warehouse"
    for feed in FEEDS:
        land(folder, f"{feed}/one.csv", csv_text(FIRST[feed]).encode())
    assert landing.refresh_from_landing(spark, folder, root) == 4
    first = tables(spark, root)
    assert first == full(spark, f"{scratch}/first", FIRST)

    for feed in ("trips", "riders", "stations"):
        land(folder, f"drops/{feed}-2.zip", zipped(feed, LATER[feed]))
    land(folder, "payments/two.csv", csv_text(LATER["payments"]).encode())
    land(folder, "broken.zip", zipped("trips", LATER["trips"])[:60])

    class Stopped(Exception):
        """Stands for a refresh that is stopped before its last table is written."""

    write = landing.Change.write

    def stopping(self, df, layer, name, *args, **kwargs):
        if name == "fact_trips":
            raise Stopped
        return write(self, df, layer, name, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(landing.Change, "write", stopping)
        with pytest.raises(Stopped):
            landing.refresh_from_landing(spark, folder, root)
    assert tables(spark, root) == first

    assert landing.refresh_from_landing(spark, folder, root) == 5
    after = tables(spark, root)
    assert after == full(spark, f"{scratch}/both", FIRST, LATER)
    assert [row.archive_name for row in read_rejected_archives(spark, root).collect()] == ["broken.zip"]

    assert landing.refresh_from_landing(spark, folder, root) == 0
    assert tables(spark, root) == after
    assert {name for layer, name in after if layer == "gold"} == {*GOLD_TABLES}


def test_later_rows_alone_are_only_added(spark, scratch):
    """A ride on a known day by a known rider leaves the stored parts of the trip fact as they are."""
    folder, root = f"{scratch}/landing", f"{scratch}/warehouse"
    for feed in FEEDS:
        land(folder, f"{feed}.csv", csv_text(FIRST[feed]).encode())
    landing.refresh_from_landing(spark, folder, root)
    before = landing.Change(spark, root, []).states["gold", "fact_trips"].parts
    land(folder, "trips/next.csv", csv_text([("N1", *TRIPS[0][1:])]).encode())
    assert landing.refresh_from_landing(spark, folder, root) == 1
    assert landing.Change(spark, root, []).states["gold", "fact_trips"].parts[:-1] == before
    assert table_scan(spark, root, "gold", "fact_trips").count() == len(TRIPS) + 1


def test_rides_of_new_riders_are_sought_among_their_ids_only(spark, scratch, capsys):
    rows = [("A", 1), ("B", 5), ("C", None), ("D", 5), ("E", 9), ("F", 7)]
    spark.createDataFrame(rows, "trip_id string, rider_id int").write.parquet(f"{scratch}/trips")
    trips = spark.read.parquet(f"{scratch}/trips")

    def found(*ids):
        riders = spark.createDataFrame([(number,) for number in ids], "rider_id int")
        return landing.rides_of(riders, trips)

    assert sorted(row.trip_id for row in found(5, 9, 5, None).collect()) == ["B", "D", "E"]
    assert found().isEmpty() and found(None).isEmpty() and found(12, 10).isEmpty()
    found(12, 10).explain()
    scan = next(line for line in capsys.readouterr().out.splitlines() if "FileScan" in line)
    assert "GreaterThanOrEqual(rider_id,10)" in scan and "LessThanOrEqual(rider_id,12)" in scan
