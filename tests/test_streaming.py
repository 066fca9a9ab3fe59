"""Streaming ingest survives stops and restarts: each input row or archive lands once."""

import datetime
import io
import os
import zipfile
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ridemart import jobs
from ridemart.model import BRONZE
from ridemart.operators.conform import silver_trips
from ridemart.streaming import archives as stream_archives
from ridemart.streaming import trips as stream_trips

from .fixture import TRIPS


def test_trip_stream_resumes_without_loss_or_repeat(spark, scratch):
    landing, silver, checkpoint = (os.path.join(scratch, p) for p in ("landing", "silver", "checkpoint"))
    batches = [TRIPS[:3], TRIPS[3:5] + [TRIPS[0]], TRIPS[5:]]   # a repeated row arrives in the second file
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, BRONZE["trips"]).coalesce(1).write.parquet(os.path.join(landing, f"drop={i}"))
        if i == 1:
            # a stopped run: one micro-batch, then stop before the rest is read
            query = stream_trips.start_trip_typing(
                stream_trips.trip_feed_stream(spark, landing, files_per_batch=1), silver, checkpoint,
                available_now=False, interval="1 second")
            query.processAllAvailable()
            query.stop()
    final = stream_trips.ingest_available_trips(spark, landing, silver, checkpoint)
    every = spark.createDataFrame([r for b in batches for r in b], BRONZE["trips"])
    assert Counter(tuple(r) for r in final.collect()) == Counter(tuple(r) for r in silver_trips(every).collect())
    again = stream_trips.ingest_available_trips(spark, landing, silver, checkpoint)
    assert again.count() == len(TRIPS) + 1


def _zip(entry, text):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        zf.writestr(entry, text)
    return buf.getvalue()


def test_archive_stream_loads_each_archive_once(spark, scratch):
    landing, root = os.path.join(scratch, "uploads"), os.path.join(scratch, "warehouse")
    checkpoint = os.path.join(scratch, "checkpoint")
    schema = stream_archives.ARCHIVE_SCHEMA
    # Made-up uploads; the third file re-uploads an archive name already loaded.
    drops = [
        [("t1.zip", "trips.csv", None, _zip("trips.csv", "A,classic,x,y,S1,S2,1\nB,classic,x,y,S1,S2,2\n"))],
        [("p1.zip", "payments.csv", None, _zip("payments.csv", "1,2021-01-01,9.00,1\n")),
         ("bad.zip", None, None, b"PK\x03\x04 truncated")],
        [("t1.zip", "trips.csv", None, _zip("trips.csv", "C,classic,x,y,S1,S2,3\n")),
         ("t2.zip", "trips.csv", None, _zip("trips.csv", "D,classic,x,y,S1,S2,4\n"))],
    ]
    for i, rows in enumerate(drops):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(landing, f"drop={i}"))
        query = stream_archives.start_archive_loading(
            stream_archives.archive_upload_stream(spark, landing, files_per_batch=1), root, checkpoint)
        query.awaitTermination()
    counts = {r["table_name"]: r["row_count"] for r in stream_archives.bronze_feed_counts(spark, root).collect()}
    assert counts == {"trips": 3, "payments": 1}
    trips = sorted(r["trip_id"] for r in stream_archives.read_stream_bronze(spark, root, "trips").collect())
    assert trips == ["A", "B", "D"]
    ledger = stream_archives.read_ledger(spark, root)
    assert ledger.where("not readable").select("archive_name").collect()[0][0] == "bad.zip"


def test_trip_stream_reads_csv_landing_files(spark, scratch):
    from ridemart.sources.delimited import csv_write

    landing = os.path.join(scratch, "csv-landing")
    for i, rows in enumerate([TRIPS[:4], TRIPS[4:]]):
        csv_write(spark.createDataFrame(rows, BRONZE["trips"]).coalesce(1), os.path.join(landing, f"part{i}"))
    final = stream_trips.ingest_available_trips(spark, landing + "/*", os.path.join(scratch, "silver"),
                                                os.path.join(scratch, "checkpoint"), fmt="csv")
    expected = silver_trips(spark.createDataFrame(TRIPS, BRONZE["trips"]))
    assert Counter(tuple(r) for r in final.collect()) == Counter(tuple(r) for r in expected.collect())


def test_daily_activity_ignores_copies_stops_and_order(spark, scratch, monkeypatch):
    """Made-up rides arrive in four files: copies far apart, a late ride, and a batch that is stopped and repeated."""
    from ridemart.streaming import activity
    from ridemart.streaming.trips import trip_feed_stream

    def ride(trip_id, start, end, rider):
        return trip_id, "classic", start, end, "S1", "S2", rider

    a, b = ride("A", "01/07/2021 08:00", "01/07/2021 08:10", "1"), ride("B", "01/07/2021 09:00", None, None)
    late, other = ride("C", "01/07/2021 10:00", "01/07/2021 09:50", "1"), ride("D", "02/08/2021 10:00", "02/08/2021 11:00", "x")
    landing, root = f"{scratch}/landing", f"{scratch}/live"

    def run():
        activity.start_counting(trip_feed_stream(spark, landing, files_per_batch=1), root, f"{scratch}/checkpoint").awaitTermination()

    for number, rows in enumerate([[a, a, b], [other, a, ride("E", "bad", None, "1")], [late, b, other]]):
        spark.createDataFrame(rows, BRONZE["trips"]).coalesce(1).write.parquet(f"{landing}/drop={number}")
        if number == 1:
            with monkeypatch.context() as patch:
                patch.setattr(activity.Change, "commit", lambda self: 1 / 0)
                with pytest.raises(Exception):
                    run()
        run()
    activity.count_batch(spark.createDataFrame([late], BRONZE["trips"]), 0, root)  # a batch from before changes nothing
    day = datetime.date
    assert {tuple(row) for row in activity.daily_activity(spark, root).collect()} == {(day(2021, 7, 1), 3, 1, 0), (day(2021, 8, 2), 1, 0, 60)}


def test_feeds_stream_from_a_file_and_from_a_folder_of_files(spark, scratch):
    """Made-up trips and one made-up upload, each stored as several files in a folder and as a single file."""
    trips = spark.createDataFrame(TRIPS, BRONZE["trips"])
    uploads = spark.createDataFrame([("t1.zip", "trips.csv", None, _zip("trips.csv", "A,classic,x,y,S1,S2,1\n"))], stream_archives.ARCHIVE_SCHEMA)
    folder, single = f"{scratch}/folder", f"{scratch}/single"
    os.makedirs(single)
    for name, df in (("trips", trips), ("feed_archives", uploads)):
        df.repartition(3).write.parquet(f"{folder}/{name}.parquet")
        pq.write_table(df.toArrow(), f"{single}/{name}.parquet")
    for feeds in (folder, single):
        assert Counter(map(tuple, jobs.trip_feed_stream_ingest(spark, feeds).collect())) == Counter(map(tuple, silver_trips(trips).collect()))
        assert not jobs.live_daily_activity(spark, feeds).isEmpty()
        assert [tuple(row) for row in jobs.archive_stream_ingest(spark, feeds).collect()] == [("trips", 1)]
    os.makedirs(f"{scratch}/nothing")
    none = stream_trips.ingest_available_trips(spark, f"{scratch}/nothing", f"{scratch}/silver", f"{scratch}/checkpoint")
    assert none.schema == silver_trips(trips).schema and none.isEmpty()
