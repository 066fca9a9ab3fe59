"""File round trips: headerless CSV, zipped CSV archives and stored tables."""

import io
import os
import zipfile

import pytest
from pyspark.sql import functions as F

from ridemart.model import BRONZE, SILVER
from ridemart.sources.archives import archive_records, zip_csv_ingest
from ridemart.sources.delimited import csv_scan, csv_write
from ridemart.sources.tables import SchemaMismatch, table_overwrite, table_reset, table_scan

COLUMNS = BRONZE["trips"].fieldNames()


def test_csv_scan_binds_by_position(spark, scratch):
    path = os.path.join(scratch, "trips.csv")
    # Made-up rides, one per edge case of the file format.
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write('T1,classic,"01/03/2021, 08:05",x,S1,S2,1\n')      # quoted comma
        fh.write('T2,"say ""hi""",a,b,S1,S2,2\n')                 # doubled quotes
        fh.write('T3,,a\n')                                        # short record, empty field
        fh.write('T4,a,b,c,d,e,f,extra,more\n')                    # long record
        fh.write('T5, spaced ,a,b,c,d,e\r\n')                      # spaces kept, CRLF
    got = sorted(tuple(r) for r in csv_scan(spark, path, COLUMNS).collect())
    assert got == [
        ("T1", "classic", "01/03/2021, 08:05", "x", "S1", "S2", "1"),
        ("T2", 'say "hi"', "a", "b", "S1", "S2", "2"),
        ("T3", None, "a", None, None, None, None),
        ("T4", "a", "b", "c", "d", "e", "f"),
        ("T5", " spaced ", "a", "b", "c", "d", "e"),
    ]


def test_csv_write_then_scan_round_trips(spark, scratch):
    rows = [("T1", 'a,"b"', " x ", None, "S1", "", "7"), ("T2", None, None, None, None, None, None)]  # made up
    df = spark.createDataFrame(rows, BRONZE["trips"])
    back = sorted(tuple(r) for r in csv_scan(spark, csv_write(df, os.path.join(scratch, "out")), COLUMNS).collect())
    assert back == [("T1", 'a,"b"', " x ", None, "S1", None, "7"), ("T2",) + (None,) * 6]


def _zip(entry, text, crlf=False):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        zf.writestr(entry, text.replace("\n", "\r\n") if crlf else text)
    return buf.getvalue()


@pytest.fixture
def archives(spark):
    # Made-up uploads: a plain archive, one with CRLF lines, blank lines and ragged records,
    # one of another feed, and a truncated upload that is not a zip file.
    good = _zip("trips.csv", 'A1,classic,01/03/2021 08:05,01/03/2021 08:15,S1,S2,1\nA2,"x, ""y""",,,S1,S2,2\n')
    ragged = _zip("trips.csv", "B1,classic\n\nB2,a,b,c,d,e,f,g\n\n", crlf=True)
    other = _zip("payments.csv", "1,2021-01-01,9.00,1\n")
    rows = [("good.zip", "trips.csv", good), ("ragged.zip", "trips.csv", ragged),
            ("other.zip", "payments.csv", other), ("broken.zip", None, good[:40])]
    return spark.createDataFrame(rows, "archive_name string, entry_name string, payload binary")


def test_zip_csv_ingest_reads_records_of_one_feed(spark, archives):
    got = sorted(tuple(r) for r in zip_csv_ingest(archives, "trips", COLUMNS).collect())
    assert got == [
        ("good.zip", "A1", "classic", "01/03/2021 08:05", "01/03/2021 08:15", "S1", "S2", "1"),
        ("good.zip", "A2", 'x, "y"', None, None, "S1", "S2", "2"),
        ("ragged.zip", "B1", "classic", None, None, None, None, None),
        ("ragged.zip", "B2", "a", "b", "c", "d", "e", "f"),
    ]


def test_unreadable_archives_are_marked(spark, archives):
    marks = {r["archive_name"]: r["readable"] for r in archive_records(archives).select("archive_name", "readable")
             .distinct().collect()}
    assert marks == {"good.zip": True, "ragged.zip": True, "other.zip": True, "broken.zip": False}


def test_overwrite_refuses_other_schema_and_keeps_rows(spark, scratch):
    schema = SILVER["payments"]
    first = spark.createDataFrame([(1, None, None, 5)], schema)
    table_overwrite(first, scratch, "silver", "payments")
    wrong = first.select("rider_id", "payment_id", "date", "amount")
    with pytest.raises(SchemaMismatch):
        table_overwrite(wrong, scratch, "silver", "payments")
    with pytest.raises(SchemaMismatch):
        table_overwrite(first.withColumn("amount", F.col("amount").cast("double")), scratch, "silver", "payments")
    back = table_scan(spark, scratch, "silver", "payments")
    assert [tuple(r) for r in back.collect()] == [(1, None, None, 5)]
    assert back.schema.simpleString() == schema.simpleString()


def test_reset_leaves_typed_empty_table(spark, scratch):
    table_reset(spark, scratch, "gold", "dim_dates")
    back = table_scan(spark, scratch, "gold", "dim_dates")
    assert back.count() == 0 and back.columns == ["date_id", "date"]


def test_archive_bronze_load_writes_each_feed_and_lists_rejects(spark, scratch):
    from ridemart.plans.ingest import archive_bronze_load, read_rejected_archives

    # Made-up uploads: two trips drops, one riders drop with a quoted address, an upload
    # whose entry names no known feed, and a truncated one.
    rows = [
        ("t1.zip", "trips.csv", _zip("trips.csv", "A,classic,x,y,S1,S2,1\n")),
        ("t2.zip", "trips.csv", _zip("trips.csv", "B,classic,x,y,S1,S2,2\r\nC,docked\r\n")),
        ("r1.zip", "riders.csv", _zip("riders.csv", '7,Ann,Lee,"1 Main St, Unit 2",2000-01-01,2020-01-01,,True\n')),
        ("x1.zip", "notes.csv", _zip("notes.csv", "hello\n")),
        ("bad.zip", None, b"PK\x03\x04 truncated"),
    ]
    archives = spark.createDataFrame(rows, "archive_name string, entry_name string, payload binary")
    counts = {r["table_name"]: r["row_count"] for r in archive_bronze_load(archives, scratch).collect()}
    assert counts == {"trips": 3, "riders": 1}
    riders = [tuple(r) for r in table_scan(spark, scratch, "bronze", "riders").collect()]
    assert riders == [("7", "Ann", "Lee", "1 Main St, Unit 2", "2000-01-01", "2020-01-01", None, "True")]
    rejected = {r["archive_name"]: r["reason"] for r in read_rejected_archives(spark, scratch).collect()}
    assert set(rejected) == {"x1.zip", "bad.zip"}


def test_very_long_fields_are_kept_whole(spark):
    text = "x" * 200_000   # made up: one address far longer than any real one
    payload = _zip("riders.csv", f'1,A,B,"{text}",2000-01-01,2020-01-01,,True\n')
    archives = spark.createDataFrame([("long.zip", "riders.csv", payload)],
                                     "archive_name string, entry_name string, payload binary")
    got = zip_csv_ingest(archives, "riders", BRONZE["riders"].fieldNames()).collect()
    assert len(got) == 1 and got[0]["address"] == text


def test_damaged_archives_add_no_rows_and_stop_nothing(spark, scratch):
    """Uploads made up for the test: a wrong checksum, a damaged block and an empty file beside a good one."""
    import io
    import zipfile

    from ridemart.plans.ingest import archive_bronze_load, read_rejected_archives

    def packed(name, text):
        out = io.BytesIO()
        with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as archive:
            archive.writestr(name, text)
        return out.getvalue()

    lines = "".join(f"A{k},classic,,,S{k % 977},S{k % 991},{k}\n" for k in range(40_000))
    good = packed("trips.csv", lines)
    checksum = zipfile.ZipFile(io.BytesIO(good)).infolist()[0].CRC.to_bytes(4, "little")
    damaged = bytearray(good)
    damaged[len(good) // 2:len(good) // 2 + 40] = bytes(40)
    rows = [("good.zip", "trips.csv", good), ("checksum.zip", "trips.csv", good.replace(checksum, b"\0\1\2\3")),
            ("block.zip", "trips.csv", bytes(damaged)), ("empty.zip", "riders.csv", packed("riders.csv", ""))]
    uploads = spark.createDataFrame(rows, "archive_name string, entry_name string, payload binary")
    assert {tuple(r) for r in archive_bronze_load(uploads, scratch).collect()} == {("trips", 40_000), ("riders", 0)}
    assert {r.archive_name for r in read_rejected_archives(spark, scratch).collect()} == {"checksum.zip", "block.zip"}


class Stopped(Exception):
    """Raised by the tests in place of a step of a write."""


@pytest.mark.parametrize("step", ["write", "note", "erase"])
def test_a_stopped_overwrite_leaves_whole_tables(spark, scratch, monkeypatch, step):
    """Writes of made-up payments are stopped while rows are written, before the change is noted, and before old rows are erased."""
    from ridemart.sources import tables

    def payments(k):
        return spark.createDataFrame([(k, None, None, k)] * 3, SILVER["payments"])

    def stored(name="payments"):
        return [row.payment_id for row in table_scan(spark, scratch, "silver", name).collect()]

    tables.overwrite_all([(payments(1), "silver", "payments"), (payments(1), "silver", "copies")], scratch,
                         schemas={("silver", "copies"): SILVER["payments"]})
    with monkeypatch.context() as patch:
        if step == "write":
            broken = payments(2).withColumn("payment_id", F.when(F.col("payment_id") < 3, F.raise_error(F.lit("stop")).cast("int")))
            with pytest.raises(Exception, match="stop"):
                table_overwrite(broken, scratch, "silver", "payments")
        else:
            plain, notes = tables.Change._note, []

            def note(self, states):
                notes.append(states)
                if step == "note" and len(notes) == 2:
                    raise Stopped
                plain(self, states)

            def erase(self, parts):
                if parts:
                    raise Stopped

            patch.setattr(tables.Change, "_note", note)
            if step == "erase":
                patch.setattr(tables.Change, "_erase", erase)
            with pytest.raises(Stopped):
                table_overwrite(payments(2), scratch, "silver", "payments")
    assert stored() == [2 if step == "erase" else 1] * 3 and stored("copies") == [1] * 3
    table_overwrite(payments(4), scratch, "silver", "payments")
    assert stored() == [4] * 3 and stored("copies") == [1] * 3
    # Nothing but the current rows is left on disk.
    files = [os.path.join(folder, name) for folder, _, names in os.walk(os.path.join(scratch, "silver", "payments")) for name in names if name.endswith(".parquet")]
    left = [row.asDict().get("payment_id") for file in files for row in spark.read.parquet(file).collect()]
    assert left == [4] * 3


def test_only_line_feeds_end_records(spark):
    """A made-up archive with lone carriage returns, and line breaks of both kinds inside quotes."""
    text = 'A,cla\rssic,x\r\nB,"two\r\nlines","one\nmore\r"\n\r\n\nC,\r'
    archives = spark.createDataFrame([("a.zip", "trips.csv", _zip("trips.csv", text))], "archive_name string, entry_name string, payload binary")
    got = sorted(tuple(row)[1:4] for row in zip_csv_ingest(archives, "trips", COLUMNS).collect())
    assert got == [("A", "cla\rssic", "x"), ("B", "two\r\nlines", "one\nmore\r"), ("C", "\r", None)]
