"""Personal data of riders who left long ago disappears from every stored table. All riders are made up."""

import io
import zipfile
from collections import Counter
from pathlib import Path

from ridemart.model import BRONZE, GOLD_TABLES
from ridemart.plans import erasure, refresh
from ridemart.plans.ingest import read_records
from ridemart.sources.tables import table_scan
from ridemart.streaming.archives import ARCHIVE_SCHEMA

from .fixture import raw_feeds

RIDERS = [
    ("1", "Gone", "Goneson", "1 Gone St", "1990-01-01", "2015-01-01", "2018-01-01", "True"),
    (" 1 ", "Gone", "Gonesdottir", "2 Gone St", "1990-01-01", "2018-02-01", "2019-12-31", "True"),
    ("2", "Bea", "Back", "2 Oak Ave", "1990-12-31", "2015-01-01", "2016-06-01", "False"),
    ("2", "Bea", "Back", "2 Oak Ave", "1990-12-31", "2017-01-01", None, "False"),
    ("3", "Eve", "Edge", "3 Elm Rd", "1985-06-15", "2018-06-14", "2020-01-01", "True"),
    ("x", "Noa", "Number", "4 Fir Ln", "1985-06-15", "2010-06-14", "2011-01-01", "True"),
    (None, None, None, None, None, None, None, None),
]
UPLOADED = "1,Gone,Gonezip,9 Gone St,1990-01-01,2015-01-01,2018-01-01,True\n2,Bea,Zip,9 Oak Ave,1990-12-31,2015-01-01,2016-06-01,False\n"


def uploads(spark):
    payload = io.BytesIO()
    with zipfile.ZipFile(payload, "w") as archive:
        archive.writestr("riders.csv", UPLOADED)
    return spark.createDataFrame([("riders.zip", "riders.csv", None, payload.getvalue())], ARCHIVE_SCHEMA)


def rows(frame):
    return Counter(tuple(row) for row in frame.collect())


def holds(spark, root, text):
    """Stored tables in which any value contains the text."""
    files = Path(root).rglob("*.parquet")
    return {"/".join(path.relative_to(root).parts[:2]) for path in files if any(text in str(row) for row in spark.read.parquet(str(path)).collect())}


def test_erases_due_riders_from_every_stored_table(spark, scratch):
    feeds = raw_feeds(spark)
    feeds = type(feeds)(trips=feeds.trips, payments=feeds.payments, stations=feeds.stations,
                        riders=spark.createDataFrame(RIDERS, BRONZE["riders"]))
    refresh.archive_warehouse_refresh(feeds, uploads(spark), scratch)
    facts = {name: rows(table_scan(spark, scratch, "gold", name)) for name in GOLD_TABLES if name != "dim_riders"}
    rider_tables = {"bronze/riders", "silver/riders", "gold/dim_riders", "staging/archive_records"}
    assert holds(spark, scratch, "Gone") == rider_tables

    after = erasure.erase_due_riders(spark, scratch).collect()

    assert holds(spark, scratch, "Gone") == set() and holds(spark, scratch, "Bea") == rider_tables
    assert len(after) == 9
    assert [(r.first, r.last, r.address, r.birthday) for r in after if r.rider_id == 1] == [(None,) * 4] * 3
    assert sorted(str(r.account_end) for r in after if r.rider_id == 1) == ["2018-01-01", "2018-01-01", "2019-12-31"]
    assert Counter(r.first for r in after) == {None: 4, "Bea": 3, "Eve": 1, "Noa": 1}
    assert facts == {name: rows(table_scan(spark, scratch, "gold", name)) for name in facts}
    staged = read_records(spark, scratch).where("record_no = 1").first().fields
    assert staged == ["1", None, None, None, None, "2015-01-01", "2018-01-01", "True"]

    stored = {layer: rows(table_scan(spark, scratch, layer, "riders")) for layer in ("bronze", "silver")}
    assert rows(erasure.erase_due_riders(spark, scratch)) == Counter(map(tuple, after))
    assert stored == {layer: rows(table_scan(spark, scratch, layer, "riders")) for layer in stored}


def test_erases_without_uploaded_archives(spark, scratch):
    refresh.warehouse_refresh(raw_feeds(spark), scratch)
    assert erasure.erase_due_riders(spark, scratch).count() == 3
