"""Refreshes write every layer with the declared schemas, and a rerun changes nothing."""

import threading
from collections import Counter

from ridemart.model import FEEDS, GOLD_TABLES, SCHEMAS
from ridemart.plans import answers, refresh
from ridemart.plans.star import type_feeds
from ridemart.sources.tables import schema_text, table_scan

from .fixture import raw_feeds


def snapshot(spark, root):
    out = {}
    for layer in ("bronze", "silver", "gold"):
        for name in SCHEMAS[layer]:
            df = table_scan(spark, root, layer, name)
            out[(layer, name)] = (schema_text(df.schema), Counter(tuple(r) for r in df.collect()))
    return out


def test_warehouse_refresh_twice_gives_identical_tables(spark, scratch):
    raw = raw_feeds(spark)
    counts = {(r["layer"], r["table_name"]): r["row_count"] for r in refresh.warehouse_refresh(raw, scratch).collect()}
    first = snapshot(spark, scratch)
    refresh.warehouse_refresh(raw, scratch).collect()
    assert snapshot(spark, scratch) == first
    assert len(counts) == 15
    assert all(counts[("bronze", f)] == counts[("silver", f)] for f in FEEDS)
    assert counts[("silver", "trips")] == 7 and counts[("gold", "fact_trips")] == 7
    assert counts[("gold", "dim_dates")] == 11 and counts[("gold", "dim_bikes")] == 4
    for (layer, name), (text, _) in first.items():
        assert text == schema_text(SCHEMAS[layer][name]), (layer, name)
    assert set(GOLD_TABLES) == {n for (layer, n) in first if layer == "gold"}


def test_bronze_keeps_text_as_delivered(spark, scratch):
    raw = raw_feeds(spark)
    refresh.bronze_load(raw, scratch).collect()
    back = Counter(tuple(r) for r in table_scan(spark, scratch, "bronze", "trips").collect())
    assert back == Counter(tuple(r) for r in raw.trips.collect())


REPORTS = [
    "duration_by_weekday", "duration_by_hour", "duration_by_start_station", "duration_by_end_station",
    "duration_by_rider_age", "duration_by_membership", "duration_by_bike_type", "spend_by_month",
    "spend_by_quarter", "spend_by_year", "spend_by_signup_age", "member_spend_by_ride_month",
    "member_spend_by_duration", "member_spend_by_minutes",
]


def test_reports_agree_over_stored_and_feed_built_stars(spark, scratch):
    from ridemart.plans import reports
    from ridemart.plans.star import build_star, read_feeds, type_feeds

    from .conftest import feeds_dir

    silver = type_feeds(read_feeds(spark, feeds_dir("odd")))
    refresh.gold_refresh(silver, scratch)
    stored = refresh.load_star(spark, scratch)
    built = build_star(silver)
    for name in REPORTS:
        a = [tuple(r) for r in getattr(reports, name)(stored).collect()]
        b = [tuple(r) for r in getattr(reports, name)(built).collect()]
        assert Counter(a) == Counter(b), name


def test_archives_to_reports_twice(spark, scratch):
    from ridemart import jobs
    from ridemart.model import GOLD_TABLES
    from ridemart.plans.answers import BY_LABEL

    from .conftest import feeds_dir

    folder = feeds_dir("odd")
    first = {tuple(r) for r in jobs.archive_warehouse_refresh(spark, folder, scratch).collect()}
    tables = {name: Counter(map(str, table_scan(spark, scratch, "gold", name).collect())) for name in GOLD_TABLES}
    plain = {tuple(r)[:2]: r.row_count for r in jobs.warehouse_refresh(spark, folder).collect()}
    loaded = {r.table_name: r.row_count for r in jobs.archive_bronze_load(spark, folder).collect()}
    assert {r[1]: r[2] for r in first if r[0] == "bronze"} == {n: plain["bronze", n] + loaded.get(n, 0) for n in ("trips", "payments", "riders", "stations")}
    assert first == {tuple(r) for r in jobs.archive_warehouse_refresh(spark, folder, scratch).collect()} and len(first) == 15
    assert tables == {name: Counter(map(str, table_scan(spark, scratch, "gold", name).collect())) for name in GOLD_TABLES}
    answers = jobs.warehouse_reports(spark, folder, scratch).collect()
    assert {r.report for r in answers} == {*BY_LABEL, "member_spend_by_ride_month", "member_spend_by_minutes"}
    by_year = spark.read.parquet(f"{scratch}/reports/spend_by_year").collect()
    assert {(r.label, r.value) for r in answers if r.report == "spend_by_year"} == {tuple(r) for r in by_year}


def test_stored_reports_are_written_at_the_same_time(spark, scratch, monkeypatch):
    """Two reports each wait for the other to begin."""
    both = threading.Barrier(2, timeout=60)

    def meeting(report):
        def begin(star):
            both.wait()
            return report(star)
        return begin

    refresh.gold_refresh(type_feeds(raw_feeds(spark)), scratch)
    for name in answers.BY_MEMBER:
        monkeypatch.setattr(answers.reports, name, meeting(getattr(answers.reports, name)))
    assert {row.report for row in answers.store_reports(spark, scratch).select("report").distinct().collect()} == {*answers.BY_LABEL, *answers.BY_MEMBER}
