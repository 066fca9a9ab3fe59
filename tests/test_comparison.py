"""Comparing and auditing stored warehouses. All rows are made up."""

from collections import Counter

from ridemart.model import BRONZE, GOLD, SCHEMAS
from ridemart.plans import comparison, refresh
from ridemart.sources.tables import overwrite_all, table_overwrite, table_scan

from .fixture import raw_feeds


def changes(spark, old, new):
    return {(row.layer, row.table_name): tuple(row)[2:] for row in comparison.compare_warehouses(spark, old, new).collect()}


def test_one_changed_cent_and_one_repeated_row_are_found(spark, scratch):
    old, new = f"{scratch}/old", f"{scratch}/new"
    feeds = raw_feeds(spark)
    refresh.warehouse_refresh(feeds, old)
    rows = [tuple(row) for row in feeds.payments.collect()]
    feeds.payments = spark.createDataFrame([(*rows[0][:2], "9.01", rows[0][3]), rows[1], rows[1], *rows[1:]], BRONZE["payments"])
    refresh.warehouse_refresh(feeds, new)
    found = changes(spark, old, new)
    assert len(found) == sum(map(len, SCHEMAS.values())) == 15
    changed = {("bronze", "payments"), ("silver", "payments"), ("gold", "fact_payments")}
    assert {table: counts for table, counts in found.items() if table in changed} == dict.fromkeys(changed, (5, 7, 1, 3))
    assert all(removed == added == 0 and before == after for table, (before, after, removed, added) in found.items() if table not in changed)
    assert changes(spark, new, old) == {table: (after, before, added, removed) for table, (before, after, removed, added) in found.items()}


def test_rows_are_compared_without_moving_their_texts(spark, capsys):
    rows = [("a", None, 1), (None, "a", 1), ("", None, 1), (None, None, 1), (None, None, 1), ("a", "", None)]
    old, new = (spark.createDataFrame(part, "left string, right string, number int") for part in (rows[:4], rows[1:]))
    compared = comparison.changed_rows(old, new)
    assert tuple(compared.first()) == (4, 5, 1, 2)
    compared.explain()
    shuffles = [line for line in capsys.readouterr().out.splitlines() if "hashpartitioning" in line]
    assert shuffles and not any(name in line for line in shuffles for name in ("left#", "right#", "number#"))


def test_key_audit_equals_plain_counting(spark, scratch):
    refresh.gold_refresh(refresh.Feeds(**{name: refresh.conform.SILVER_TYPERS[name](df) for name, df in raw_feeds(spark).items()}), scratch)
    riders = [tuple(row) for row in table_scan(spark, scratch, "gold", "dim_riders").collect()]
    fact = table_scan(spark, scratch, "gold", "fact_trips").collect()
    broken = [*map(tuple, fact), (None, 77, 900, " S1", None, 1, 2, 3, 900, 5, 6), tuple(fact[0])]
    overwrite_all([(spark.createDataFrame([*riders, riders[0], (None, *riders[0][1:])], GOLD["dim_riders"]), "gold", "dim_riders"),
                   (spark.createDataFrame(broken, GOLD["fact_trips"]), "gold", "fact_trips")], scratch)
    table_overwrite(spark.createDataFrame([], GOLD["dim_times"]), scratch, "gold", "dim_times")

    tables = {name: table_scan(spark, scratch, "gold", name).collect() for name in GOLD}
    want = set()
    for name, key in comparison.OWN_KEYS.items():
        values = Counter(row[key] for row in tables[name] if row[key] is not None)
        want.add((name, key, len(tables[name]) - values.total(), sum(n for n in values.values() if n > 1), None))
    for (name, column), dimension in comparison.REFERENCES.items():
        known = {row[comparison.OWN_KEYS[dimension]] for row in tables[dimension]}
        values = [row[column] for row in tables[name]]
        want.add((name, column, values.count(None), None, sum(value is not None and value not in known for value in values)))
    got = comparison.audit_keys(spark, scratch)
    assert got.columns == ["table_name", "column_name", "null_rows", "repeated_rows", "unmatched_rows"]
    # rider_id is both the key of a dimension and a reference of two facts
    assert got.count() == len(want) == 17 and {tuple(row) for row in got.collect()} == want


def test_key_audit_reads_each_fact_once(spark, scratch, capsys):
    refresh.gold_refresh(refresh.Feeds(**{name: refresh.conform.SILVER_TYPERS[name](df) for name, df in raw_feeds(spark).items()}), scratch)
    comparison.audit_keys(spark, scratch).explain()
    scans = [line for line in capsys.readouterr().out.splitlines() if "FileScan" in line]
    assert sum("trip_id#" in line for line in scans) == sum("payment_id#" in line for line in scans) == 1


def test_key_audit_of_empty_tables_counts_nothing(spark, scratch):
    refresh.warehouse_reset(spark, scratch)
    rows = comparison.audit_keys(spark, scratch).collect()
    assert len(rows) == 17 and all(row.null_rows == 0 and {row.repeated_rows, row.unmatched_rows} == {0, None} for row in rows)
