"""Generic operators on small made-up rows, including NULL keys and repeated keys."""

import datetime
from collections import Counter

from pyspark.sql import functions as F

from ridemart.operators import aggregates, dimensional
from ridemart.plans.star import build_star, type_feeds

from .fixture import raw_feeds


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_lookups_keep_unmatched_and_multiply_repeated_keys(spark):
    fact = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "k int, v string")
    dim = spark.createDataFrame([(1, "x"), (1, "y"), (3, "z")], "k int, name string")
    assert rows(dimensional.lookup_using(fact, dim, "k", dim_rows=3)) == Counter(
        {(1, "a", "x"): 1, (1, "a", "y"): 1, (2, "b", None): 1, (None, "c", None): 1})
    on = dimensional.lookup_on(fact, dim.withColumnRenamed("k", "id"), "k", "id", {"label": "name"})
    assert rows(on) == Counter({(1, "a", "x"): 1, (1, "a", "y"): 1, (2, "b", None): 1, (None, "c", None): 1})


def test_filter_by_dimension_keeps_one_row_per_matching_dimension_row(spark):
    fact = spark.createDataFrame([(1, 10), (2, 20), (None, 30)], "k int, v int")
    dim = spark.createDataFrame([(1, True), (1, True), (2, False), (2, None)], "k int, flag boolean")
    assert rows(dimensional.filter_by_dimension(fact, dim, "k", F.col("flag"))) == Counter({(1, 10): 2})


def test_null_key_spread_never_matches_a_real_key(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), (7, 3), (-2147483648, 4)], "k int, v long")
    keys = [r[0] for r in df.select(dimensional.spread_null_key(F.col("k"), F.col("v"))).collect()]
    assert keys[2:] == [7, -2147483648]
    assert all(k >= 1 << 32 for k in keys[:2])


def test_surrogate_keys_and_unions(spark):
    df = spark.createDataFrame([("b", "a"), (None, "b"), ("c", None)], "x string, y string")
    values = dimensional.union_columns(df, ["x", "y"], "v")
    assert sorted(tuple(r) for r in dimensional.surrogate_keys(values, "v", "id").collect()) == [
        (1, None), (2, "a"), (3, "b"), (4, "c")]
    dates = spark.createDataFrame([(datetime.date(2021, 1, 2),)], "d date")
    texts = spark.createDataFrame([("2021-01-02",), ("2021-01-03",)], "t string")
    union = dimensional.union_tables([dates, texts], "date", "date")
    assert sorted(r[0] for r in union.collect()) == [datetime.date(2021, 1, 2), datetime.date(2021, 1, 3)]


def test_standalone_dimension_builders_match_the_one_scan_build(spark):
    silver = type_feeds(raw_feeds(spark))
    star = build_star(silver)
    assert rows(dimensional.dim_bikes(silver.trips)) == rows(star.dim_bikes)
    assert rows(dimensional.dim_dates(silver.trips, silver.payments)) == rows(star.dim_dates)
    assert rows(dimensional.dim_times(silver.trips)) == rows(star.dim_times)


def test_group_aggregates(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 5), (None, None), ("b", None)], "k string, m int")
    assert rows(aggregates.group_avg(df, "k", "m")) == Counter({("a", 1.5): 1, (None, 5.0): 1, ("b", None): 1})
    assert rows(aggregates.group_sum(df, "k", "m")) == Counter({("a", 3): 1, (None, 5): 1, ("b", None): 1})
    assert rows(aggregates.grand_total(df, "m")) == Counter({(8,): 1})
    counted = df.agg(aggregates.count_rows(), aggregates.count_rows(F.col("m") > 1)).collect()[0]
    assert tuple(counted) == (5, 2)
    assert [r[0] for r in aggregates.sort_by(df, "k").collect()][:2] == [None, None]
