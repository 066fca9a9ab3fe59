"""Properties that hold on any feeds: totals add up, keys run 1..N, typing keeps rows."""

import decimal

import pytest
from pyspark.sql import functions as F

from ridemart.operators.conform import cast_by_name
from ridemart.plans import reports, spending
from ridemart.plans.star import build_star, read_feeds, type_feeds

from .conftest import feeds_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def silver(spark, request):
    return type_feeds(read_feeds(spark, feeds_dir(request.param)))


@pytest.fixture(scope="module")
def star(silver):
    return build_star(silver)


def cents(value) -> int:
    return int((decimal.Decimal(repr(value)) * 100).to_integral_value()) if value is not None else 0


def test_period_totals_add_up_to_all_payments(silver, star):
    total = cents(spending.payments_grand_total(silver.payments).collect()[0]["total_amount"])
    assert sum(cents(r["amount"]) for r in spending.spend_by_calendar_month(silver.payments).collect()) == total
    assert sum(cents(r["amount"]) for r in spending.spend_by_calendar_quarter(silver.payments).collect()) == total
    assert sum(cents(r["yearly_amount"]) for r in reports.spend_by_year(star).collect()) == total
    assert sum(cents(r["amount"]) for r in spending.rider_lifetime_spend(silver.payments).collect()) == total


def test_quarters_add_up_to_rounded_months(star):
    months = sum(cents(r["avg_monthly_amount"]) for r in reports.spend_by_month(star).collect())
    quarters = sum(cents(r["quarterly_amount"]) for r in reports.spend_by_quarter(star).collect())
    assert months == quarters


def test_numbered_dimensions_run_from_one_without_gaps(star):
    for name, key in (("dim_bikes", "bike_id"), ("dim_dates", "date_id"), ("dim_times", "time_id")):
        ids = sorted(r[0] for r in getattr(star, name).select(key).collect())
        assert ids == list(range(1, len(ids) + 1)), name


def test_typing_keeps_every_row(spark, silver):
    raw = read_feeds(spark, feeds_dir("odd"))
    typed = type_feeds(raw)
    for name in ("trips", "payments", "riders", "stations"):
        assert getattr(raw, name).count() == getattr(typed, name).count()


def test_payment_fact_keeps_every_payment(silver, star):
    assert star.fact_payments.count() == silver.payments.count()


def test_every_fact_date_key_exists_in_the_dimension(star):
    ids = star.dim_dates.select(F.col("date_id").alias("k"))
    fact = star.fact_trips.select(F.col("started_date_id").alias("k")).where("k is not null")
    assert fact.join(ids, "k", "left_anti").count() == 0


def test_cast_by_name_refuses_unknown_columns(spark):
    df = spark.createDataFrame([("1",)], "a string")
    with pytest.raises(ValueError):
        cast_by_name(df, {"b": "int"})
    assert cast_by_name(df, {"a": "int"}).collect()[0][0] == 1
