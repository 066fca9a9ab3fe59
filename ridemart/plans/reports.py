"""Business reports over the gold tables.

Ride-time reports give the mean ride minutes per label; spending reports sum
or average payment amounts. Each fact is first reduced to per-key sums, then
labelled through its (small) dimension, then grouped again, so the join and
the final aggregation handle one row per distinct key instead of one row per
ride. Results are sorted by their first column, NULL first, as text where the
label is text (so weekdays sort Fri, Mon, Sat, ...).

Reports name the fact columns and natural values they use (see ``Star``),
so a report built from the feeds skips the dimension lookups it does not need.

The member reports keep the arithmetic the business has always reported:
rides are counted per member and month and multiplied by the member's
lifetime payments, computed from per-rider aggregates rather than by pairing
every ride with every payment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from ridemart.functions.calendar import age_by_year, calendar_label, elapsed_minutes, range_bucket, text_prefix
from ridemart.functions.numeric import half_up_ratio
from ridemart.operators.aggregates import avg_of_totals_cents, mean_of_sums, sort_by
from ridemart.plans.star import Star

MONEY_WIDE = T.DecimalType(38, 2)


def _double(c) -> F.Column:
    return c.cast(T.DoubleType())


# ---------------------------------------------------------------- ride time

def _mean_minutes(star: Star, column: str, key: F.Column, label_name: str, label: F.Column | None = None,
                  dim: DataFrame | None = None, dim_key: str | None = None) -> DataFrame:
    """Mean ride minutes by a label of the trips, or of the dimension rows that the key finds."""
    sums = star.trip_sums(column, __key=key)
    return mean_of_sums(sums, F.col("__key") if label is None else label, label_name, dim, dim_key)


def duration_by_weekday(star: Star) -> DataFrame:
    """Mean ride minutes by three-letter weekday of the start date."""
    return _mean_minutes(star, "start_date", calendar_label("start_date", "E"), "day_of_week")


def duration_by_hour(star: Star) -> DataFrame:
    """Mean ride minutes by start hour, ``00`` to ``23``."""
    return _mean_minutes(star, "start_time", text_prefix("start_time", 2), "trip_start_time")


def duration_by_start_station(star: Star) -> DataFrame:
    """Mean ride minutes by start station name; ids sharing a name merge."""
    return _mean_minutes(star, "start_station_id", F.col("start_station_id"), "trip_start_station", F.col("name"),
                         star.dim_stations, "station_id")


def duration_by_end_station(star: Star) -> DataFrame:
    """Mean ride minutes by end station name; ids sharing a name merge."""
    return _mean_minutes(star, "end_station_id", F.col("end_station_id"), "trip_end_station", F.col("name"),
                         star.dim_stations, "station_id")


def duration_by_rider_age(star: Star) -> DataFrame:
    """Mean ride minutes by the rider's age on the ride date."""
    sums = star.trip_sums("start_date", by_age=True).withColumnRenamed("rider_age", "__key")
    return mean_of_sums(sums, F.col("__key"), "rider_age")


def duration_by_membership(star: Star) -> DataFrame:
    """Mean ride minutes by the rider's current membership flag (NULL, false, true)."""
    return _mean_minutes(star, "rider_id", F.col("rider_id"), "is_member", F.col("is_member"), star.dim_riders, "rider_id")


def duration_by_bike_type(star: Star) -> DataFrame:
    """Mean ride minutes by exact bike type text."""
    return _mean_minutes(star, "rideable_type", F.col("rideable_type"), "rideable_type")


# ---------------------------------------------------------------- spending

def _payments_by_date(star: Star) -> DataFrame:
    """Payment totals per payment date: ``(date, total)``."""
    return star.payments("date", "amount").groupBy("date").agg(F.sum("amount").alias("total"))


def _seasonal_month_cents(star: Star) -> DataFrame:
    """``(month, cents)``: mean over years of the monthly totals, in whole cents."""
    by_date = _payments_by_date(star)
    label = calendar_label("date", "MM-yyyy").alias("__label")
    return avg_of_totals_cents(by_date, [label], text_prefix("__label", 2), "month", "total")


def spend_by_month(star: Star) -> DataFrame:
    """Seasonal mean of monthly payment totals per calendar month ``01``..``12``."""
    cents = _seasonal_month_cents(star)
    return sort_by(cents.select("month", (_double(F.col("cents")) / 100.0).alias("avg_monthly_amount")), "month")


def spend_by_quarter(star: Star) -> DataFrame:
    """Sum of the rounded seasonal monthly means per quarter; a NULL month counts in quarter 4."""
    cents = _seasonal_month_cents(star)
    quarter = range_bucket("month", [(1, 3, 1), (4, 6, 2), (7, 9, 3)], 4).cast(T.IntegerType())
    summed = cents.groupBy(quarter.alias("quarter")).agg(F.sum("cents").alias("cents"))
    return sort_by(summed.select("quarter", (_double(F.col("cents")) / 100.0).alias("quarterly_amount")), "quarter")


def spend_by_year(star: Star) -> DataFrame:
    """Total payments per four-digit year text of the payment date."""
    by_date = _payments_by_date(star)
    out = by_date.groupBy(calendar_label("date", "yyyy").alias("year")).agg(F.sum("total").alias("total"))
    return sort_by(out.select("year", _double(F.round("total", 2)).alias("yearly_amount")), "year")


def spend_by_signup_age(star: Star) -> DataFrame:
    """Total payments by the rider's age in calendar years at account start, all riders."""
    sums = star.payments("rider_id", "amount").groupBy("rider_id").agg(F.sum("amount").alias("total"))
    ages = star.dim_riders.select(F.col("rider_id").alias("__rider"),
                                  age_by_year("account_start", "birthday").alias("age_at_creation"))
    paired = sums.join(ages, F.col("rider_id") == F.col("__rider"), "left")
    out = paired.groupBy("age_at_creation").agg(F.sum("total").alias("total"))
    return sort_by(out.select("age_at_creation", _double(F.round("total", 2)).alias("amount_per_age")),
                   "age_at_creation")


# ---------------------------------------------------------------- member spending

def _member_counts(star: Star) -> DataFrame:
    """``(rider_id, members)``: rider rows flagged as members, per rider id."""
    return star.dim_riders.where(F.col("is_member")).groupBy("rider_id").agg(F.count(F.lit(1)).alias("members"))


def _lifetime_payments(star: Star) -> DataFrame:
    """``(rider_id, lifetime)``: the sum of all payment amounts per rider id."""
    return star.payments("rider_id", "amount").where(F.col("rider_id").isNotNull()).groupBy("rider_id").agg(
        F.sum("amount").alias("lifetime"))


def _member_ride_counts(star: Star, with_duration: bool) -> DataFrame:
    """Member rides counted per rider, start month name and optionally duration, with their amount."""
    labels = {"rider_id": F.col("rider_id"), "month": calendar_label("start_date", "MMMM")}
    if with_duration:
        labels["trip_duration"] = F.col("trip_duration")
    counts = star.trip_sums("rider_id", "start_date", **labels).where(F.col("rider_id").isNotNull())
    counted = counts.join(_member_counts(star), "rider_id", "inner").join(_lifetime_payments(star), "rider_id", "left")
    amount = (F.col("rides") * F.col("members")).cast(T.DecimalType(20, 0)) * F.col("lifetime")
    cols = ["rider_id", "month"] + (["trip_duration"] if with_duration else [])
    return counted.select(*cols, amount.cast(MONEY_WIDE).alias("amount"))


def member_spend_by_ride_month(star: Star) -> DataFrame:
    """Per member and start month name: rides times lifetime payments (not an average)."""
    rows = _member_ride_counts(star, with_duration=False)
    return sort_by(rows.select("rider_id", "month", _double(F.col("amount")).alias("total_amount")),
                   "rider_id", "month")


def member_spend_by_duration(star: Star) -> DataFrame:
    """Per member, month name and ride length: rides of that length times lifetime payments."""
    rows = _member_ride_counts(star, with_duration=True)
    return sort_by(rows.select("rider_id", "month", "trip_duration", _double(F.col("amount")).alias("total_amount")),
                   "rider_id", "month", "trip_duration")


def member_spend_by_minutes(star: Star) -> DataFrame:
    """member_spend_by_duration regrouped by its amount, summing the distinct lengths sharing it."""
    rows = _member_ride_counts(star, with_duration=True)
    out = rows.groupBy("rider_id", "month", "amount").agg(F.sum("trip_duration").alias("trip_duration"))
    return sort_by(out.select("rider_id", "month", _double(F.col("amount")).alias("total_amount"),
                              F.col("trip_duration").cast(T.LongType())),
                   "rider_id", "month", "total_amount")


def duration_by_weekday_and_hour(trips: DataFrame) -> DataFrame:
    """Rides and mean ride minutes per weekday and start hour together (the weekly busy-hour grid).

    Takes the typed trips; a trip sent several times counts once.
    """
    rides = trips.select("trip_id", calendar_label("started_at", "E").alias("day_of_week"),
                         calendar_label("started_at", "HH").alias("trip_start_time"),
                         elapsed_minutes("started_at", "ended_at").alias("minutes")).distinct()
    grid = rides.groupBy("day_of_week", "trip_start_time").agg(
        F.count(F.lit(1)).alias("rides"), F.sum("minutes").alias("total"), F.count("minutes").alias("n"))
    return sort_by(grid.select("day_of_week", "trip_start_time", "rides", half_up_ratio("total", "n").alias("avg_trip_duration")),
                   "day_of_week", "trip_start_time")
