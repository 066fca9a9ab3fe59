"""Payment and member reports computed from the typed feeds.

These answer the business questions directly: actual totals per calendar
period, spending per paying member by age at sign-up, and each member's ride
rate and monthly minutes beside their payments. Duplicated feed rows are
handled as the feeds promise: rows that share a trip id or a payment id are
copies, so per-member figures count each id once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F, types as T

from ridemart.functions.calendar import age_by_year, elapsed_minutes
from ridemart.functions.numeric import half_up_ratio, to_cents
from ridemart.operators.aggregates import sort_by


def _double(c) -> F.Column:
    return c.cast(T.DoubleType())


def payments_grand_total(payments: DataFrame) -> DataFrame:
    """One row: number of payment rows and the exact sum of all amounts."""
    return payments.agg(F.count(F.lit(1)).alias("payment_rows"), _double(F.sum("amount")).alias("total_amount"))


def rider_lifetime_spend(payments: DataFrame) -> DataFrame:
    """Per rider id (NULL included): number of payment rows and lifetime amount."""
    out = payments.groupBy("rider_id").agg(F.count(F.lit(1)).alias("payments"),
                                           _double(F.sum("amount")).alias("amount"))
    return sort_by(out, "rider_id")


def spend_by_calendar_month(payments: DataFrame) -> DataFrame:
    """Actual payment total per calendar year and month of the payment date."""
    out = payments.groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(
        _double(F.sum("amount")).alias("amount"))
    return sort_by(out, "year", "month")


def spend_by_calendar_quarter(payments: DataFrame) -> DataFrame:
    """Actual payment total per calendar year and quarter of the payment date."""
    out = payments.groupBy(F.year("date").alias("year"), F.quarter("date").alias("quarter")).agg(
        _double(F.sum("amount")).alias("amount"))
    return sort_by(out, "year", "quarter")


def member_ids(riders: DataFrame) -> DataFrame:
    """Rider ids with at least one rider row flagged as a member."""
    return riders.where(F.col("is_member") & F.col("rider_id").isNotNull()).select("rider_id").distinct()


def spend_per_member_by_signup_age(payments: DataFrame, riders: DataFrame) -> DataFrame:
    """For paying members: members, amount and mean amount per member by age at account start."""
    ages = riders.where(F.col("is_member") & F.col("rider_id").isNotNull()).select(
        "rider_id", age_by_year("account_start", "birthday").alias("age_at_creation")).distinct()
    paid = payments.where(F.col("rider_id").isNotNull() & F.col("amount").isNotNull()).groupBy("rider_id").agg(
        F.sum("amount").alias("total"))
    per_age = ages.join(paid, "rider_id", "inner").groupBy("age_at_creation").agg(
        F.count(F.lit(1)).alias("members"), F.sum("total").alias("total"))
    return sort_by(per_age.select(
        "age_at_creation", "members", _double(F.col("total")).alias("amount"),
        half_up_ratio(to_cents("total"), "members", 2, numerator_scale=2).alias("amount_per_member"),
    ), "age_at_creation")


def _distinct_trips(trips: DataFrame) -> DataFrame:
    """One row per (rider, trip id) of dated trips; copies of a trip collapse."""
    return trips.where(F.col("started_at").isNotNull() & F.col("rider_id").isNotNull()).select(
        "rider_id", "trip_id", F.year("started_at").alias("year"), F.month("started_at").alias("month"),
        elapsed_minutes("started_at", "ended_at").alias("minutes"),
    ).distinct()


def _distinct_payments(payments: DataFrame) -> DataFrame:
    """One row per (rider, payment id); copies of a payment collapse."""
    return payments.where(F.col("rider_id").isNotNull()).select(
        "rider_id", "payment_id", "date", "amount").distinct()


def member_spend_vs_ride_rate(trips: DataFrame, payments: DataFrame, riders: DataFrame) -> DataFrame:
    """Per member with dated rides: rides, active months, rides per month and lifetime amount."""
    members = member_ids(riders)
    monthly = _distinct_trips(trips).groupBy("rider_id", "year", "month").agg(F.count(F.lit(1)).alias("rides"))
    rides = monthly.groupBy("rider_id").agg(F.sum("rides").alias("rides"), F.count(F.lit(1)).alias("active_months"))
    paid = _distinct_payments(payments).groupBy("rider_id").agg(F.sum("amount").alias("total"))
    out = rides.join(members, "rider_id", "left_semi").join(paid, "rider_id", "left")
    return sort_by(out.select(
        "rider_id", "rides", "active_months",
        half_up_ratio("rides", "active_months").alias("rides_per_month"),
        _double(F.coalesce(F.col("total"), F.lit(0).cast(T.DecimalType(18, 2)))).alias("amount"),
    ), "rider_id")


def member_spend_vs_monthly_minutes(trips: DataFrame, payments: DataFrame, riders: DataFrame) -> DataFrame:
    """Per member and calendar month holding a ride or a payment: minutes ridden and amount paid."""
    members = member_ids(riders)
    minutes = _distinct_trips(trips).groupBy("rider_id", "year", "month").agg(
        F.sum("minutes").alias("minutes"))
    paid = _distinct_payments(payments).where(F.col("date").isNotNull()).groupBy(
        "rider_id", F.year("date").alias("year"), F.month("date").alias("month")).agg(
        F.sum("amount").alias("amount"))
    both = minutes.join(paid, ["rider_id", "year", "month"], "full_outer").join(members, "rider_id", "left_semi")
    return sort_by(both.select(
        "rider_id", "year", "month",
        F.coalesce(F.col("minutes"), F.lit(0)).cast(T.LongType()).alias("minutes"),
        _double(F.coalesce(F.col("amount"), F.lit(0).cast(T.DecimalType(18, 2)))).alias("amount"),
    ), "rider_id", "year", "month")


def station_daily_rides(trips: DataFrame) -> DataFrame:
    """Rides started and ended per station id and calendar day, from the typed trips.

    Each ride contributes a start event and an end event; both are counted in
    one aggregation, combined map-side, so a hub station is not one hot task.
    Events without a station id or a valid time are left out, and a trip sent
    several times counts once.
    """
    rides = trips.select("trip_id", "start_station_id", "started_at", "end_station_id", "ended_at").distinct()
    events = rides.select(F.inline(F.array(
        F.struct(F.col("start_station_id").alias("station_id"), F.to_date("started_at").alias("date"),
                 F.lit(True).alias("is_start")),
        F.struct(F.col("end_station_id").alias("station_id"), F.to_date("ended_at").alias("date"),
                 F.lit(False).alias("is_start")),
    )))
    counted = events.where(F.col("station_id").isNotNull() & F.col("date").isNotNull()).groupBy(
        "station_id", "date").agg(F.count_if(F.col("is_start")).alias("rides_started"),
                                  F.count_if(~F.col("is_start")).alias("rides_ended"))
    return sort_by(counted, "station_id", "date")


def member_retention_by_signup_year(riders: DataFrame) -> DataFrame:
    """Members of each sign-up year whose account is still open in each later year.

    A member is a rider id with a start date and, in any of its rows, the member
    flag. It signed up in the year of its first start date and left in the year
    of its last end date, also where only a later row tells; without one it is
    still there. Years run to the last sign-up year of all riders. Per
    (signup_year, year): ``members`` still open, ``cohort_members`` who signed
    up that year, and ``share`` = members / cohort_members, rounded half away
    from zero to two places. Members are counted per start and end year before
    they are spread over years.
    """
    accounts = riders.where(F.col("rider_id").isNotNull()).groupBy("rider_id").agg(
        F.year(F.min("account_start")).alias("signup_year"), F.year(F.max("account_end")).alias("end_year"),
        F.coalesce(F.max("is_member"), F.lit(False)).alias("member"))
    spans = accounts.where(F.col("signup_year").isNotNull()).groupBy("signup_year", "end_year").agg(
        F.count_if("member").alias("accounts"))
    # One row per pair of years from here on.
    spans = spans.withColumn("last_year", F.max("signup_year").over(Window.partitionBy())).withColumn(
        "cohort_members", F.sum("accounts").over(Window.partitionBy("signup_year")))
    last_open = F.least(F.coalesce("end_year", "last_year"), "last_year")
    years = spans.where((F.col("accounts") > 0) & (last_open >= F.col("signup_year"))).withColumn(
        "year", F.explode(F.sequence("signup_year", last_open)))
    out = years.groupBy("signup_year", "year", "cohort_members").agg(F.sum("accounts").alias("members"))
    return sort_by(out.select("signup_year", "year", "members", "cohort_members",
                              half_up_ratio("members", "cohort_members").alias("share")), "signup_year", "year")
