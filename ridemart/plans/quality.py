"""Data checks over the warehouse, gathered into one report.

The report-level checks hold fixed targets: the row counts the business
reports are expected to have on the production feeds and the control total
of quarterly payments. On other feeds they are expected to fail, and they say
so in the report instead of stopping the run. Both are parameters.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ridemart.model import FEEDS, GOLD, GOLD_TABLES
from ridemart.operators.checks import (
    check_all_rows, check_equal_counts, check_no_rows, check_row_count, check_schema, check_total, combine,
)
from ridemart.plans import reports
from ridemart.plans.star import Feeds, Star, SummedStar

# Expected row counts of the business reports on the production feeds.
REPORT_ROW_TARGETS = {
    "duration_by_weekday": 7,
    "duration_by_start_station": 74,
    "duration_by_end_station": 67,
    "duration_by_membership": 2,
    "spend_by_month": 12,
    "spend_by_quarter": 4,
    "spend_by_year": 10,
    "spend_by_signup_age": 69,
    "member_spend_by_ride_month": 116,
    "member_spend_by_minutes": 116,
}

# Control total of the quarterly payment figures on the production feeds.
QUARTERLY_CONTROL_TOTAL = "2140702.72"


def check_gold_schemas(spark: SparkSession, gold: Mapping[str, DataFrame]) -> DataFrame:
    """One schema check per gold table against its declaration."""
    return combine([check_schema(spark, f"schema_{name}", gold[name].schema, GOLD[name]) for name in GOLD_TABLES])


def check_report_row_counts(star: Star, targets: Mapping[str, int] = REPORT_ROW_TARGETS) -> DataFrame:
    """Each report's row count against its target."""
    return combine([check_row_count(getattr(reports, name)(star), f"rows_{name}", n) for name, n in targets.items()])


def check_start_hours_below_24(star: Star) -> DataFrame:
    """Every start hour of duration_by_hour reads as a whole number below 24."""
    hours = reports.duration_by_hour(star)
    return check_all_rows(hours, "duration_by_hour_hours_below_24",
                          F.col("trip_start_time").try_cast(T.IntegerType()) < 24)


def check_age_bounds(star: Star) -> DataFrame:
    """No ride age below 5 and no age at account start above 150; NULL ages pass."""
    return combine([
        check_no_rows(reports.duration_by_rider_age(star), "duration_by_rider_age_no_age_below_5",
                      F.col("rider_age") < 5),
        check_no_rows(reports.spend_by_signup_age(star), "spend_by_signup_age_no_age_above_150",
                      F.col("age_at_creation") > 150),
    ])


def check_quarterly_total(star: Star, expected: str = QUARTERLY_CONTROL_TOTAL) -> DataFrame:
    """The quarterly payment figures add up to the control total."""
    return check_total(reports.spend_by_quarter(star), "spend_by_quarter_total", "quarterly_amount", expected)


def warehouse_checks(spark: SparkSession, star: Star, targets: Mapping[str, int] = REPORT_ROW_TARGETS,
                     control_total: str = QUARTERLY_CONTROL_TOTAL) -> DataFrame:
    """Every gold and report check of a stored star in one DataFrame; all run, failures included.

    The trips are read once for all reports.
    """
    star = SummedStar(star)
    return combine([
        check_gold_schemas(spark, star.tables()),
        check_report_row_counts(star, targets),
        check_start_hours_below_24(star),
        check_age_bounds(star),
        check_quarterly_total(star, control_total),
    ])


def check_layer_row_counts(raw: Feeds, silver: Feeds, fact_payments: DataFrame) -> DataFrame:
    """Typing kept every row: silver tables and the payment fact match their feeds."""
    parts = [check_equal_counts(getattr(raw, name), getattr(silver, name), f"rows_kept_{name}") for name in FEEDS]
    parts.append(check_equal_counts(raw.payments, fact_payments, "rows_kept_fact_payments"))
    return combine(parts)


def check_duplicate_rider_ids(riders: DataFrame) -> DataFrame:
    """Rider ids held by several rows: ``(rider_id, copies, versions)``.

    Exact repeats collapse in the first aggregation (NULL equals NULL in
    grouping), so ``versions`` counts the distinct rows of each id.
    """
    versions = riders.where(F.col("rider_id").isNotNull()).groupBy(*riders.columns).agg(
        F.count(F.lit(1)).alias("__copies"))
    per_id = versions.groupBy("rider_id").agg(F.sum("__copies").alias("copies"),
                                             F.count(F.lit(1)).alias("versions"))
    return per_id.where(F.col("copies") > 1).select(
        "rider_id", F.col("copies").cast(T.LongType()), F.col("versions").cast(T.LongType())).orderBy("rider_id")


REFERENCES = ("rider_id", "start_station_id", "end_station_id")


def orphan_trip_references(trips: DataFrame, riders: DataFrame, stations: DataFrame) -> DataFrame:
    """Trips whose rider or station references are NULL or match no row, per reference.

    One pass over the trips: the three references are unpivoted into
    ``(reference, value)`` pairs and reduced to one row per distinct value
    with its trip count (combined map-side, so a hub station stays cheap).
    A single lookup join then marks the values no rider or station carries.
    Rider ids are compared as integers written in canonical decimal text.
    """
    pairs = trips.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("reference"), F.col(name).cast(T.StringType()).alias("value"))
        for name in REFERENCES
    ])))
    values = pairs.groupBy("reference", "value").agg(F.count(F.lit(1)).alias("rows"))
    rider_keys = riders.where(F.col("rider_id").isNotNull()).select(
        F.lit("rider_id").alias("reference"), F.col("rider_id").cast(T.StringType()).alias("known"))
    station_keys = stations.where(F.col("station_id").isNotNull()).select(
        F.inline(F.array(F.struct(F.lit("start_station_id").alias("reference"), F.col("station_id").alias("known")),
                         F.struct(F.lit("end_station_id").alias("reference"), F.col("station_id").alias("known")))))
    known = rider_keys.unionByName(station_keys).distinct()
    paired = values.join(known, (values["reference"] == known["reference"]) & (F.col("value") == F.col("known")),
                         "left").drop(known["reference"])
    unknown = F.col("value").isNotNull() & F.col("known").isNull()
    per_reference = paired.groupBy("reference").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("rows"))), F.lit(0)).cast(T.LongType()).alias("missing"),
        F.coalesce(F.sum(F.when(unknown, F.col("rows"))), F.lit(0)).cast(T.LongType()).alias("unknown"),
        F.count_if(unknown).cast(T.LongType()).alias("distinct_unknown"),
    )
    every = trips.sparkSession.createDataFrame([(r, i) for i, r in enumerate(REFERENCES)], "reference string, pos int")
    return every.join(per_reference, "reference", "left").orderBy("pos").select(
        "reference", *[F.coalesce(F.col(c), F.lit(0).cast(T.LongType())).alias(c)
                       for c in ("missing", "unknown", "distinct_unknown")])
