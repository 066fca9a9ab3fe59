"""All business reports of a stored warehouse, each kept as a table and gathered in one."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, functions as F

from ridemart.plans import reports
from ridemart.plans.refresh import load_star
from ridemart.plans.star import SummedStar
from ridemart.sources.tables import table_path

BY_LABEL = [
    "duration_by_weekday", "duration_by_hour", "duration_by_start_station", "duration_by_end_station",
    "duration_by_rider_age", "duration_by_membership",
    "spend_by_month", "spend_by_quarter", "spend_by_year", "spend_by_signup_age",
]
BY_MEMBER = ["member_spend_by_ride_month", "member_spend_by_minutes"]


def store_reports(spark: SparkSession, root: str, fmt: str = "parquet") -> DataFrame:
    """Answer every report from the gold tables under ``root`` and store it as ``reports/<name>``.

    Returns ``(report, rider_id, label, value, minutes)``: the stored rows of all
    reports, group values as text. A rerun replaces the stored reports. Reports
    are written by concurrent jobs, the largest first, so small ones do not leave
    the cluster idle.
    """
    star = SummedStar(load_star(spark, root, fmt))
    names = [*BY_LABEL, *BY_MEMBER]

    def store(name: str) -> None:
        getattr(reports, name)(star).write.mode("overwrite").format(fmt).save(table_path(root, "reports", name))

    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(store, reversed(names)))
    gathered = None
    for name in names:
        path = table_path(root, "reports", name)
        stored = spark.read.format(fmt).load(path)
        member = name in BY_MEMBER
        label, value = stored.columns[member:member + 2]
        rows = stored.select(
            F.lit(name).alias("report"), (F.col("rider_id") if member else F.lit(None)).cast("int").alias("rider_id"),
            F.col(label).cast("string").alias("label"), F.col(value).cast("double").alias("value"),
            (F.col("trip_duration") if "trip_duration" in stored.columns else F.lit(None)).cast("long").alias("minutes"))
        gathered = rows if gathered is None else gathered.union(rows)
    return gathered
