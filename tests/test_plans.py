"""Plan shapes: no Cartesian products, no Python in the reports, pruned scans, bounded broadcasts."""

import contextlib
import io

import pytest

from ridemart import jobs
from ridemart.plans import reports, spending
from ridemart.plans.star import star_from_feeds, read_feeds, type_feeds

from .conftest import feeds_dir

REPORTS = [
    "duration_by_weekday", "duration_by_hour", "duration_by_start_station", "duration_by_end_station",
    "duration_by_rider_age", "duration_by_membership", "duration_by_bike_type", "spend_by_month",
    "spend_by_quarter", "spend_by_year", "spend_by_signup_age", "member_spend_by_ride_month",
    "member_spend_by_duration", "member_spend_by_minutes",
]


def plan_text(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode="extended")
    return buffer.getvalue()


@pytest.fixture(scope="module")
def star(spark):
    return star_from_feeds(spark, feeds_dir("sf0.001"))


@pytest.mark.parametrize("name", REPORTS)
def test_reports_have_no_cartesian_product_or_python(star, name):
    text = plan_text(getattr(reports, name)(star))
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                     "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas"):
        assert operator not in text, operator


def test_trip_scan_reads_only_needed_columns(spark, star):
    df = reports.duration_by_weekday(star)
    scans = [line for line in plan_text(df).split("\n") if "trips.parquet" in line and "ReadSchema" in line]
    assert scans
    for line in scans:
        assert "trip_id" not in line and "start_station_id" not in line and "end_station_id" not in line


def test_small_dimensions_are_broadcast_after_a_size_check(star):
    assert all(0 < star.dim_rows[n] <= 500_000 for n in ("dim_bikes", "dim_dates", "dim_times"))
    physical = plan_text(star.fact_trips).split("== Physical Plan ==")[1]
    assert physical.count("BroadcastHashJoin") >= 5


def test_member_spend_plans_no_python(spark):
    silver = type_feeds(read_feeds(spark, feeds_dir("sf0.001")))
    for df in (spending.member_spend_vs_ride_rate(silver.trips, silver.payments, silver.riders),
               spending.member_spend_vs_monthly_minutes(silver.trips, silver.payments, silver.riders)):
        text = plan_text(df)
        assert "CartesianProduct" not in text and "BatchEvalPython" not in text


def test_archive_unpacking_is_the_only_python_step(spark):
    text = plan_text(jobs.zip_csv_ingest(spark, feeds_dir("sf0.001")))
    assert "MapInArrow" in text or "PythonMapInArrow" in text


def _subtrees(lines, index):
    """Child subtrees (as line lists) of the plan node at ``index`` of an indented plan."""
    node = lines[index]
    depth = len(node) - len(node.lstrip(" :+-"))
    children, current = [], None
    for line in lines[index + 1:]:
        level = len(line) - len(line.lstrip(" :+-"))
        if level <= depth:
            break
        if level == depth + 3:
            current = [line]
            children.append(current)
        elif current is not None:
            current.append(line)
    return children


@pytest.mark.parametrize("name", ["member_spend_by_ride_month", "member_spend_by_duration", "member_spend_by_minutes"])
def test_member_reports_never_pair_rides_with_payments(star, name):
    text = plan_text(getattr(reports, name)(star))
    optimized = text.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    lines = [line for line in optimized.split("\n") if line.strip()]
    checked = 0
    for i, line in enumerate(lines):
        if "Join " not in line:
            continue
        children = _subtrees(lines, i)
        joined = "\n".join(sum(children, []))
        if "Relation [trip_id" in joined and "Relation [payment_id" in joined:
            checked += 1
            for child in children:
                assert any("Aggregate" in node for node in child), f"raw rows joined in {name}: {line.strip()}"
    assert checked >= 1


RIDE_REPORTS = ["duration_by_weekday", "duration_by_hour", "duration_by_start_station", "duration_by_end_station", "duration_by_rider_age",
                "duration_by_membership", "duration_by_bike_type", "member_spend_by_ride_month", "member_spend_by_duration", "member_spend_by_minutes"]


@pytest.mark.parametrize("report", RIDE_REPORTS)
def test_trips_are_reduced_before_any_join(spark, report):
    from ridemart import jobs

    from .conftest import feeds_dir

    plan = getattr(jobs, report)(spark, feeds_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    depth = [len(line) - len(line.lstrip(" :+-")) for line in plan]
    at = next(k for k, line in enumerate(plan) if "Relation" in line and "started_at" in line)
    above = []
    for k in range(at, -1, -1):
        if not above or depth[k] < depth[above[-1]]:
            above.append(k)
    kinds = [plan[k].lstrip(" :+-").split(" ")[0] for k in above if plan[k].lstrip(" :+-").startswith(("Join", "Aggregate"))]
    assert kinds[0] == "Aggregate"


def test_checks_of_a_stored_warehouse_read_its_trips_once(spark, scratch):
    from ridemart import jobs
    from ridemart.plans import refresh, reports
    from ridemart.plans.star import SummedStar, build_star

    silver = type_feeds(read_feeds(spark, feeds_dir("odd")))
    refresh.gold_refresh(silver, scratch)
    plain = refresh.load_star(spark, scratch)
    summed = SummedStar(plain)
    for name in ("duration_by_hour", "duration_by_end_station", "duration_by_rider_age", "duration_by_membership", "duration_by_bike_type",
                 "member_spend_by_ride_month", "member_spend_by_minutes"):
        report = getattr(reports, name)
        assert report(summed).collect() == report(plain).collect() == report(build_star(silver)).collect(), name
    checks = jobs.warehouse_checks(spark, "no feeds are read", scratch)
    assert checks.count() == 21 and not [path for path in checks.inputFiles() if "fact_trips" in path]


def test_ride_reports_shuffle_trips_by_label_only(spark):
    from ridemart.plans import reports
    from ridemart.plans.star import build_star

    report = reports.duration_by_end_station(build_star(type_feeds(read_feeds(spark, feeds_dir("odd")))))
    plan = report._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(" in plan and not [line for line in plan.splitlines() if "hashpartitioning(" in line and "rider" in line]
