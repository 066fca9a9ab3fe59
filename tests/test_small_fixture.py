"""The star schema and reports on a hand-made warehouse, with answers worked out by hand."""

import pytest

from ridemart.plans import reports
from ridemart.plans.star import build_star, type_feeds

from .fixture import raw_feeds


@pytest.fixture(scope="module")
def star(spark):
    return build_star(type_feeds(raw_feeds(spark)))


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_dim_bikes_numbers_types_with_null_first(star):
    assert rows(star.dim_bikes.orderBy("bike_id")) == [(1, None), (2, "classic"), (3, "docked"), (4, "electric")]


def test_dates_and_times_hold_observed_values_with_null_first(star):
    dates = rows(star.dim_dates.orderBy("date_id"))
    times = rows(star.dim_times.orderBy("time_id"))
    assert len(dates) == 11 and dates[0] == (1, None)
    assert len(times) == 11 and times[0] == (1, None)
    assert [d for _, d in dates[1:]] == sorted(d for _, d in dates[1:])


def test_fact_trips_duration_and_age(star):
    got = {r["trip_id"]: (r["trip_duration"], r["rider_age"]) for r in star.fact_trips.collect()}
    assert got == {"T1": (10, 21), "T2": (10, 21), "T3": (25, 22), "T4": (30, 30),
                   "T5": (-5, 35), "T6": (None, None), "T7": (5, 21)}


def test_fact_keys_refer_to_dimension_rows(star):
    fact = star.fact_trips.where("trip_id = 'T3'").collect()[0]
    dates = dict(rows(star.dim_dates))
    times = dict(rows(star.dim_times))
    assert str(dates[fact["started_date_id"]]) == "2022-03-07"
    assert str(dates[fact["ended_date_id"]]) == "2022-03-08"
    assert times[fact["started_time_id"]] == "23:50" and times[fact["ended_time_id"]] == "00:15"
    payments = {r["payment_id"]: r["date_id"] for r in star.fact_payments.collect()}
    assert payments[5] is None and str(dates[payments[1]]) == "2020-01-01"


@pytest.mark.parametrize("report, expected", [
    ("duration_by_weekday", [(None, None), ("Fri", 30.0), ("Mon", 17.5), ("Sat", -5.0), ("Tue", 7.5)]),
    ("duration_by_hour", [(None, None), ("08", 10.0), ("12", 10.0), ("23", 25.0)]),
    ("duration_by_start_station", [(None, 30.0), ("Harbor", 5.0), ("Museum", 15.0)]),
    ("duration_by_end_station", [("Harbor", 16.67), ("Museum", 8.33)]),
    ("duration_by_rider_age", [(None, None), (21, 8.33), (22, 25.0), (30, 30.0), (35, -5.0)]),
    ("duration_by_membership", [(None, None), (False, 30.0), (True, 9.0)]),
    ("duration_by_bike_type", [(None, None), ("classic", 5.0), ("docked", 30.0), ("electric", 25.0)]),
    ("spend_by_month", [(None, 2.25), ("01", 12.0), ("04", 6.5)]),
    ("spend_by_quarter", [(1, 12.0), (2, 6.5), (4, 2.25)]),
    ("spend_by_year", [(None, 2.25), ("2020", 9.0), ("2021", 21.5)]),
    ("spend_by_signup_age", [(None, 2.25), (19, 20.0), (30, 10.5)]),
    ("member_spend_by_ride_month", [(1, "March", 80.0), (3, "April", None)]),
    ("member_spend_by_duration", [(1, "March", 5, 20.0), (1, "March", 10, 40.0), (1, "March", 25, 20.0),
                                  (3, "April", -5, None)]),
    ("member_spend_by_minutes", [(1, "March", 20.0, 30), (1, "March", 40.0, 10), (3, "April", None, -5)]),
])
def test_report_rows_and_order(star, report, expected):
    got = rows(getattr(reports, report)(star))
    if report.startswith("member_spend"):
        got = sorted(got, key=lambda r: (r[0], r[1], r[2] is not None, r[2]))
    assert got == expected


def test_member_retention_by_signup_year(spark):
    from ridemart.plans.spending import member_retention_by_signup_year

    riders = type_feeds(raw_feeds(spark)).riders
    got = rows(member_retention_by_signup_year(riders))
    # Members 3 (from 2018) and 1 (from 2019) stay open through 2020, the last sign-up year.
    assert got == [(2018, y, 1, 1, 1.0) for y in range(2018, 2021)] + [(2019, y, 1, 1, 1.0) for y in range(2019, 2021)]


def test_added_reports_count_trips_and_members_once(spark):
    """Rows made up for the test: a re-sent trip, a repeated rider and an end date in the future."""
    from ridemart.plans.spending import member_retention_by_signup_year, member_spend_vs_ride_rate, station_daily_rides

    trips = spark.sql("""SELECT trip_id, 'classic' AS rideable_type, CAST(a AS timestamp) AS started_at, CAST(b AS timestamp) AS ended_at,
                                's' AS start_station_id, e AS end_station_id, 1 AS rider_id
                         FROM VALUES ('A', '2021-03-01 08:05:00', '2021-03-01 08:15:00', 't'), ('A', '2021-03-01 08:05:00', '2021-03-01 08:15:00', 't'),
                                     ('B', '2021-03-08 08:50:00', '2021-03-09 08:55:00', NULL), ('C', '2021-04-05 08:00:00', NULL, 't') AS v(trip_id, a, b, e)""")
    # Three Mondays, eight o'clock: 10 and 1445 minutes, and a ride without an end.
    assert rows(reports.duration_by_weekday_and_hour(trips)) == [("Mon", "08", 3, 727.5)]
    assert [(r[0], r[1].isoformat(), *r[2:]) for r in rows(station_daily_rides(trips))] == [
        ("s", "2021-03-01", 1, 0), ("s", "2021-03-08", 1, 0), ("s", "2021-04-05", 1, 0), ("t", "2021-03-01", 0, 1)]
    riders = spark.sql("""SELECT rider_id, CAST(a AS date) AS account_start, CAST(b AS date) AS account_end, m AS is_member
                          FROM VALUES (1, '2019-01-01', NULL, true), (1, '2019-01-01', '2020-06-01', false), (2, '2019-05-01', '2028-01-01', true),
                                      (3, '2021-01-01', NULL, false) AS v(rider_id, a, b, m)""")
    # Rider 1 left in 2020, as its later row says; rider 2 stays; nobody signed up after 2021.
    assert rows(member_retention_by_signup_year(riders)) == [(2019, 2019, 2, 2, 1.0), (2019, 2020, 2, 2, 1.0), (2019, 2021, 1, 2, 0.5)]
    payments = spark.sql("SELECT 1 AS payment_id, date'2021-01-01' AS date, CAST(5 AS decimal(18, 2)) AS amount, 1 AS rider_id")
    assert rows(member_spend_vs_ride_rate(trips, payments, riders)) == [(1, 3, 2, 1.5, 5.0)]
