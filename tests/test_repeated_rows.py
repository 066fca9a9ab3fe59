"""Reports over feeds with a re-sent trip and payment, a rider with a later row and a moved station.

All rows are made up for the tests; the answers are worked out by hand.
"""

from collections import Counter

import pytest

from ridemart.model import BRONZE
from ridemart.plans import reports, spending
from ridemart.plans.star import Feeds, build_star, type_feeds

from .fixture import PAYMENTS, RIDERS, STATIONS, TRIPS

LEFT_LATER = ("1", "Ada", "One", "9 New Rd", "2000-03-05", "2019-01-10", "2022-12-31", "False")
MOVED = ("S1", "Pier", "-87.6", "41.8")


@pytest.fixture(scope="module")
def feeds(spark):
    rows = {"trips": [*TRIPS, TRIPS[0]], "payments": [*PAYMENTS, PAYMENTS[0]], "riders": [*RIDERS, LEFT_LATER], "stations": [*STATIONS, MOVED]}
    return type_feeds(Feeds(**{name: spark.createDataFrame(own, BRONZE[name]) for name, own in rows.items()}))


@pytest.fixture(scope="module")
def star(feeds):
    return build_star(feeds)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_trip_fact_has_a_row_for_each_rider_row(star):
    got = Counter(rows(star.fact_trips.select("trip_id", "trip_duration", "rider_age")))
    assert got == {("T1", 10, 21): 4, ("T2", 10, 21): 2, ("T3", 25, 22): 2, ("T4", 30, 30): 1, ("T5", -5, 35): 1, ("T6", None, None): 1, ("T7", 5, 21): 2}


@pytest.mark.parametrize("report, expected", [
    # Station S1 has two names, so its rides count under both.
    ("duration_by_start_station", [(None, 30.0), ("Harbor", 7.86), ("Museum", 15.0), ("Pier", 7.0)]),
    # Rider 1 is a member in one row and none in the other: ten rides of 120 minutes under each flag.
    ("duration_by_membership", [(None, None), (False, 13.64), (True, 10.45)]),
    ("spend_by_signup_age", [(None, 2.25), (19, 58.0), (30, 10.5)]),
    ("member_spend_by_ride_month", [(1, "March", 290.0), (3, "April", None)]),
])
def test_star_reports_count_every_pair(star, report, expected):
    assert rows(getattr(reports, report)(star)) == expected


@pytest.mark.parametrize("report, tables, expected", [
    ("rider_lifetime_spend", ["payments"], [(1, 3, 29.0), (2, 2, 10.5), (99, 1, 2.25)]),
    ("spend_by_calendar_month", ["payments"], [(None, None, 2.25), (2020, 1, 18.0), (2021, 1, 15.0), (2021, 4, 6.5)]),
    ("spend_by_calendar_quarter", ["payments"], [(None, None, 2.25), (2020, 1, 18.0), (2021, 1, 15.0), (2021, 2, 6.5)]),
    ("spend_per_member_by_signup_age", ["payments", "riders"], [(19, 1, 29.0, 29.0)]),
    # From here on copies of a trip or payment count once.
    ("member_spend_vs_ride_rate", ["trips", "payments", "riders"], [(1, 4, 2, 2.0, 20.0), (3, 1, 1, 1.0, 0.0)]),
    ("member_spend_vs_monthly_minutes", ["trips", "payments", "riders"], [
        (1, 2020, 1, 0, 9.0), (1, 2021, 1, 0, 11.0), (1, 2021, 3, 25, 0.0), (1, 2022, 3, 25, 0.0), (3, 2021, 4, -5, 0.0)]),
])
def test_spending_reports(feeds, report, tables, expected):
    assert rows(getattr(spending, report)(*[getattr(feeds, name) for name in tables])) == expected
