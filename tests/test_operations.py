"""Fleet reports against a minute-by-minute count over dirty feeds."""

import datetime
import statistics
from collections import Counter, defaultdict

import pytest

from ridemart.plans import operations
from ridemart.plans.star import read_feeds, type_feeds

from .conftest import feeds_dir

MINUTE = datetime.timedelta(minutes=1)


@pytest.fixture(scope="module")
def trips(spark):
    return type_feeds(read_feeds(spark, feeds_dir("odd"))).trips


@pytest.fixture(scope="module")
def rides(trips):
    return {row.trip_id: row for row in trips.collect()}.values()


def test_fleet_peak(trips, rides):
    under_way = defaultdict(int)
    for ride in rides:
        if ride.started_at and ride.ended_at:
            at = ride.started_at
            while at < ride.ended_at:
                under_way[at] += 1
                at += MINUTE
    best = {}
    for at in sorted(under_way):
        if under_way[at] > best.get(at.date(), (0,))[0]:
            best[at.date()] = (under_way[at], at.strftime("%H:%M"))
    assert {row.date: (row.peak_rides, row.peak_time) for row in operations.fleet_peak_by_day(trips).collect()} == best


def test_bike_need(trips, rides):
    moves = defaultdict(Counter)
    for ride in rides:
        for station, at, change in ((ride.start_station_id, ride.started_at, -1), (ride.end_station_id, ride.ended_at, 1)):
            if station is not None and at:
                moves[station, at.date()][at] += change
    wanted = {}
    for key, changes in moves.items():
        balance = [0]
        for at in sorted(changes):
            balance.append(balance[-1] + changes[at])
        wanted[key] = (-min(balance), max(balance), balance[-1])
    assert {tuple(row)[:2]: tuple(row)[2:] for row in operations.station_bike_need(trips).collect()} == wanted


def test_route_times(trips, rides):
    routes = defaultdict(list)
    for ride in rides:
        if ride.start_station_id is not None and ride.end_station_id is not None:
            both = ride.started_at and ride.ended_at
            routes[ride.start_station_id, ride.end_station_id].append(int((ride.ended_at - ride.started_at) / MINUTE) if both else None)
    wanted = {}
    for key, minutes in routes.items():
        known = [m for m in minutes if m is not None]
        wanted[key] = (len(minutes), float(statistics.median(known)) if known else None)
    assert {tuple(row)[:2]: tuple(row)[2:] for row in operations.station_route_times(trips).collect()} == wanted


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_last_years_month(spark, scale):
    trips = type_feeds(read_feeds(spark, feeds_dir(scale))).trips
    found = operations.station_demand_forecast(trips).collect()
    last_year = Counter(row.start_station_id for row in trips.where("started_at >= '2021-12-01' AND started_at < '2022-01-01'").select("trip_id", "start_station_id").distinct().collect())
    ours = sum((row.forecast - row.rides) ** 2 for row in found)
    assert all(row.forecast >= 0 for row in found) and ours <= sum((last_year[row.start_station_id] / 31 - row.rides) ** 2 for row in found)
