"""Nightly rebalancing against all possible plans of small made-up nights."""

import datetime
import math
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from ridemart.plans import rebalancing
from ridemart.plans.operations import station_bike_need
from ridemart.plans.rebalancing import cheapest_transport, station_rebalancing_plan
from ridemart.plans.star import read_feeds, type_feeds

from .conftest import feeds_dir


@pytest.mark.parametrize("seed", range(60))
def test_no_plan_is_cheaper(seed):
    draw = np.random.default_rng(seed)
    supply, room = draw.integers(0, 3, 3), draw.integers(0, 4, 4)
    room[0] += max(0, supply.sum() - room.sum())
    cost = draw.integers(0, 9, (3, 4)).astype(float)
    carried = cheapest_transport(cost, supply, room)
    assert (carried >= 0).all() and (carried.sum(axis=1) == supply).all() and (carried.sum(axis=0) <= room).all()
    units, places = np.repeat(range(3), supply), np.repeat(range(4), room)
    least = min(sum(cost[unit, place] for unit, place in zip(units, chosen)) for chosen in set(permutations(places.tolist(), len(units))))
    assert (carried * cost).sum() == pytest.approx(least)


def test_made_up_night(spark):
    """S1 moved, S4 has no place and S5 is unknown; S3 takes what S1 and S2 can give."""
    day, quiet = datetime.date(2021, 3, 1), datetime.date(2021, 3, 2)
    changes = spark.createDataFrame([("S1", day, 1), ("S2", day, 2), ("S3", day, -5), ("S4", day, 9), ("S5", day, -9), ("S1", quiet, 4), ("S2", quiet, 0)],
                                    "station_id string, date date, net_change long")
    stations = spark.createDataFrame([("S1", "a", 0.0, 1.0), ("S1", "a", 0.0, 3.0), ("S1", "b", 0.0, 3.0), ("S2", "b", 1.0, 0.0), ("S3", "c", 0.0, 0.0),
                                      ("S4", "d", None, 1.0)], "station_id string, name string, longitude float, latitude float")
    degree = math.pi * 6371 / 180
    found = [tuple(row) for row in station_rebalancing_plan(changes, stations).collect()]
    assert found == [(day, "S1", "S3", 1, pytest.approx(2 * degree)), (day, "S2", "S3", 2, pytest.approx(degree))]


def test_every_night_is_planned_once(spark, monkeypatch):
    """Made-up nights of two stations each; planning is the costly part, so the sorted result may not repeat it."""
    planned, plan = spark.sparkContext.accumulator(0), rebalancing.plan_night

    def counted(changes):
        planned.add(1)
        return plan(changes)

    monkeypatch.setattr(rebalancing, "plan_night", counted)
    days = [datetime.date(2021, 3, day) for day in range(1, 21)]
    changes = spark.createDataFrame([(station, day, change) for day in days for station, change in (("S1", 3), ("S2", -2))],
                                    "station_id string, date date, net_change long")
    stations = spark.createDataFrame([("S1", 0.0, 1.0), ("S2", 0.0, 2.0)], "station_id string, longitude float, latitude float")
    assert [(row.date, row.bikes) for row in station_rebalancing_plan(changes, stations).collect()] == [(day, 2) for day in days]
    assert planned.value == len(days)


def test_feed_moves_all_it_can(spark):
    silver = type_feeds(read_feeds(spark, feeds_dir("odd")))
    need = station_bike_need(silver.trips)
    placed = {row.station_id for row in silver.stations.collect() if row.longitude is not None and row.latitude is not None}
    change = {(row.date, row.station_id): row.net_change for row in need.collect() if row.station_id in placed}
    give, take, given, taken = Counter(), Counter(), Counter(), Counter()
    for (date, _), bikes in change.items():
        give[date] += max(bikes, 0)
        take[date] += max(-bikes, 0)
    moved = Counter()
    for row in station_rebalancing_plan(need, silver.stations).collect():
        moved[row.date] += row.bikes
        given[row.date, row.from_station_id] += row.bikes
        taken[row.date, row.to_station_id] += row.bikes
    assert +moved == +Counter({date: min(give[date], take[date]) for date in give})
    assert all(bikes <= change[key] for key, bikes in given.items()) and all(bikes <= -change[key] for key, bikes in taken.items())
