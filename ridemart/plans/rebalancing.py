"""Which bikes to carry each night from stations that gained some to stations that lost some.

Every date is a transport problem of its own, solved in one task. Its size and
time are bounded by the number of stations, however many rides there were.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from ridemart.operators.aggregates import sort_by

EARTH_KM = 6371.0


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Great-circle kilometres between all places of two lists of (longitude, latitude) in degrees."""
    (lon_a, lat_a), (lon_b, lat_b) = np.radians(a.T)[:, :, None], np.radians(b.T)[:, None, :]
    half = np.sin((lat_b - lat_a) / 2) ** 2 + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    return 2 * EARTH_KM * np.arcsin(np.sqrt(np.clip(half, 0, 1)))


def cheapest_transport(cost: np.ndarray, supply: np.ndarray, room: np.ndarray) -> np.ndarray:
    """Units carried from each row to each column at the least total cost; ``room`` must hold all of ``supply``.

    A transport simplex: the pairs that carry something form a tree, and as long
    as a pair outside of it is cheaper than the way through the tree, it takes the
    place of one on that way. Units are moved at once, so time depends on the
    number of rows and columns, not on the number of units.
    """
    carried, columns = np.zeros(cost.shape, np.int64), np.flatnonzero(room)
    if not supply.any():
        return carried
    cost = np.vstack([cost[:, columns], np.zeros(len(columns))])  # the last row fills the room that stays free
    # One part of a unit more in every row keeps all pairs of the tree above zero, so each exchange lowers the cost.
    rows, parts = len(cost), 2 * len(cost) + 1
    left, free = [*(supply * parts + 1).tolist(), int(room.sum() - supply.sum()) * parts + 1], (room[columns] * parts).tolist()
    free[-1] += rows
    links, flow = [set() for _ in range(rows + len(free))], {}

    def link(row: int, column: int, units: int) -> None:
        flow[row, column] = units
        links[row].add(column)
        links[column].add(row)

    for pair in np.argsort(cost, axis=None, kind="stable").tolist():  # the first plan fills the cheapest pairs first
        row, column = divmod(pair, len(free))
        if units := min(left[row], free[column]):
            left[row] -= units
            free[column] -= units
            link(row, rows + column, units)

    above, depth, price = [-1] * len(links), [0] * len(links), np.zeros(len(links))

    def hang(top: int) -> list[int]:
        """Put all nodes below ``top`` in their places and return them with it."""
        nodes = [top]
        for node in nodes:
            for other in links[node]:
                if other != above[node]:
                    above[other], depth[other] = node, depth[node] + 1
                    nodes.append(other)
        return nodes

    for node in hang(0)[1:]:
        up = above[node]
        price[node] = price[up] + (cost[up, node - rows] if node >= rows else -cost[node, up - rows])
    enough = -1e-9 * (1 + cost.max())
    while True:
        saved = cost + price[:rows, None] - price[rows:]
        best = saved.argmin(axis=1)
        saved = saved[np.arange(rows), best]
        order = np.argsort(saved, kind="stable")[:np.count_nonzero(saved < enough)]
        if not len(order):
            break
        for row, column in zip(order.tolist(), (best[order] + rows).tolist()):
            change = cost[row, column - rows] + price[row] - price[column]
            if change >= enough:  # an exchange before has changed the prices
                continue
            ends, less, more = [row, column], [], []
            while ends[0] != ends[1]:  # both ends climb to where their ways meet
                side = int(depth[ends[1]] > depth[ends[0]])
                node, up = ends[side], above[ends[side]]
                (less if (node < rows) == (side == 0) else more).append((min(node, up), max(node, up), side))
                ends[side] = up
            units, a, b, side = min((flow[a, b], a, b, side) for a, b, side in less)
            for a_less, b_less, _ in less:
                flow[a_less, b_less] -= units
            for a_more, b_more, _ in more:
                flow[a_more, b_more] += units
            del flow[a, b]
            links[a].remove(b)
            links[b].remove(a)
            link(row, column, units)
            top, up = (column, row) if side else (row, column)
            above[top], depth[top] = up, depth[up] + 1
            price[hang(top)] += change if side else -change
    for (row, column), units in flow.items():
        if row < len(carried):
            carried[row, columns[column - rows]] = round(units / parts)
    return carried


def plan_night(changes: pd.DataFrame) -> pd.DataFrame:
    """The cheapest plan for the stations of one date."""
    give, take = changes[changes.net_change > 0], changes[changes.net_change < 0]
    km = distances(give[["longitude", "latitude"]].to_numpy(), take[["longitude", "latitude"]].to_numpy())
    bikes, docks = give.net_change.to_numpy(), -take.net_change.to_numpy()
    carried = cheapest_transport(km, bikes, docks) if bikes.sum() <= docks.sum() else cheapest_transport(km.T, docks, bikes).T
    a, b = np.nonzero(carried)
    return pd.DataFrame({"date": changes.date.iloc[0], "from_station_id": give.station_id.to_numpy()[a], "to_station_id": take.station_id.to_numpy()[b],
                         "bikes": carried[a, b], "km": km[a, b]})


def station_rebalancing_plan(changes: DataFrame, stations: DataFrame) -> DataFrame:
    """``(date, from_station_id, to_station_id, bikes, km)`` with the fewest bike kilometres for each date.

    ``changes`` has ``net_change`` per station_id and date. As many bikes are
    carried as the stations that gained some can give and the others can take. A
    station that moved lies at the mean of its places; stations without a known
    place are left out.
    """
    known = stations.where("station_id IS NOT NULL AND longitude IS NOT NULL AND latitude IS NOT NULL")
    places = known.select("station_id", F.col("longitude").cast("double").alias("longitude"), F.col("latitude").cast("double").alias("latitude")).distinct().groupBy(
        "station_id").agg(F.mean("longitude").alias("longitude"), F.mean("latitude").alias("latitude"))
    moved = changes.where("net_change <> 0").select("date", "station_id", "net_change").join(places, "station_id")
    plan = moved.groupBy("date").applyInPandas(plan_night, "date date, from_station_id string, to_station_id string, bikes long, km double")
    # Sorting looks at its input twice; dealing the rows out first keeps it from planning every night twice.
    return sort_by(plan.repartition("date"), "date", "from_station_id", "to_station_id")
