"""Reports for running the fleet: bikes in use, bikes and docks per station, routes, and coming demand.

All take the typed trips. A trip sent several times counts once. Movements are
summed per minute before they are put in order, so the windows see at most one
row for each minute of a day, however many rides a busy station has.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window, functions as F

from ridemart.functions.calendar import elapsed_minutes
from ridemart.operators.aggregates import sort_by


def _rides(trips: DataFrame) -> DataFrame:
    return trips.select("trip_id", "start_station_id", "end_station_id", "started_at", "ended_at").distinct()


def _minute(time: Column | str) -> Column:
    return F.hour(time) * 60 + F.minute(time)


def _movements(rides: DataFrame, *sides: tuple[str, str, int]) -> DataFrame:
    """``(station_id, date, minute, change)`` for both ends of each ride."""
    return rides.select(F.inline(F.array(*[
        F.struct(F.col(station).alias("station_id"), F.to_date(time).alias("date"), _minute(time).alias("minute"), F.lit(change).alias("change"))
        for station, time, change in sides])))


def fleet_peak_by_day(trips: DataFrame) -> DataFrame:
    """Per date, the most rides under way in one minute and the first such minute.

    A ride is under way from its start minute up to, not including, its end
    minute. Rides without both times, or that don't end after they start, are
    left out.
    """
    rides = _rides(trips).where("ended_at > started_at")
    moves = _movements(rides, ("start_station_id", "started_at", 1), ("end_station_id", "ended_at", -1))
    minutes = moves.groupBy("date", "minute").agg(F.sum("change").alias("change"))
    # One row per date with a start or an end: few enough to be put in order by one task.
    by_date = Window.orderBy("date")
    days = minutes.groupBy("date").agg(F.sum("change").alias("change")).withColumn("at_end", F.sum("change").over(by_date)).withColumn(
        "next_date", F.lead("date").over(by_date))
    at_midnight = days.select("date", F.lit(0).alias("minute"), (F.col("at_end") - F.col("change")).alias("change"))
    levels = minutes.union(at_midnight).groupBy("date", "minute").agg(F.sum("change").alias("change")).withColumn(
        "level", F.sum("change").over(Window.partitionBy("date").orderBy("minute")))
    peaks = levels.groupBy("date").agg(F.max(F.struct("level", (-F.col("minute")).alias("back"))).alias("peak"))
    between = F.sequence(F.date_add("date", 1), F.date_sub("next_date", 1))
    quiet = days.where((F.col("at_end") > 0) & (F.datediff("next_date", "date") > 1)).select(F.explode(between).alias("date"), "at_end", F.lit(0).alias("minute"))
    found = peaks.select("date", F.col("peak.level").alias("at_end"), (-F.col("peak.back")).alias("minute")).union(quiet).where("at_end > 0")
    clock = F.format_string("%02d:%02d", F.floor(F.col("minute") / 60), F.col("minute") % 60)
    return sort_by(found.select("date", F.col("at_end").alias("peak_rides"), clock.alias("peak_time")), "date")


def station_bike_need(trips: DataFrame) -> DataFrame:
    """Per station and date, the bikes and free docks needed at midnight for the day's rides.

    The balance of bikes brought and taken starts at 0 each day and is looked at
    after every minute. A movement counts if its own station and time are known.
    """
    moves = _movements(_rides(trips), ("start_station_id", "started_at", -1), ("end_station_id", "ended_at", 1))
    minutes = moves.where("station_id IS NOT NULL AND date IS NOT NULL").groupBy("station_id", "date", "minute").agg(F.sum("change").alias("change"))
    balance = minutes.withColumn("balance", F.sum("change").over(Window.partitionBy("station_id", "date").orderBy("minute")))
    zero = F.lit(0).cast("long")
    need = balance.groupBy("station_id", "date").agg(
        F.greatest(-F.min("balance"), zero).alias("bikes_needed"), F.greatest(F.max("balance"), zero).alias("docks_needed"), F.sum("change").alias("net_change"))
    return sort_by(need, "station_id", "date")


def station_route_times(trips: DataFrame) -> DataFrame:
    """Rides and exact median minutes for each pair of start and end station."""
    rides = _rides(trips).where("start_station_id IS NOT NULL AND end_station_id IS NOT NULL")
    routes = rides.groupBy("start_station_id", "end_station_id").agg(
        F.count(F.lit(1)).alias("rides"), F.median(elapsed_minutes("started_at", "ended_at")).alias("median_minutes"))
    return sort_by(routes, "start_station_id", "end_station_id")


def station_demand_forecast(trips: DataFrame, month: datetime.date = datetime.date(2022, 12, 1)) -> DataFrame:
    """Rides that start at each station on each day of a month, and their forecast from earlier rides only.

    The whole network's daily rides are taken from the same month a year before,
    scaled by how the last three months compare with those a year earlier, and
    shared out by each station's part of the past year's rides.
    """
    after = (month + datetime.timedelta(days=31)).replace(day=1)
    daily = _rides(trips).where("started_at IS NOT NULL AND start_station_id IS NOT NULL").groupBy(
        "start_station_id", F.to_date("started_at").alias("date")).agg(F.count(F.lit(1)).alias("rides"))
    day, first = F.col("date"), F.lit(month)

    def rides_in(start: int, end: int) -> Column:
        """Rides from ``start`` up to ``end`` months from the month's first day."""
        return F.sum(F.when((day >= F.add_months(first, start)) & (day < F.add_months(first, end)), F.col("rides")).otherwise(0))

    past = daily.where(day < first).groupBy("start_station_id").agg(
        rides_in(-12, 0).alias("year"), rides_in(-12, -11).alias("same"), rides_in(-3, 0).alias("recent"), rides_in(-15, -12).alias("before"))
    network = past.agg(*[F.sum(name).alias(f"all_{name}") for name in ("year", "same", "recent", "before")])
    growth = F.coalesce(F.try_divide("all_recent", "all_before"), F.lit(1.0))
    level = F.coalesce(F.try_divide("year", "all_year"), F.lit(0.0)) * F.col("all_same") * growth / (after - month).days
    dates = F.explode(F.sequence(first, F.date_sub(F.lit(after), 1))).alias("date")
    rows = past.join(F.broadcast(network)).select("start_station_id", dates, level.alias("forecast"))  # network is one row
    return sort_by(rows.join(daily, ["start_station_id", "date"], "left").select(
        "start_station_id", "date", F.coalesce("rides", F.lit(0)).cast("long").alias("rides"), "forecast"), "start_station_id", "date")
