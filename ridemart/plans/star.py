"""The star schema as DataFrames: two facts and five dimensions.

``build_star`` turns the four typed feeds into the gold tables without
writing them. The three numbered dimensions are materialised, when first
needed, with a reliable checkpoint (in the session's checkpoint folder): that
cuts their lineage, lets each fact reuse them instead of recomputing a
distinct over the trips, and gives their exact row counts, which decide
whether a lookup may broadcast them.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ridemart.functions.calendar import age_by_days
from ridemart.model import FEEDS, GOLD_TABLES
from ridemart.operators import conform, dimensional
from ridemart.session import checkpoint_root, configure


@dataclass
class Feeds:
    """The four raw feeds (all text) or their typed silver versions."""

    trips: DataFrame
    payments: DataFrame
    riders: DataFrame
    stations: DataFrame

    def items(self):
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


# Natural values a report may ask of the trip fact, and the dimension each one is numbered in.
TRIP_VALUES = {
    "start_date": ("started_date_id", "dim_dates", "date_id", "date"),
    "end_date": ("ended_date_id", "dim_dates", "date_id", "date"),
    "start_time": ("started_time_id", "dim_times", "time_id", "time"),
    "end_time": ("ended_time_id", "dim_times", "time_id", "time"),
    "rideable_type": ("bike_id", "dim_bikes", "bike_id", "rideable_type"),
}


class Star:
    """The seven gold tables, stored or built lazily from the typed feeds.

    Reports read facts through ``trips`` and ``payments``, naming the columns
    they use. Besides the fact columns they may name natural values
    (``start_date``, ``start_time``, ``rideable_type``, ``date`` of a payment
    and so on). Over stored tables those come from the fact's keys through
    the dimension; over a star built from the feeds they are taken from the
    typed rows directly, which gives the same values because each numbered
    dimension is a one-to-one numbering of the observed values. The numbered
    dimensions of such a star are only materialised when a key is needed.
    """

    def __init__(self, tables: dict[str, DataFrame] | None = None, dim_rows: dict | None = None,
                 silver: Feeds | None = None):
        self._tables = dict(tables or {})
        self._dim_rows = dict(dim_rows or {})
        self._silver = silver
        self._repeated: tuple[DataFrame, int] | None = None

    # -- gold tables
    def _numbered(self) -> None:
        if self._silver is not None and "dim_dates" not in self._tables:
            dims, rows = materialized_dimensions(self._silver)
            self._tables.update(dims)
            self._dim_rows.update(rows)

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            silver = self._silver
            if name == "dim_riders":
                self._tables[name] = dimensional.dim_riders(silver.riders)
            elif name == "dim_stations":
                self._tables[name] = dimensional.dim_stations(silver.stations)
            else:
                self._numbered()
                if name in FACT_NAMES:
                    self._tables.update(facts(silver, self._tables, self._dim_rows))
        return self._tables[name]

    @property
    def dim_rows(self) -> dict:
        self._numbered()
        return self._dim_rows

    fact_trips = property(lambda self: self.table("fact_trips"))
    fact_payments = property(lambda self: self.table("fact_payments"))
    dim_riders = property(lambda self: self.table("dim_riders"))
    dim_stations = property(lambda self: self.table("dim_stations"))
    dim_bikes = property(lambda self: self.table("dim_bikes"))
    dim_dates = property(lambda self: self.table("dim_dates"))
    dim_times = property(lambda self: self.table("dim_times"))

    def tables(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in GOLD_TABLES}

    # -- fact views for reports
    def trips(self, *columns: str) -> DataFrame:
        """Trip fact rows restricted to ``columns`` (fact columns or natural values)."""
        if self._silver is not None:
            needs_keys = any(c.endswith("_id") and c not in ("rider_id", "start_station_id", "end_station_id")
                             for c in columns)
            if needs_keys:
                self._numbered()
            return dimensional.fact_trips(self._silver.trips, self._tables.get("dim_bikes"),
                                          self._tables.get("dim_dates"), self._tables.get("dim_times"),
                                          self._silver.riders, self._dim_rows, columns)
        fact = self.fact_trips
        out = []
        for c in columns:
            if c in TRIP_VALUES:
                key, dim_name, dim_key, value = TRIP_VALUES[c]
                side = self.table(dim_name).select(F.col(dim_key).alias(f"__{c}_id"), F.col(value).alias(c))
                rows = self._dim_rows.get(dim_name)
                fact = fact.join(dimensional.broadcast_if_small(side, rows), F.col(key) == F.col(f"__{c}_id"), "left")
            out.append(c)
        return fact.select(*out)

    def trip_sums(self, *columns: str, by_age: bool = False, **labels: Column) -> DataFrame:
        """Trip fact rows reduced to ``(*labels, rides, total, n)``: rows, their minutes, and rows with minutes.

        ``labels`` are expressions over ``columns``; ``by_age`` adds the label
        ``rider_age`` and needs ``start_date``. Over a star built from the feeds,
        trips are reduced by label at once, and those of riders with several rows
        are added as often as the fact holds them beyond once. These riders are
        few and are broadcast. If they are many, or for ages, trips are reduced
        per rider first.
        """
        sums = [F.count(F.lit(1)).alias("rides"), F.sum("trip_duration").alias("total"), F.count("trip_duration").alias("n")]
        names = list(labels) + ["rider_age"] * by_age
        if self._silver is None:
            rows = self.trips(*dict.fromkeys([*columns, "trip_duration"]), *["rider_age"] * by_age)
            ages = [F.col("rider_age")] * by_age
            return rows.groupBy(*[label.alias(name) for name, label in labels.items()], *ages).agg(*sums)
        if not by_age:
            repeated, found = self._repeated_riders()
            if found <= dimensional.BROADCAST_ROW_LIMIT:
                trips, keys = dimensional.trip_values(self._silver.trips), [label.alias(name) for name, label in labels.items()]
                once = trips.groupBy(*keys).agg(*sums)
                if not found:
                    return once
                further = trips.join(F.broadcast(repeated), F.col("rider_id") == F.col("__id")).groupBy(*keys, "__copies").agg(*sums)
                again = [(F.col(name) * (F.col("__copies") - 1)).alias(name) for name in ("rides", "total", "n")]
                return once.unionByName(further.select(*names, *again)).groupBy(*names).agg(
                    *[F.sum(name).alias(name) for name in ("rides", "total", "n")])
        days = [F.col("start_date").alias("__day")] * by_age
        per_rider = dimensional.trip_values(self._silver.trips).groupBy(
            F.col("rider_id").alias("__rider"), *[label.alias(name) for name, label in labels.items()], *days).agg(*sums)
        birthdays = ["birthday"] * by_age
        copies = self._silver.riders.where(F.col("rider_id").isNotNull()).groupBy(F.col("rider_id").alias("__id"), *birthdays).agg(
            F.count(F.lit(1)).alias("__copies"))
        joined = per_rider.join(copies, F.col("__rider") == F.col("__id"), "left")
        if by_age:
            joined = joined.withColumn("rider_age", age_by_days("__day", "birthday"))
        times = F.coalesce(F.col("__copies"), F.lit(1))
        return joined.groupBy(*names).agg(*[F.sum(F.col(c) * times).alias(c) for c in ("rides", "total", "n")])

    def _repeated_riders(self) -> tuple[DataFrame, int]:
        """``(__id, __copies)`` of rider ids that several rows share, and the number of these ids."""
        if self._repeated is None:
            copies = self._silver.riders.where(F.col("rider_id").isNotNull()).groupBy(F.col("rider_id").alias("__id")).agg(
                F.count(F.lit(1)).alias("__copies")).where(F.col("__copies") > 1)
            stored = copies.checkpoint()
            self._repeated = stored, stored.count()
        return self._repeated

    def payments(self, *columns: str) -> DataFrame:
        """Payment fact rows restricted to ``columns``; ``date`` is the payment's date."""
        if self._silver is not None and "date_id" not in columns:
            return self._silver.payments.select(*columns)
        fact = self.fact_payments
        if "date" in columns:
            side = self.dim_dates.select(F.col("date_id").alias("__date_key"), "date")
            fact = fact.join(dimensional.broadcast_if_small(side, self._dim_rows.get("dim_dates")),
                             F.col("date_id") == F.col("__date_key"), "left")
        return fact.select(*columns)


#: Trip columns by which most ride reports group; each report finds its own among the first set that holds them.
SUMMED = [("start_date",), ("start_time",), ("start_station_id",), ("end_station_id",), ("rider_age",), ("rider_id", "start_date", "trip_duration")]


class SummedStar(Star):
    """A stored star whose ride reports share one pass over the trip fact.

    All of their groups are summed in that pass and kept; a report then reads
    one row for each group instead of each trip.
    """

    def __init__(self, star: Star):
        super().__init__(star.tables(), star.dim_rows)
        columns = list(dict.fromkeys(name for names in SUMMED for name in names))
        rows = self.trips(*columns).withColumn("__minutes", F.col("trip_duration"))  # a grouped column is NULL in other sets
        sums = [F.count(F.lit(1)).alias("rides"), F.sum("__minutes").alias("total"), F.count("__minutes").alias("n")]
        grouped = rows.groupingSets([[F.col(name) for name in names] for names in SUMMED], *columns).agg(F.grouping_id().alias("__set"), *sums)
        checkpoint_root(rows.sparkSession)
        self._sums = grouped.checkpoint()
        self._set_ids = {names: sum(1 << len(columns) - 1 - at for at, name in enumerate(columns) if name not in names) for names in SUMMED}

    def trip_sums(self, *columns: str, by_age: bool = False, **labels: Column) -> DataFrame:
        needed = {"rider_age"} if by_age else {*columns} | ({"trip_duration"} & labels.keys())
        own = next((number for names, number in self._set_ids.items() if needed <= {*names}), None)
        if own is None or (by_age and labels):
            return super().trip_sums(*columns, by_age=by_age, **labels)
        keys = [label.alias(name) for name, label in labels.items()] + [F.col("rider_age")] * by_age
        return self._sums.where(F.col("__set") == own).groupBy(*keys).agg(*[F.sum(name).alias(name) for name in ("rides", "total", "n")])


FACT_NAMES = ("fact_trips", "fact_payments")


def read_feeds(spark: SparkSession, feeds_dir: str) -> Feeds:
    """The four raw feeds from ``<feeds_dir>/<feed>.parquet``."""
    configure(spark)
    return Feeds(**{name: spark.read.parquet(f"{feeds_dir.rstrip('/')}/{name}.parquet") for name in FEEDS})


def type_feeds(raw: Feeds) -> Feeds:
    """Silver versions of the four feeds (a projection each, no shuffle)."""
    return Feeds(
        trips=conform.silver_trips(raw.trips),
        payments=conform.silver_payments(raw.payments),
        riders=conform.silver_riders(raw.riders),
        stations=conform.silver_stations(raw.stations),
    )


def materialized_dimensions(silver: Feeds, known: DataFrame | None = None) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """The numbered dimensions over a checkpointed value set, and their row counts.

    ``known``: values as ``observed_values`` gives them, to be numbered with those of the feeds.
    """
    values = dimensional.observed_values(silver.trips, silver.payments)
    if known is not None:
        values = values.union(known).distinct()
    values = values.checkpoint(eager=True)
    sizes = {row["kind"]: row["n"] for row in values.groupBy("kind").agg(F.count(F.lit(1)).alias("n")).collect()}
    rows = {"dim_bikes": sizes.get("bike", 0), "dim_dates": sizes.get("date", 0), "dim_times": sizes.get("time", 0)}
    return dimensional.dimensions_from_values(values), rows


def facts(silver: Feeds, dims: dict[str, DataFrame], dim_rows: dict | None = None) -> dict[str, DataFrame]:
    """fact_trips and fact_payments over the given dimensions."""
    rows = dim_rows or {}
    return {
        "fact_trips": dimensional.fact_trips(silver.trips, dims["dim_bikes"], dims["dim_dates"],
                                             dims["dim_times"], silver.riders, rows),
        "fact_payments": dimensional.fact_payments(silver.payments, dims["dim_dates"], rows.get("dim_dates")),
    }


def build_star(silver: Feeds) -> Star:
    """All seven gold tables from the typed feeds; dimensions are checkpointed when first needed."""
    checkpoint_root(silver.trips.sparkSession)
    return Star(silver=silver)


def star_from_feeds(spark: SparkSession, feeds_dir: str) -> Star:
    """Read, type and model the feeds found in ``feeds_dir``."""
    return build_star(type_feeds(read_feeds(spark, feeds_dir)))
