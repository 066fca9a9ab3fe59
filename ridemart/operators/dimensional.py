"""Dimension building and dimension lookups for the star schema.

Dimensions of bike types, dates and minutes of the day hold only observed
values, numbered 1..N in ascending order with NULL first. They are built from
a distinct set (partial aggregation before the shuffle keeps that cheap even
on a huge fact) and numbered with a global ``row_number``; the numbering runs
in one task, which is safe only because these value sets are small by nature
(a few types, at most 1,441 minutes, a few thousand calendar dates).

Lookups are left outer equi-joins: a fact row with a NULL key or an unknown
value keeps a NULL dimension key, and a dimension key that repeats multiplies
fact rows. A dimension is broadcast only when its row count is known and below
``BROADCAST_ROW_LIMIT``; otherwise Spark chooses the join by its own size
estimates, with adaptive execution splitting skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F, types as T

from ridemart.functions.calendar import age_by_days, date_of, elapsed_minutes, minute_of_day

# Largest dimension (in rows) that a lookup broadcasts to every task.
BROADCAST_ROW_LIMIT = 500_000

# Number of distinct join keys over which fact rows with a NULL key are spread.
NULL_KEY_SPREAD = 4096


def spread_null_key(key: Column, spread_by: Column) -> Column:
    """A 64-bit join key equal to an int ``key``, with NULL keys spread out.

    A NULL key never matches, yet a hash join would still send every such row
    to one task. Here each NULL becomes one of ``NULL_KEY_SPREAD`` values above
    the 32-bit range, chosen by ``spread_by`` (a 64-bit hash of columns the
    plan reads anyway): the rows stay unmatched but are shared by many tasks.
    """
    salt = F.pmod(spread_by, F.lit(NULL_KEY_SPREAD))
    return F.coalesce(key.cast(T.LongType()), F.lit(1 << 32) + salt)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of one column; NULL is kept once."""
    return df.select(column).distinct()


def union_columns(df: DataFrame, columns: Sequence[Column | str], name: str) -> DataFrame:
    """Distinct values of several columns of one table, read in one scan."""
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return df.select(F.explode(F.array(*cols)).alias(name)).distinct()


def union_tables(parts: Sequence[DataFrame], name: str, dtype: T.DataType) -> DataFrame:
    """Distinct values across tables of one-column frames, cast to one type first."""
    cast = [p.select(F.col(p.columns[0]).cast(dtype).alias(name)) for p in parts]
    out = cast[0]
    for p in cast[1:]:
        out = out.unionByName(p)
    return out.distinct()


def surrogate_keys(values: DataFrame, value: str, id_name: str) -> DataFrame:
    """Number the distinct values 1..N ascending, NULL first: rows ``(id, value)``.

    The numbering is global, so its input must be a small distinct set.
    """
    order = Window.orderBy(F.col(value).asc_nulls_first())
    return values.select(F.row_number().over(order).cast(T.IntegerType()).alias(id_name), F.col(value))


def broadcast_if_small(dim: DataFrame, rows: int | None, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``dim`` for broadcast when its known row count is within ``limit``."""
    return F.broadcast(dim) if rows is not None and rows <= limit else dim


def lookup_on(fact: DataFrame, dim: DataFrame, fact_key: Column | str, dim_key: str,
              take: Mapping[str, str], dim_rows: int | None = None) -> DataFrame:
    """Left lookup of ``dim`` where ``fact_key == dim[dim_key]``; adds ``take`` (new name -> dim column)."""
    key_name = "__lookup_" + "_".join(take) + "_key"
    fk = F.col(fact_key) if isinstance(fact_key, str) else fact_key
    side = dim.select(F.col(dim_key).alias(key_name), *[F.col(src).alias(dst) for dst, src in take.items()])
    side = broadcast_if_small(side, dim_rows)
    return fact.join(side, fk == F.col(key_name), "left").drop(key_name)


def lookup_using(fact: DataFrame, dim: DataFrame, key: str, dim_rows: int | None = None) -> DataFrame:
    """Left lookup on a column name shared by fact and dimension."""
    return fact.join(broadcast_if_small(dim, dim_rows), key, "left")


def lookup_roles(fact: DataFrame, dim: DataFrame, dim_key: str, id_column: str,
                 roles: Mapping[str, Column | str], dim_rows: int | None = None) -> DataFrame:
    """Join one dimension once per role; ``roles`` maps new id column -> fact value."""
    out = fact
    for new_id, value in roles.items():
        out = lookup_on(out, dim, value, dim_key, {new_id: id_column}, dim_rows)
    return out


def filter_by_dimension(fact: DataFrame, dim: DataFrame, key: str, predicate: Column) -> DataFrame:
    """Fact rows whose key has a dimension row matching ``predicate``, once per matching row."""
    return fact.join(dim.where(predicate).select(key), key, "inner")


def observed_values(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Every value the numbered dimensions need, from one scan of each table.

    Rows ``(kind, text, date)``: kind ``bike`` carries a bike type in ``text``,
    ``time`` an ``HH:mm`` minute in ``text`` and ``date`` a calendar date. The
    set is distinct and small; partial aggregation reduces each input split to
    its own distinct values before the shuffle.
    """
    def tagged(kind: str, text: Column | None, date: Column | None) -> Column:
        return F.struct(F.lit(kind).alias("kind"),
                        (text if text is not None else F.lit(None)).cast(T.StringType()).alias("text"),
                        (date if date is not None else F.lit(None)).cast(T.DateType()).alias("date"))

    from_trips = trips.select(F.inline(F.array(
        tagged("bike", F.col("rideable_type"), None),
        tagged("date", None, date_of("started_at")),
        tagged("date", None, date_of("ended_at")),
        tagged("time", minute_of_day("started_at"), None),
        tagged("time", minute_of_day("ended_at"), None),
    )))
    from_payments = payments.select(F.inline(F.array(tagged("date", None, F.col("date")))))
    return from_trips.unionByName(from_payments).distinct()


def dimensions_from_values(values: DataFrame) -> dict[str, DataFrame]:
    """dim_bikes, dim_dates and dim_times numbered from an ``observed_values`` set."""
    def of(kind: str, column: Column, name: str) -> DataFrame:
        return values.where(F.col("kind") == kind).select(column.alias(name))

    return {
        "dim_bikes": surrogate_keys(of("bike", F.col("text"), "rideable_type"), "rideable_type", "bike_id"),
        "dim_dates": surrogate_keys(of("date", F.col("date"), "date"), "date", "date_id"),
        "dim_times": surrogate_keys(of("time", F.col("text"), "time"), "time", "time_id"),
    }


def dim_bikes(trips: DataFrame) -> DataFrame:
    """Bike type dimension: each distinct ``rideable_type`` text, exact, numbered."""
    return surrogate_keys(distinct_values(trips, "rideable_type"), "rideable_type", "bike_id")


def dim_dates(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Date dimension: every date of a trip start, trip end or payment, numbered."""
    trip_dates = trips.select(F.explode(F.array(date_of("started_at"), date_of("ended_at"))).alias("date"))
    values = trip_dates.unionByName(payments.select(F.col("date"))).distinct()
    return surrogate_keys(values, "date", "date_id")


def dim_times(trips: DataFrame) -> DataFrame:
    """Minute-of-day dimension: every ``HH:mm`` of a trip start or end, numbered."""
    values = union_columns(trips, [minute_of_day("started_at"), minute_of_day("ended_at")], "time")
    return surrogate_keys(values, "time", "time_id")


def dim_riders(riders: DataFrame) -> DataFrame:
    """Rider dimension: the typed riders as delivered, every row kept."""
    return riders.select("rider_id", "first", "last", "address", "birthday",
                         "account_start", "account_end", "is_member")


def dim_stations(stations: DataFrame) -> DataFrame:
    """Station dimension: the typed stations as delivered, every row kept."""
    return stations.select("station_id", "name", "longitude", "latitude")


def fact_payments(payments: DataFrame, dates: DataFrame, date_rows: int | None = None) -> DataFrame:
    """Payment fact: each typed payment with its date replaced by the date key."""
    keyed = lookup_on(payments, dates, "date", "date", {"date_id": "date_id"}, date_rows)
    return keyed.select("payment_id", "rider_id", "date_id", "amount")


FACT_TRIPS_COLUMNS = ("trip_id", "rider_id", "bike_id", "start_station_id", "end_station_id", "started_date_id",
                      "started_time_id", "ended_date_id", "ended_time_id", "trip_duration", "rider_age")


def trip_values(trips: DataFrame) -> DataFrame:
    """Typed trips with the natural values that reports group by, and their minutes."""
    return trips.select(
        "trip_id", "rider_id", "rideable_type", "start_station_id", "end_station_id",
        date_of("started_at").alias("start_date"), minute_of_day("started_at").alias("start_time"),
        elapsed_minutes("started_at", "ended_at").alias("trip_duration"))


def fact_trips(trips: DataFrame, bikes: DataFrame, dates: DataFrame, times: DataFrame, riders: DataFrame,
               dim_rows: Mapping[str, int | None] | None = None,
               columns: Sequence[str] = FACT_TRIPS_COLUMNS) -> DataFrame:
    """Trip fact: bike, date and time keys, duration in minutes and the rider's age.

    A trip appears once per rider row with its rider id (once if none match).
    The three small dimensions are looked up by broadcast when their sizes are
    known; the rider lookup is a plain join that Spark plans by size, with
    trips of unknown riders spread over many join keys instead of one, and a
    very frequent rider left to adaptive execution's skew-join splitting.

    ``columns`` selects the fact columns to build: only the dimension lookups
    they need are planned. Besides the fact columns it may name the natural
    values ``start_date``, ``end_date``, ``start_time``, ``end_time`` and
    ``rideable_type``, which need no lookup. Catalyst cannot drop an unused left join to a
    dimension whose keys it does not know to be unique, so a report that
    needs one key should not pay for five. The rider lookup is always kept,
    because rider rows that share an id multiply fact rows.
    """
    wanted = list(columns)
    rows = dict(dim_rows or {})
    base = trips.select(
        "trip_id", "rider_id", "rideable_type", "start_station_id", "end_station_id",
        date_of("started_at").alias("__start_date"),
        minute_of_day("started_at").alias("__start_time"),
        date_of("ended_at").alias("__end_date"),
        minute_of_day("ended_at").alias("__end_time"),
        elapsed_minutes("started_at", "ended_at").alias("trip_duration"),
    )
    keyed = base
    if "bike_id" in wanted:
        keyed = lookup_on(keyed, bikes, "rideable_type", "rideable_type", {"bike_id": "bike_id"},
                          rows.get("dim_bikes"))
    date_roles = {k: v for k, v in (("started_date_id", "__start_date"), ("ended_date_id", "__end_date"))
                  if k in wanted}
    keyed = lookup_roles(keyed, dates, "date", "date_id", date_roles, rows.get("dim_dates"))
    time_roles = {k: v for k, v in (("started_time_id", "__start_time"), ("ended_time_id", "__end_time"))
                  if k in wanted}
    keyed = lookup_roles(keyed, times, "time", "time_id", time_roles, rows.get("dim_times"))
    births = riders.select(F.col("rider_id").cast(T.LongType()).alias("__rider"),
                           F.col("birthday").alias("__birthday"))
    spread_by = F.xxhash64("__start_date", "__start_time", "__end_time", "trip_duration")
    rider_key = spread_null_key(F.col("rider_id"), spread_by)
    with_riders = keyed.join(births, rider_key == F.col("__rider"), "left")
    derived = {
        "rider_age": age_by_days("__start_date", "__birthday").alias("rider_age"),
        "start_date": F.col("__start_date").alias("start_date"),
        "end_date": F.col("__end_date").alias("end_date"),
        "start_time": F.col("__start_time").alias("start_time"),
        "end_time": F.col("__end_time").alias("end_time"),
    }
    return with_riders.select(*[derived.get(c, F.col(c)) for c in wanted])
