"""Aggregation building blocks shared by the reports.

Means are computed from an exact integer numerator and a count so that the
final half-away-from-zero rounding is exact. Facts are always reduced to
per-key partial sums before they meet a dimension, so a join never sees more
rows than there are distinct keys, and a hot key (a hub station, a frequent
rider) is combined map-side instead of landing in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F, types as T

from ridemart.functions.numeric import half_up_ratio, to_cents


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sort_by(df: DataFrame, *keys: str) -> DataFrame:
    """Global ascending sort, NULL first."""
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])


def partial_sums(fact: DataFrame, key: Column | str, measure: Column | str, key_name: str = "key") -> DataFrame:
    """Per-key exact sum and non-NULL count of a measure: rows ``(key, total, n)``."""
    return fact.groupBy(_col(key).alias(key_name)).agg(
        F.sum(_col(measure)).alias("total"), F.count(_col(measure)).alias("n"))


def mean_by_label(fact: DataFrame, key: str, measure: str, label: Column, label_name: str,
                  dim: DataFrame | None = None, dim_key: str | None = None, dim_rows: int | None = None,
                  mean_name: str = "avg_trip_duration", broadcast_limit: int = 500_000) -> DataFrame:
    """Mean of an integer measure per label of the dimension row each fact row pairs with.

    A fact row pairs with every dimension row of equal key and counts once per
    pair; with none (or a NULL key) it counts once under a NULL label. NULL
    measures are skipped; a group with none left has a NULL mean. The mean is
    rounded half away from zero to two places. Without ``dim`` the label is
    computed from the fact key itself.
    """
    sums = partial_sums(fact, key, measure, "__key")
    return mean_of_sums(sums, label, label_name, dim, dim_key, dim_rows, mean_name, broadcast_limit)


def mean_of_sums(sums: DataFrame, label: Column, label_name: str, dim: DataFrame | None = None,
                 dim_key: str | None = None, dim_rows: int | None = None, mean_name: str = "avg_trip_duration",
                 broadcast_limit: int = 500_000) -> DataFrame:
    """``mean_by_label`` over rows that are already reduced to ``(__key, total, n)``."""
    if dim is None:
        labelled = sums.select(label.alias(label_name), "total", "n")
    else:
        side = dim.select(F.col(dim_key).alias("__dim_key"), label.alias(label_name))
        if dim_rows is not None and dim_rows <= broadcast_limit:
            side = F.broadcast(side)
        labelled = sums.join(side, F.col("__key") == F.col("__dim_key"), "left")
    grouped = labelled.groupBy(label_name).agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    return sort_by(grouped.select(label_name, half_up_ratio("total", "n").alias(mean_name)), label_name)


def group_avg(df: DataFrame, key: str, measure: str, name: str | None = None) -> DataFrame:
    """Mean per group, NULL measures skipped, NULL keys forming a group; exact rounding to 2 places."""
    return mean_by_label(df, key, measure, F.col("__key"), key, mean_name=name or f"avg_{measure}")


def group_sum(df: DataFrame, keys: Sequence[str] | str, measure: str, name: str | None = None) -> DataFrame:
    """Sum per group over one or more keys; NULL when every value in the group is NULL."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.sum(measure).alias(name or f"sum_{measure}"))


def avg_of_totals_cents(df: DataFrame, fine: Sequence[Column], coarse: Column, coarse_name: str,
                        amount: str) -> DataFrame:
    """Totals of a money amount at a fine grain, then their mean per coarse group.

    Returns ``(coarse_name, cents)``: the mean in whole cents, rounded half away
    from zero, NULL when every fine total in the group is NULL.
    """
    totals = df.groupBy(*fine).agg(F.sum(amount).alias("__total"))
    coarse_totals = totals.groupBy(coarse.alias(coarse_name)).agg(
        F.sum(to_cents("__total")).alias("__cents"), F.count("__total").alias("__n"))
    units = F.call_function("div", F.abs(F.col("__cents")) * 2 + F.col("__n"), F.col("__n") * 2)
    signed = F.when(F.col("__cents") < 0, -units).otherwise(units)
    return coarse_totals.select(coarse_name, F.when(F.col("__n") > 0, signed).cast(T.LongType()).alias("cents"))


def count_rows(predicate: Column | None = None) -> Column:
    """Aggregate expression: all rows, or rows where ``predicate`` is true."""
    return F.count(F.lit(1)) if predicate is None else F.count_if(predicate)


def grand_total(df: DataFrame, measure: str, name: str = "total") -> DataFrame:
    """One-row sum with no grouping."""
    return df.agg(F.sum(measure).alias(name))
