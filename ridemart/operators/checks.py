"""Table checks that report instead of stopping.

Each check returns rows of ``(check_name, expected, observed, passed)`` with
the values written as text. Count-based checks are single aggregations over
the checked table, so a set of checks over one table costs one scan, and all
checks are gathered into one DataFrame: every failure is reported.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from ridemart.sources.tables import schema_text

CHECK_SCHEMA = T.StructType([
    T.StructField("check_name", T.StringType(), True),
    T.StructField("expected", T.StringType(), True),
    T.StructField("observed", T.StringType(), True),
    T.StructField("passed", T.BooleanType(), True),
])


def _row(name: str, expected: Column, observed: Column, passed: Column) -> list[Column]:
    return [F.lit(name).alias("check_name"), expected.cast("string").alias("expected"),
            observed.cast("string").alias("observed"), passed.alias("passed")]


def check_schema(spark: SparkSession, name: str, actual: T.StructType, expected: T.StructType) -> DataFrame:
    """Names, order and types agree with the declaration; nullability is ignored."""
    want, got = schema_text(expected), schema_text(actual)
    return spark.createDataFrame([(name, want, got, want == got)], CHECK_SCHEMA)


def check_row_count(df: DataFrame, name: str, expected: int) -> DataFrame:
    """The table has exactly ``expected`` rows."""
    n = F.count(F.lit(1))
    return df.agg(*_row(name, F.lit(str(expected)), n, n == F.lit(expected)))


def check_all_rows(df: DataFrame, name: str, predicate: Column) -> DataFrame:
    """Every row satisfies ``predicate``; a NULL result fails."""
    total, ok = F.count(F.lit(1)), F.count_if(predicate)
    return df.agg(*_row(name, total, ok, total == ok))


def check_no_rows(df: DataFrame, name: str, predicate: Column) -> DataFrame:
    """No row satisfies ``predicate``; a NULL result passes."""
    bad = F.count_if(predicate)
    return df.agg(*_row(name, F.lit("0"), bad, bad == F.lit(0)))


def check_total(df: DataFrame, name: str, column: str, expected: str, places: int = 2) -> DataFrame:
    """The column adds up to a control total, compared as a decimal with ``places`` places."""
    money = T.DecimalType(38, places)
    total = F.round(F.sum(F.col(column).cast(money)), places).cast(money)
    observed = F.coalesce(total.cast("string"), F.lit("NULL"))
    return df.agg(*_row(name, F.lit(expected), observed,
                        F.coalesce(total == F.lit(expected).cast(money), F.lit(False))))


def check_equal_counts(expected_df: DataFrame, observed_df: DataFrame, name: str) -> DataFrame:
    """Two tables have the same number of rows (one aggregation over both)."""
    sides = expected_df.select(F.lit(True).alias("__left")).unionByName(
        observed_df.select(F.lit(False).alias("__left")))
    e, o = F.count_if(F.col("__left")), F.count_if(~F.col("__left"))
    return sides.agg(*_row(name, e, o, e == o))


def combine(checks: Sequence[DataFrame]) -> DataFrame:
    """All check rows in one DataFrame."""
    out = checks[0]
    for part in checks[1:]:
        out = out.unionByName(part)
    return out
