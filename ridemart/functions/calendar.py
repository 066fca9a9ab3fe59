"""Date, time and bucketing expressions used by the star schema and reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, functions as F, types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_of(ts: Column | str) -> Column:
    """Calendar date of a timestamp in the session time zone."""
    return F.to_date(_col(ts))


def minute_of_day(ts: Column | str) -> Column:
    """Time of day as ``HH:mm`` text, 24-hour clock."""
    return F.date_format(_col(ts), "HH:mm")


def text_prefix(c: Column | str, n: int) -> Column:
    """The first ``n`` characters of a text label, such as the hour of ``HH:mm``."""
    return F.substring(_col(c), 1, n)


def calendar_label(d: Column | str, pattern: str) -> Column:
    """English calendar label of a date: ``E`` (Mon), ``MMMM`` (March), ``MM-yyyy``, ``yyyy``."""
    return F.date_format(_col(d), pattern)


def elapsed_minutes(start: Column | str, end: Column | str) -> Column:
    """Elapsed whole minutes from start to end, truncated toward zero; may be negative, NULL beyond an int."""
    seconds = F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))
    return F.call_function("div", seconds, F.lit(60)).try_cast(T.IntegerType())


def age_by_days(on: Column | str, birth: Column | str) -> Column:
    """Whole years as days between the dates over 365, truncated toward zero."""
    days = F.datediff(_col(on), _col(birth))
    return F.call_function("div", days, F.lit(365)).cast(T.IntegerType())


def age_by_year(on: Column | str, birth: Column | str) -> Column:
    """Difference of calendar years, ignoring month and day."""
    return F.year(_col(on)) - F.year(_col(birth))


def range_bucket(c: Column | str, ranges: Sequence[tuple[int, int, object]], default: object) -> Column:
    """Map inclusive integer ranges to labels; anything else, NULL included, gets ``default``."""
    value = _col(c).try_cast(T.IntegerType())
    expr = None
    for low, high, label in ranges:
        cond = value.between(low, high)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)
