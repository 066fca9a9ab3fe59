"""Strict text-to-type conversions for the raw feeds.

Typing keeps every row: text that is not a valid value of the target type
becomes NULL instead of failing the job. Spark's own casts are lenient in places
(a date cast accepts ``2021-1-5`` and trailing text, a decimal cast accepts
``1e3``), so each conversion first checks the exact written form with a regular
expression and then uses a ``try_`` conversion for range and calendar checks.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, functions as F, types as T

from ridemart.model import TRIP_TIME_FORMAT

# Written forms accepted by the conversions below.
INTEGER_TEXT = r"^\s*[+-]?[0-9]+\s*\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
FLOAT_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pattern_regex(pattern: str) -> str:
    """Regular expression for the exact written form of a numeric datetime pattern.

    Each run of a pattern letter becomes that many digits; other characters
    must appear literally. ``dd/MM/yyyy HH:mm`` gives
    ``^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}\\z``.
    """
    parts = []
    for run in re.finditer(r"([A-Za-z])\1*|[^A-Za-z]+", pattern):
        text = run.group(0)
        if text[0].isalpha():
            parts.append("[0-9]{%d}" % len(text))
        else:
            parts.append(re.escape(text))
    return "^" + "".join(parts) + r"\z"


def parse_timestamp(c: Column | str, pattern: str = TRIP_TIME_FORMAT) -> Column:
    """Wall-clock text in a fixed-width numeric pattern to a timestamp, else NULL."""
    c = _col(c)
    return F.when(c.rlike(pattern_regex(pattern)), F.try_to_timestamp(c, F.lit(pattern)))


def parse_int(c: Column | str) -> Column:
    """Base-10 integer text in 32-bit range, surrounding spaces ignored, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast(T.IntegerType()))


def parse_iso_date(c: Column | str) -> Column:
    """A valid calendar date written ``yyyy-MM-dd``, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_TEXT), c.try_cast(T.DateType()))


def parse_decimal(c: Column | str, dtype: T.DecimalType = T.DecimalType(18, 2)) -> Column:
    """Plain decimal text (optional minus) rounded half away from zero, else NULL.

    Values that do not fit the precision become NULL.
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast(dtype))


def parse_flag(c: Column | str) -> Column:
    """true/false, t/f, yes/no, y/n, 1/0 in any case, spaces ignored, else NULL."""
    return _col(c).try_cast(T.BooleanType())


def parse_float(c: Column | str) -> Column:
    """Decimal text to the nearest 32-bit float, else NULL."""
    c = _col(c)
    return F.when(c.rlike(FLOAT_TEXT), c.try_cast(T.FloatType()))


def parse_by_type(c: Column | str, dtype: T.DataType, timestamp_pattern: str = TRIP_TIME_FORMAT) -> Column:
    """The strict conversion from text to ``dtype``; text stays as it is."""
    if isinstance(dtype, T.StringType):
        return _col(c)
    if isinstance(dtype, T.IntegerType):
        return parse_int(c)
    if isinstance(dtype, T.DateType):
        return parse_iso_date(c)
    if isinstance(dtype, T.TimestampType):
        return parse_timestamp(c, timestamp_pattern)
    if isinstance(dtype, T.DecimalType):
        return parse_decimal(c, dtype)
    if isinstance(dtype, T.BooleanType):
        return parse_flag(c)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return parse_float(c).cast(dtype)
    return _col(c).try_cast(dtype)
