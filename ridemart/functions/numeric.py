"""Exact rounding for money and means.

Reports round means half away from zero to two places. Rounding a double mean
can land on the wrong side of a half (1.005 is stored as 1.00499...), so means
are rounded from their exact integer numerator and count with integral division.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

WIDE = T.DecimalType(38, 0)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_cents(amount: Column | str) -> Column:
    """A decimal money amount with two places as a whole number of cents."""
    return (_col(amount) * F.lit(100)).cast(WIDE)


def half_up_ratio(numerator: Column | str, denominator: Column | str, places: int = 2,
                  numerator_scale: int = 0) -> Column:
    """``numerator / denominator`` rounded half away from zero, as a double.

    ``numerator`` is an exact integer count of units of ``10**-numerator_scale``
    (0 for minutes or rides, 2 for cents); ``denominator`` a positive count.
    NULL when either is NULL or the denominator is zero.
    """
    num = _col(numerator).cast(WIDE)
    den = _col(denominator).cast(WIDE)
    shift = places - numerator_scale
    scaled = F.abs(num) * F.lit(10 ** shift) if shift >= 0 else F.abs(num)
    den_scaled = den if shift >= 0 else den * F.lit(10 ** (-shift))
    units = F.call_function("div", scaled * 2 + den_scaled, den_scaled * 2)
    signed = F.when(num < 0, -units).otherwise(units)
    return F.when(den > 0, signed.cast(T.DoubleType()) / F.lit(float(10 ** places)))
