"""Exact decimal helpers.

Ratios that the reports round (a mean review, a success percentage) are computed
with integer arithmetic, so the half-up rounding is exact at any size: no double
intermediate and no decimal division that rounds once before the final round.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_up(numerator: Column, denominator: Column, places: int, precision: int = 20) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``places`` decimals.

    Both inputs are integral. ``floor((2 * 10^p * |n| + d) / (2d))`` is the
    half-up rounding of ``10^p * |n| / d``; the sign is restored afterwards.
    Null when the denominator is 0 or null.
    """
    scale = 10 ** places
    n = numerator.cast("decimal(38,0)")
    d = denominator.cast("decimal(38,0)")
    units = F.floor((F.abs(n) * (2 * scale) + d) / (d * 2))
    signed = F.when(n < 0, -units).otherwise(units)
    value = (signed.cast("decimal(38,0)") / F.lit(scale)).cast(f"decimal({precision},{places})")
    return F.when(d > 0, value)
