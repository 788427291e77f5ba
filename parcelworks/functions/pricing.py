"""Delivery pricing.

Price of a delivery: a base fare, a rate per kilometre and a surcharge per
kilogram above a free allowance. A null weight adds nothing; a null distance
makes the price null, which the pricing rule rejects.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tariff: base fare 150.00, 10 per km, 5 per kg above the first 5 kg.
BASE_FARE = Decimal("150.00")
PER_KM = Decimal("10")
PER_EXTRA_KG = Decimal("5")
FREE_KG = Decimal("5")


def delivery_cost(distance_km: Column, weight_kg: Column) -> Column:
    """``150 + 10 * km + 5 * max(kg - 5, 0)`` rounded half-up to cents, as ``decimal(12,2)``.

    ``greatest`` skips a null weight, so it contributes 0; a null distance
    propagates to a null price. Negative inputs are used as given.
    """
    surcharge = F.greatest(weight_kg - F.lit(FREE_KG), F.lit(Decimal("0")))
    raw = F.lit(BASE_FARE) + F.lit(PER_KM) * distance_km + F.lit(PER_EXTRA_KG) * surcharge
    return F.round(raw, 2).cast("decimal(12,2)")
