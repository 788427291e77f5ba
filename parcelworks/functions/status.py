"""The order status rule.

An order moves forward one stage at a time along
created, confirmed, assigned, dispatched, delivered; any status, delivered
and cancelled included, may move to cancelled. Everything else is refused.
Codes are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelworks.schema import STATUS_CANCELLED, STATUS_CHAIN

# The allowed forward steps, as (from, to) pairs.
FORWARD_STEPS: tuple[tuple[str, str], ...] = tuple(zip(STATUS_CHAIN[:-1], STATUS_CHAIN[1:]))


def can_transition(current: Column, new: Column) -> Column:
    """True when the rule allows ``current -> new``; false otherwise, never null."""
    allowed = new == F.lit(STATUS_CANCELLED)
    for src, dst in FORWARD_STEPS:
        allowed = allowed | ((current == F.lit(src)) & (new == F.lit(dst)))
    return F.coalesce(allowed, F.lit(False))
