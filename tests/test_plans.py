"""Physical plans: no Python in batch jobs, no pairing joins, filters reach the scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from parcelworks.operators.search import matching_orders
from parcelworks.plans.search import DEFAULT_ORDER_SEARCH
from parcelworks.sources.tables import Catalog
PYTHON = re.compile(r"PythonUDF|BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas|PythonMapInArrow")
PAIRING = re.compile(r"BroadcastNestedLoopJoin|CartesianProduct")


def _plan(df) -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_the_order_search_filters_before_rows_are_numbered(spark, sf0001):
    plan = _plan(matching_orders(Catalog(spark, sf0001), DEFAULT_ORDER_SEARCH))
    assert "GreaterThanOrEqual(created_at" in plan
    assert not PYTHON.search(plan) and not PAIRING.search(plan)
