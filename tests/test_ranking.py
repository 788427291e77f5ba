"""Global numbering equals a plain sort, for random inputs and partition counts."""

from __future__ import annotations

import time
from datetime import datetime, timezone

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from parcelworks.operators.ranking import global_positions


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    values=st.lists(st.tuples(st.integers(0, 5), st.one_of(st.none(), st.text(max_size=3))), max_size=40),
    partitions=st.integers(1, 12),
)
def test_positions_follow_the_order(spark, values, partitions):
    rows = [(i, a, b) for i, (a, b) in enumerate(values)]
    df = spark.createDataFrame(rows, "id long, a int, b string")
    order = [F.col("a").desc(), F.col("b").asc_nulls_last(), F.col("id").asc()]
    got = [(r["position"], r["id"]) for r in global_positions(df, order, partitions=partitions).collect()]
    expected = sorted(rows, key=lambda r: (-r[1], r[2] is None, r[2] or "", r[0]))
    assert sorted(got) == [(i + 1, r[0]) for i, r in enumerate(expected)]


def test_positions_are_gapless_over_many_rows_with_all_columns(spark):
    rows = spark.range(120_000, numPartitions=6).select("id", (F.col("id") * 7919 % 1009).alias("a"), F.repeat(F.lit("x"), F.lit(20)).alias("b"))
    ranked = global_positions(rows, [F.col("a").desc(), F.col("id").asc()], partitions=8).toArrow().sort_by("position")
    expected = sorted(((i * 7919 % 1009, i) for i in range(120_000)), key=lambda r: (-r[0], r[1]))
    assert ranked["position"].to_pylist() == list(range(1, 120_001))
    assert ranked["id"].to_pylist() == [i for _, i in expected]
