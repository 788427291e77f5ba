"""Every stored file is checked on its own, and pages are read by their place."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from parcelworks.operators.search import paginate
from parcelworks.sources.tables import Catalog, SchemaMismatchError


@pytest.mark.parametrize("change", [
    lambda t: t.drop_columns(["order_total"]),
    lambda t: t.append_column("extra", t["id"]),
    lambda t: t.set_column(t.schema.get_field_index("client_id"), "client_id", t["client_id"].cast("string")),
])
def test_one_bad_file_among_many_is_an_error(spark, odd, scratch, change):
    orders = pq.read_table(f"{odd}/delivery_orders.parquet")
    folder = f"{scratch}/delivery_orders.parquet"
    for i in range(5):
        pq.write_to_dataset(orders.slice(i * 10, 10), folder, basename_template=f"part-{i}-{{i}}.parquet")
    assert Catalog(spark, scratch).table("delivery_orders").count() == 50
    pq.write_to_dataset(change(orders.slice(50, 10)), folder, basename_template="part-9-{i}.parquet")
    with pytest.raises(SchemaMismatchError):
        Catalog(spark, scratch).table("delivery_orders")


@pytest.mark.parametrize("page", [1, 2, "7", 51, 52, 0, "x", None])
@pytest.mark.parametrize("rows", [0, 1, 1003])
def test_pages_hold_the_rows_of_their_place(spark, page, rows):
    table = spark.range(rows).select((F.col("id") * 7919 % 1009).alias("id"))
    ordered = sorted(i * 7919 % 1009 for i in range(rows))
    pages = max(1, math.ceil(rows / 20))
    wanted = 1 if page in ("x", None) else int(page)
    shown = wanted if 1 <= wanted <= pages else pages
    found = paginate(table, [F.col("id")], page).collect()
    assert [(r.position, r.id) for r in found] == list(enumerate(ordered, 1))[(shown - 1) * 20 : shown * 20]
    assert all((r.page_number, r.num_pages, r.total_count) == (shown, pages, rows) for r in found)
