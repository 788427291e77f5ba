"""Streams give the same result as their batch twins, across micro-batches and restarts."""

from __future__ import annotations

from functools import partial

import pyarrow.parquet as pq

from parcelworks.operators import feed, lines, rules
from parcelworks.sources.tables import Catalog
from parcelworks.streaming import jobs
from parcelworks.streaming.runner import run_stream
from compare import rows_equal


def _same(a, b):
    ok, why = rows_equal(a.collect(), [tuple(r) for r in b.select(*a.columns).collect()], a.columns)
    assert ok, why


def _feed_files(sf001, folder, parts):
    """Split the feed into files in arrival (event_id) order; the last file repeats rows of the first."""
    table = pq.read_table(f"{sf001}/change_feed.parquet").sort_by("event_id")
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        path = f"{folder}/feed-{i:02d}.parquet"
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        paths.append(path)
    redelivered = f"{folder}/feed-{parts:02d}.parquet"
    pq.write_table(table.slice(0, max(1, n // 10)), redelivered)
    paths.append(redelivered)
    return table.schema, paths


def _move(src, dst):
    pq.write_table(pq.read_table(src), dst)


def _run(spark, name, source, process, ckpt, per_key=None):
    run_stream(spark, name, source, process, ckpt, max_files=1, per_key=per_key).awaitTermination()


def test_streams_equal_batch_with_restart(spark, sf001, scratch):
    import os
    staging = f"{scratch}/staging"
    source = f"{scratch}/source"
    os.makedirs(staging)
    os.makedirs(source)
    _, paths = _feed_files(sf001, staging, 4)
    cat = Catalog(spark, sf001)
    sinks = {n: f"{scratch}/{n}" for n in ("split", "status", "totals", "archive")}
    status_ks, status_fn = jobs.order_process(spark, sinks["status"])
    totals_ks, totals_fn = jobs.order_process(spark, sinks["totals"])
    archive_ks, archive_fn = jobs.archive_process(spark, cat, sinks["archive"])
    streams = {
        "split": jobs.split_process(spark, sinks["split"]),
        "status": status_fn,
        "totals": jobs.line_process(sinks["totals"]),
        "archive": archive_fn,
    }
    states = {"status": partial(jobs.order_states, cat), "totals": partial(jobs.line_versions, cat), "archive": partial(jobs.client_deactivations, cat)}
    # First run: two files; then stop, add the rest (with redeliveries) and restart.
    for p in paths[:2]:
        _move(p, f"{source}/{os.path.basename(p)}")
    for name, fn in streams.items():
        _run(spark, name, source, fn, f"{sinks[name]}/checkpoint", states.get(name))
    run_stream(spark, "orders", jobs.order_totals(cat, sinks["totals"]), totals_fn, f"{scratch}/order-checkpoint").awaitTermination()
    for p in paths[2:]:
        _move(p, f"{source}/{os.path.basename(p)}")
    for name, fn in streams.items():
        _run(spark, name, source, fn, f"{sinks[name]}/checkpoint", states.get(name))
    run_stream(spark, "orders", jobs.order_totals(cat, sinks["totals"]), totals_fn, f"{scratch}/order-checkpoint").awaitTermination()

    split = jobs.split_result(spark, sinks["split"])
    assert split.count() == split.select("event_id").distinct().count()
    batch_split = feed.classify(cat.table("change_feed").dropDuplicates(["event_id"])).select("event_id", "topic", "valid", "reason")
    _same(split, batch_split)
    _same(status_ks.result(rules.status_end_states(cat).schema), rules.status_end_states(cat))
    _same(totals_ks.result(lines.totals_after_line_events(cat, lines.line_events(cat)).schema), lines.totals_after_line_events(cat, lines.line_events(cat)))
    _same(archive_ks.result(rules.archive_deactivated_clients(cat).schema), rules.archive_deactivated_clients(cat))
