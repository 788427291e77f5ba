"""Ready-made stream jobs over a data folder's change feed.

Each runs its stream until the feed present now is processed (an
``availableNow`` trigger), with its checkpoint and outputs in a fresh folder
under the shared checkpoint folder, and returns the stream's final result.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from parcelworks.operators import lines, rules
from parcelworks.sources.tables import Catalog
from parcelworks.streaming import jobs
from parcelworks.streaming.runner import feed_source_path, new_sink, run_stream


def split_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Route the change feed by topic, quarantining malformed events."""
    sink = new_sink(spark, "split_change_feed")
    run_stream(spark, "split_change_feed", feed_source_path(root), jobs.split_process(spark, sink), f"{sink}/checkpoint").awaitTermination()
    return jobs.split_result(spark, sink)


def stream_order_status(spark: SparkSession, root: str) -> DataFrame:
    """Order statuses and stage times kept current from the status requests."""
    cat = Catalog(spark, root)
    sink = new_sink(spark, "stream_order_status")
    ks, process = jobs.order_process(spark, sink)
    run_stream(
        spark, "stream_order_status", feed_source_path(root), process, f"{sink}/checkpoint", per_key=partial(jobs.order_states, cat)
    ).awaitTermination()
    schema = rules.status_end_states(cat, cat.table("change_feed").limit(0)).schema
    return ks.result(schema)


def stream_order_totals(spark: SparkSession, root: str) -> DataFrame:
    """Order goods totals kept current from the line events."""
    cat = Catalog(spark, root)
    sink = new_sink(spark, "stream_order_totals")
    run_stream(
        spark, "stream_order_lines", feed_source_path(root), jobs.line_process(sink), f"{sink}/line-checkpoint", per_key=partial(jobs.line_versions, cat)
    ).awaitTermination()
    ks, process = jobs.order_process(spark, sink)
    run_stream(spark, "stream_order_totals", jobs.order_totals(cat, sink), process, f"{sink}/checkpoint").awaitTermination()
    schema = lines.totals_after_line_events(cat, cat.table("change_feed").limit(0)).schema
    return ks.result(schema)


def stream_client_archive(spark: SparkSession, root: str) -> DataFrame:
    """The client archive kept current from the account updates."""
    cat = Catalog(spark, root)
    sink = new_sink(spark, "stream_client_archive")
    ks, process = jobs.archive_process(spark, cat, sink)
    run_stream(
        spark, "stream_client_archive", feed_source_path(root), process, f"{sink}/checkpoint", per_key=partial(jobs.client_deactivations, cat)
    ).awaitTermination()
    schema = rules.archive_deactivated_clients(cat, cat.table("change_feed").limit(0)).schema
    return ks.result(schema)


JOBS = ("split_change_feed", "stream_order_status", "stream_order_totals", "stream_client_archive")
