"""Work per task: partitions follow the data's size, rules and ingest join little. All rows are made up for the tests."""

from __future__ import annotations

from parcelworks.operators import rules
from parcelworks.operators.nightly import next_tables
from parcelworks.session import BYTES_PER_PARTITION, fit_partitions
from parcelworks.sources.ingest import classify
from parcelworks.sources.tables import Catalog

NUMBER = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_partitions_follow_the_stored_size(spark):
    session = spark.newSession()
    fit_partitions(session, 300 * BYTES_PER_PARTITION + 1)
    assert session.conf.get(NUMBER) == "301"
    fit_partitions(session, 1)
    assert session.conf.get(NUMBER) == "301"


def test_steps_of_an_order_are_found_without_a_join_each(spark, sf0001, capsys):
    rules.status_end_states(Catalog(spark, sf0001)).explain()
    assert capsys.readouterr().out.count("Join ") <= 4


def test_reasons_for_quarantine(spark):
    staff = spark.createDataFrame([(1, 1), (1, 1), (2, 9), (3, 1), (3, 2), (4, None)], "id long, role_id long")
    found = classify("staff", staff, {"staff_roles": spark.createDataFrame([(1,), (2,)], "id long")}).collect()
    assert {(r.id, r.role_id): (r._copies, r.reason) for r in found} == {
        (1, 1): (2, None), (2, 9): (1, "orphan_role_id"), (3, 1): (1, "conflicting_id"), (3, 2): (1, "conflicting_id"), (4, None): (1, None),
    }


def test_orders_meet_finished_change_sets(spark, sf0001, capsys):
    next_tables(Catalog(spark, sf0001))["delivery_orders"].explain()
    plan = capsys.readouterr().out
    assert plan.count("Join ") <= 4 and "Window" not in plan
