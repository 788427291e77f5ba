"""The trie of shared conversation beginnings: how often each is repeated and what storing it once would save.

A node stands for one distinct sequence of first turns; its members are the conversations that begin with it.

Prefixes are named by halving. A stretch of turns is cut at half its depth, the upper half gets a name, and the
lower half continues from that name as a stretch of its own; both halves are then cut in the same way, all
stretches at once, until single turns are left. Stretches of up to ``STRETCH`` turns are handled inside tasks. A
longer conversation is a short sequence of such stretches, which are named in the same way first, so no
conversation has to fit into one task. The totals of subtrees climb the same cuts in the opposite direction:
each half's total is grafted onto all turns above the cut.

A node's figures are never summed over its descendants one by one. Each conversation carries what its own turns
add to the nodes that it is the smallest member of, and a node adds up what its members carry.

Defined results: turns go by their number, null first, then by role and text, so repeated rows are turns of their
own; null role or text is empty; rows without a conversation id belong to no conversation and are left out; the
root has members even if none has a turn; with no conversation at all there are no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.llm.storage import write_once
from parcelworks.operators.ranking import global_positions

STRETCH = 16
IDS_PER_ROW = 4096  # conversation ids that share one row on the way to their digest
NAME = ["name_a", "name_b"]  # two independent 64-bit hashes
ABOVE = ["above_a", "above_b"]  # the name of the prefix without its last turn


def ordered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` (from 1), ``role`` and ``text`` of every turn.

    Turns are numbered across all conversations, so a conversation of any length can be spread over tasks.
    """
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    numbered = global_positions(rows, order, "place")
    first = numbered.groupBy("conv_id").agg(F.min("place").alias("first"))
    return numbered.join(first, "conv_id").select("conv_id", (F.col("place") - F.col("first") + 1).alias("position"), "role", "text")


def _along_cuts(
    turns: DataFrame, columns: dict[str, str], total: Callable[[Column], Column], combine: Callable[[Column, Column], Column],
    downward: bool, longest: int,
) -> DataFrame:
    """``turns`` with, for each of ``columns``, what all turns above it (``downward``) or below it amount to.

    ``columns`` gives the name of each new column. ``total`` aggregates and ``combine`` joins two values, from 0 on.
    """
    place = F.col("position") - 1
    nothing = F.lit(0).cast("long")
    rows = turns.withColumn("stretch", F.floor(place / STRETCH)).withColumns({new: nothing for new in columns.values()})
    inner = rows
    half = STRETCH // 2
    while half:
        cut = Window.partitionBy("conv_id", "stretch", F.floor(place / (2 * half)))
        upper = F.floor(place / half) % 2 == 0
        gives, takes = (upper, ~upper) if downward else (~upper, upper)
        passed = {new: F.coalesce(total(F.when(gives, F.col(c))).over(cut), nothing) for c, new in columns.items()}
        inner = inner.withColumns({new: F.when(takes, combine(F.col(new), value)).otherwise(F.col(new)) for new, value in passed.items()})
        half //= 2
    if longest > STRETCH:
        whole = rows.groupBy("conv_id", (F.col("stretch") + 1).alias("position")).agg(*[total(F.col(c)).alias(c) for c in columns])
        outer = _along_cuts(whole, {c: f"outer_{new}" for c, new in columns.items()}, total, combine, downward, -(-longest // STRETCH))
        outer = outer.withColumn("stretch", F.col("position") - 1).drop("position", *columns)
        inner = inner.join(outer, ["conv_id", "stretch"])
        inner = inner.withColumns({new: combine(F.col(new), F.col(f"outer_{new}")) for new in columns.values()})
    return inner.select(*turns.columns, *columns.values())


def _named(turns: DataFrame, longest: int) -> DataFrame:
    """``conv_id``, ``position`` and ``chars`` of every turn with the names of the prefix that it ends and of the one above."""
    content = [F.col("position"), F.col("role"), F.col("text")]
    hashed = turns.select(
        "conv_id", "position", F.char_length("text").cast("long").alias("chars"),
        F.xxhash64(*content).alias("own_a"), F.xxhash64(F.lit("second"), *reversed(content)).alias("own_b"),
    )
    found = _along_cuts(hashed, dict(zip(["own_a", "own_b"], ABOVE)), F.bit_xor, lambda a, b: a.bitwiseXOR(b), True, longest)
    names = [above.bitwiseXOR(F.col(own)).alias(name) for above, own, name in zip(map(F.col, ABOVE), ["own_a", "own_b"], NAME)]
    return found.select("conv_id", "position", "chars", *ABOVE, *names)


def _end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ascending ids of the conversations that end at each node.

    Ids are joined in ranges first. A node's ranges then pass through one running digest, which holds none of them.
    """
    key = ["position", *NAME]
    block = F.floor(F.col("conv_id") / IDS_PER_ROW).alias("block")
    ranges = ends.groupBy(*key, block).agg(F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for *now, ids in zip(*[c.to_pylist() for c in batch.columns]):
                if now == node:
                    running.update(b"," + ids.encode())
                    continue
                if node:
                    done.append((*node, running.hexdigest()))
                node, running = now, hashlib.sha256(ids.encode())
            yield _as_batch(done)
        yield _as_batch([(*node, running.hexdigest())] if node else [])

    def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * 4
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.string()])], [*key, "ends_sha256"])

    dealt = ranges.repartition(*key).sortWithinPartitions(*key, "block").select(*key, "ids")
    return dealt.mapInArrow(digests, "position bigint, name_a bigint, name_b bigint, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over ``turns`` (``conv_id``, ``position`` from 1, ``role``, ``text``).

    ``conversations`` lists every ``conv_id`` if some have no turn. ``conv_id`` of a node is its smallest member and
    ``depth`` its number of turns; the two name the node. ``n_convs`` counts members, ``n_children`` the nodes one
    turn deeper, ``n_leaves`` the childless nodes of the subtree, the node itself included. ``saved_tokens`` are
    the characters that the subtree's turns would take up again in every member but one.
    """
    key = ["position", *NAME]
    if conversations is None:
        conversations = turns.select("conv_id")
    longest = turns.agg(F.max("position")).first()[0] or 0
    named = write_once(_named(turns, longest), "named-turns")
    lengths = named.groupBy("conv_id").agg(F.max("position").alias("last"))
    lengths = write_once(conversations.distinct().join(lengths, "conv_id", "left").na.fill(0, ["last"]), "conversation-lengths")

    root = lengths.select("conv_id", F.lit(0).cast("long").alias("position"), *[F.lit(0).cast("long").alias(c) for c in NAME])
    ends = lengths.withColumnRenamed("last", "position").join(named.select("conv_id", *key), ["conv_id", "position"])
    ends = ends.unionByName(root.join(lengths.where("last = 0"), "conv_id", "left_semi"))
    ending = ends.groupBy(*key).agg(F.count(F.lit(1)).alias("n_ends"))

    nodes = named.groupBy(*key, *ABOVE).agg(F.min("conv_id").alias("node"), F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"))
    top = root.groupBy(*key).agg(F.min("conv_id").alias("node"), F.count(F.lit(1)).alias("n_convs"), F.lit(0).cast("long").alias("chars"))
    nodes = nodes.unionByName(top, allowMissingColumns=True).join(ending, key, "left").na.fill(0, ["n_ends"])
    nodes = write_once(nodes, "trie-nodes")

    # a conversation carries the figures of the nodes whose smallest member it is
    own = nodes.select(F.col("node").alias("conv_id"), "position", (F.col("n_convs") == F.col("n_ends")).cast("long").alias("leaves"))
    carried = named.join(own, ["conv_id", "position"], "left").select(
        "conv_id", *key, F.when(F.col("leaves").isNull(), F.col("chars")).otherwise(0).alias("saved"), F.coalesce("leaves", F.lit(0)).alias("leaves")
    )
    below = _along_cuts(carried, {"saved": "saved_below", "leaves": "leaves_below"}, F.sum, lambda a, b: a + b, False, longest)
    carried = below.select(*key, (F.col("saved") + F.col("saved_below")).alias("saved"), (F.col("leaves") + F.col("leaves_below")).alias("leaves"))
    carried = write_once(carried, "subtree-totals")
    whole = carried.where("position = 1").withColumns({c: F.lit(0).cast("long") for c in key})
    totals = carried.unionByName(whole).groupBy(*key).agg(F.sum("saved").alias("saved_tokens"), F.sum("leaves").alias("n_leaves"))

    children = nodes.where("position > 0").groupBy((F.col("position") - 1).alias("position"), *[F.col(a).alias(c) for a, c in zip(ABOVE, NAME)])
    children = children.agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select((F.col("position") + 1).alias("position"), *[F.col(c).alias(a) for a, c in zip(ABOVE, NAME)], F.col("node").alias("parent_conv_id"))
    return (
        nodes.join(parents, ["position", *ABOVE], "left")
        .join(totals, key, "left").join(children, key, "left").join(_end_digests(ends), key, "left")
        .select(
            F.col("node").alias("conv_id"), F.col("position").alias("depth"), "parent_conv_id", "n_convs",
            F.coalesce("n_children", F.lit(0)).alias("n_children"), F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
            F.coalesce("saved_tokens", F.lit(0)).alias("saved_tokens"), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
