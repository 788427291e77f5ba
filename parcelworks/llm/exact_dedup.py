"""Exact copies of documents, found by merging sorted runs of text digests.

Every input partition yields one sorted run of digests. Runs are merged in
rounds: in each round groups of ``fan_in`` neighbouring runs become one, and of
each text only the best row and the number of rows go on. A merged run is dealt
over all tasks by digest, so even the last round has no single collecting task,
and a text that a third of all rows repeat is one row per run after the first.

Texts are equal when they are identical without white space. Two texts count as
one only if SHA-256, length and a second, independent hash all agree.

Defined results: a null text is empty; of equal texts the row with the most
characters stays, then the one with the smallest id (a null id comes first);
of rows equal in id and text exactly one stays; an empty table gives no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.llm.storage import free_name, fresh_key, write_once

WHITE_SPACE = " \t\n\x0b\x0c\r"
FAN_IN = 8


def without_white_space(text: Column) -> Column:
    """``text`` without its ASCII white space; null becomes empty."""
    return reduce(lambda kept, c: F.replace(kept, F.lit(c), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))


def digest_runs(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """One row per document with the digest of its text, stored as one sorted run per input partition."""
    rows = documents.select(
        F.col(id_column).alias("id"),
        F.spark_partition_id().alias("run"),
        F.monotonically_increasing_id().alias("row"),
        F.char_length(F.coalesce(text_column, F.lit(""))).alias("chars"),
        without_white_space(F.col(text_column)).alias("bare"),
    )
    hashed = rows.select(
        "id", "run", "row", "chars", F.sha2("bare", 256).alias("digest"), F.xxhash64("bare", F.length("bare")).alias("proof")
    )
    return write_once(hashed.sortWithinPartitions("digest"), "digest-runs")


def merge_runs(runs: DataFrame, n_runs: int, fan_in: int = FAN_IN) -> DataFrame:
    """One row per distinct text: its best row and how many rows have it."""
    best = F.struct((-F.col("chars")).alias("order"), "id", "row").alias("best")
    merged = runs.select("run", "digest", "proof", best, F.lit(1).cast("long").alias("n"))
    while True:
        merged = merged.groupBy("run", "digest", "proof").agg(F.min("best").alias("best"), F.sum("n").alias("n"))
        if n_runs <= 1:
            return merged
        merged = merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
        n_runs = -(-n_runs // fan_in)


def exact_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For every row: ``id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (digest of the bare text)."""
    runs = digest_runs(documents, id_column, text_column)
    n_runs = (runs.agg(F.max("run")).first()[0] or 0) + 1
    groups = merge_runs(runs, n_runs).where("n > 1").select(
        fresh_key(F.col("digest")).alias("group_digest"), F.col("proof").alias("group_proof"), "best", "n"
    )
    same = (fresh_key(F.col("digest")) == F.col("group_digest")) & (F.col("proof") == F.col("group_proof"))
    return runs.join(groups, same, "left").select(
        "id",
        F.when(F.col("n").isNull(), F.col("id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("best.row") == F.col("row"), F.lit(True)).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``documents`` with one row of each text, all columns unchanged.

    Rows go by id; only rows whose id repeats are also compared by text.
    """
    found = exact_copies(documents, id_column, text_column)
    found_id, own, order, row = (free_name(documents, c) for c in ("found_id", "own_digest", "longest_first", "whole_row"))
    per_id = found.groupBy(F.col("id").alias(found_id)).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("kept").cast("long")).alias("n_kept")
    )
    per_id = write_once(per_id.where("n_rows > 1 or n_kept = 0"), "copied-ids")
    known = documents[id_column].eqNullSafe(F.col(found_id))
    single = documents.join(per_id, known, "left_anti")
    mixed = documents.join(per_id.where("n_rows > 1 and n_kept > 0"), known, "left_semi")
    digest = F.sha2(without_white_space(mixed[text_column]), 256)
    kept_digest = free_name(documents, "kept_digest")
    kept = found.where("kept").select(F.col("id").alias(found_id), F.col("text_sha256").alias(kept_digest))
    again = (
        mixed.withColumn(own, digest)
        .join(kept, mixed[id_column].eqNullSafe(F.col(found_id)) & (F.col(own) == F.col(kept_digest)), "left_semi")
        .withColumn(order, -F.char_length(F.coalesce(text_column, F.lit(""))))
    )
    columns = F.struct(*[F.col(f"`{c}`") for c in documents.columns])
    chosen = again.groupBy(id_column, own).agg(F.min_by(columns, order).alias(row))
    return single.unionByName(chosen.select(*[F.col(row)[c].alias(c) for c in documents.columns]))
