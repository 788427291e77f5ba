"""Packing of documents into training sequences of a fixed size, best fit first.

Lengths are whole numbers up to the sequence size, so pieces of one length are
interchangeable and so are sequences with equal gaps. That makes best fit a matter
of runs: each round takes all pieces of the greatest length left, sweeps the runs
of gaps upwards from the first that is large enough, lets the pieces' ranks decide
which gap each gets, updates the gaps, and opens new sequences for the rest. The
rounds work on one count per length (at most as many as a sequence has tokens);
the pieces themselves are ranked and placed by distributed jobs.

Defined results: a null or empty text is a document of its end token alone; only
documents longer than a sequence are cut, into whole sequences and a rest;
repeated rows are packed each on their own.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelworks.llm.storage import write_once
from parcelworks.llm.text_arrays import slices
from parcelworks.llm.vocabulary import BytePairs, merge_symbols
from parcelworks.llm.word_bpe import CACHED, SLICE, WORD_END, WordEncoder
from parcelworks.llm.worker import held

PLAN = "length bigint, first_rank bigint, n bigint, first_sequence bigint, per_sequence bigint, offset bigint"


class BulkEncoder(WordEncoder):
    """A word encoder that merges the pairs of all new words at once, which suits texts full of rare words."""

    def __init__(self, vocabulary: BytePairs):
        super().__init__(vocabulary)
        self.table = vocabulary.merge_table()
        self.inner, self.closing = np.zeros((2, 512), dtype=np.int64)
        for letter in vocabulary.letters:
            self.inner[ord(letter)] = vocabulary.ids[letter]
            self.closing[ord(letter)] = vocabulary.ids[letter + WORD_END]

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        words = list(words)
        if not words:
            return {}
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        letters = np.frombuffer("".join(words).encode("utf-16-le"), dtype="<u2")
        symbols, last = self.inner[letters], np.cumsum(sizes) - 1
        symbols[last] = self.closing[letters[last]]
        ids, owner = merge_symbols(symbols, np.repeat(np.arange(len(words)), sizes), self.table)
        edges = 4 * np.searchsorted(owner, np.arange(len(words) + 1))
        ids = ids.astype("<u4").tobytes()
        return {word: ids[a:b] for word, a, b in zip(words, edges.tolist(), edges[1:].tolist())}


def bulk_encoder(text: str) -> BulkEncoder:
    """An encoder for a vocabulary file's text."""
    return BulkEncoder(BytePairs(text))


def token_pieces(spark: SparkSession, text: Column, vocabulary: str, size: int, end_token: int, remembered: int = CACHED) -> Column:
    """Per text: its tokens and the end token, cut into pieces of at most ``size``: number, start, length and CRC-32."""
    shared = spark.sparkContext.broadcast(vocabulary)
    kind = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
    end = end_token.to_bytes(4, "little")

    @F.arrow_udf("array<struct<piece int, start bigint, length bigint, ids_crc32 bigint>>")
    def cut(texts: pa.Array) -> pa.Array:
        encoder, out = held(bulk_encoder, shared.value), []
        encoder.remembered = remembered
        for a, b in slices(texts, SLICE):
            for ids in encoder.encode_batch(texts.slice(a, b - a).to_pylist()):
                ids += end
                parts = [ids[i : i + 4 * size] for i in range(0, len(ids), 4 * size)]
                out.append([(i, i * size, len(p) // 4, zlib.crc32(p)) for i, p in enumerate(parts)])
        return pa.array(out, pa.list_(kind))

    return cut(text)


def best_fit_plan(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the pieces of each length go, given how many there are.

    A row (length, first rank, n, first sequence, per sequence, offset) places ``n`` pieces
    of a length, by rank, ``per_sequence`` after another from ``offset`` on in each of the
    sequences from ``first_sequence`` on.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # gap: runs of sequences (first, how many)
    opened, plan = 0, []
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        sweep = [gap for gap in sorted(gaps) if gap >= length]
        for gap in [*sweep, size]:
            runs = gaps.pop(gap, [])
            while left and (runs or gap == size):
                per = gap // length
                if not runs:
                    runs, opened = [(opened, -(-left // per))], opened + -(-left // per)
                first, many = runs.pop()
                placed = min(left, many * per)
                whole, rest = divmod(placed, per)
                plan.append((length, rank, placed, first, per, size - gap))
                if whole:
                    gaps[gap - per * length].append((first, whole))
                if rest:
                    gaps[gap - rest * length].append((first + whole, 1))
                if many > whole + bool(rest):
                    runs.append((first + whole + bool(rest), many - whole - bool(rest)))
                left, rank = left - placed, rank + placed
            if runs:
                gaps[gap] += runs
            if not left:
                break
    return plan


def ranked_by_length(pieces: DataFrame) -> DataFrame:
    """``pieces`` with ``rank``, from 0 within their length; needs the column ``part`` of the task that stored them.

    Rows are numbered within (part, length), and each such group starts after those of the
    parts before it, so a very common length is spread over as many tasks as there are parts.
    """
    groups = pieces.groupBy("length", "part").agg(F.count(F.lit(1)).alias("many"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = groups.select("length", "part", F.coalesce(F.sum("many").over(before), F.lit(0)).alias("before"))
    inside = F.row_number().over(Window.partitionBy("length", "part").orderBy("row", "piece"))
    return (
        pieces.withColumn("inside", inside)
        .join(starts, ["length", "part"])
        .withColumn("rank", F.col("before") + F.col("inside") - 1)
        .drop("before", "inside")
    )


def pack_documents(
    documents: DataFrame, vocabulary: str, size: int = 2048, end_token: int = 0, id_column: str = "doc_id", text_column: str = "text",
    remembered: int = CACHED,
) -> DataFrame:
    """One row per piece: ``id``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.

    A worker keeps the tokens of ``remembered`` pieces of text; fewer take less memory and more time.
    """
    spark = documents.sparkSession
    cut = documents.select(
        F.col(id_column).alias("id"), token_pieces(spark, F.col(text_column), vocabulary, size, end_token, remembered).alias("pieces")
    )
    # every document has a piece; a plain explode would first filter by size and so encode all texts twice
    pieces = write_once(
        cut.select(
            "id", F.monotonically_increasing_id().alias("row"), F.spark_partition_id().alias("part"), F.explode_outer("pieces").alias("p")
        ).select("id", "row", "part", "p.*"),
        "token-pieces",
    )
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(best_fit_plan(counts, size), PLAN).withColumnRenamed("length", "planned")
    placed = ranked_by_length(pieces).join(
        F.broadcast(plan),
        (F.col("length") == F.col("planned"))
        & (F.col("rank") >= F.col("first_rank"))
        & (F.col("rank") < F.col("first_rank") + F.col("n")),
    )
    order = F.col("rank") - F.col("first_rank")
    return placed.select(
        "id", "piece", "start", "length", "ids_crc32",
        (F.col("first_sequence") + F.floor(order / F.col("per_sequence"))).alias("sequence_id"),
        (F.col("offset") + order % F.col("per_sequence") * F.col("length")).alias("offset"),
    )
