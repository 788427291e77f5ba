"""How far the word use of each source strays from that of the other sources of its language.

Every language keeps the terms that at least ``min_documents`` of its documents hold. A group (language and
source) gives each kept term a share in billionths, one count added so that none is zero, and two groups differ
by the sum of ``(p - q)^2 / q``, rounded down term by term. All of it is whole-number arithmetic.

The kept terms form an index: one row per term with the groups that use it. Blocks of it go to the tasks. For
each group in turn, a task looks up the group's terms and adds the differences to one accumulator with a place
for every peer, so pairs of index entries are never written out. Terms that only one of two groups uses, or
neither, are settled by their baseline share, once for each distinct count instead of once for each term.

Defined results: null text, language or source are empty strings; every repeated row is a document of its own; a
group without terms takes part with baseline shares; a language without kept terms has differences of 0; an
empty table gives no rows. Texts are split piece by piece, so a very long one needs little memory.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelworks.llm.storage import write_once

UNIT = 1_000_000_000
PIECE_BYTES = 1 << 20
MAX_HELD_TERMS = 300_000  # distinct terms that a task holds before it passes its counts on

# ASCII letters in lower case and all bytes of other characters; everything else separates terms
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, in lists of about ``PIECE_BYTES`` each."""
    text, start = text.translate(_TERM_BYTES), 0
    while start < len(text):
        end = text.find(b" ", start + PIECE_BYTES)
        end = len(text) if end < 0 else end
        yield text[start:end].split()
        start = end


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents of each term by language and source, summed over as many rows as fit."""
    found: dict[tuple, tuple[Counter, Counter]] = {}

    def passed_on():
        for (lang, source), (n, docs) in found.items():
            yield pa.record_batch(
                [pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()), pa.array(n, pa.binary()).cast(pa.string()),
                 pa.array(n.values(), pa.int64()), pa.array([docs[t] for t in n], pa.int64())],
                ["lang", "source", "term", "n", "docs"],
            )
        found.clear()

    for batch in batches:
        lang, source, text = batch.columns
        for group, value in zip(zip(lang.to_pylist(), source.to_pylist()), text.cast(pa.binary())):
            n, docs = found.setdefault(group, (Counter(), Counter()))
            distinct = set()
            for piece in terms(value.as_py()):
                n.update(piece)
                distinct.update(piece)
            docs.update(distinct)
        if sum(len(n) for n, _ in found.values()) > MAX_HELD_TERMS:
            yield from passed_on()
    yield from passed_on()


def term_index(documents: DataFrame, min_documents: int) -> DataFrame:
    """One row per kept term: ``lang``, ``term``, its count ``n`` in the language, and ``uses``, its count in each source."""
    counted = documents.mapInArrow(_counted, "lang string, source string, term string, n bigint, docs bigint")
    by_source = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    by_term = by_source.groupBy("lang", "term").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("uses")
    )
    return write_once(by_term.where(F.col("docs") >= min_documents).drop("docs"), "term-index")


def _shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``1 + UNIT * (count + 1) // total``, three digits at a time so that no product exceeds 64 bits."""
    share, rest = np.zeros_like(totals), counts + 1
    for _ in range(3):
        rest = rest * 1000
        share, rest = share * 1000 + rest // totals, rest % totals
    return share + 1


def _differences(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // q


def accumulated_rows(term: np.ndarray, group: np.ndarray, count: np.ndarray, totals: np.ndarray) -> Iterator[np.ndarray]:
    """For each group its differences from all groups over some terms, less what baseline shares alone would give.

    The index entries (``term``, ``group``, ``count``) are sorted by term; ``totals`` has one number per group.
    """
    share, base = _shares(count, totals[group]), _shares(np.zeros_like(totals), totals)
    first, last = np.searchsorted(term, term, "left"), np.searchsorted(term, term, "right")
    peers, times = np.unique(np.stack([group, share]), axis=1, return_counts=True)
    for own in range(len(totals)):
        nothing = _differences(base[own], base)
        row = np.zeros(len(totals), dtype=np.int64)
        # terms of each peer, as if this group had none of them
        np.add.at(row, peers[0], times * (_differences(base[own], peers[1]) - nothing[peers[0]]))
        mine = np.flatnonzero(group == own)
        # this group's terms, as if no peer had any of them
        shares, often = np.unique(share[mine], return_counts=True)
        for p, n in zip(shares, often):
            row += n * (_differences(p, base) - nothing)
        # terms of both: put the true difference in place of the two above
        sizes = last[mine] - first[mine]
        at = np.arange(sizes.sum()) + np.repeat(first[mine] - np.cumsum(sizes) + sizes, sizes)
        p, q, peer = np.repeat(share[mine], sizes), share[at], group[at]
        np.add.at(row, peer, _differences(p, q) - _differences(p, base[peer]) - _differences(base[own], q) + nothing[peer])
        yield row


def _accumulated(index: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` and ``value``: differences of each two groups, less those of baseline shares.

    Every task gets the list of groups, one row each; the result has a row for every two of them.
    """
    known: dict[str, dict[str, int]] = {}
    for g in groups.where("terms > 0").orderBy("lang", "source").collect():
        known.setdefault(g.lang, {})[g.source] = g.n + g.terms
    shared = index.sparkSession.sparkContext.broadcast(known)

    def blocks(batches):
        for batch in batches:
            for lang in batch.column("lang").unique().to_pylist():
                uses = batch.filter(pc.equal(batch.column("lang"), lang)).column("uses")
                entries, sources = uses.flatten(), shared.value[lang]
                names = pa.array(sources, pa.string())
                group = pc.index_in(entries.field("source"), names).to_numpy().astype(np.int64)
                term = pc.list_parent_indices(uses).to_numpy()
                totals = np.array(list(sources.values()), dtype=np.int64)
                rows = accumulated_rows(term, group, entries.field("n").to_numpy(), totals)
                for source, row in zip(sources, rows):
                    yield pa.record_batch(
                        [pa.array([lang] * len(names), pa.string()), pa.array([source] * len(names), pa.string()), names, pa.array(row)],
                        ["lang", "source", "item", "value"],
                    )

    found = index.select("lang", "uses").mapInArrow(blocks, "lang string, source string, item string, value bigint")
    return found.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def _share(count: Column, total: Column) -> Column:
    scaled = F.lit(UNIT).cast("decimal(10,0)") * (count + 1).cast("decimal(19,0)")
    return F.call_function("div", scaled, total.cast("decimal(19,0)")) + 1


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def source_divergence(
    documents: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source",
    min_documents: int = 3, top_terms: int = 200,
) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (from 1, by falling value, then item).

    Part ``pair`` compares a source with each other source of its language. Part ``term`` lists up to
    ``top_terms`` terms that the source uses more than its language does.
    """
    columns = {"lang": lang_column, "source": source_column, "text": text_column}
    rows = documents.select(*[F.coalesce(F.col(c), F.lit("")).alias(name) for name, c in columns.items()])
    index = term_index(rows, min_documents)
    uses = index.select("lang", "term", F.col("n").alias("lang_n"), F.inline("uses"))
    languages = index.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count(F.lit(1)).alias("terms"))
    used = uses.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = rows.select("lang", "source").distinct().join(used, ["lang", "source"], "left").join(languages, "lang", "left")
    groups = write_once(groups.na.fill(0, ["n", "lang_total", "terms"]), "source-groups")

    peers = groups.select("lang", F.col("source").alias("item"), F.col("n").alias("item_n"))
    pairs = groups.join(peers, "lang").where("source != item").join(_accumulated(index, groups), ["lang", "source", "item"], "left")
    total = F.greatest(F.col("terms"), F.lit(1))  # without terms the baselines don't count
    p, q = (_share(F.lit(0), F.col(n) + total) for n in ("n", "item_n"))
    value = F.coalesce("value", F.lit(0)) + F.col("terms") * _difference(p, q)
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", value.alias("value"))

    p, q = _share(F.col("n"), F.col("total") + F.col("terms")), _share(F.col("lang_n"), F.col("lang_total") + F.col("terms"))
    totals = groups.select("lang", "source", F.col("n").alias("total"), "lang_total", "terms")
    above = uses.join(totals, ["lang", "source"]).select("lang", "source", "term", p.alias("p"), q.alias("q")).where("p > q")
    above = above.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _difference(F.col("p"), F.col("q")).alias("value"))

    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = above.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(ranked)
