"""Word use by source against a plain version, on given rows and on rows made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from parcelworks.llm import source_divergence as divergence
from parcelworks.llm.source_divergence import source_divergence, terms

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def _shares(counts: Counter, kept: list[str]) -> dict[str, int]:
    total = sum(counts[t] for t in kept) + len(kept)
    return {t: 1 + 10**9 * (counts[t] + 1) // total for t in kept}


def plain(rows) -> set[tuple]:
    groups, documents, out = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        found = [re.sub("[A-Z]", lambda c: c[0].lower(), t) for t in TERM.findall(text or "")]
        groups[lang or "", source or ""].update(found)
        documents[lang or ""].update(set(found))
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= 3]
        own = {source: counts for (name, source), counts in groups.items() if name == lang}
        share, q = {s: _shares(c, kept) for s, c in own.items()}, _shares(sum(own.values(), Counter()), kept)
        for s, p in share.items():
            pairs = [(-sum((p[t] - o[t]) ** 2 // o[t] for t in kept), other) for other, o in share.items() if other != s]
            above = [(-((p[t] - q[t]) ** 2 // q[t]), t) for t in kept if own[s][t] and p[t] > q[t]]
            for part, found in (("pair", pairs), ("term", above)):
                ordered = sorted(found, key=lambda x: (x[0], x[1].encode()))[: 200 if part == "term" else None]
                out |= {(lang, s, part, item, -value, i) for i, (value, item) in enumerate(ordered, 1)}
    return out


def _equal(documents) -> None:
    found = [tuple(r) for r in source_divergence(documents).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain([tuple(r) for r in documents.select("text", "lang", "source").collect()])


def test_given_documents_equal_the_plain_version(spark, odd):
    _equal(spark.read.parquet(f"{odd}/documents.parquet"))


def test_odd_rows(spark):
    rows = [
        ("Ein Übel, ein ÜBEL", "de", "a", 1), ("ein übel", "de", "b", 2), ("ein übel", "de", "b", 2), ("ein", None, None, 3), (None, "de", "c", 4),
        ("123 --", "de", "d", 5), ("one two", "en", "a", 6), ("", "en", "b", 7), ("long " * 300_000 + "ein", "de", "a", 8),
    ]
    schema = "text string, lang string, source string, n long"
    _equal(spark.createDataFrame(rows, schema).selectExpr("*", "n as term", "n as value", "lang as item", "n as docs"))
    assert source_divergence(spark.createDataFrame([], schema)).count() == 0


def test_counts_passed_on_early_are_summed(spark, monkeypatch):
    monkeypatch.setattr(divergence, "PIECE_BYTES", 10)
    assert [w for piece in terms(b"One two\nthree, four-five six" * 2) for w in piece] == b"one two three four five sixone two three four five six".split()


def test_shares_stay_exact_beyond_64_bits():
    counts, totals = np.array([0, 7, 4 * 10**12]), np.array([9 * 10**14, 8, 8 * 10**12 + 3])
    assert divergence._shares(counts, totals).tolist() == [1 + 10**9 * (c + 1) // t for c, t in zip(counts.tolist(), totals.tolist())]


@pytest.mark.parametrize("seed", range(20))
def test_accumulated_rows_equal_dense_sums(seed):
    random = np.random.default_rng(seed)
    counts = random.integers(0, 4, (30, 5)) * random.integers(0, 2, (30, 5))
    totals = counts.sum(0) + 40
    term, group = np.nonzero(counts)
    share = 1 + 10**9 * (counts + 1) // totals
    base = 1 + 10**9 // totals
    for own, row in enumerate(divergence.accumulated_rows(term, group, counts[term, group], totals)):
        dense = ((share[:, [own]] - share) ** 2 // share).sum(0) - 30 * ((base[own] - base) ** 2 // base)
        assert row.tolist() == dense.tolist()
