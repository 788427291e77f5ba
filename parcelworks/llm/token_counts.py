"""Token counts of texts under a byte-level vocabulary, merging many pre-tokens at once.

All pre-tokens that a batch has not seen before lie in one ragged array of symbols.
In each round every pre-token merges its lowest-ranked pair, wherever it stands;
what is left when no pair merges any more is the number of its tokens.

Defined results: a null or empty text has no tokens; the text of a special token
counts as one token.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from parcelworks.llm.text_arrays import slices
from parcelworks.llm.vocabulary import WHITE_SPACE, BytePairs, merge_symbols

CACHED = 150_000  # pieces of text whose counts a worker remembers

_PRE_TOKENS = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE_SPACE}\p{{L}}\p{{N}}]+"
    rf"|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+"
)


class TokenCounter:
    """Counts tokens of whole texts; remembers the counts of pieces it has seen."""

    def __init__(self, vocabulary: BytePairs):
        self.special = sorted(vocabulary.special, key=len, reverse=True)
        self.first = np.array([vocabulary.ids[c] for c in vocabulary.letters], dtype=np.int64)
        self.table = vocabulary.merge_table()
        self.pre_tokens: dict[str, int] = {}
        self.pieces: dict[str, int] = {}

    def surviving_symbols(self, words: list[str]) -> np.ndarray:
        """Number of symbols left of each pre-token once all its merges are done."""
        encoded = [w.encode() for w in words]
        sizes = np.array([len(w) for w in encoded], dtype=np.int64)
        symbols = self.first[np.frombuffer(b"".join(encoded), dtype=np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        return np.bincount(merge_symbols(symbols, owner, self.table)[1], minlength=len(words))

    def _learn(self, pre_tokens: set[str]) -> None:
        new = [w for w in pre_tokens if w not in self.pre_tokens]
        self.pre_tokens.update(zip(new, self.surviving_symbols(new).tolist()))

    def _whole(self, text: str) -> int:
        """Tokens of a text that is split by the pattern as it stands."""
        total, pending = 0, []
        for match in _PRE_TOKENS.finditer(text):
            pending.append(match[0])
            if len(pending) == 100_000:
                total += self._sum(pending)
                pending = []
        return total + self._sum(pending)

    def _sum(self, pre_tokens: list[str]) -> int:
        self._learn(set(pre_tokens))
        return sum(map(self.pre_tokens.__getitem__, pre_tokens))

    def count_batch(self, texts: list[str | None]) -> list[int]:
        """Number of tokens of each text.

        A single space between two other characters always begins a pre-token, so texts
        are cut there and each distinct piece is counted once. Texts in which some space
        stands beside more white space are split whole.
        """
        if len(self.pre_tokens) > CACHED:
            self.pre_tokens.clear()
        parts: list[tuple[int, str]] = []
        counts = [0] * len(texts)
        for i, text in enumerate(texts):
            rest = [text or ""]
            for special in self.special:
                if special in (text or ""):
                    rest = [y for x in rest for y in x.split(special)]
            counts[i] = len(rest) - 1
            parts += [(i, x) for x in rest if x]
        split = [(i, x, x.split(" ")) for i, x in parts]
        distinct = set().union(*(pieces[1:] for _, _, pieces in split))
        if len(self.pieces) + len(distinct) > CACHED:
            self.pieces.clear()
        found = {p: _PRE_TOKENS.findall(" " + p) for p in distinct if p not in self.pieces}
        first = [_PRE_TOKENS.findall(pieces[0]) for _, _, pieces in split]
        self._learn({w for words in [*found.values(), *first] for w in words})
        known = self.pre_tokens
        self.pieces.update((p, sum([known[w] for w in words])) for p, words in found.items())
        loose = {p for p in distinct if not p or p[-1].isspace()}
        for (i, text, pieces), words in zip(split, first):
            if pieces[0][-1:].isspace() or not pieces[0] or not loose.isdisjoint(pieces):
                counts[i] += self._whole(text)
            else:
                counts[i] += sum([known[w] for w in words]) + sum(map(self.pieces.__getitem__, pieces[1:]))
        return counts


@lru_cache(maxsize=2)
def token_counter(text: str) -> TokenCounter:
    """The worker's counter for a vocabulary file's text."""
    return TokenCounter(BytePairs(text))


def token_count(spark: SparkSession, text: Column, vocabulary: str) -> Column:
    """Number of tokens of each text."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("bigint")
    def count(texts: pa.Array) -> pa.Array:
        counter, out = token_counter(shared.value), []
        for a, b in slices(texts, 1 << 20):
            out += counter.count_batch(texts.slice(a, b - a).to_pylist())
        return pa.array(out, pa.int64())

    return count(text)
