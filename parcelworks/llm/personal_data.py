"""Personal data in texts: fixed patterns, and a segment model for what they miss.

Patterns find e-mail addresses, IP addresses, payment cards and international
phone numbers. A semi-Markov conditional random field then reads the surroundings
of every ``@`` and every longer number: it scores whole candidate spans (their
shape, digits, check sum, neighbours) and a dynamic program over spans of at most
``MAX_TOKENS`` tokens picks boundaries and kinds together. It is trained on the
pattern matches of a bounded sample of documents, each phone number also in the
national form without its plus sign, and numbers also side by side, which the
patterns read as one number that is too long.

Pattern matches always stay; a span of the model is added if it overlaps none of
them and beats leaving its tokens unmarked by a margin. The margin and the number of
training rounds are those with the fewest mistakes on examples held out of training.

Defined results: a null or empty text has no spans; repeated rows get equal spans;
with no pattern match in the sample the model adds nothing.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.llm.text_arrays import slices
from parcelworks.llm.worker import let_go

KINDS = ("email", "ip", "card", "phone")
MAX_TOKENS = 8
ROUNDS = (2, 4, 8)  # of training, to choose from
MARGINS = (0.0, 0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0)
HELD_OUT = 5  # every fifth example is not trained on
SAMPLE_DOCUMENTS = 4000  # documents that training regions are taken from
SAMPLE_REGIONS = 1200  # regions the model is fitted on
MIN_DIGITS = 7  # of a number that the model looks at
AROUND = 64  # characters on either side of an @ that the model looks at

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_NUMBER = re.compile(r"[+0-9][+0-9 ().-]*")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_TOKEN = re.compile(r"[0-9]+|[A-Za-z]+")
_NOT_DIGIT = re.compile(r"[^0-9]+")

Span = tuple[int, int, str]


def passes_luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of all pattern matches, in order of start, then of kind."""
    found: list[Span] = []
    done = 0
    for match in _DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            found.append((start, match.end(), "email"))
            done = match.end()
    for region in _NUMBER.finditer(text):
        if region.end() - region.start() < 7:
            continue
        at, part = region.start(), region[0]
        for m in _IP.finditer(part):
            if all(len(x.lstrip("0")) <= 3 and int(x.lstrip("0") or 0) <= 255 for x in m[0].split(".")):
                found.append((at + m.start(), at + m.end(), "ip"))
        for m in _CARD.finditer(part):
            digits = _NOT_DIGIT.sub("", m[0])
            if 14 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((at + m.start(), at + m.end(), "card"))
        for m in _PHONE.finditer(part):
            if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15:
                found.append((at + m.start(), at + m.end(), "phone"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def regions(text: str) -> list[tuple[int, int]]:
    """Stretches of a text that may hold personal data: longer numbers and the surroundings of each ``@``."""
    found = []
    for m in _NUMBER.finditer(text):
        if m.end() - m.start() >= MIN_DIGITS and len(_NOT_DIGIT.sub("", m[0])) >= MIN_DIGITS:
            found.append((m.start(), m.end()))
    at = text.find("@")
    while at >= 0:
        found.append((max(0, at - AROUND), min(len(text), at + AROUND)))
        at = text.find("@", at + AROUND)
    return found


@dataclass
class Region:
    """The tokens of a stretch of text, and the features of every candidate span over them."""

    text: str
    start: int
    end: int
    tokens: list[tuple[int, int]] = field(init=False)

    def __post_init__(self) -> None:
        self.tokens = [m.span() for m in _TOKEN.finditer(self.text, self.start, self.end)]

    def span(self, i: int, j: int) -> tuple[int, int]:
        """Characters of tokens ``i`` to ``j - 1``, with an opening plus sign or bracket."""
        start, end = self.tokens[i][0], self.tokens[j - 1][1]
        while start > self.start and self.text[start - 1] in "+(":
            start -= 1
        return start, end

    def features(self, i: int, j: int) -> list[str]:
        start, end = self.span(i, j)
        inner = self.text[start:end]
        digits = _NOT_DIGIT.sub("", inner)
        shape = re.sub(r"[A-Za-z]+", "a", re.sub(r"[0-9]+", lambda m: str(min(len(m[0]), 20)), inner.lstrip("+")))
        before = self.text[max(0, start - 16) : start].rstrip(" :=#").rpartition(" ")[2].lower()
        after = self.text[end : end + 1]
        checked = len(digits) == len(inner) - inner.count(" ") - inner.count("-") and 14 <= len(digits) <= 19 and passes_luhn(digits)
        quad = inner.split(".")
        return [
            "any",
            f"digits {min(len(digits), 20)}",
            f"shape {shape[:24]}",
            f"marks {''.join(sorted(set(_TOKEN.sub('', inner)) - {'+'}))[:8]}",
            f"before {before[-10:] if before.isalpha() else ''}",
            f"edge {self.text[start - 1 : start].isalnum()} {after.isalnum() or after in ('@', '-', '_')}",
            f"luhn {checked}",
            f"quad {len(quad) == 4 and all(q.isdigit() and len(q) < 4 and int(q) < 256 for q in quad)}",
            f"at {inner.count('@')} {'.' in inner.partition('@')[2]}",
        ]

    @cached_property
    def candidates(self) -> list[tuple[int, int, list[str]]]:
        n = len(self.tokens)
        return [(i, j, self.features(i, j)) for j in range(1, n + 1) for i in range(max(0, j - MAX_TOKENS), j)]


Weights = dict[tuple[str, str], float]


def score(weights: Weights, kind: str, features: list[str]) -> float:
    return sum(weights.get((kind, f), 0.0) for f in features)


def best_spans(region: Region, weights: Weights) -> list[Span]:
    """The most likely division of a region into spans and unmarked tokens; unmarked tokens score 0."""
    best = [0.0] + [-math.inf] * len(region.tokens)
    back: list[tuple[int, str]] = [(0, "")] * (len(region.tokens) + 1)
    for i, j, features in region.candidates:
        if i == max(0, j - MAX_TOKENS) and best[j - 1] > best[j]:
            best[j], back[j] = best[j - 1], (j - 1, "")
        for kind in KINDS:
            total = best[i] + score(weights, kind, features)
            if total > best[j]:
                best[j], back[j] = total, (i, kind)
    found, j = [], len(region.tokens)
    while j:
        i, kind = back[j]
        if kind:
            found.append((*region.span(i, j), kind))
        j = i
    return found[::-1]


def _log_sum(values: list[float]) -> float:
    top = max(values)
    return top + math.log(sum(math.exp(v - top) for v in values))


Example = tuple[Region, set[Span]]


def training_rounds(examples: list[Example]) -> Iterator[Weights]:
    """Weights that make the examples' spans likely, after each of ``ROUNDS``: gradient steps on the log-likelihood, forward and backward sums."""
    weights: Weights = defaultdict(float)
    seen: Weights = defaultdict(lambda: 1.0)
    prepared = [(len(region.tokens), region.candidates, region, gold) for region, gold in examples]
    for done in range(1, max(ROUNDS) + 1):
        for n, candidates, region, gold in prepared:
            into, out = defaultdict(list), defaultdict(list)
            for i, j, features in candidates:
                for kind in KINDS:
                    edge = (i, j, kind, features, score(weights, kind, features))
                    into[j].append(edge)
                    out[i].append(edge)
            ahead, behind = [0.0] * (n + 1), [0.0] * (n + 1)
            for j in range(1, n + 1):
                ahead[j] = _log_sum([ahead[j - 1], *(ahead[e[0]] + e[4] for e in into[j])])
            for i in range(n - 1, -1, -1):
                behind[i] = _log_sum([behind[i + 1], *(behind[e[1]] + e[4] for e in out[i])])
            for edges in into.values():
                for i, j, kind, features, s in edges:
                    expected = math.exp(ahead[i] + s + behind[j] - ahead[n])
                    slope = ((*region.span(i, j), kind) in gold) - expected
                    if abs(slope) > 1e-3:
                        for f in features:
                            seen[kind, f] += slope * slope
                            weights[kind, f] += 0.5 * slope / math.sqrt(seen[kind, f])
        if done in ROUNDS:
            yield dict(weights)


def train_segment_model(examples: list[Example]) -> Weights:
    """The weights with the fewest mistakes on held-out examples; the margin is taken off the feature that all spans have."""
    held = examples[::HELD_OUT]
    rest = [e for i, e in enumerate(examples) if i % HELD_OUT] or held
    tried = []
    for weights in training_rounds(rest):
        for margin in MARGINS:
            strict = weights | {(kind, "any"): weights.get((kind, "any"), 0.0) - margin for kind in KINDS}
            tried.append((sum(len(gold ^ set(best_spans(region, strict))) for region, gold in held), strict))
    fewest = min(wrong for wrong, _ in tried)
    best = [strict for wrong, strict in tried if wrong == fewest]
    return best[len(best) // 2]


def runs_on(part: str) -> bool:
    """Whether a pattern read several numbers as one that is too long, so that its matches do not tell what is there."""
    found = [(m[0], top) for pattern, top in ((_CARD, 19), (_PHONE, 15)) for m in pattern.finditer(part)]
    return any(" " in number and len(_NOT_DIGIT.sub("", number)) > top for number, top in found)


def side_by_side(examples: list[tuple[str, list[Span]]]) -> list[tuple[str, list[Span]]]:
    """Each example with a single number, followed by the number of the next such example."""
    single = [(part, gold[0]) for part, gold in examples if len(gold) == 1 and "@" not in part]
    return [
        (f"{one[:b]} {two[c:]}", [(a, b, k), (b + 1, b + 1 + d - c, m)])
        for (one, (a, b, k)), (two, (c, d, m)) in zip(single, single[1:] + single[:1])
    ]


def training_examples(text: str) -> list[tuple[str, list[Span]]]:
    """Stretches of a text with their pattern matches; one with a phone number also without the plus signs."""
    gold, out = pattern_spans(text), []
    for start, end in regions(text):
        left, right = max(0, start - 20), min(len(text), end + 5)
        part = text[left:right]
        if runs_on(part):
            continue
        inside = [(a - left, b - left, k) for a, b, k in gold if left <= a and b <= right]
        out.append((part, inside))
        if any(k == "phone" for _, _, k in inside) and len(inside) == 1:
            a, b, _ = inside[0]
            out.append((part[:a] + part[a + 1 :], [(a, b - 1, "phone")]))
    return [x for x in out if len(x[0]) <= 4 * AROUND]


def fit_on_sample(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> Weights:
    """A segment model from at most ``SAMPLE_REGIONS`` stretches of ``SAMPLE_DOCUMENTS`` documents, picked by a hash of the id."""
    ids = documents.select(F.col(id_column).alias("__id")).dropna().distinct()
    ids = ids.orderBy(F.xxhash64("__id"), "__id").limit(SAMPLE_DOCUMENTS)
    kind = pa.struct([("part", pa.string()), ("gold", pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32()), ("k", pa.string())])))])

    @F.arrow_udf("array<struct<part string, gold array<struct<a int, b int, k string>>>>")
    def examples(texts: pa.Array) -> pa.Array:
        return pa.array([training_examples(t.as_py() or "") for t in texts], pa.list_(kind))

    rows = (
        documents.join(F.broadcast(ids), documents[id_column] == F.col("__id"), "left_semi")
        .select(F.explode(examples(text_column)).alias("x"))
        .select("x.*")
        .distinct()
        .orderBy(F.size("gold") == 0, F.xxhash64("part"), "part")
        .limit(SAMPLE_REGIONS)
        .collect()
    )
    if not any(r.gold for r in rows):
        return {}
    examples = [(r.part, [tuple(g) for g in r.gold]) for r in rows]
    return train_segment_model([(Region(part, 0, len(part)), set(gold)) for part, gold in examples + side_by_side(examples)])


def all_spans(text: str, weights: Weights) -> list[tuple[int, int, str, bool]]:
    """(start, end, kind, from a pattern) of all personal data of a text."""
    base = pattern_spans(text)
    found = [(*s, True) for s in base]
    begins = [s[0] for s in base]
    done = 0  # where the last added span ends

    def free(start: int, end: int) -> bool:
        """Whether no pattern match overlaps; kinds may overlap each other, so a few neighbours are looked at."""
        at = bisect_left(begins, end)
        return start >= done and all(s[1] <= start for s in base[max(0, at - len(KINDS)) : at])

    for start, end in sorted(regions(text)) if weights else ():
        for a, b, kind in best_spans(Region(text, start, end), weights):
            if free(a, b):
                found.append((a, b, kind, False))
                done = b
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def personal_spans(text: Column, weights: Weights) -> Column:
    """Per text: all spans as (start, end, kind, base), in characters, ``base`` for pattern matches."""
    kind = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string()), ("base", pa.bool_())])

    @F.arrow_udf("array<struct<start bigint, end bigint, kind string, base boolean>>")
    def find(texts: pa.Array) -> pa.Array:
        out = []
        for a, b in slices(texts):
            out += [all_spans(t or "", weights) for t in texts.slice(a, b - a).to_pylist()]
        return pa.array(out, pa.list_(kind))

    return find(text)


def mask_personal_data(text: Column, weights: Weights) -> Column:
    """Each text with its personal data replaced by the kind in brackets, like ``[phone]``; null stays null."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        let_go()
        out = []
        for a, b in slices(texts):
            for text in texts.slice(a, b - a).to_pylist():
                parts, done = [], 0
                for start, end, kind, _ in all_spans(text or "", weights):
                    if end > done:
                        parts += [text[done : max(done, start)], f"[{kind}]" if start >= done else ""]
                        done = end
                out.append("".join(parts) + text[done:] if parts else text)
        return pa.array(out, pa.string())

    return mask(text)
