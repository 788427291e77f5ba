"""Quality rules for documents: fixed text statistics and a trained classifier.

Statistics count words, symbols, repeated lines and repeated three-word windows
of the whole text. The classifier is a logistic regression on hashed word
n-grams (one and two words) and hashed character n-grams (four bytes), trained
on labelled rows and calibrated on labelled rows it has not seen; scoring sums
whole-number weights, so a document's score does not depend on its neighbours.

Defined results: a null or empty text has no words and fails the fixed rules;
repeated rows get equal verdicts; with no usable labels (none, or of one class
only) the classifier accepts everything and the fixed rules decide alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelworks.llm.text_arrays import SPACE, TextBlock, repeated, slices, windows, within
from parcelworks.llm.worker import let_go

BITS = 17  # of a feature number within its family
FAMILIES = 3  # single words, word pairs, four-byte strings
UNIT = 1 << 16  # weights are whole multiples of 1 / UNIT

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REJECT_BELOW = 0.2  # calibrated probability of good quality
MAX_LABELLED = 1600  # labelled documents that the classifier is fitted on

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True

RESULT = (
    "struct<n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint, score double>"
)


@dataclass(frozen=True)
class QualityModel:
    """Whole-number feature weights and the calibrated line from score to log-odds of good quality."""

    weights: np.ndarray
    slope: float
    intercept: float

    def probability(self, score: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * score + self.intercept, -40, 40)))


def _features(block: TextBlock, hashes: np.ndarray, owners: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each family: feature numbers and the text that each belongs to, texts ascending."""
    shift = np.uint64(64 - BITS)
    pairs, first = windows(hashes, owners, 2)
    data = block.data.astype(np.uint32)
    grams = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24 if len(data) > 3 else data[:0]
    grams = (grams * np.uint32(2654435761)) >> np.uint32(32 - BITS)
    whose = np.repeat(np.arange(block.size), np.diff(block.offsets))
    inside = whose[: len(grams)] == whose[3:] if len(grams) else np.zeros(0, dtype=bool)
    return [
        ((hashes >> shift).astype(np.int64), owners),
        ((pairs >> shift).astype(np.int64) + (1 << BITS), owners[first]),
        (grams[inside].astype(np.int64) + (2 << BITS), whose[: len(grams)][inside]),
    ]


def _scores(block: TextBlock, hashes: np.ndarray, owners: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum over the families of the mean weight of a text's features."""
    total = np.zeros(block.size)
    for numbers, whose in _features(block, hashes, owners):
        sums = np.concatenate([[0], np.cumsum(weights[numbers], dtype=np.int64)])
        edges = np.searchsorted(whose, np.arange(block.size + 1))
        total += np.diff(sums[edges]) / np.maximum(1, np.diff(edges))
    return total / UNIT


def _statistics(texts: pa.Array, weights: np.ndarray | None) -> list[np.ndarray]:
    block = TextBlock(texts)
    begins, ends = block.words()
    owners = block.owner(begins)
    hashes = block.hashes(begins, ends)
    n_words = np.bincount(owners, minlength=block.size)

    def per_text(flags: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return np.diff(sums[block.offsets])

    word_chars = per_text(~SPACE[block.data] & ((block.data & 0xC0) != 0x80))
    n_symbols = per_text(_SYMBOL[block.data])

    triples, first = windows(hashes, owners, 3)
    again = first[repeated(within(triples, owners[first]))]
    covered = np.zeros(len(hashes) + 2, dtype=bool)
    for i in range(3):
        covered[again + i] = True
    n_repeat = np.bincount(owners[covered[: len(owners)]], minlength=block.size)

    line_begins, line_ends = block.lines()
    with_word = np.searchsorted(begins, line_ends) > np.searchsorted(begins, line_begins)
    line_begins, line_ends = line_begins[with_word], line_ends[with_word]
    line_owner = block.owner(line_begins)
    keys = within(block.hashes(line_begins, line_ends), line_owner)
    distinct = np.unique(keys, return_index=True)[1]
    n_dup = np.bincount(line_owner, minlength=block.size) - np.bincount(line_owner[distinct], minlength=block.size)

    score = np.zeros(block.size) if weights is None else _scores(block, hashes, owners, weights)
    return [n_words, word_chars, n_symbols, n_dup, n_repeat, score]


def text_statistics(text: Column, model: QualityModel | None = None) -> Column:
    """Statistics of each text and, with a model, its raw score, as one struct column."""
    weights = model.weights if model else None

    @F.arrow_udf(RESULT)
    def measure(texts: pa.Array) -> pa.Array:
        let_go()
        parts = [_statistics(texts.slice(a, b - a), weights) for a, b in slices(texts)]
        columns = [np.concatenate(x) if parts else np.zeros(0) for x in (zip(*parts) if parts else [()] * 6)]
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score"]
        kinds = [pa.int64()] * 5 + [pa.float64()]
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return measure(text)


def _training_rows(texts: pa.Array) -> pa.Array:
    """Per text: distinct feature numbers, how often each occurs, and the number of features of each family."""
    let_go()
    out = []
    for a, b in slices(texts):
        for i in range(a, b):
            block = TextBlock(texts.slice(i, 1))
            begins, ends = block.words()
            found = _features(block, block.hashes(begins, ends), block.owner(begins))
            numbers, counts = zip(*[np.unique(x, return_counts=True) for x, _ in found])
            numbers, counts = (np.concatenate(x).astype(np.int32) for x in (numbers, counts))
            out.append({"numbers": numbers, "counts": counts, "sizes": [len(x) for x, _ in found]})
    return pa.array(out, pa.struct([(name, pa.list_(pa.int32())) for name in ("numbers", "counts", "sizes")]))


def fit_logistic(
    rows: np.ndarray, numbers: np.ndarray, shares: np.ndarray, good: np.ndarray, steps: int = 40
) -> np.ndarray:
    """Weights of a logistic regression on sparse rows (``rows`` ascending), by Adagrad over the whole sample."""
    weights, seen = np.zeros(FAMILIES << BITS), np.full(FAMILIES << BITS, 1e-8)
    edges = np.searchsorted(rows, np.arange(len(good) + 1))
    balance = np.where(good, 0.5 / max(1, good.sum()), 0.5 / max(1, (~good).sum()))
    sums = np.zeros(len(numbers) + 1)
    for _ in range(steps):
        parts = weights[numbers]
        parts *= shares
        np.cumsum(parts, out=sums[1:])
        score = np.diff(sums[edges])
        error = (1 / (1 + np.exp(-np.clip(score, -40, 40))) - good) * balance
        np.take(error, rows, out=parts)
        parts *= shares
        slope = np.bincount(numbers, parts, minlength=len(weights))
        seen += slope**2
        weights -= 0.5 * slope / np.sqrt(seen)
    return weights


def calibrate(score: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of Platt scaling, with the usual smoothed targets, by Newton steps."""
    n_good, n_bad = good.sum(), (~good).sum()
    target = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    x = np.stack([score, np.ones_like(score)], 1)
    line = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -40, 40)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-4 * np.eye(2)
        line -= np.linalg.solve(curve, x.T @ (p - target) + 1e-4 * line)
    return float(line[0]), float(line[1])


def train_quality_model(
    documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED
) -> QualityModel | None:
    """A classifier fitted on at most ``max_labelled`` labelled documents, picked by a hash of their id.

    Three quarters of them set the weights, the rest the calibration. ``labels`` holds
    ``doc_id`` and ``quality`` (1 good, 0 bad). None if either class is missing.
    """
    chosen = (
        labels.select("doc_id", "quality")
        .where("doc_id is not null and quality is not null")
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    picked = {r.doc_id: r.quality for r in chosen.collect()}
    if not picked:
        return None
    spark = documents.sparkSession
    chosen = spark.createDataFrame(list(picked.items()), "doc_id bigint, quality int")
    features = F.arrow_udf(_training_rows, "struct<numbers array<int>, counts array<int>, sizes array<int>>")
    sample = (
        documents.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .dropDuplicates(["doc_id"])
        .select("doc_id", "quality", features("text").alias("f"))
        .select("doc_id", "quality", "f.*")
        .toArrow()
        .sort_by("doc_id")
    )
    good = sample["quality"].to_numpy() > 0
    if good.all() or not good.any():
        return None
    sizes = pc.list_value_length(sample["numbers"]).to_numpy()
    numbers, counts, of_family = (sample[x].combine_chunks().flatten().to_numpy() for x in ("numbers", "counts", "sizes"))
    rows = np.repeat(np.arange(len(good), dtype=np.int32), sizes)
    shares = counts / np.maximum(1, of_family)[FAMILIES * rows + (numbers >> BITS)]  # of a feature within its family
    del sample, counts
    held = np.arange(len(good)) % 4 == 3
    if len(set(good[held])) < 2 or len(set(good[~held])) < 2:
        held = np.zeros(len(good), dtype=bool)
    fit = ~held
    test = held if held.any() else fit
    fitted, tested = (
        (np.repeat(np.arange(part.sum()), sizes[part]), numbers[part[rows]].astype(np.int64), shares[part[rows]]) for part in (fit, test)
    )
    del rows, numbers, shares
    weights = np.round(fit_logistic(*fitted, good[fit]) * UNIT).astype(np.int64)
    rows, numbers, shares = tested
    score = np.bincount(rows, weights[numbers] * shares / UNIT, minlength=test.sum())
    del fitted, tested, rows, numbers, shares
    let_go()
    return QualityModel(weights, *calibrate(score, good[test]))


def judge_quality(
    documents: DataFrame,
    model: QualityModel | None,
    text_column: str = "text",
    reject_below: float = REJECT_BELOW,
    into: str = "quality",
) -> DataFrame:
    """``documents`` with a struct column ``into`` (replaced if it exists): statistics, probability, ``base_failed`` and ``kept``.

    The fixed rules reject texts of under 50 words and texts of which over half the
    words lie in repeated three-word windows; the classifier rejects texts whose
    probability of good quality is below ``reject_below``.
    """
    measured = documents.withColumn(into, text_statistics(F.col(text_column), model))
    q = F.col(into)
    failed = (q.n_words < MIN_WORDS) | (100 * q.n_repeat_words > MAX_REPEATED_PERCENT * q.n_words)
    odds = F.lit(model.slope) * q.score + F.lit(model.intercept) if model else F.lit(None).cast("double")
    probability = 1 / (1 + F.exp(-odds))
    return measured.withColumn(
        into,
        q.withField("probability", probability)
        .withField("base_failed", failed)
        .withField("kept", ~failed & F.coalesce(probability >= reject_below, F.lit(True))),
    )
