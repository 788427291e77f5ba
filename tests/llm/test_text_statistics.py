"""Text statistics against plain versions, and the corpus pipeline on odd rows. Texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from parcelworks.llm.quality_rules import text_statistics

WORD = re.compile("[^\x20\x09-\x0D]+")


def plain(text: str) -> tuple[int, ...]:
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    triples = Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i, t in enumerate(zip(words, words[1:], words[2:])) if triples[t] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again)


def test_statistics_of_short_lines_and_words_equal_plain_ones(spark):
    draw = random.Random(2)
    texts = ["".join(draw.choice("ab}{ü#\n\n ") for _ in range(draw.randrange(30))) for _ in range(4000)]
    rows = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    found = rows.select("text", text_statistics(F.col("text")).alias("s")).select("text", "s.*").collect()
    assert len(found) == len(texts)
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == plain(r.text), r.text


def test_pipeline_handles_odd_rows_and_extra_columns(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").withColumns({"_id": F.lit(1), "found_id": F.lit("x"), "name": F.lit(None).cast("int")})
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, odd)
        assert docs.columns[-3:] == ["_id", "found_id", "name"], name
    kept = docs.count()
    assert 0 < kept < before
    packed = corpus_pipeline.pack_sequences(spark, docs, odd)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
