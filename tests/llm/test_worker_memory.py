"""Workers hold a small multiple of the text that they look at, as several share an executor. All texts are made up for the tests."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa
import pytest

from parcelworks.llm.components import _renamed, connected
from parcelworks.llm.packing import bulk_encoder
from parcelworks.llm.similarity_join import RANGES_AT_ONCE, _ranges, shingle_sets
from parcelworks.llm.text_arrays import slices
from parcelworks.llm.vocabulary import tokenizer_file

TEXTS = pa.array([" ".join(f"w{i * 7919 % 100003}x{k}" for i in range(10_000)) for k in range(200)])


@pytest.fixture()
def traced():
    tracemalloc.start()
    yield
    tracemalloc.stop()


def test_sets_of_many_texts_take_little_memory(traced):
    n = 0
    for a, b in slices(TEXTS):
        n += sum(map(len, shingle_sets(TEXTS.slice(a, b - a))))
    assert n == 200 * 9_996
    assert tracemalloc.get_traced_memory()[1] < 40e6


def test_shingles_are_sorted_in_place(traced):
    batches = list(_ranges([pa.record_batch([TEXTS], ["text"])]))
    assert sum(len(names) // 4 for b in batches for names in b.column(1).to_pylist()) == 200 * 9_996
    assert tracemalloc.get_traced_memory()[1] < 60e6


def test_sorted_shingles_leave_the_worker_in_small_batches():
    assert max(map(len, _ranges([pa.record_batch([TEXTS], ["text"])]))) <= RANGES_AT_ONCE


def test_an_encoder_remembers_as_much_as_it_is_told_to(traced):
    encoder = bulk_encoder(tokenizer_file("word_bpe_49k.json"))
    texts = [" ".join(f"w{i * 7919 % 100003:x}q{k:x}" for i in range(2_000)) for k in range(100)]
    encoded = encoder.encode_batch(texts[:1])
    encoder.remembered = 5_000
    before = tracemalloc.get_traced_memory()[0]
    for text in texts:
        encoder.encode_batch([text])
    assert tracemalloc.get_traced_memory()[0] - before < 10e6
    assert encoder.encode_batch(texts[:1]) == encoded


def test_components_join_by_whole_numbers(spark, capsys):
    links = spark.createDataFrame([(1, 2), (2, 3), (7, -8)], "a bigint, b bigint")
    found = connected(links)
    assert {tuple(r) for r in found.collect()} == {(2, 1), (3, 1), (7, -8)}
    capsys.readouterr()
    _renamed(links, "b", links.selectExpr("a as v", "b as into")).explain()
    assert "as string" not in capsys.readouterr().out
