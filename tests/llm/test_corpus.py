"""Text operators against plain versions, on small tables and rows built here.

All texts, addresses, numbers and credentials in this file are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from parcelworks.llm.exact_dedup import drop_exact_copies, exact_copies
from parcelworks.llm.packing import best_fit_plan, pack_documents
from parcelworks.llm.personal_data import all_spans, fit_on_sample, mask_personal_data, pattern_spans
from parcelworks.llm.quality_rules import judge_quality, train_quality_model
from parcelworks.llm.secret_scan import find_secrets
from parcelworks.llm.similarity_join import one_per_component, similar_documents
from parcelworks.llm.token_counts import token_count, token_counter
from parcelworks.llm.url_templates import judge_addresses
from parcelworks.llm.vocabulary import tokenizer_file
from parcelworks.llm.warc import ArchiveError, read_archives, read_records, record_bytes, write_archives
from parcelworks.llm.word_bpe import round_trip_digests, word_encoder

WORD = re.compile("[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n long, row string"
PROSE = " ".join(f"word{i} and thing{i * 7 % 50}" for i in range(60))
ROWS = [
    (1, PROSE, "en", "a", 1, 1, "x"),
    (2, PROSE.replace(" ", "\n"), "en", "b", 1, 1, "x"),
    (3, PROSE + "  ", None, None, None, None, None),
    (3, PROSE + "  ", None, None, None, None, None),
    (4, PROSE.replace("word30", "other"), "en", "a", 1, 1, "x"),
    (5, None, "en", "a", 1, 1, "x"),
    (6, "", "en", "a", 1, 1, "x"),
    (7, "one two", "en", "a", 1, 1, "x"),
    (8, "ONE two", "en", "a", 1, 1, "x"),
    (None, "no id here", "en", "a", 1, 1, "x"),
    (9, "z" * 200_000 + " é" * 3000, "en", "a", 1, 1, "x"),
]


@pytest.fixture(scope="module")
def rows(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies_keep_the_longest_then_the_smallest_id(rows, empty):
    found = sorted((r.id or 0, r.keep_id or 0, r.group_size, r.kept) for r in exact_copies(rows).collect())
    groups = {3: 4, 5: 2}
    assert [x for x in found if x[0] in (1, 2, 3)] == [(1, 3, 4, False), (2, 3, 4, False), (3, 3, 4, False), (3, 3, 4, True)]
    assert [x for x in found if x[0] in (5, 6)] == [(5, 5, groups[5], True), (6, 5, groups[5], False)]
    assert exact_copies(empty).count() == 0


def test_dropping_copies_keeps_columns_and_one_row_of_each_text(rows):
    kept = drop_exact_copies(rows)
    assert kept.columns == rows.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 3, 4, 5, 7, 8, 9]


def test_similar_documents_equal_brute_force(spark, odd, rows, empty):
    for table in (spark.read.parquet(f"{odd}/documents.parquet").where("doc_id is not null"), rows.where("doc_id is not null")):
        docs = [(r.doc_id, r.text or "") for r in table.select("doc_id", "text").collect()]
        sets = []
        for _, text in docs:
            w = WORD.findall(re.sub("[A-Z]", lambda c: c[0].lower(), text))
            sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()})
        root, having = list(range(len(docs))), {}

        def top(i):
            while root[i] != i:
                i = root[i]
            return i

        for i, s in enumerate(sets):
            for j, shared in Counter(j for x in s for j in having.get(x, ())).items():
                if 100 * shared >= 75 * (len(s) + len(sets[j]) - shared):
                    root[top(i)] = top(j)
            for x in s:
                having.setdefault(x, []).append(i)
        least = {}
        for i, (doc_id, _) in enumerate(docs):
            least[top(i)] = min(least.get(top(i), doc_id), doc_id)
        expected = sorted((d, len(sets[i]), least[top(i)] if sets[i] else d) for i, (d, _) in enumerate(docs))
        assert sorted(tuple(r) for r in similar_documents(table).collect()) == expected
    assert sorted(r.doc_id or 0 for r in one_per_component(rows).collect()) == [0, 1, 5, 6, 7, 9]
    assert similar_documents(empty).count() == 0


def test_near_copies_under_one_id_are_told_apart_by_text(spark):
    near, other = PROSE.replace("word30", "other"), PROSE.replace("word", "item").replace("thing", "part")
    data = [(1, PROSE), (2, near), (2, other), (2, ""), (3, "ab " + other), (3, "cd " + other), (4, "one two"), (4, "ONE two")]
    kept = one_per_component(spark.createDataFrame(data, "doc_id long, text string"))
    assert sorted((r.doc_id, r.text) for r in kept.collect()) == [(1, PROSE), (2, ""), (2, other), (4, "ONE two")]
    pair = spark.createDataFrame([(3, PROSE), (3, near)], "doc_id long, text string")
    assert one_per_component(pair).count() == 1


def test_quality_statistics_and_held_out_accuracy(spark, rows, empty):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"  # enough labels to fill the training sample
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    even, odd_ids = labels.where("doc_id % 2 = 0"), labels.where("doc_id % 2 = 1")
    model = train_quality_model(documents, even)
    judged = judge_quality(documents, model).join(odd_ids.withColumnRenamed("quality", "label"), "doc_id").where("not quality.base_failed")
    right = judged.select(F.avg((F.col("quality.kept") == (F.col("label") == 1)).cast("int"))).first()[0]
    assert right > 0.95
    assert train_quality_model(documents, labels.limit(0)) is None
    got = {r.doc_id: r.quality for r in judge_quality(rows, None).collect()}
    assert (got[5].n_words, got[5].base_failed, got[5].kept) == (0, True, False)
    assert (got[1].n_words, got[1].word_chars, got[1].kept) == (180, len("".join(PROSE.split())), True)
    assert got[9].word_chars == 203_000
    text = "a b c\nx *\na b c\n\n\n"
    one = judge_quality(spark.createDataFrame([(text,)], "text string"), None).first().quality
    assert (one.n_words, one.n_symbols, one.n_dup_lines, one.n_repeat_words) == (8, 1, 1, 6)
    assert judge_quality(empty, model).count() == 0


def test_personal_data_patterns_and_model(spark, sf001, rows, empty):
    text = "mail a.b+c@d-e.org, call +1 (555) 010-9999 or 4111111111111111 from 10.0.0.255 not 10.0.0.256"
    kinds = [(text[a:b], k) for a, b, k in pattern_spans(text)]
    assert kinds == [
        ("a.b+c@d-e.org", "email"), ("+1 (555) 010-9999", "phone"), ("4111111111111111", "card"), ("10.0.0.255", "ip"),
    ]
    weights = fit_on_sample(spark.read.parquet(f"{sf001}/documents.parquet"))
    national = "the reader can call 1 (555) 010-9999 today"
    assert [(national[a:b], k, base) for a, b, k, base in all_spans(national, weights)] == [("1 (555) 010-9999", "phone", False)]
    beside = "to +1 (826) 555-4081 190.137.223.204 of"  # made up for the test
    assert [(beside[a:b], k, base) for a, b, k, base in all_spans(beside, weights)] == [
        ("+1 (826) 555-4081", "phone", False), ("190.137.223.204", "ip", True),
    ]
    for cards in ("7536784127813050 4845168114407329", "4465758382889437 4465758382889437"):  # made up for the test
        assert [(a, b, k) for a, b, k, _ in all_spans(f"of {cards} to", weights)] == [(3, 19, "card"), (20, 36, "card")]
    masked = {r.doc_id: r.m for r in rows.select("doc_id", mask_personal_data(F.col("text"), weights).alias("m")).collect()}
    assert masked[5] is None and masked[1] == PROSE
    assert fit_on_sample(empty) == {}


def test_secrets_have_positions_and_owners(spark, empty):
    key = "q8Zr1LmX0pTs7Wd3"  # made up
    data = [(i, f"é token = \"{key if i == 1 else 'EXAMPLEexample00'}\" end", f"o{i % 4}") for i in range(1, 9)] + [(9, None, None)]
    found = {r.id: r.spans for r in find_secrets(spark.createDataFrame(data, "doc_id long, text string, source string")).collect()}
    assert [(s.kind, s.start, s.end, s.live) for s in found[1]] == [("assign", 2, 27, True)]
    assert [(s.live, s.n_owners) for s in found[2]] == [(False, 4)] and found[9] == []
    assert find_secrets(empty).count() == 0


def test_tokens_equal_the_tokenizers_library(spark, rows, empty):
    tokenizers = pytest.importorskip("tokenizers")
    strange = ["it's  WE'LL\n x ", " a", "a\x1cb \x85c\xa0d", "x<|endoftext|>y <|ENDOFTEXT|>", "ΣΑΣ İ ½ é \U0001f600", "aaaaaaa  \n  b", ""]
    texts = strange + [r[1] or "" for r in ROWS[:9]]
    folder = os.environ["TOKENIZER_DIR"]
    words, pairs = (tokenizers.Tokenizer.from_file(f"{folder}/{n}.json") for n in ("word_bpe_49k", "byte_bpe_50k"))
    encoder, counter = word_encoder(tokenizer_file("word_bpe_49k.json")), token_counter(tokenizer_file("byte_bpe_50k.json"))
    expected = [e.ids for e in words.encode_batch(texts, add_special_tokens=False)]
    got = encoder.encode_batch(texts)
    assert [memoryview(x).cast("I").tolist() for x in got] == expected
    assert [encoder.decode(x) for x in got] == [words.decode(x, skip_special_tokens=False) for x in expected]
    assert counter.count_batch(texts) == [len(e.ids) for e in pairs.encode_batch(texts, add_special_tokens=False)]
    counted = rows.select(token_count(spark, F.col("text"), tokenizer_file("byte_bpe_50k.json")).alias("n"))
    assert counted.where("n = 0").count() == 2
    digests = empty.select(round_trip_digests(spark, F.col("text"), tokenizer_file("word_bpe_49k.json")).alias("d"))
    assert digests.count() == 0


def test_packing_is_gapless_and_near_the_bound(spark, sf001, rows, empty):
    packed = pack_documents(spark.read.parquet(f"{sf001}/documents.parquet"), tokenizer_file("word_bpe_49k.json")).collect()
    by_sequence = {}
    for r in packed:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
    assert len(by_sequence) <= 1.02 * -(-sum(r.length for r in packed) // 2048)
    assert sum(n for _, _, n, _, _, _ in best_fit_plan({5: 7, 3: 9, 1: 2}, 10)) == 18
    small = pack_documents(rows, tokenizer_file("word_bpe_49k.json"), size=16)
    assert small.where("piece = 0").count() == len(ROWS) and small.agg(F.max("length")).first()[0] == 16
    assert pack_documents(empty, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_archives_round_trip_with_revisits(spark, scratch, tmp_path):
    html = "<p>é</p>" * 50
    pages = [(1, "http://a/\r\nX: y", html), (2, None, html), (3, "http://b", None), (4, "http://c", "short"), (5, "http://d", "short"), (None, "u", html)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    records = {r.id: r for r in read_archives(write_archives(table, scratch), with_payload=True).collect()}
    size, digest = len(html.encode()), hashlib.sha256(html.encode()).hexdigest()
    assert (records[1].record_type, records[1].payload.decode()) == ("response", html)
    assert (records[2].record_type, records[2].refers_to, records[2].payload_bytes, records[2].payload_digest) == ("revisit", 1, size, digest)
    assert records[None].refers_to == 1 and records[3].payload_bytes == 0 and records[5].record_type == "response"
    whole = record_bytes({"WARC-Record-ID": "x"}, b"abc") * 2
    for name, data in (("whole", whole), ("cut", whole[:-9])):
        (tmp_path / name).write_bytes(data)
    with open(tmp_path / "whole", "rb") as stream:
        assert [r.block for r in read_records(stream)] == [b"abc", b"abc"]
    with open(tmp_path / "cut", "rb") as stream, pytest.raises(ArchiveError):
        list(read_records(stream))
    assert read_archives(write_archives(table.limit(0), scratch)).count() == 0


def test_addresses_follow_rules_then_templates(spark):
    urls = ["https://A.example.NET/en/1?x", "http://x.net/q", "http://example.com/de/3#y", "http://m.org/fr/", "http://example.com/en/4", "no scheme", None, "http://net"]
    rows = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.id: (r.host, r.path, r.rule, r.verdict) for r in judge_addresses(rows).collect()}
    assert got[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert got[1] == ("x.net", "/q", "net/", "block") and got[2][2:] == ("example.com/de/", "block")
    assert got[3][2:] == ("org/fr/", "allow") and got[4][2:] == (None, "allow")
    assert got[5] == ("", "", None, "allow") == got[6] and got[7] == ("net", "", None, "allow")
    # most posts of one host are blocked one by one, so its template rejects the others
    rules = {f"spam.test/post/{i}x": "block" for i in range(40)}
    posts = spark.createDataFrame([(i, f"http://spam.test/post/{i}x") for i in range(43)], "page_id long, url string")
    assert {r.verdict for r in judge_addresses(posts, rules).where("id >= 40").collect()} == {"block"}
