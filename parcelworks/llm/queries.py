"""Ready-made runs of the text operators over a data folder; each takes (spark, data folder)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.llm.exact_dedup import exact_copies
from parcelworks.llm.packing import pack_documents
from parcelworks.llm.page_text import main_text
from parcelworks.llm.personal_data import KINDS as PERSONAL_KINDS
from parcelworks.llm.personal_data import fit_on_sample, personal_spans
from parcelworks.llm.quality_rules import judge_quality, train_quality_model
from parcelworks.llm.secret_scan import BASE_KINDS, find_secrets
from parcelworks.llm.similarity_join import similar_documents
from parcelworks.llm.source_divergence import source_divergence
from parcelworks.llm.token_counts import token_count
from parcelworks.llm.url_templates import judge_addresses
from parcelworks.llm.vocabulary import tokenizer_file
from parcelworks.llm.warc import archive_pages
from parcelworks.llm.word_bpe import round_trip_digests


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    documents = _table(spark, folder, "documents")
    model = train_quality_model(documents, _table(spark, folder, "labels"))
    q = judge_quality(documents, model).select("doc_id", "quality.*")
    return q.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability"
    )


def exact_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of its group of equal texts."""
    return exact_copies(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts, all spans, and how many look live or copied."""
    found = find_secrets(_table(spark, folder, "documents"))
    spans = F.col("spans")
    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        F.col("id").alias("doc_id"),
        *[_count(spans, kind) for kind in BASE_KINDS],
        F.sha2(_span_text(base), 256).alias("base_sha256"),
        _span_text(spans).alias("spans"),
        F.size(F.filter(spans, lambda s: s["live"])).alias("n_live"),
        F.size(F.filter(spans, lambda s: s["copied"])).alias("n_copied"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 2,048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json")).withColumnRenamed("id", "doc_id")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds 512 tokens."""
    text = F.coalesce("text", F.lit(""))
    counted = _table(spark, folder, "documents").select(
        "doc_id",
        F.octet_length(text).cast("long").alias("n_bytes"),
        token_count(spark, F.col("text"), tokenizer_file("byte_bpe_50k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 512)


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's tokens and of the text that they decode to."""
    documents = _table(spark, folder, "documents")
    coded = round_trip_digests(spark, F.col("text"), tokenizer_file("word_bpe_49k.json"))
    return documents.select("doc_id", coded.alias("c")).select("doc_id", "c.*")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind and all spans."""
    documents = _table(spark, folder, "documents")
    found = documents.select("doc_id", personal_spans(F.col("text"), fit_on_sample(documents)).alias("all"))
    base = F.filter("all", lambda s: s["base"])
    return found.select(
        "doc_id",
        *[_count(base, kind) for kind in PERSONAL_KINDS],
        F.sha2(_span_text(base), 256).alias("base_sha256"),
        _span_text(F.col("all")).alias("spans"),
    )


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """For every document its number of shingles and the smallest document reachable by similar ones."""
    return similar_documents(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back: payload sizes, digests, and which record holds each payload."""
    records = archive_pages(spark, _table(spark, folder, "pages"))
    return records.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_address_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed, by the fixed rules or a learned path template."""
    return judge_addresses(_table(spark, folder, "pages")).withColumnRenamed("id", "page_id")


def source_word_use(spark: SparkSession, folder: str) -> DataFrame:
    """How far the word use of every source strays from the other sources of its language, and by which words."""
    return source_divergence(_table(spark, folder, "documents"))


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page as plain text."""
    return main_text(_table(spark, folder, "pages")).withColumnRenamed("id", "page_id")
