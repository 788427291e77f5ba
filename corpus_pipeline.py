"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, documents, data folder) and returns documents again, the
last one the packed sequences. ``run`` writes every stage's result as Parquet under
the shared checkpoint folder and reads it back for the next.

Defined results: a document without text counts as empty and fails the quality rules; of equal or similar
documents one stays, as the stages' operators state; rows may repeat an id; an empty table gives no sequences;
extra columns, whatever their names, are kept up to the last stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelworks.llm.exact_dedup import drop_exact_copies
from parcelworks.llm.packing import pack_documents
from parcelworks.llm.personal_data import fit_on_sample, mask_personal_data
from parcelworks.llm.quality_rules import judge_quality, train_quality_model
from parcelworks.llm.similarity_join import one_per_component
from parcelworks.llm.storage import write_once
from parcelworks.llm.vocabulary import tokenizer_file


ROWS_AT_ONCE = 1000  # documents that pass between Spark and a Python worker in one batch, at most
BYTES_AT_ONCE = 1 << 20  # a batch ends with the document that takes it over this size
REMEMBERED = 100_000  # pieces of text whose tokens a worker keeps, as executors still hold memory from the stages before


def in_small_batches(spark: SparkSession) -> None:
    """Bound the text that an executor and its Python workers hold at a time; documents can be long."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_AT_ONCE))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BYTES_AT_ONCE))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    in_small_batches(spark)
    model = train_quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judge_quality(docs, model, into="__quality").where("__quality.kept").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of similar ones."""
    in_small_batches(spark)
    return one_per_component(docs)


def mask_people(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with personal data replaced by its kind; ``n_chars`` follows the new text."""
    in_small_batches(spark)
    masked = docs.withColumn("text", mask_personal_data(F.col("text"), fit_on_sample(docs)))
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents, placed in sequences of 2,048 tokens."""
    in_small_batches(spark)
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), remembered=REMEMBERED).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", keep_good_documents),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("personal data", mask_people),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_once(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
