"""From raw documents to token ids, in stages that each write their result.

Each stage takes the session, the documents that the stage before it kept, and the
folder with the other tables.  All but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanewise.llm import bpe, credentials, decontamination, near_duplicates, quality
from lanewise.llm.common import read_documents, tokenizer_path
from lanewise.session import new_run_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that the quality classifier rejects."""
    model = quality.learn_voters(docs, quality.training_labels(quality.read_labels(spark, folder)))
    return docs.where(quality.quality_score(F.col("text"), model) >= quality.KEEP_SCORE)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near duplicates."""
    found = near_duplicates.near_duplicate_components(docs)
    return docs.join(found.where("doc_id <> component_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops the documents that hold a benchmark item."""
    found = decontamination.benchmark_passages(F.col("text"), decontamination.read_benchmark(spark, folder))
    return docs.where(F.size(found) == 0)


def redacted_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Puts a mark in place of every secret."""
    clean = docs.withColumn("text", credentials.redact_secrets(F.col("text"), credentials.learn_formats(docs)))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, and the text that they decode to."""
    return bpe.encoded_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", distinct_documents),
    ("decontamination", uncontaminated_documents),
    ("secrets", redacted_documents),
    ("encoding", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of ``folder``; each one's result is written
    to the shared work folder and read again by the next."""
    docs, out = read_documents(spark, folder), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
