"""From raw documents to packed training sequences.

Toxic documents go, one document of each group of near copies stays, documents
that hold test passages go, secrets are masked, and what is left is packed.
Each stage takes what the one before has written and returns documents with
their columns; the last returns the packed pieces with their token ids. A run's
stages stay in the checkpoint folder, so that each can be looked at; whoever
owns that folder empties it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from piilens.llm import jobs
from piilens.llm.decontaminate import without_benchmark
from piilens.llm.near_copies import without_near_copies
from piilens.llm.packing import pack, token_pieces
from piilens.llm.secrets import without_secrets
from piilens.session import scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return jobs.scored_toxicity(spark, docs, sf_dir).where("not toxic").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_near_copies(docs)


def drop_test_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_benchmark(docs, jobs.read(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    masked = without_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else masked


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack(token_pieces(docs, keep_ids=True))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("benchmark_decontamination", drop_test_passages),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored in the shared checkpoint folder."""
    docs = jobs.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"pipeline-{name}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
