"""Prepares a corpus for training, from raw documents to token ids.

Each stage takes ``(spark, docs, folder)`` and works on all that the stage before kept.  Its
result is written as Parquet and read again, so that a failure costs one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martkit.llm import bpe, contamination, exact, near, toxicity
from martkit.llm.queries import held_out
from martkit.llm.storage import stored


def reject_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter(~held_out())
    return toxicity.drop_toxic(docs, toxicity.fit(docs, labels))


def remove_exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each text."""
    return exact.drop_exact_duplicates(docs)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near.drop_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return contamination.drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    decoded = bpe.round_trip(docs.withColumn("key", F.struct("doc_id", F.xxhash64("text").alias("hash"))), ranks, "key")
    return decoded.select("key.doc_id", "ids", F.size("ids").alias("n_tokens"),
                          (F.xxhash64("text") == F.col("key.hash")).alias("round_trip"))


STAGES = [
    ("toxicity", reject_toxic),
    ("exact_duplicates", remove_exact_duplicates),
    ("near_duplicates", remove_near_duplicates),
    ("benchmarks", remove_benchmarks),
    ("token_ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The result of all stages over the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name}")
    return docs
