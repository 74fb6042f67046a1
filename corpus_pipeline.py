"""From raw documents to a training mixture, one operator per stage.

Each stage takes the documents that the one before it kept, and its result
is stored as Parquet before the next begins, so a stopped run loses one
stage at most.  All stages but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import decontaminate, line_dedup, mixing, quality_rules, simhash
from marketlens.sources.storage import fresh_dir


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass every rule of the prose policy."""
    ledger = quality_rules.rule_ledger(docs)
    return quality_rules.apply_policy(ledger, quality_rules.PROSE).select(docs.columns)


def lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Texts without the lines that ten or more documents share."""
    cleaned = line_dedup.drop_frequent_lines(docs)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaks = decontaminate.find_contamination(docs, benchmark).select(F.col("doc_id").alias("leaked_id")).distinct()
    return docs.join(leaks, F.col("doc_id").eqNullSafe(F.col("leaked_id")), "left_anti")


def mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents mixed to target weights: one row per copy, with its shard."""
    return mixing.deal_mixture(mixing.plan_mixture(docs))


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mixture", mixture),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the stored mixture."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/stage-{number}")
        docs = spark.read.parquet(f"{folder}/stage-{number}")
    return docs
