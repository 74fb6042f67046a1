"""The corpus operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)`` and covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (collocations, decontaminate, html_text, line_dedup, mixing, quality_rules, secret_scan, simhash,
                            suffix_dedup, url_filter, vector_search)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def frequent_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines counted and dropped per document, and a digest of what stays."""
    cleaned = line_dedup.drop_frequent_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and group of near-duplicates."""
    return simhash.near_duplicate_groups(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain benchmark items, with the items."""
    return decontaminate.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measures, failure bits and verdict."""
    ledger = quality_rules.rule_ledger(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         quality_rules.fails(quality_rules.BASE).alias("base_failed"),
                         (~quality_rules.fails(quality_rules.PROSE)).alias("kept"), "fail_bits")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mixture takes from every document, and the shards they go to."""
    plan = mixing.plan_mixture(_table(spark, data_dir, "documents").select("doc_id", "text", "source"))
    copies = F.coalesce(F.size("shards"), F.lit(0))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * copies).alias("taken"), "shards")


def credential_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the credentials in every document."""
    found = secret_scan.find_secrets(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex",
                        F.sha2(secret_scan.span_list(F.col("base_spans")), 256).alias("base_sha256"),
                        secret_scan.span_list(F.concat("base_spans", "linked_spans")).alias("spans"))


#: Hosts and paths that crawls of the example sites keep or leave out.
SITE_RULES = (
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's host, path and verdict.

    Pages whose text is not good prose label the templates of their urls as
    bad, which decides where no rule fits; pages without html label nothing.
    """
    pages = _table(spark, data_dir, "pages").withColumn("text", html_text.own_text())
    bad = F.when(F.col("html").isNotNull(), quality_rules.fails(quality_rules.PROSE))
    labelled = quality_rules.rule_ledger(pages).select("page_id", "url", bad.alias("bad"))
    judged = url_filter.judge_urls(labelled, SITE_RULES, bad="bad")
    return judged.select("page_id", "host", "path", "rule", "verdict", "bad_share")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = html_text.extract_main_text(_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes removed from every document because an earlier one has them, and a digest of the rest."""
    cut = suffix_dedup.drop_repeated_passages(_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = _table(spark, data_dir, "embeddings")
    return vector_search.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"))


def collocations_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of every language whose words belong together most."""
    return collocations.mine_collocations(_table(spark, data_dir, "documents"))
