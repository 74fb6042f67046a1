"""Reproducible splits, class weights and cross-validation folds.

Rows are ordered by md5('seed:key'), then by key - a order that depends only
on the seed and the key, never on partitioning, row order or run.  Exact
positions in that order come from bucketed running totals (the first hex
digits of the digest are the buckets, uniformly loaded), so a split needs no
global sort and no single-task window.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .ranking import hash_bucket, hash_order_key, quantile_buckets, running_totals


def _ceil_share(n: Column, share: float) -> Column:
    """ceil(n * share) in exact integer arithmetic."""
    q = Fraction(share).limit_denominator(1_000_000)
    return F.floor((n * F.lit(q.numerator) + F.lit(q.denominator - 1)) / F.lit(q.denominator))


def _with_order(df: DataFrame, key: str, seed: int) -> DataFrame:
    k = hash_order_key(seed, F.col(key))
    return df.withColumn("_hkey", k).withColumn("_hbucket", hash_bucket(F.col("_hkey")))


def random_split(df: DataFrame, key: str = "customer_unique_id", test_share: float = 0.2,
                 seed: int = 42) -> DataFrame:
    """Add ``split``: 'test' for exactly ceil(test_share * n) rows, chosen by
    the seeded hash order of ``key``; 'train' for the rest."""
    n = df.agg(F.count(F.lit(1))).scalar()
    t = _ceil_share(n, test_share)
    ranked = running_totals(_with_order(df, key, seed), [], "_hbucket", [F.col("_hkey"), F.col(key)])
    return (ranked.withColumn("split", F.when(F.col("_position") <= t, "test").otherwise("train"))
            .drop("_hkey", "_hbucket", "_position"))


def time_split(df: DataFrame, time: str, key: str, test_share: float = 0.2) -> DataFrame:
    """Add ``split``: 'test' for exactly the ceil(test_share * n) latest rows by
    ``time``, of equal times those with the larger ``key``; 'train' for the rest.

    A model tested this way is judged on what came after all it has seen."""
    n = df.agg(F.count(F.lit(1))).scalar()
    placed = quantile_buckets(df.withColumn("_time", F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(time))),
                              [], "_time", descending=True)
    ranked = running_totals(placed, [], "_bucket", [F.desc(time), F.desc(key)])
    return (ranked.withColumn("split", F.when(F.col("_position") <= _ceil_share(n, test_share), "test").otherwise("train"))
            .drop("_time", "_bucket", "_position"))


def stratified_quotas(class_counts: dict, test_share: float) -> dict:
    """Test rows per class: floor(t * n_c / n) each, the remaining rows one
    each to the largest remainders (ties to the smaller class value)."""
    n = sum(class_counts.values())
    if n == 0:
        return {}
    q = Fraction(test_share).limit_denominator(1_000_000)
    t = -((-n * q.numerator) // q.denominator)
    exact = {c: Fraction(t * m, n) for c, m in class_counts.items()}
    quota = {c: int(v.numerator // v.denominator) for c, v in exact.items()}
    missing = t - sum(quota.values())
    order = sorted(class_counts, key=lambda c: (-(exact[c] - quota[c]), c))
    for c in order[:missing]:
        quota[c] += 1
    return quota


def stratified_split(df: DataFrame, label: str, key: str = "customer_unique_id",
                     test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split`` keeping class proportions: quotas by largest remainder,
    members within a class by the seeded hash order of ``key``.

    Only the per-class counts (one row per class) reach the driver.
    """
    counts = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    quotas = stratified_quotas(counts, test_share)
    spark = df.sparkSession
    qdf = spark.createDataFrame([(c, int(q)) for c, q in quotas.items()],
                                f"{label} {df.schema[label].dataType.simpleString()}, _quota bigint")
    ranked = running_totals(_with_order(df, key, seed), [label], "_hbucket",
                            [F.col("_hkey"), F.col(key)])
    return (ranked.join(F.broadcast(qdf), label)
            .withColumn("split", F.when(F.col("_position") <= F.col("_quota"), "test").otherwise("train"))
            .drop("_hkey", "_hbucket", "_position", "_quota"))


def balanced_class_weights(df: DataFrame, label: str) -> DataFrame:
    """Add ``weight`` = n / (k · n_c): every class carries the same total."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n_c"))
    n = df.agg(F.count(F.lit(1))).scalar()
    k = counts.agg(F.count(F.lit(1))).scalar()
    return (df.join(F.broadcast(counts), label)  # one row per class
            .withColumn("weight", n.cast("double") / (k * F.col("_n_c")))
            .drop("_n_c"))


def cv_folds(df: DataFrame, k: int, key: str = "customer_unique_id", seed: int = 42,
             label: str | None = None) -> DataFrame:
    """Add ``fold`` in 0..k-1.  Rows are laid out class by class (when
    ``label`` is given) in seeded hash order and dealt round-robin, so fold
    sizes - overall and within each class - differ by at most one."""
    d = _with_order(df, key, seed)
    if label is not None:
        # One row per class value; the label is a class label, so this is small.
        classes = d.select(label).distinct().withColumn(
            "_cls_rank", F.dense_rank().over(Window.orderBy(label)))
        d = d.join(F.broadcast(classes), label)
        d = d.withColumn("_b", F.col("_cls_rank") * F.lit(4096) + F.col("_hbucket"))
        order = [F.col("_cls_rank"), F.col("_hkey"), F.col(key)]
    else:
        d = d.withColumn("_b", F.col("_hbucket"))
        order = [F.col("_hkey"), F.col(key)]
    ranked = running_totals(d, [], "_b", order)
    return (ranked.withColumn("fold", ((F.col("_position") - 1) % k).cast("int"))
            .drop("_hkey", "_hbucket", "_b", "_position", "_cls_rank"))
