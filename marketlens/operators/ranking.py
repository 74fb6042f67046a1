"""Distributed running totals and exact ranks.

A window ordered over a whole split or class would put every row of it in
one task.  Instead rows carry a *bucket*: a contiguous range of the sort
order (a hash prefix for uniform keys, an approximate-quantile range for
scores).  Per-bucket totals - at most groups x buckets rows - give each
bucket its starting offset, and the ordered window then runs inside each
bucket only, so the work is spread over all buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKET_CHARS = 3  # 16^3 = 4096 buckets from a hex digest prefix


def hash_order_key(seed: int, key: Column) -> Column:
    """Reproducible pseudo-random order key: md5 of 'seed:key' (hex).

    It depends only on the seed and the key, never on partitioning or row
    order, and its prefix is uniform, so it also spreads buckets evenly.
    """
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def hash_bucket(order_key: Column, chars: int = HASH_BUCKET_CHARS) -> Column:
    """Contiguous bucket of a hex order key: its first ``chars`` digits."""
    return F.conv(F.substring(order_key, 1, chars), 16, 10).cast("int")


def running_totals(df: DataFrame, groups: Sequence[str], bucket: str, order: Sequence[Column],
                   values: Sequence[str] = ()) -> DataFrame:
    """Add ``_position`` (1-based row number in ``order`` within ``groups``)
    and ``_cum_<v>`` (inclusive running sum of ``v``) for each of ``values``.

    ``bucket`` must be non-decreasing along ``order`` within a group.
    """
    groups = list(groups)
    totals = df.groupBy(*groups, bucket).agg(
        F.count(F.lit(1)).alias("_b_rows"), *[F.sum(v).alias(f"_b_{v}") for v in values])
    before = (Window.partitionBy(*groups).orderBy(bucket)
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(
        *groups, bucket,
        F.coalesce(F.sum("_b_rows").over(before), F.lit(0)).alias("_off_rows"),
        *[F.coalesce(F.sum(f"_b_{v}").over(before), F.lit(0)).alias(f"_off_{v}") for v in values])
    inner = Window.partitionBy(*groups, bucket).orderBy(*order)
    upto = inner.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = df.join(offsets, groups + [bucket])
    out = out.withColumn("_position", F.col("_off_rows") + F.row_number().over(inner))
    for v in values:
        out = out.withColumn(f"_cum_{v}", F.col(f"_off_{v}") + F.sum(v).over(upto))
    return out.drop("_off_rows", *[f"_off_{v}" for v in values])


def quantile_buckets(df: DataFrame, groups: Sequence[str], value: str, buckets: int = 64,
                     descending: bool = False) -> DataFrame:
    """Add ``_bucket``: the approximate-quantile range of ``value`` within its
    group, numbered along ascending (or descending) ``value``.  Equal values
    always share a bucket.

    The bounds (one row per group) are stored before use: the sketch behind
    them depends on the order in which partitions are merged, so computing
    them again for another branch of the plan could give other buckets."""
    probs = [i / buckets for i in range(1, buckets)]
    groups = list(groups)
    approx = F.percentile_approx(value, probs, 10000)
    if groups:
        joined = df.join(F.broadcast(df.groupBy(*groups).agg(approx.alias("_bounds")).checkpoint()), groups)
        bounds = F.col("_bounds")
    else:
        joined, bounds = df, F.array(*map(F.lit, df.agg(approx).first()[0] or [])).cast("array<double>")
    v = F.col(value)
    if descending:
        b = F.size(F.filter(bounds, lambda x: x > v))
    else:
        b = F.size(F.filter(bounds, lambda x: x < v))
    return joined.withColumn("_bucket", b.cast("int")).drop("_bounds")
