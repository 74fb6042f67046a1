"""Profiles of a table: summaries, quantiles, histograms, previews.

Exact quantiles avoid a global sort and any per-group buffer of all values:
rows are bucketed by approximate quantile ranges, exact positions come from
bucketed running totals, and only the rows at the needed positions are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import safe_ratio
from .ranking import quantile_buckets, running_totals


def _long_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(target, v) rows for every non-null value of each column."""
    stack = F.explode(F.array(*[F.struct(F.lit(c).alias("target"), F.col(c).cast("double").alias("v"))
                                for c in columns]))
    return df.select(stack.alias("e")).select("e.target", "e.v").filter(F.col("v").isNotNull())


def exact_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float]) -> DataFrame:
    """(target, p, value): linear interpolation between the sorted values at
    position p · (count − 1), as in the usual 'linear' definition.

    Rows are counted per distinct value before anything is sorted, so a value
    that most rows have is one row there."""
    vals = _long_values(df, columns)
    counts = vals.groupBy("target").agg(F.count(F.lit(1)).alias("n"))
    # Needed 1-based positions per target and p (one row per target and p).
    need = (counts.select("target", "n", F.explode(F.array(*[F.lit(float(p)) for p in probs])).alias("p"))
            .withColumn("h", F.col("p") * (F.col("n") - 1))
            .withColumn("lo", F.floor("h") + 1).withColumn("hi", F.ceil("h") + 1)
            .withColumn("frac", F.col("h") - F.floor("h")))
    per_value = vals.groupBy("target", "v").agg(F.count(F.lit(1)).alias("freq"))
    ranked = running_totals(quantile_buckets(per_value, ["target"], "v", 64), ["target"], "_bucket",
                            [F.col("v")], ["freq"]).drop("_position")
    wanted = need.select("target", F.col("lo").alias("_position")).union(
        need.select("target", F.col("hi").alias("_position"))).distinct()
    # One row per target and wanted position.
    here = F.col("_position").between(F.col("_cum_freq") - F.col("freq") + 1, F.col("_cum_freq"))
    picked = (ranked.join(F.broadcast(wanted.withColumnRenamed("target", "_t")), (F.col("target") == F.col("_t")) & here)
              .select("target", "_position", "v"))
    lo = picked.select("target", F.col("_position").alias("lo"), F.col("v").alias("v_lo"))
    hi = picked.select("target", F.col("_position").alias("hi"), F.col("v").alias("v_hi"))
    return (need.join(lo, ["target", "lo"]).join(hi, ["target", "hi"])
            .select("target", "p", (F.col("v_lo") + F.col("frac") * (F.col("v_hi") - F.col("v_lo"))).alias("value")))


def target_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per column."""
    vals = _long_values(df, columns)
    basic = vals.groupBy("target").agg(
        F.count(F.lit(1)).alias("count"), F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"), F.min("v").alias("min"), F.max("v").alias("max"))
    q = exact_quantiles(df, columns, [0.25, 0.5, 0.75])
    piv = q.groupBy("target").agg(*[F.max(F.when(F.col("p") == p, F.col("value"))).alias(name)
                                    for p, name in ((0.25, "q25"), (0.5, "q50"), (0.75, "q75"))])
    out = basic.join(piv, "target", "left").select(
        "target", F.col("count").cast("bigint"), "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min", "q25", "q50", "q75", "max")
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "target string")
    return names.join(out, "target", "left").select(
        "target", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean", "std", "min", "q25", "q50", "q75", "max")


def approx_quantiles(df: DataFrame, columns: Sequence[str], probs: Sequence[float] = (0.25, 0.5, 0.75),
                     accuracy: int = 10_000) -> DataFrame:
    """(target, p, value) from Spark's quantile sketch: rank error at most
    1/accuracy of the count, with memory bounded by ``accuracy``."""
    vals = _long_values(df, columns)
    agg = vals.groupBy("target").agg(F.percentile_approx("v", list(probs), accuracy).alias("qs"))
    return (agg.select("target", F.posexplode("qs").alias("i", "value"))
            .select("target", F.element_at(F.array(*[F.lit(float(p)) for p in probs]), F.col("i") + 1).alias("p"),
                    "value"))


def histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """Equal-width bins between min and max (max in the last bin), empty
    bins included with count 0."""
    v = F.col(column).cast("double")
    vals = df.select(v.alias("v")).filter(F.col("v").isNotNull())
    stats = vals.agg(F.struct(F.min("v").alias("lo"), F.max("v").alias("hi"))).scalar()
    lo, hi = stats["lo"], stats["hi"]
    w = (hi - lo) / F.lit(float(bins))
    b = F.when(w == 0, F.lit(0)).otherwise(F.least(F.floor((F.col("v") - lo) / w), F.lit(bins - 1)))
    counts = vals.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = df.sparkSession.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (grid.join(counts, "bin", "left")
            .select("bin", (lo + F.col("bin") * w).alias("lower"), (lo + (F.col("bin") + 1) * w).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def preview(df: DataFrame, key: str, rows: int = 5) -> DataFrame:
    """The ``rows`` rows with the smallest ``key`` (a distributed top-k) plus
    the table's row and column counts on each."""
    n = df.agg(F.count(F.lit(1))).scalar()
    return (df.orderBy(F.col(key).asc()).limit(rows)
            .withColumn("row_count", n.cast("bigint"))
            .withColumn("column_count", F.lit(len(df.columns)).cast("bigint")))


def hour_lower_median(summary: DataFrame, person: str = "customer_unique_id") -> DataFrame:
    """Lower median purchase hour per person, every fact row counting once.

    A person of any size is 24 running counts, which add up in partial
    aggregates; no row is repeated."""
    upto = [F.sum(F.when(F.col("hour") <= h, F.col("fact_rows")).otherwise(0)) for h in range(24)]
    below = sum((F.when(2 * count < upto[23], 1).otherwise(0) for count in upto), F.lit(0))
    return summary.groupBy(person).agg(F.when(upto[23] > 0, below).cast("double").alias("hour_median"))


def target_relations(df: DataFrame, columns: Sequence[str], targets: dict[str, str], flag: str) -> DataFrame:
    """Per column its correlation with each target and its means where ``flag`` is 1 and 0.

    ``targets`` maps result names to target columns.  Everything comes from
    one pass of mergeable aggregates.  A correlation is null when a side has
    a single value.
    """
    def correlation(column: str, target: str) -> Column:
        varies = (F.min(column) < F.max(column)) & (F.min(target) < F.max(target))
        ratio = safe_ratio(F.covar_pop(column, target), F.stddev_pop(column) * F.stddev_pop(target))  # corr() fails on constants
        return F.when(varies, F.greatest(F.least(ratio, F.lit(1.0)), F.lit(-1.0)))

    rows = [F.struct(F.lit(c).alias("feature"), *[correlation(c, t).alias(name) for name, t in targets.items()],
                     F.avg(F.when(F.col(flag) == 1, F.col(c))).alias("repeat_mean"),
                     F.avg(F.when(F.col(flag) == 0, F.col(c))).alias("single_mean")) for c in columns]
    return df.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))
