"""Model evaluation over scored tables.

A scored table has one row per person with ``split``, ``label``,
``prediction`` and, for classifiers, ``score`` (probability of class 1).
Every metric is an aggregate per split, so the work is a partial hash
aggregation however large the table; the ROC curve's running totals use the
bucketed windows of :mod:`marketlens.operators.ranking`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import safe_ratio
from .ranking import quantile_buckets, running_totals

SPLITS = ("train", "test")
CLASSES = (0, 1)


def _zero_if_null(c: Column) -> Column:
    return F.coalesce(c, F.lit(0.0))


def confusion_matrix(scored: DataFrame, splits: Sequence[str] = SPLITS,
                     classes: Sequence[int] = CLASSES) -> DataFrame:
    """Counts per split, true class and predicted class; empty cells are 0."""
    spark = scored.sparkSession
    grid = spark.createDataFrame(
        [(s, c, p) for s in splits for c in classes for p in classes],
        "split string, label bigint, prediction bigint")
    counts = (scored.select("split", F.col("label").cast("bigint").alias("label"),
                            F.col("prediction").cast("bigint").alias("prediction"))
              .groupBy("split", "label", "prediction").agg(F.count(F.lit(1)).alias("count")))
    return (grid.join(counts, ["split", "label", "prediction"], "left")
            .select("split", "label", "prediction",
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def classification_metrics(scored: DataFrame) -> DataFrame:
    """Accuracy, support-weighted precision, recall and F1, and specificity
    (class 1 positive) per split.  A ratio with a zero denominator is 0."""
    y, p = F.col("label").cast("bigint"), F.col("prediction").cast("bigint")

    def cnt(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("double")

    agg = scored.groupBy("split").agg(
        cnt((y == 0) & (p == 0)).alias("tn"), cnt((y == 0) & (p == 1)).alias("fp"),
        cnt((y == 1) & (p == 0)).alias("fn"), cnt((y == 1) & (p == 1)).alias("tp"),
        F.count(F.lit(1)).cast("double").alias("n"))
    tn, fp, fn, tp, n = (F.col(c) for c in ("tn", "fp", "fn", "tp", "n"))

    def ratio(a: Column, b: Column) -> Column:
        return _zero_if_null(safe_ratio(a, b))

    def f1(pr: Column, rc: Column) -> Column:
        return _zero_if_null(safe_ratio(2 * pr * rc, pr + rc))

    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    n1, n0 = tp + fn, tn + fp
    return agg.select(
        "split",
        ratio(tp + tn, n).alias("accuracy"),
        ratio(n0 * p0 + n1 * p1, n).alias("precision"),
        ratio(n0 * r0 + n1 * r1, n).alias("recall"),
        ratio(n0 * f1(p0, r0) + n1 * f1(p1, r1), n).alias("f1"),
        ratio(tn, tn + fp).alias("specificity"))


def _one_vs_rest(scored: DataFrame, classes: Sequence[int]) -> DataFrame:
    parts = []
    for c in classes:
        s = F.col("score") if c == 1 else F.lit(1.0) - F.col("score")
        parts.append(scored.select(
            "split", F.lit(c).cast("bigint").alias("positive_class"), s.alias("s"),
            F.when(F.col("label") == c, 1).otherwise(0).alias("pos"),
            F.when(F.col("label") != c, 1).otherwise(0).alias("neg")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.filter(F.col("s").isNotNull())


def roc_points(scored: DataFrame, classes: Sequence[int] = CLASSES, buckets: int = 64) -> DataFrame:
    """ROC points after point 0, one per distinct score per split and
    positive class, with the running counts and the previous point's rates
    (for the trapezoid area)."""
    keys = ["split", "positive_class"]
    rows = _one_vs_rest(scored, classes)
    per_score = rows.groupBy(*keys, "s").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    totals = rows.groupBy(*keys).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    b = quantile_buckets(per_score, keys, "s", buckets, descending=True)
    cum = running_totals(b, keys, "_bucket", [F.col("s").desc()], ["pos", "neg"])
    cum = cum.join(totals, keys)
    P, N = F.col("P"), F.col("N")
    return cum.select(
        *keys, F.col("_position").cast("int").alias("point"), F.col("s").alias("threshold"),
        safe_ratio(F.col("_cum_neg"), N).alias("fpr"), safe_ratio(F.col("_cum_pos"), P).alias("tpr"),
        safe_ratio(F.col("_cum_neg") - F.col("neg"), N).alias("prev_fpr"),
        safe_ratio(F.col("_cum_pos") - F.col("pos"), P).alias("prev_tpr"), "P", "N")


def roc_curve(scored: DataFrame, classes: Sequence[int] = CLASSES) -> DataFrame:
    """One-against-rest ROC points per split and positive class, starting at
    point 0 = (0, 0) with a null threshold; collinear points are kept."""
    pts = roc_points(scored, classes)
    keys = ["split", "positive_class"]
    start = (_one_vs_rest(scored, classes).groupBy(*keys)
             .agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
             .select(*keys, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                     F.when(F.col("N") > 0, F.lit(0.0)).alias("fpr"),
                     F.when(F.col("P") > 0, F.lit(0.0)).alias("tpr")))
    return start.unionByName(pts.select(*keys, "point", "threshold", "fpr", "tpr"))


def roc_auc(scored: DataFrame, classes: Sequence[int] = CLASSES) -> DataFrame:
    """Trapezoid area under the ROC curve per split and positive class
    (tied scores count half); null without positives or negatives."""
    pts = roc_points(scored, classes)
    area = (F.col("fpr") - F.col("prev_fpr")) * (F.col("tpr") + F.col("prev_tpr")) / 2
    return (pts.groupBy("split", "positive_class")
            .agg(F.sum(area).alias("auc"), F.max("P").alias("P"), F.max("N").alias("N"))
            .select("split", "positive_class",
                    F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("auc")).alias("auc")))


def regression_metrics(scored: DataFrame) -> DataFrame:
    """Negated MAE, negated MSE and R² per split over rows with a label and
    a prediction; R² is null when all labels are equal."""
    y, p = F.col("label").cast("double"), F.col("prediction").cast("double")
    e = p - y
    agg = (scored.filter(y.isNotNull() & p.isNotNull()).groupBy("split")
           .agg(F.avg(F.abs(e)).alias("mae"), F.avg(e * e).alias("mse"),
                F.sum(e * e).alias("sse"), F.var_pop(y).alias("var"),
                F.count(F.lit(1)).alias("n")))
    sst = F.col("var") * F.col("n")
    return agg.select("split", (-F.col("mae")).alias("neg_mae"), (-F.col("mse")).alias("neg_mse"),
                      F.when(sst > 0, F.lit(1.0) - F.col("sse") / sst).alias("r2"))


def predicted_vs_true(scored: DataFrame, lo: float = 0.0, hi: float = 410.0,
                      width: float = 10.0) -> DataFrame:
    """Count and mean residual per grid cell of prediction against truth;
    rows outside [lo, hi] on either axis are left out, hi joins the last cell."""
    import math

    last = max(int(math.ceil((hi - lo) / width)) - 1, 0)
    y, p = F.col("label").cast("double"), F.col("prediction").cast("double")

    def cell(v: Column) -> Column:
        return F.least(F.floor((v - F.lit(lo)) / F.lit(width)), F.lit(last)).cast("int")

    inside = y.between(lo, hi) & p.between(lo, hi)
    return (scored.filter(inside)
            .groupBy("split", cell(y).alias("true_cell"), cell(p).alias("predicted_cell"))
            .agg(F.count(F.lit(1)).alias("count"), F.avg(p - y).alias("mean_residual")))


def metric_rows(metrics: DataFrame, names: Sequence[str], id_cols: Sequence[str] = ("split",)) -> DataFrame:
    """Wide metrics to long (``metric``, ``value``) rows."""
    stack = F.explode(F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value"))
                                for n in names]))
    return metrics.select(*id_cols, stack.alias("m")).select(*id_cols, "m.metric", "m.value")

