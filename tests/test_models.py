"""Model operators on small rows built here, with a planted signal."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from marketlens.models import training as tr
from marketlens.models.boosting import AdaBoostR2Regressor, MedianBoostRegressor, WeightedMedianCombiner
from marketlens.models.specs import ModelSpec
from marketlens.models.store import ModelStore

SPEC = ModelSpec(name="toy", target="y", features=("x1", "x2", "city"), task="regression",
                 encoding="ordinal", split="random", gbt={})
CLS = ModelSpec(name="toy_cls", target="y", features=("x1", "x2", "city"), task="classification",
                encoding="onehot", split="stratified", gbt={})


def _rows(n=400, seed=3, scale=1.0):
    # Made-up persons for the test: y depends on x1 only, plus noise and outliers.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        x1, x2 = rnd.random(), rnd.random()
        noise = rnd.gauss(0, 0.1) + (5.0 if rnd.random() < 0.03 else 0.0)  # a few outliers
        rows.append((f"p{i:05d}", x1, x2, rnd.choice(["a", "b", "c"]), (4.0 * x1 + noise) * scale))
    return rows


def _df(spark, rows):
    return spark.createDataFrame(rows, "customer_unique_id string, x1 double, x2 double, city string, y double")


def _mae(scored, split="test"):
    return scored.filter(F.col("split") == split).agg(F.avg(F.abs(F.col("prediction") - F.col("label")))).first()[0]


def _median_mae(scored):
    med = scored.filter("split = 'train'").agg(F.percentile("label", 0.5)).first()[0]
    return scored.filter("split = 'test'").agg(F.avg(F.abs(F.col("label") - F.lit(med)))).first()[0]


def test_median_boost_learns_and_scales_with_unit(spark):
    est = MedianBoostRegressor(maxIter=15, maxDepth=3, stepSize=0.3, minInstancesPerNode=3)
    a = tr.train(_df(spark, _rows()), SPEC, est).scored.cache()
    assert _mae(a) < 0.5 * _median_mae(a)
    b = tr.train(_df(spark, _rows(scale=1000.0)), SPEC, est).scored.cache()
    assert _mae(b) == pytest.approx(1000 * _mae(a), rel=0.05)


def test_adaboost_beats_constant(spark):
    est = AdaBoostR2Regressor(maxIter=8, maxDepth=3, stepSize=0.5, minInstancesPerNode=2)
    s = tr.train(_df(spark, _rows()), SPEC, est).scored.cache()
    assert _mae(s) < 0.6 * _median_mae(s)


def test_weighted_median_combiner(spark):
    df = spark.createDataFrame([(1.0, 5.0, 3.0)], "_tree0 double, _tree1 double, _tree2 double")
    out = WeightedMedianCombiner(weights=[0.2, 0.5, 0.4]).transform(df).first()
    assert out.prediction == 3.0  # sorted 1 (0.2), 3 (0.4), 5 (0.5): half of 1.1 reached at 3
    out = WeightedMedianCombiner(weights=[0.2, 0.9, 0.1]).transform(df).first()
    assert out.prediction == 5.0


def test_saved_model_reloads_identically_and_importance(spark, tmp_path):
    est = MedianBoostRegressor(maxIter=5, maxDepth=3, stepSize=0.3, minInstancesPerNode=3)
    trained = tr.train(_df(spark, _rows()), SPEC, est)
    store = ModelStore(spark, str(tmp_path / "models"))
    v1 = store.save(trained.model, "toy")
    v2 = store.save(trained.model, "toy")
    assert v2 > v1 and store.latest_version("toy") == v2
    version, loaded = store.load("toy")
    raw = _df(spark, _rows())
    before = {r.customer_unique_id: r.prediction for r in tr.score(trained.model, raw, "regression").collect()}
    after = {r.customer_unique_id: r.prediction for r in tr.score(loaded, raw, "regression").collect()}
    assert before == after and version == v2
    assert store.load("toy", v1)[0] == v1
    imp = tr.feature_importance(trained).collect()
    assert sum(r.importance for r in imp) == pytest.approx(1.0)
    assert min(imp, key=lambda r: r.rank).feature == "x1"
    assert all(r.importance >= 0 for r in imp)


def _cls_rows(n=600, seed=5):
    # Made-up persons for the test: class 1 mostly when x1 is large.
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        x1, x2 = rnd.random(), rnd.random()
        y = 1.0 if x1 > 0.85 or (x1 > 0.7 and rnd.random() < 0.3) else 0.0
        rows.append((f"p{i:05d}", x1, x2, rnd.choice(["a", "b"]), y))
    return rows
