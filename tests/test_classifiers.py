"""Classifiers fitted together: shared passes, held-out folds, trees as starts of deeper ones."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from marketlens.models import trees
from marketlens.models.classifiers import BoostedClassifier, BoostSetting, fit_together
from marketlens.models.trees import TreeSetting

SETTING = BoostSetting(TreeSetting(depth=3, per_split="all", min_rows=2, seed=7), rounds=3, rate=0.3)


@pytest.fixture(scope="module")
def rows(spark):
    # Made-up rows for the test: class 1 where both features are large, with exceptions.
    return spark.createDataFrame(
        [(Vectors.dense(i % 17, i % 5), float(i % 17 > 9 and i % 5 > 1 or i % 29 == 0), i % 3) for i in range(600)],
        ["features", "label", "fold"]).cache()


def _values(fitted):
    return [tree[-1].values.tolist() for tree in fitted.rounds]


def test_more_settings_take_no_more_passes(spark, rows):
    def jobs(settings: int) -> int:
        group = f"{settings} settings"
        spark.sparkContext.setJobGroup(group, group)
        fit_together(rows, [replace(SETTING, rate=0.1 + i / 20) for i in range(settings)])
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))

    assert jobs(9) <= jobs(1) + 1


def test_a_held_out_fold_is_not_learned_from(rows):
    changed = rows.withColumn("label", F.when(F.col("fold") == 1, 1 - F.col("label")).otherwise(F.col("label")))
    one, other = (fit_together(df, [replace(SETTING, held_out=1), SETTING]) for df in (rows, changed))
    assert _values(one[0]) == _values(other[0]) and _values(one[1]) != _values(other[1])


def test_executors_and_driver_add_up_alike(rows, monkeypatch):
    settings = [SETTING, replace(SETTING, held_out=0)]
    here = fit_together(rows, settings)
    monkeypatch.setattr(trees, "DRIVER_BYTES", 0)
    for a, b in zip(here, fit_together(rows, settings)):
        assert _values(a) == _values(b)


def test_a_shallow_tree_is_the_start_of_a_deeper_one(rows):
    deep, shallow = fit_together(rows, [replace(SETTING, rounds=1, tree=replace(SETTING.tree, depth=d)) for d in (4, 2)])
    assert deep.rounds[0][1].values.tolist() == shallow.rounds[0][-1].values.tolist()


def test_boosting_equals_the_trees_of_mllib(rows):
    given = dict(maxIter=4, maxDepth=3, stepSize=0.3, minInstancesPerNode=2, seed=7)
    ours = PipelineModel(BoostedClassifier(**given).fit_stages(rows)).transform(rows)
    theirs = GBTClassifier(**given).fit(rows).transform(rows)
    for mine, other in zip(ours.collect(), theirs.collect()):
        assert mine["probability"][1] == pytest.approx(other["probability"][1], abs=1e-4)
        assert mine["prediction"] == other["prediction"]
