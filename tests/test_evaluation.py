"""Evaluation operators on small hand-checked vectors."""

from __future__ import annotations

import math

import pytest

from marketlens.operators import evaluation as ev


def _scored(spark, labels, preds=None, scores=None, split="test"):
    """Made-up scored rows for the test."""
    preds = preds or [0.0] * len(labels)
    scores = scores or [None] * len(labels)
    rows = [(split, float(y), float(p), s) for y, p, s in zip(labels, preds, scores)]
    return spark.createDataFrame(rows, "split string, label double, prediction double, score double")


def test_confusion_matrix_and_metrics(spark):
    df = _scored(spark, [0, 0, 0, 1, 1], [0, 1, 1, 1, 1])
    cm = {(r.split, r.label, r.prediction): r["count"] for r in ev.confusion_matrix(df).collect()}
    assert len(cm) == 8
    assert cm[("test", 0, 0)] == 1 and cm[("test", 0, 1)] == 2
    assert cm[("test", 1, 0)] == 0 and cm[("test", 1, 1)] == 2
    assert cm[("train", 0, 0)] == 0
    (m,) = ev.classification_metrics(df).collect()
    assert m.accuracy == pytest.approx(0.6)
    assert m.precision == pytest.approx(0.8)
    assert m.recall == pytest.approx(0.6)
    assert m.f1 == pytest.approx(0.566667, abs=1e-6)
    assert m.specificity == pytest.approx(1 / 3)


def test_one_class_split_counts_undefined_ratios_as_zero(spark):
    df = _scored(spark, [1, 1], [1, 1])
    (m,) = ev.classification_metrics(df).collect()
    assert m.accuracy == 1.0 and m.recall == 1.0 and m.specificity == 0.0


def test_roc_curve_and_auc(spark):
    df = _scored(spark, [0, 0, 1, 1], scores=[0.1, 0.4, 0.4, 0.8])
    pts = sorted((r.point, r.fpr, r.tpr) for r in ev.roc_curve(df).collect() if r.positive_class == 1)
    assert [(f, t) for _, f, t in pts] == [(0.0, 0.0), (0.0, 0.5), (0.5, 1.0), (1.0, 1.0)]
    aucs = {r.positive_class: r.auc for r in ev.roc_auc(df).collect()}
    assert aucs[1] == pytest.approx(0.875) and aucs[0] == pytest.approx(0.875)


def test_roc_auc_brute_force(spark):
    import random

    rnd = random.Random(7)
    labels = [rnd.randint(0, 1) for _ in range(400)]
    scores = [round(rnd.random(), 2) for _ in range(400)]  # many ties
    df = _scored(spark, labels, scores=scores)
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    got = {r.positive_class: r.auc for r in ev.roc_auc(df).collect()}
    assert got[1] == pytest.approx(want, rel=1e-12)
    assert got[0] == pytest.approx(want, rel=1e-12)
    pts = sorted((r.point, r.fpr, r.tpr) for r in ev.roc_curve(df).collect() if r.positive_class == 1)
    assert pts[-1][1:] == (1.0, 1.0)
    for (_, f0, t0), (_, f1, t1) in zip(pts, pts[1:]):
        assert f1 >= f0 and t1 >= t0


def test_auc_null_without_negatives(spark):
    df = _scored(spark, [1, 1], scores=[0.2, 0.9])
    got = {r.positive_class: r.auc for r in ev.roc_auc(df).collect()}
    assert got[1] is None


def test_regression_metrics(spark):
    df = _scored(spark, [1, 2, 3], [1, 2, 5])
    (m,) = ev.regression_metrics(df).collect()
    assert m.neg_mae == pytest.approx(-2 / 3)
    assert m.neg_mse == pytest.approx(-4 / 3)
    assert m.r2 == pytest.approx(-1.0)
    (c,) = ev.regression_metrics(_scored(spark, [2, 2], [1, 2])).collect()
    assert c.r2 is None


def test_predicted_vs_true_cells(spark):
    df = _scored(spark, [0, 5, 410, 411, 15], [9.99, 10, 410, 1, 15])
    cells = {(r.true_cell, r.predicted_cell): (r["count"], r.mean_residual)
             for r in ev.predicted_vs_true(df).collect()}
    assert cells[(0, 0)][0] == 1
    assert cells[(0, 1)][0] == 1
    assert cells[(40, 40)] == (1, 0.0)
    assert (1, 1) in cells and sum(c for c, _ in cells.values()) == 4
    assert math.isclose(cells[(0, 1)][1], 5.0)
