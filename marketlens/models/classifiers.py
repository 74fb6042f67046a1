"""Boosted trees and single trees for two classes, many settings fitted together.

The trees are those of MLlib's ``GBTClassifier``: the first is fitted to the
labels as -1 and 1, every further one to the negative gradient of the logistic
loss.  A parameter search fits the same rows again and again, and each tree
level of each fit is a Spark job of its own there.  Here the features are binned
once, and one pass over the rows serves that level of all settings and folds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Model, PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .boosting import TreeEnsembleModel, stored
from .trees import Tree, TreeSetting, binned_blocks, grow_together, places


class MarginClassifierModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Turns the margin in ``prediction`` into ``probability`` and the class 0 or 1.

    The margin is half the log odds of class 1 or, if not ``logistic``, the
    share of class 1 less that of class 0."""

    logistic = Param(Params._dummy(), "logistic", "whether margins are log odds", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, logistic=True):
        super().__init__()
        self._setDefault(logistic=True)
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        margin = F.col("prediction")
        one = 1 / (1 + F.exp(-2 * margin)) if self.getOrDefault(self.logistic) else (1 + margin) / 2
        return df.withColumns({"probability": array_to_vector(F.array(1 - one, one)),
                               "prediction": (margin > 0).cast("double")})


@dataclass(frozen=True)
class BoostSetting:
    tree: TreeSetting
    rounds: int = 1
    rate: float = 1.0
    held_out: int | None = None  # the fold from which nothing is learned


@dataclass
class FittedTrees:
    rounds: list[list[Tree]]  # per round: the tree cut to depth 1, 2 and so on
    rate: float
    borders: list[np.ndarray]

    def stages(self, logistic: bool = True) -> list:
        """The model of all rounds as pipeline stages."""
        weights = [1.0] + [self.rate] * (len(self.rounds) - 1)
        trees = [Tree(t.features, t.bins, t.gains, w * t.values) for (*_, t), w in zip(self.rounds, weights)]
        return [TreeEnsembleModel.of(trees, self.borders, weights), MarginClassifierModel(logistic=logistic)]


def fit_together(encoded: DataFrame, settings: list[BoostSetting], label: str = "label", fold: str = "fold") -> list[FittedTrees]:
    """Fit every setting to ``features`` and the 0 or 1 in ``label``, leaving out the rows of its own fold."""
    numbers = [label] + [fold] * any(s.held_out is not None for s in settings)
    rows = encoded.select("features", *numbers).persist()
    blocks, borders = binned_blocks(rows, numbers, rows.count(), settings[0].tree.seed, len(settings))
    held = stored(blocks.map(lambda block: (*block, np.zeros((len(settings), len(block[1])), np.float32))), 0)
    fitted, last = [FittedTrees([], s.rate, borders) for s in settings], rows
    for r in range(rounds := max(s.rounds for s in settings)):
        def learned(block, i, first=r == 0):
            bins, labels, margins = block[0], block[1], block[-1][i]
            if settings[i].held_out is not None:
                kept = np.flatnonzero(block[2] != settings[i].held_out)
                bins, labels, margins = bins.take(kept, axis=0), labels.take(kept), margins.take(kept)
            sign = 2 * labels - 1
            return bins, sign if first else 4 * sign / (1 + np.exp(2 * sign * margins))

        grown = grow_together(held, learned, len(borders), {i: s.tree for i, s in enumerate(settings) if s.rounds > r}, r)
        last.unpersist()  # the first pass of a round has stored its rows
        for i, trees in grown.items():
            fitted[i].rounds.append(trees)
        steps = {i: (trees[-1].features, trees[-1].bins, trees[-1].values * (settings[i].rate if r else 1.0), len(trees))
                 for i, trees in grown.items()}

        def stepped(block, steps=steps):
            margins = block[-1].copy()
            for i, (features, bins, values, depth) in steps.items():
                margins[i] += values[places(block[0], features, bins, depth)]
            return *block[:-1], margins

        last = held
        if r + 1 < rounds:
            held = stored(held.map(stepped), r + 1)
    last.unpersist()
    return fitted


class BoostedClassifier:
    """Gradient-boosted trees for the logistic loss."""

    def __init__(self, maxIter: int = 20, maxDepth: int = 5, stepSize: float = 0.1, featureSubsetStrategy: str = "all",
                 minInstancesPerNode: int = 1, seed: int = 42, labelCol: str = "label"):
        self.setting = BoostSetting(TreeSetting(maxDepth, featureSubsetStrategy, minInstancesPerNode, seed), maxIter, stepSize)
        self.labelCol = labelCol

    def fit_stages(self, encoded: DataFrame) -> list:
        return fit_together(encoded, [self.setting], self.labelCol)[0].stages()

    def fit(self, encoded: DataFrame) -> PipelineModel:
        return PipelineModel(self.fit_stages(encoded))
