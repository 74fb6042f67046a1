"""Boosted regression trees for absolute error and AdaBoost.R2, fitted on Spark.

Two ensembles MLlib does not provide, written as loops of distributed tree
fits (see ``models.trees``) plus small aggregates:

* ``MedianBoostRegressor`` - gradient boosting for absolute error in the
  LAD-TreeBoost form (Friedman, 2001): start from the label median, fit each
  tree to the sign of the residual, and set every leaf to the median
  residual of its rows.  MLlib's own absolute-loss GBT starts from a
  least-squares tree and steps in fixed units, which over-fits heavy-tailed
  labels and makes quality depend on the label's unit.
* ``AdaBoostR2Regressor`` - AdaBoost.R2 (Drucker, 1997) with linear loss:
  weighted trees, reweighting by β^((1 − loss) · rate) and a weighted-median
  prediction over the trees.

The features are binned once for all rounds.  A round keeps one number per
row, its prediction or weight, beside them; the rows are checkpointed every
few rounds to bound lineage.  The fitted ensemble is a list of pipeline
stages, saved and loaded through ``PipelineModel``.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, keyword_only
from pyspark.ml import Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseVector, Vectors
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .trees import Tree, binned, binned_blocks, feature_matrix, grow, leaf_medians, places

CHECKPOINT_EVERY = 8


class TreeEnsembleModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Trees over binned ``features``: their sum ``init + rate · Σ_r value_r`` as
    ``prediction``, or, if not ``summed``, each tree's value as ``_tree<r>``."""

    borders = Param(Params._dummy(), "borders", "per feature: borders of its bins", TypeConverters.identity)
    trees = Param(Params._dummy(), "trees", "per tree: [features, last left bins, leaf values]", TypeConverters.identity)
    importances = Param(Params._dummy(), "importances", "share of split gain per feature", TypeConverters.toListFloat)
    init = Param(Params._dummy(), "init", "initial prediction (label median)", TypeConverters.toFloat)
    rate = Param(Params._dummy(), "rate", "learning rate", TypeConverters.toFloat)
    summed = Param(Params._dummy(), "summed", "whether to add up the trees", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, *, borders=None, trees=None, importances=None, init=0.0, rate=1.0, summed=True):
        super().__init__()
        self._setDefault(borders=[], trees=[], importances=[], init=0.0, rate=1.0, summed=True)
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    @classmethod
    def of(cls, trees: list[Tree], borders: list[np.ndarray], weights: list[float] | None = None, **params) -> TreeEnsembleModel:
        """The fitted trees; their shares of split gain are averaged by ``weights``."""
        shares = [t.gains / (t.gains.sum() or 1.0) for t in trees]
        total = np.average(shares, axis=0, weights=weights) if shares else np.zeros(len(borders))
        return cls(borders=[b.tolist() for b in borders], importances=(total / (total.sum() or 1.0)).tolist(),
                   trees=[[t.features.tolist(), t.bins.tolist(), t.values.tolist()] for t in trees], **params)

    def first(self, count: int) -> TreeEnsembleModel:
        """The model of the first ``count`` trees."""
        return self.copy({self.trees: self.getOrDefault(self.trees)[:count]})

    @property
    def featureImportances(self) -> DenseVector:
        return Vectors.dense(self.getOrDefault(self.importances))

    def _transform(self, df: DataFrame) -> DataFrame:
        borders = [np.array(b, float) for b in self.getOrDefault(self.borders)]
        trees = [(np.array(f, np.int64), np.array(b, np.int64), np.array(v, float)) for f, b, v in self.getOrDefault(self.trees)]
        init, rate, summed = (self.getOrDefault(p) for p in (self.init, self.rate, self.summed))

        def values(features: pa.Array):
            bins = binned(feature_matrix(features), borders)
            return (v[places(bins, f, b, len(v).bit_length() - 1)] for f, b, v in trees)

        if summed:
            @F.arrow_udf("double")
            def prediction(features: pa.Array) -> pa.Array:
                return pa.array(init + rate * sum(values(features), np.zeros(len(features))))

            return df.withColumn("prediction", prediction(vector_to_array("features")))

        @F.arrow_udf("array<double>")
        def each(features: pa.Array) -> pa.Array:
            found = np.stack(list(values(features)), axis=1)
            return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype=np.int32) * len(trees), found.ravel())

        return (df.withColumn("_trees", each(vector_to_array("features")))
                .withColumns({f"_tree{r}": F.col("_trees")[r] for r in range(len(trees))}).drop("_trees"))


class WeightedMedianCombiner(Model, DefaultParamsReadable, DefaultParamsWritable):
    """prediction = weighted median of the tree predictions (the smallest
    prediction whose cumulative tree weight reaches half the total)."""

    weights = Param(Params._dummy(), "weights", "tree weights", TypeConverters.toListFloat)
    predictionCol = Param(Params._dummy(), "predictionCol", "output column", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, weights=None, predictionCol="prediction"):
        super().__init__()
        self._setDefault(weights=[], predictionCol="prediction")
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, df: DataFrame) -> DataFrame:
        ws = self.getOrDefault(self.weights)
        pairs = F.array_sort(F.array(*[F.struct(F.col(f"_tree{r}").alias("p"), F.lit(float(w)).alias("w"))
                                       for r, w in enumerate(ws)]))
        half = F.lit(0.5 * sum(ws))
        init = F.struct(F.lit(0.0).alias("cum"), F.lit(None).cast("double").alias("ans"))
        pick = F.aggregate(pairs, init, lambda acc, x: F.struct(
            (acc["cum"] + x["w"]).alias("cum"),
            F.when(acc["ans"].isNull() & (acc["cum"] + x["w"] >= half), x["p"]).otherwise(acc["ans"]).alias("ans")))
        helpers = [f"_tree{r}" for r in range(len(ws))]
        return df.withColumn(self.getOrDefault(self.predictionCol), pick["ans"]).drop(*helpers)


def stored(blocks: RDD, done: int) -> RDD:
    """Keep the rows of a round; the next pass over them stores them."""
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    if done and done % CHECKPOINT_EVERY == 0:
        blocks.checkpoint()
    return blocks


class MedianBoostRegressor:
    """Absolute-error gradient boosting with median leaf refits."""

    def __init__(self, maxIter: int = 100, maxDepth: int = 3, stepSize: float = 0.1,
                 featureSubsetStrategy: str = "all", minInstancesPerNode: int = 1, seed: int = 42,
                 labelCol: str = "label", **_ignored):
        self.maxIter, self.maxDepth, self.stepSize = maxIter, maxDepth, stepSize
        self.featureSubsetStrategy, self.minInstancesPerNode = featureSubsetStrategy, minInstancesPerNode
        self.seed, self.labelCol = seed, labelCol

    def fit_stages(self, encoded: DataFrame) -> list:
        rows = encoded.select("features", self.labelCol).persist()
        count, init = rows.agg(F.count(F.lit(1)), F.percentile_approx(F.col(self.labelCol).cast("double"), 0.5, 100_000)).first()
        blocks, borders = binned_blocks(rows, [self.labelCol], count, self.seed)
        depth, rate = self.maxDepth, self.stepSize
        held = stored(blocks.map(lambda block: (*block, np.full(len(block[1]), init))), 0)  # bins, labels, predictions
        trees, last = [], None
        for r in range(self.maxIter):
            tree = grow(held, lambda block: (None, np.sign(block[1] - block[2])), len(borders), depth,
                        self.minInstancesPerNode, self.featureSubsetStrategy, self.seed + r)
            (last or rows).unpersist()  # the first pass of a round has stored its rows
            tree.values = leaf_medians(held, tree, lambda block: block[1] - block[2], depth)
            trees.append(tree)

            def stepped(block, features=tree.features, bins=tree.bins, steps=rate * tree.values):
                return block[0], block[1], block[2] + steps[places(block[0], features, bins, depth)]

            last, held = held, stored(held.map(stepped), r + 1)
        last.unpersist()
        return [TreeEnsembleModel.of(trees, borders, init=init, rate=rate)]


class AdaBoostR2Regressor:
    """AdaBoost.R2 with linear loss over single regression trees."""

    def __init__(self, maxIter: int = 50, maxDepth: int = 3, stepSize: float = 1.0,
                 featureSubsetStrategy: str = "all", minInstancesPerNode: int = 1, seed: int = 42,
                 labelCol: str = "label", **_ignored):
        self.maxIter, self.maxDepth, self.stepSize = maxIter, maxDepth, stepSize
        self.featureSubsetStrategy, self.minInstancesPerNode = featureSubsetStrategy, minInstancesPerNode
        self.seed, self.labelCol = seed, labelCol

    def fit_stages(self, encoded: DataFrame) -> list:
        rows = encoded.select("features", self.labelCol).persist()
        blocks, borders = binned_blocks(rows, [self.labelCol], count := rows.count(), self.seed)
        depth, rate = self.maxDepth, self.stepSize
        held = stored(blocks.map(lambda block: (*block, np.ones(len(block[1])))), 0)  # bins, labels, weights
        trees, weights, last = [], [], rows
        for r in range(self.maxIter):
            tree = grow(held, lambda block: (block[2], block[1]), len(borders), depth,
                        self.minInstancesPerNode, self.featureSubsetStrategy, self.seed + r)
            last.unpersist()  # the first pass of a round has stored its rows

            def errors(block, features=tree.features, bins=tree.bins, values=tree.values):
                return np.abs(values[places(block[0], features, bins, depth)] - block[1])

            found = held.map(lambda block: (errors(block).max(), block[2] @ errors(block), block[2].sum())).collect()
            largest, (error, total) = max(f[0] for f in found), np.sum([f[1:] for f in found], axis=0)
            loss = float(error / total / largest) if largest > 0 else 0.0
            if loss >= 0.5 and trees:
                break
            trees.append(tree)
            if loss <= 0.0 or loss >= 0.5:
                weights.append(1.0)
                break
            beta = loss / (1.0 - loss)
            weights.append(rate * math.log(1.0 / beta))

            def reweighted(block, errors=errors, beta=beta, largest=largest, scale=count / total):
                return block[0], block[1], block[2] * scale * beta ** ((1.0 - errors(block) / largest) * rate)

            last, held = held, stored(held.map(reweighted), r + 1)
        last.unpersist()
        held.unpersist()
        return [TreeEnsembleModel.of(trees, borders, weights, summed=False), WeightedMedianCombiner(weights=weights)]
