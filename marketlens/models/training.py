"""Fit, score and persist the configured models.

``train`` assigns the split (stratified for the classifier, random for the
regressors), fits the encoders and the estimator on the training rows only,
and returns one ``PipelineModel`` - encoders, estimator and, for absolute-
loss regressors, the label rescaler - together with the scored rows.

The classifier boosts trees for the logistic loss.  The absolute-error
regressors use median-refit boosting, whose predictions scale with the
label's unit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.sampling import random_split, stratified_split
from .boosting import MedianBoostRegressor
from .classifiers import BoostedClassifier
from .encoders import FeatureEncoder, FeatureEncoderModel, split_feature_types
from .specs import ModelSpec

KEY = "customer_unique_id"


@dataclass
class TrainedModel:
    spec: ModelSpec
    model: PipelineModel
    scored: DataFrame

    @property
    def encoder(self) -> FeatureEncoderModel:
        return self.model.stages[0]

    @property
    def feature_names(self) -> list[str]:
        return self.encoder.feature_names()


def make_encoder(df: DataFrame, features: tuple[str, ...] | list[str], encoding: str) -> FeatureEncoder:
    numeric, text = split_feature_types(df.schema, list(features))
    if encoding == "onehot":
        return FeatureEncoder(numericCols=numeric, oneHotCols=text, ordinalCols=[])
    return FeatureEncoder(numericCols=numeric, oneHotCols=[], ordinalCols=text)


def with_split(df: DataFrame, spec: ModelSpec) -> DataFrame:
    """Add ``split`` as the specification prescribes, and ``label`` as double."""
    df = df.withColumn("label", F.col(spec.target).cast("double"))
    if spec.split == "stratified":
        return stratified_split(df, spec.target, KEY, spec.test_share, spec.seed)
    return random_split(df, KEY, spec.test_share, spec.seed)


def default_estimator(spec: ModelSpec, **overrides):
    """Boosted trees with logistic loss for the classifier (see
    ``models.classifiers``); median-refit boosting for the absolute-error
    regressors (see ``models.boosting``)."""
    params = {**spec.gbt, **overrides}
    if spec.task == "classification":
        return BoostedClassifier(seed=spec.seed, **params)
    params.pop("lossType", None)
    return MedianBoostRegressor(seed=spec.seed, **params)


def fit_pipeline(train: DataFrame, spec: ModelSpec, estimator=None,
                 features: tuple[str, ...] | None = None, weight_col: str | None = None) -> PipelineModel:
    """Fit encoders and estimator on ``train`` (which has ``label``); the
    result scores raw feature rows."""
    encoder = make_encoder(train, features or spec.features, spec.encoding).fit(train)
    encoded = encoder.transform(train)
    est = estimator if estimator is not None else default_estimator(spec)
    if hasattr(est, "fit_stages"):
        return PipelineModel([encoder, *est.fit_stages(encoded)])
    if weight_col is not None:
        est = est.copy({est.getParam("weightCol"): weight_col})
    return PipelineModel([encoder, est.fit(encoded)])


def score(model: PipelineModel, df: DataFrame, task: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Score rows: ``prediction`` and, for classifiers, ``score`` = P(class 1)."""
    out = model.transform(df)
    cols = [F.col(KEY), *[F.col(c) for c in keep], F.col("prediction").cast("double").alias("prediction")]
    if task == "classification":
        cols.append(vector_to_array(F.col("probability"))[1].alias("score"))
    return out.select(*cols)


def train(features_df: DataFrame, spec: ModelSpec, estimator=None) -> TrainedModel:
    """Split, fit on the training rows and score every row."""
    data = with_split(features_df, spec).checkpoint()
    model = fit_pipeline(data.filter(F.col("split") == "train"), spec, estimator)
    scored = score(model, data, spec.task, keep=("split", "label"))
    return TrainedModel(spec, model, scored)


def tree_importances(model: PipelineModel) -> list[float]:
    """Share of split gain per feature vector element, summing to 1."""
    trees = next(s for s in model.stages[1:] if hasattr(s, "featureImportances"))
    return trees.featureImportances.toArray().tolist()


def feature_importance(trained: TrainedModel) -> DataFrame:
    """Features ranked by their share of the model's split gain (rank 1 for
    the largest, ties in vector order), named from the assembled vector."""
    spark = trained.scored.sparkSession
    imp = tree_importances(trained.model)
    names = trained.feature_names
    rows = sorted(((n, float(v), i) for i, (n, v) in enumerate(zip(names, imp))), key=lambda r: (-r[1], r[2]))
    return spark.createDataFrame(
        [(trained.spec.name, n, v, rank) for rank, (n, v, _) in enumerate(rows, start=1)],
        "model string, feature string, importance double, rank int")
