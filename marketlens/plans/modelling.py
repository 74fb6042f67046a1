"""Model jobs over a directory of raw tables.

Every job first stores the feature table (clean orders and model input table
under a fresh shared folder), so training starts from a plain Parquet scan
with a short lineage, then trains, stores and scores as its name says.
Fitted pipelines (encoders included) are saved in a versioned model store
under the same run folder.
"""

from __future__ import annotations

from dataclasses import dataclass
from threading import Lock

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models import baselines as bl
from ..models import training as tr
from ..models import tuning as tu
from ..models.boosting import AdaBoostR2Regressor
from ..models.concurrency import in_parallel
from ..models.specs import (DELIVERY_BASELINE_FEATURES, FREIGHT_BASELINE_FEATURES, SPECS,
                            ModelSpec)
from ..models.store import ModelStore
from ..operators import evaluation as ev
from ..operators.sampling import balanced_class_weights, cv_folds
from ..sources.report_store import store_run, store_table
from ..sources.storage import fresh_dir
from ..sources.tables import MarketTables
from .staging import stage_feature_table

KEY = "customer_unique_id"
CLASSIFICATION_METRICS = ("accuracy", "precision", "recall", "f1", "specificity")
REGRESSION_METRICS = ("neg_mae", "neg_mse", "r2")


@dataclass
class Workspace:
    """One run's folder: stored features, model store and reports."""

    spark: SparkSession
    root: str
    features: DataFrame

    @property
    def models(self) -> ModelStore:
        return ModelStore(self.spark, f"{self.root}/models")

    @property
    def reports(self) -> str:
        return f"{self.root}/reports"


def workspace(spark: SparkSession, data_dir: str, purpose: str) -> Workspace:
    root = fresh_dir(spark, purpose)
    features = stage_feature_table(spark, MarketTables.load(spark, data_dir), f"{root}/stage")
    return Workspace(spark, root, features)


# -- configured models ----------------------------------------------------------

def _train_and_save(ws: Workspace, name: str) -> tr.TrainedModel:
    trained = tr.train(ws.features, SPECS[name])
    ws.models.save(trained.model, name)
    return trained


def _scored_columns(spec: ModelSpec, scored: DataFrame) -> DataFrame:
    cols = [KEY, "split", "label", "prediction"] + (["score"] if spec.task == "classification" else [])
    return scored.select(*cols)


def _training_job(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        trained = _train_and_save(workspace(spark, data_dir, f"train_{name}"), name)
        return _scored_columns(trained.spec, trained.scored)

    job.__name__ = f"{name}_training"
    job.__doc__ = (f"Train the configured {name.replace('_', ' ')} model on the feature table, "
                   "save it as a new version and return its scored train and test rows.")
    return job


repeat_buyer_training = _training_job("repeat_buyer")
freight_value_training = _training_job("freight_value")
delivery_time_training = _training_job("delivery_time")


def model_metrics(trained: tr.TrainedModel) -> DataFrame:
    """(model, split, metric, value) for one trained model."""
    sc = trained.scored
    if trained.spec.task == "classification":
        m = ev.metric_rows(ev.classification_metrics(sc), CLASSIFICATION_METRICS)
        auc = (ev.roc_auc(sc).filter(F.col("positive_class") == 1)
               .select("split", F.lit("roc_auc").alias("metric"), F.col("auc").alias("value")))
        m = m.unionByName(auc)
    else:
        m = ev.metric_rows(ev.regression_metrics(sc), REGRESSION_METRICS)
    return m.select(F.lit(trained.spec.name).alias("model"), "split", "metric", "value")


def model_scorecard(spark: SparkSession, data_dir: str, run_id: str = "scorecard") -> DataFrame:
    """Train, save and evaluate the three configured models; stores the
    confusion matrix, ROC points, predicted-against-true cells and metrics
    under the run, and returns the metrics."""
    ws = workspace(spark, data_dir, "scorecard")
    saving = Lock()  # versions are numbered one at a time

    def evaluated(name: str) -> DataFrame:
        trained = tr.train(ws.features, SPECS[name])
        with saving:
            ws.models.save(trained.model, name)
        scored = trained.scored.checkpoint()
        trained = tr.TrainedModel(trained.spec, trained.model, scored)
        if trained.spec.task == "classification":
            store_table(ev.confusion_matrix(scored), ws.reports, f"{name}_confusion_matrix", run_id)
            store_table(ev.roc_curve(scored), ws.reports, f"{name}_roc_curve", run_id)
        else:
            store_table(ev.predicted_vs_true(scored), ws.reports, f"{name}_predicted_vs_true", run_id)
        return model_metrics(trained)

    parts = in_parallel(evaluated, SPECS)
    metrics = parts[0]
    for p in parts[1:]:
        metrics = metrics.unionByName(p)
    store_run(metrics.select(F.col("model").alias("report"), "split", "metric", "value"),
              f"{ws.reports}/metrics", run_id)
    return spark.read.parquet(f"{ws.reports}/metrics").filter(F.col("run_id") == run_id) \
        .select(F.col("report").alias("model"), "split", "metric", "value")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance ranking of the three configured models."""
    ws = workspace(spark, data_dir, "importance")
    fitted = in_parallel(lambda name: tr.train(ws.features, SPECS[name]), SPECS)
    for trained in fitted:
        ws.models.save(trained.model, trained.spec.name)
    parts = [tr.feature_importance(t) for t in fitted]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def batch_score(spark: SparkSession, data_dir: str, model: str = "repeat_buyer") -> DataFrame:
    """Score every feature row with a freshly trained model: prediction and,
    for the classifier, the probability of class 1."""
    ws = workspace(spark, data_dir, "batch_score")
    trained = tr.train(ws.features, SPECS[model])
    return score_rows(trained.model, ws.features, SPECS[model])


def score_rows(model: PipelineModel, features: DataFrame, spec: ModelSpec) -> DataFrame:
    scored = tr.score(model, features, spec.task)
    if spec.task != "classification":
        scored = scored.withColumn("score", F.lit(None).cast("double"))
    return scored.select(KEY, "prediction", "score")


def saved_model_scoring(spark: SparkSession, data_dir: str, model: str = "repeat_buyer",
                        version: str | None = None) -> DataFrame:
    """Save a trained model as a new version, reload the latest (or the
    named version) and score every feature row with it."""
    ws = workspace(spark, data_dir, "saved_model")
    trained = _train_and_save(ws, model)
    loaded_version, loaded = ws.models.load(model, version)
    return (score_rows(loaded, ws.features, SPECS[model])
            .select(KEY, F.lit(loaded_version).alias("model_version"), "prediction", "score"))


# -- baselines ------------------------------------------------------------------

def _split(ws: Workspace, spec: ModelSpec) -> DataFrame:
    return tr.with_split(ws.features, spec).checkpoint()


def _fit_score(data: DataFrame, spec: ModelSpec, estimator, features=None, weight_col=None) -> DataFrame:
    train = data.filter(F.col("split") == "train")
    model = tr.fit_pipeline(train, spec, estimator, features=features, weight_col=weight_col)
    return tr.score(model, data, spec.task, keep=("split", "label"))


def _weighted_tree_scores(data: DataFrame, spec: ModelSpec) -> DataFrame:
    train = balanced_class_weights(data.filter(F.col("split") == "train"), "label")
    model = tr.fit_pipeline(train, spec, bl.tree_classifier(weightCol="weight"))
    return tr.score(model, data, spec.task, keep=("split", "label"))


def tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single class-weighted tree for repeat buyers on the model's split."""
    spec = SPECS["repeat_buyer"]
    data = _split(workspace(spark, data_dir, "tree_classifier"), spec)
    return _scored_columns(spec, _weighted_tree_scores(data, spec))


def _regression_baselines(ws: Workspace, target: str, kinds: tuple[str, ...]) -> dict[str, DataFrame]:
    spec = SPECS[target]
    data = _split(ws, spec)
    feats = FREIGHT_BASELINE_FEATURES if target == "freight_value" else DELIVERY_BASELINE_FEATURES
    ada = dict(freight_value=dict(maxIter=56), delivery_time=dict(maxIter=76))[target]
    def fit(kind: str) -> DataFrame:
        if kind == "linear":
            return _fit_score(data, spec, bl.linear_regression(), features=feats)
        if kind == "tree":
            return _fit_score(data, spec, bl.tree_regressor(), features=feats)
        if kind == "gbt":
            return _fit_score(data, spec, None)
        if kind == "adaboost":
            est = AdaBoostR2Regressor(maxDepth=6, stepSize=0.1, featureSubsetStrategy="7",
                                      minInstancesPerNode=2, seed=spec.seed, **ada)
            return _fit_score(data, spec, est, features=feats)
        raise ValueError(kind)

    return dict(zip(kinds, in_parallel(fit, kinds)))


def tree_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single regression trees for mean freight value and mean delivery days."""
    ws = workspace(spark, data_dir, "tree_regressor")
    parts = [(_regression_baselines(ws, t, ("tree",))["tree"]
              .select(F.lit(t).alias("target"), KEY, "split", "label", "prediction")) for t in ("freight_value", "delivery_time")]
    return parts[0].unionByName(parts[1])


def adaboost_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """AdaBoost.R2 over regression trees for both regression targets."""
    ws = workspace(spark, data_dir, "adaboost")
    parts = [(_regression_baselines(ws, t, ("adaboost",))["adaboost"]
              .select(F.lit(t).alias("target"), KEY, "split", "label", "prediction")) for t in ("freight_value", "delivery_time")]
    return parts[0].unionByName(parts[1])


def linear_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares freight baseline: R², negated MAE and MSE per split."""
    scored = _regression_baselines(workspace(spark, data_dir, "linear"), "freight_value", ("linear",))["linear"]
    return ev.regression_metrics(scored).select("split", "r2", "neg_mae", "neg_mse")


def _comparison(scored: dict[str, DataFrame]) -> DataFrame:
    parts = [ev.regression_metrics(df).select(F.lit(k).alias("model"), "split", "neg_mae", "neg_mse", "r2")
             for k, df in scored.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compare_freight_models(ws: Workspace) -> DataFrame:
    return _comparison(_regression_baselines(ws, "freight_value", ("linear", "tree", "gbt", "adaboost")))


def compare_delivery_models(ws: Workspace) -> DataFrame:
    return _comparison(_regression_baselines(ws, "delivery_time", ("tree", "gbt", "adaboost")))


def freight_baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear model, single tree, boosted trees and AdaBoost for mean freight value."""
    return compare_freight_models(workspace(spark, data_dir, "freight_comparison"))


def delivery_baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single tree, boosted trees and AdaBoost for mean delivery days."""
    return compare_delivery_models(workspace(spark, data_dir, "delivery_comparison"))


# -- searches -------------------------------------------------------------------

def _encoded_train_with_folds(data: DataFrame, spec: ModelSpec, k: int) -> DataFrame:
    train = data.filter(F.col("split") == "train")
    label = spec.target if spec.task == "classification" else None
    folded = cv_folds(train, k, KEY, spec.seed, label=label)
    encoder = tr.make_encoder(folded, spec.features, spec.encoding).fit(folded)
    return encoder.transform(folded).checkpoint()


def _for_feature_rows(found: tu.SearchResult, data: DataFrame, spec: ModelSpec) -> PipelineModel:
    """The best model of a search, with the encoders that turn feature rows into its input."""
    train = data.filter(F.col("split") == "train")
    return PipelineModel([tr.make_encoder(train, spec.features, spec.encoding).fit(train), found.best_model])


def _searched_tree(data: DataFrame, spec: ModelSpec) -> tuple[DataFrame, PipelineModel]:
    """The search's table, and its best tree as a model of raw feature rows."""
    found = tu.tree_grid_search(_encoded_train_with_folds(data, spec, 5))
    return found.table, _for_feature_rows(found, data, spec)


def grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 288 tree settings for repeat buyers, 5-fold accuracy; the best is
    refitted on all training rows, saved, and its metrics are stored with the run."""
    spec = SPECS["repeat_buyer"]
    ws = workspace(spark, data_dir, "grid_search")
    data = _split(ws, spec)
    table, model = _searched_tree(data, spec)
    ws.models.save(model, "repeat_buyer_tree")
    scored = tr.score(model, data, spec.task, keep=("split", "label"))
    store_table(ev.classification_metrics(scored), ws.reports, "repeat_buyer_tree_metrics", "grid_search")
    return table


def random_search(spark: SparkSession, data_dir: str, search: str = "repeat_buyer") -> DataFrame:
    """25 sampled boosted-model settings scored on 3 folds; the best is
    refitted on all training rows, saved, and its metrics are stored with the run."""
    spec = SPECS[search]
    ws = workspace(spark, data_dir, f"random_search_{search}")
    data = _split(ws, spec)
    found = tu.gbt_random_search(_encoded_train_with_folds(data, spec, 3), search)
    model = _for_feature_rows(found, data, spec)
    ws.models.save(model, f"{search}_searched")
    scored = tr.score(model, data, spec.task, keep=("split", "label"))
    metrics = ev.classification_metrics if spec.task == "classification" else ev.regression_metrics
    store_table(metrics(scored), ws.reports, f"{search}_searched_metrics", "random_search")
    return found.table


def repeat_buyer_baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted tree, grid-searched tree and boosted model on one split."""
    return compare_repeat_buyer_models(workspace(spark, data_dir, "repeat_comparison"))


def compare_repeat_buyer_models(ws: Workspace) -> DataFrame:
    spec = SPECS["repeat_buyer"]
    data = _split(ws, spec)
    scored = {"tree": _weighted_tree_scores(data, spec), "gbt": _fit_score(data, spec, None)}
    scored["grid_tree"] = tr.score(_searched_tree(data, spec)[1], data, spec.task, keep=("split", "label"))
    parts = []
    for k, sc in scored.items():
        sc = sc.checkpoint()
        m = ev.classification_metrics(sc)
        auc = ev.roc_auc(sc).filter(F.col("positive_class") == 1).select("split", F.col("auc").alias("roc_auc"))
        parts.append(m.join(auc, "split", "left").select(F.lit(k).alias("model"), "split", *CLASSIFICATION_METRICS,
                                                         "roc_auc"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
