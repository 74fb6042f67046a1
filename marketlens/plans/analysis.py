"""Feature-table analyses: profiles, encodings, splits and feature views.

Each function takes ``(spark, data_dir)`` and reads the customer feature
table built from the raw tables in ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models.encoders import FeatureEncoder, split_feature_types
from ..models.specs import SPECS, REPEAT_BUYER
from ..operators import profiling as pf
from ..operators import sampling as sm
from .features import STRING_FEATURES, CustomerFeaturePlan
from ..sources.tables import MarketTables

KEY = "customer_unique_id"
TARGETS = ("repeat_buyer", "freight_value_mean", "delivery_time_mean")


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, checkpointed: the analyses read it several times."""
    return CustomerFeaturePlan(MarketTables.load(spark, data_dir)).materialize().features().checkpoint()


def model_feature_view(spark: SparkSession, data_dir: str, spec: str = "repeat_buyer") -> DataFrame:
    """Key, the specification's features in configured order, then its target."""
    s = SPECS[spec]
    f = _features(spark, data_dir)
    split_feature_types(f.schema, list(s.features))
    return f.select(KEY, *s.features, s.target)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The repeat-buyer model's numeric features centred and divided by the
    population standard deviation over all rows (constant columns give 0)."""
    f = _features(spark, data_dir)
    numeric, _ = split_feature_types(f.schema, list(REPEAT_BUYER.features))
    model = FeatureEncoder(numericCols=numeric).fit(f)
    return f.select(KEY, *[c.alias(n) for c, n in zip(model.scaled_columns(), numeric)])


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _features(spark, data_dir)
    cols = ["weekday_mode", "payment_type_mode"]
    model = FeatureEncoder(oneHotCols=cols).fit(f)
    return f.select(KEY, *[model.one_hot(c).alias(f"{c}_onehot") for c in cols])


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _features(spark, data_dir)
    cols = ["weekday_mode", "customer_city_mode", "customer_state_mode"]
    model = FeatureEncoder(ordinalCols=cols).fit(f)
    return model.with_ordinal_codes(f.select(KEY, *cols)).select(KEY, *[f"{c}_code" for c in cols])


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per specification and person: standardised numbers then encoded text
    as one array, with the target as ``label`` (encoders fitted on all rows)."""
    f = _features(spark, data_dir)
    parts = []
    for s in SPECS.values():
        numeric, text = split_feature_types(f.schema, list(s.features))
        enc = (FeatureEncoder(numericCols=numeric, oneHotCols=text) if s.encoding == "onehot"
               else FeatureEncoder(numericCols=numeric, ordinalCols=text)).fit(f)
        df, arr = enc.feature_array(f)
        parts.append(df.select(F.lit(s.name).alias("model"), KEY, arr.alias("features"),
                               F.col(s.target).cast("double").alias("label")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def random_split(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    return sm.random_split(_features(spark, data_dir).select(KEY), KEY, test_share, seed)


def stratified_split(spark: SparkSession, data_dir: str, test_share: float = 0.2, seed: int = 42) -> DataFrame:
    f = _features(spark, data_dir).select(KEY, "repeat_buyer")
    return sm.stratified_split(f, "repeat_buyer", KEY, test_share, seed).select(KEY, "repeat_buyer", "split")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _features(spark, data_dir).select(KEY, "repeat_buyer")
    return sm.balanced_class_weights(f, "repeat_buyer").select(KEY, "repeat_buyer", "weight")


def cv_folds(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Stratified folds over the training rows of the repeat-buyer split."""
    split = stratified_split(spark, data_dir, seed=seed).filter(F.col("split") == "train")
    return sm.cv_folds(split, k, KEY, seed, label="repeat_buyer").select(KEY, "fold")


def target_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.target_summary(_features(spark, data_dir), TARGETS)


def approx_target_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.approx_quantiles(_features(spark, data_dir), TARGETS)


def target_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    return pf.histogram(_features(spark, data_dir), "delivery_time_mean", bins)


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return pf.preview(_features(spark, data_dir), KEY, 5)


def approx_median_purchase_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    plan = CustomerFeaturePlan(MarketTables.load(spark, data_dir))
    return pf.hour_lower_median(plan.summary)


def feature_target_relations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each numeric feature relates to freight value and delivery time,
    and how it differs between repeat and single buyers."""
    f = CustomerFeaturePlan(MarketTables.load(spark, data_dir)).materialize().features()
    numeric = [c for c in f.columns if c not in STRING_FEATURES]
    targets = {"freight_correlation": "freight_value_mean", "delivery_correlation": "delivery_time_mean"}
    return pf.target_relations(f, numeric, targets, "repeat_buyer")
