"""Model specifications: features, target, task, encoding and settings.

The three configured models and the parameters of their boosted trees.
``features`` keeps the configured order; numbers enter the feature vector
first (in that order, standardised), text second (one-hot for the
classifier, ordinal codes for the regressors).
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ModelSpec:
    name: str
    target: str
    features: tuple[str, ...]
    task: str                      # 'classification' or 'regression'
    encoding: str                  # 'onehot' or 'ordinal'
    split: str                     # 'stratified' or 'random'
    gbt: dict = field(default_factory=dict)
    test_share: float = 0.2
    seed: int = 42


REPEAT_BUYER = ModelSpec(
    name="repeat_buyer", target="repeat_buyer",
    features=("weekday_mode", "hour_median", "price_sum", "price_mean", "payment_type_mode",
              "payment_installments_mean", "payment_value_sum", "payment_value_mean",
              "review_score_mean", "product_photos_qty_mean", "delivery_time_mean",
              "distinct_product_categories"),
    task="classification", encoding="onehot", split="stratified",
    gbt=dict(maxIter=66, maxDepth=6, stepSize=0.25, featureSubsetStrategy="8",
             minInstancesPerNode=3))

FREIGHT_VALUE = ModelSpec(
    name="freight_value", target="freight_value_mean",
    features=("weekday_mode", "season_mode", "price_mean", "price_sum", "geolocation_lat_mean",
              "geolocation_lng_mean", "product_weight_g_mean", "volume_mean", "delivery_time_mean"),
    task="regression", encoding="ordinal", split="random",
    gbt=dict(maxIter=86, maxDepth=8, stepSize=0.22, featureSubsetStrategy="7",
             minInstancesPerNode=3, lossType="absolute"))

DELIVERY_TIME = ModelSpec(
    name="delivery_time", target="delivery_time_mean",
    features=("weekday_mode", "customer_city_mode", "customer_state_mode", "hour_median",
              "price_mean", "freight_value_mean", "product_weight_g_mean", "geolocation_lat_mean",
              "geolocation_lng_mean", "avg_distance_km"),
    task="regression", encoding="ordinal", split="random",
    gbt=dict(maxIter=50, maxDepth=5, stepSize=0.3, featureSubsetStrategy="3",
             minInstancesPerNode=2, lossType="absolute"))

SPECS: dict[str, ModelSpec] = {s.name: s for s in (REPEAT_BUYER, FREIGHT_VALUE, DELIVERY_TIME)}

#: Baseline feature sets of the model study (single trees, linear model).
FREIGHT_BASELINE_FEATURES = (
    "hour_median", "price_mean", "geolocation_lat_mean", "avg_distance_km", "geolocation_lng_mean",
    "product_weight_g_mean", "product_length_cm_mean", "product_height_cm_mean",
    "product_width_cm_mean", "volume_mean", "delivery_time_mean")

DELIVERY_BASELINE_FEATURES = (
    "weekday_mode", "hour_median", "price_mean", "freight_value_mean", "product_weight_g_mean",
    "product_length_cm_mean", "product_height_cm_mean", "product_width_cm_mean",
    "customer_city_mode", "customer_state_mode", "geolocation_lat_mean", "geolocation_lng_mean",
    "season_mode", "avg_distance_km", "volume_mean")
