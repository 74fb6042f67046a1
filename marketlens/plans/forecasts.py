"""Forecasts from what is known at the time: second purchases, freight and delivery.

The repeat-buyer model of the feature table describes past behaviour, because
its features count the very orders that its label counts.  The models here
see only what a shop knows when it needs the answer.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.calendar import elapsed_days
from ..functions.geo import haversine_km
from ..functions.numeric import is_finite, nan_to_null, safe_ratio
from ..models import training as tr
from ..models.boosting import MedianBoostRegressor
from ..models.concurrency import in_parallel
from ..models.specs import REPEAT_BUYER, ModelSpec
from ..models.store import ModelStore
from ..operators import customers as cu
from ..operators.fact import order_summary
from ..operators.geo import customer_coordinates, seller_coordinates, zip_centroids
from ..operators.orders import preprocessed_orders
from ..operators.sampling import time_split
from ..sources.storage import fresh_dir
from ..sources.tables import MarketTables
from .snapshots import next_month, until_next

PERSON = cu.PERSON
FIRST_ORDER = replace(REPEAT_BUYER, name="repeat_buyer_forecast", target="bought_again")
FIRST_ORDER_COLUMNS = (
    "weekday_mode", "payment_type_mode", "hour_median", "price_sum", "price_mean", "payment_installments_mean",
    "payment_value_sum", "payment_value_mean", "review_score_mean", "product_photos_qty_mean", "delivery_time_mean",
    "distinct_product_categories")


def first_order_features(tables: MarketTables) -> DataFrame:
    """Every person's first order in the order fact, the repeat-buyer features
    over that order alone, and whether they ``bought_again``.

    Persons are cut to their first order, a partial minimum, before anything
    is measured.  Persons without a value in every feature are left out.
    """
    nowhere = tables.orders.sparkSession.createDataFrame(
        [], "geolocation_zip_code_prefix bigint, geolocation_lat double, geolocation_lng double")
    summary = order_summary(preprocessed_orders(tables.orders), tables.order_items, tables.payments, tables.reviews,
                            tables.products, tables.customers, nowhere).checkpoint()
    persons = summary.where(F.col(PERSON).isNotNull()).groupBy(PERSON).agg(
        F.min(F.struct("order_purchase_timestamp", "order_id"))["order_id"].alias("first_order_id"),
        (F.min("order_id") < F.max("order_id")).cast("int").alias("bought_again"))
    first = summary.join(persons.select(PERSON, F.col("first_order_id").alias("order_id")), [PERSON, "order_id"], "left_semi")
    features = cu.person_measures(first).join(cu.person_tallies(first), PERSON).join(persons, PERSON)
    types = dict(features.dtypes)
    complete = [is_finite(F.col(c)) if types[c] == "double" else F.col(c).isNotNull() for c in FIRST_ORDER_COLUMNS]
    return features.select(PERSON, "first_order_id", "bought_again", *FIRST_ORDER_COLUMNS).where(
        F.forall(F.array(*complete), lambda ok: ok))


def repeat_buyer_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on first orders who will buy again; save the model and score everybody."""
    data = tr.with_split(first_order_features(MarketTables.load(spark, data_dir)), FIRST_ORDER).checkpoint()
    model = tr.fit_pipeline(data.where("split = 'train'"), FIRST_ORDER)
    ModelStore(spark, f"{fresh_dir(spark, FIRST_ORDER.name)}/models").save(model, FIRST_ORDER.name)
    return tr.score(model, data, FIRST_ORDER.task, keep=("first_order_id", "split", "label", *FIRST_ORDER_COLUMNS))


# -- freight and delivery at checkout ----------------------------------------------

CHECKOUT_FEATURES = (
    "items", "price", "weight_g", "volume_cm3", "distance_km", "purchase_hour", "purchase_day", "purchase_month",
    "promised_days", "customer_lat", "customer_lng", "lane_freight", "lane_days", "seller_freight", "seller_days")
CHECKOUT_MODELS = {
    target: ModelSpec(name=f"checkout_{target}", target=target, features=CHECKOUT_FEATURES, task="regression", encoding="ordinal",
                      split="time", gbt=dict(maxIter=20, maxDepth=5, stepSize=0.3, featureSubsetStrategy="all", minInstancesPerNode=5))
    for target in ("freight", "delivery_days")}


def checkout_orders(tables: MarketTables) -> DataFrame:
    """Clean orders that have an item, with what the shop knows at checkout.

    Unknown products, customers or places leave nulls.  The seller of the
    dearest item stands for orders with several sellers.
    """
    centroids = zip_centroids(tables.geolocation)
    products = tables.products.select("product_id", F.col("product_weight_g").alias("weight"), (
        F.col("product_length_cm") * F.col("product_height_cm") * F.col("product_width_cm")).alias("volume"))
    dearest = F.struct("price", "seller_id")
    baskets = (tables.order_items.join(products, "product_id", "left").groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum("price").alias("price"), F.sum("freight_value").alias("freight"),
        F.sum(nan_to_null(F.col("weight"))).alias("weight_g"), F.sum(nan_to_null(F.col("volume"))).alias("volume_cm3"),
        F.max(dearest)["seller_id"].alias("seller_id")))
    sellers = (seller_coordinates(tables.sellers, centroids).drop("seller_zip_code_prefix")
               .join(tables.sellers.select("seller_id", "seller_state"), "seller_id"))
    customers = (customer_coordinates(tables.customers, centroids).select("customer_id", "customer_lat", "customer_lng")
                 .join(tables.customers.select("customer_id", "customer_state"), "customer_id"))
    bought = F.col("order_purchase_timestamp")
    return (preprocessed_orders(tables.orders).join(baskets, "order_id").join(customers, "customer_id", "left")
            .join(sellers, "seller_id", "left").select(
                "order_id", "order_purchase_timestamp", "order_delivered_customer_date", "seller_id", "items", "price", "freight",
                "weight_g", "volume_cm3", "customer_lat", "customer_lng",
                F.concat_ws(">", "seller_state", "customer_state").alias("lane"),
                haversine_km(F.col("customer_lat"), F.col("customer_lng"), F.col("seller_lat"), F.col("seller_lng")).alias("distance_km"),
                F.hour(bought).alias("purchase_hour"), F.dayofweek(bought).alias("purchase_day"), F.month(bought).alias("purchase_month"),
                elapsed_days("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
                elapsed_days("order_purchase_timestamp", "order_estimated_delivery_date").alias("promised_days")))


def past_means(train: DataFrame, key: str, last: Column, names: dict[str, tuple[str, str]]) -> list[DataFrame]:
    """Mean of each target per ``key`` and month over the orders whose value was known when the month began.

    ``names`` maps each result to its target and the time from which that is
    known.  Months are added up once each and totalled in order.
    """
    found = []
    for name, (target, known_at) in names.items():
        so_far = Window.partitionBy(key).orderBy("known")
        totals = (train.where(F.col(key).isNotNull()).groupBy(key, next_month(F.col(known_at)).alias("known"))
                  .agg(F.sum(target).alias("total"), F.count(target).alias("orders"))
                  .select(key, "known", safe_ratio(F.sum("total").over(so_far), F.sum("orders").over(so_far)).alias(name)))
        found.append(until_next(totals.where(F.col("known") <= last), [key], last).withColumnRenamed("snapshot", "month"))
    return found


def checkout_table(tables: MarketTables) -> DataFrame:
    """``checkout_orders`` split by time, with past means of lanes and sellers from train orders only; -1 where unknown."""
    orders = time_split(checkout_orders(tables), "order_purchase_timestamp", "order_id").checkpoint()
    data = orders.withColumn("month", F.trunc("order_purchase_timestamp", "month"))
    last, train = data.agg(F.max("month")).scalar(), orders.where("split = 'train'")
    for key, name in (("lane", "lane"), ("seller_id", "seller")):
        for means in past_means(train, key, last, {f"{name}_freight": ("freight", "order_purchase_timestamp"),
                                                   f"{name}_days": ("delivery_days", "order_delivered_customer_date")}):
            data = data.join(means, [key, "month"], "left")
    return data.withColumns({c: F.coalesce(nan_to_null(F.col(c).cast("double")), F.lit(-1.0)) for c in CHECKOUT_FEATURES
                             if c != "promised_days"})


def estimate_checkout(data: DataFrame, models: ModelStore) -> DataFrame:
    """Fit both models on the train orders of a ``checkout_table``, save them and estimate every order."""
    def fit(spec: ModelSpec):
        train = data.where("split = 'train'").withColumn("label", F.col(spec.target).cast("double"))
        return tr.fit_pipeline(train, spec, MedianBoostRegressor(seed=spec.seed, **spec.gbt))

    found = data
    for (target, spec), model in zip(CHECKOUT_MODELS.items(), in_parallel(fit, CHECKOUT_MODELS.values())):
        models.save(model, spec.name)
        found = model.transform(found).withColumnRenamed("prediction", f"{target}_estimate").drop("features")
    return found.select("order_id", "split", "freight", "freight_estimate", "delivery_days",
                        F.col("delivery_days_estimate").alias("days_estimate"), "promised_days")


def checkout_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Freight and delivery days of every order as estimated at checkout, beside what came and what was promised."""
    data = checkout_table(MarketTables.load(spark, data_dir)).checkpoint()
    return estimate_checkout(data, ModelStore(spark, f"{fresh_dir(spark, 'checkout')}/models"))
