"""The customer feature table: one row per person, 35 columns.

``CustomerFeaturePlan`` wires the operators into one lazy plan and exposes
each intermediate person-level table, so the individual feature queries and
the full table share one definition.  Catalyst sees a single DAG per query;
identical sub-plans (the order summary, the per-person aggregates) are
planned once and their shuffles reused.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import months_between_30d
from ..functions.numeric import is_finite
from ..operators import customers as cu
from ..operators.fact import order_fact, order_summary
from ..operators.geo import (customer_avg_distance, order_routes, shipping_distance,
                             zip_centroids)
from ..operators.orders import preprocessed_orders
from ..sources.tables import MarketTables

PERSON = cu.PERSON

#: The feature table's columns, in order.
FEATURE_COLUMNS = (
    "customer_unique_id", "weekday_mode", "hour_median", "price_sum", "price_mean",
    "freight_value_mean", "payment_type_mode", "payment_installments_mean",
    "payment_value_sum", "payment_value_mean", "review_score_mean", "product_photos_qty_mean",
    "product_weight_g_mean", "product_length_cm_mean", "product_height_cm_mean",
    "product_width_cm_mean", "customer_city_mode", "customer_state_mode",
    "geolocation_lat_mean", "geolocation_lng_mean", "season_mode", "delivery_time_mean",
    "product_category_name_english", "order_count", "repeat_buyer",
    "distinct_product_categories", "months_inactive", "avg_distance_km", "volume_mean",
    "cost_volume", "density_mean", "cost_weight", "lh_ratio", "lw_ratio", "hw_ratio")

STRING_FEATURES = ("customer_unique_id", "weekday_mode", "payment_type_mode", "customer_city_mode",
                   "customer_state_mode", "season_mode", "product_category_name_english")
LONG_FEATURES = ("order_count", "repeat_buyer", "distinct_product_categories", "months_inactive")
DOUBLE_FEATURES = tuple(c for c in FEATURE_COLUMNS if c not in STRING_FEATURES + LONG_FEATURES)


class CustomerFeaturePlan:
    """Lazy person-level tables over one set of raw tables.

    ``clean_orders`` defaults to ``preprocessed_orders(tables.orders)``; pass
    a stored copy to start from the staged table instead.
    """

    def __init__(self, tables: MarketTables, clean_orders: DataFrame | None = None,
                 anchor=None):
        self.tables = tables
        self.clean_orders = clean_orders if clean_orders is not None else preprocessed_orders(tables.orders)
        #: The latest purchase of the whole fact; computed from these tables
        #: unless given (incremental updates pass the global value).
        self.anchor = anchor

    def materialize(self) -> "CustomerFeaturePlan":
        """Checkpoint the order summary and the person measures, which the
        feature table reads several times (measures, tallies, the anchor)."""
        self.summary = self.summary.checkpoint()
        self.measures = self.measures.checkpoint()
        return self

    def fact_anchor(self):
        return self.anchor if self.anchor is not None else cu.fact_anchor(self.measures)

    @cached_property
    def centroids(self) -> DataFrame:
        return zip_centroids(self.tables.geolocation)

    @cached_property
    def fact(self) -> DataFrame:
        t = self.tables
        return order_fact(self.clean_orders, t.order_items, t.payments, t.reviews, t.products,
                          t.customers)

    @cached_property
    def summary(self) -> DataFrame:
        t = self.tables
        return order_summary(self.clean_orders, t.order_items, t.payments, t.reviews, t.products,
                             t.customers, self.centroids)

    @cached_property
    def measures(self) -> DataFrame:
        return cu.person_measures(self.summary)

    @cached_property
    def tallies(self) -> DataFrame:
        return cu.person_tallies(self.summary)

    @cached_property
    def routes(self) -> DataFrame:
        t = self.tables
        return order_routes(self.clean_orders, t.customers, t.order_items, t.sellers, self.centroids)

    @cached_property
    def distances(self) -> DataFrame:
        return shipping_distance(self.routes)

    @cached_property
    def avg_distance(self) -> DataFrame:
        return customer_avg_distance(self.distances)

    # -- person-level views -------------------------------------------------

    def order_counts(self) -> DataFrame:
        return self.tallies.select(PERSON, "order_count",
                                   cu.repeat_flag(F.col("order_count")).alias("repeat_buyer"))

    def inactivity(self) -> DataFrame:
        """order_count, repeat_buyer, last_purchase and months_inactive."""
        m = self.measures.select(PERSON, "last_purchase").withColumn(
            "months_inactive", months_between_30d(self.fact_anchor(), F.col("last_purchase")))
        return (self.order_counts().join(m, PERSON)
                .select(PERSON, "order_count", "repeat_buyer", "last_purchase", "months_inactive"))

    def modes(self) -> DataFrame:
        return self.tallies.select(PERSON, *cu.MODE_COLUMNS)

    def category_english(self) -> DataFrame:
        return cu.translate_category(self.tallies.select(PERSON, "product_category_name_mode"),
                                     self.tables.category_translation)

    def package(self) -> DataFrame:
        """Dimension means, replaced weight, volume and the six ratios."""
        m = self.measures
        length, width, height = (F.col("product_length_cm_mean"), F.col("product_width_cm_mean"),
                                 F.col("product_height_cm_mean"))
        weight = cu.replace_zero_weight(F.col("product_weight_g_mean"))
        volume = cu.package_volume(length, width, height)
        base = m.select(PERSON, "price_mean", "product_length_cm_mean", "product_width_cm_mean",
                        "product_height_cm_mean", weight.alias("product_weight_g_mean"),
                        volume.alias("volume_mean"))
        return base.withColumns(cu.package_ratios(
            F.col("price_mean"), F.col("product_weight_g_mean"), F.col("volume_mean"),
            length, height, width))

    def customer_metrics(self) -> DataFrame:
        """order_count, repeat_buyer, distinct categories, months inactive and
        average distance, one row per person of the fact."""
        inact = self.measures.select(PERSON, "last_purchase").withColumn(
            "months_inactive", months_between_30d(self.fact_anchor(), F.col("last_purchase")))
        return (self.tallies.select(PERSON, "order_count", "distinct_product_categories")
                .join(inact, PERSON)
                .join(self.avg_distance, PERSON, "left")
                .select(PERSON, "order_count", cu.repeat_flag(F.col("order_count")).alias("repeat_buyer"),
                        "distinct_product_categories", "months_inactive", "avg_distance_km"))

    def unfiltered_features(self) -> DataFrame:
        """All 35 columns for every person of the fact, before the null filter."""
        joined = self.measures.join(self.tallies, PERSON).join(self.avg_distance, PERSON, "left")
        return with_derived_features(joined, self.fact_anchor(), self.tables.category_translation).select(*FEATURE_COLUMNS)

    def features(self) -> DataFrame:
        """The model input table: persons with a value in all 35 columns."""
        return self.unfiltered_features().filter(complete_feature_row())


def with_derived_features(person: DataFrame, anchor: Column, translation: DataFrame) -> DataFrame:
    """Add what follows from a person's own measures, tallies and distance:
    the package columns, recency to ``anchor``, the repeat flag and the
    English category."""
    length, width, height = (F.col("product_length_cm_mean"), F.col("product_width_cm_mean"),
                             F.col("product_height_cm_mean"))
    person = (person.withColumn("product_weight_g_mean", cu.replace_zero_weight(F.col("product_weight_g_mean")))
              .withColumns({"volume_mean": cu.package_volume(length, width, height),
                            "months_inactive": months_between_30d(anchor, F.col("last_purchase")),
                            "repeat_buyer": cu.repeat_flag(F.col("order_count"))}))
    person = person.withColumns(cu.package_ratios(
        F.col("price_mean"), F.col("product_weight_g_mean"), F.col("volume_mean"), length, height, width))
    return cu.translate_category(person, translation)


def complete_feature_row():
    """True when all 35 feature columns hold a value (doubles finite)."""
    keep = [F.col(c).isNotNull() for c in STRING_FEATURES + LONG_FEATURES]
    keep += [is_finite(F.col(c)) for c in DOUBLE_FEATURES]
    cond = keep[0]
    for k in keep[1:]:
        cond = cond & k
    return cond


def customer_features(tables: MarketTables, clean_orders: DataFrame | None = None) -> DataFrame:
    """The 35-column feature table, one row per person."""
    return CustomerFeaturePlan(tables, clean_orders).features()
