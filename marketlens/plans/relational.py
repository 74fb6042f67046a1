"""Relational jobs over a directory of raw tables.

Every function takes ``(spark, data_dir)`` - ``data_dir`` holds one
``<table>.parquet`` per raw table - and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import orders as od
from ..operators import customers as cu
from ..operators.customers import PERSON, SUMS_MEANS_COLUMNS
from ..operators.fact import fact_coordinates as _fact_coordinates
from ..operators.geo import city_spellings as _city_spellings
from ..operators.geo import locate_parties as _locate_parties
from ..operators.geo import zip_centroids as _zip_centroids
from ..sources.tables import MarketTables, read_table
from ..functions.text import strict_timestamp_ntz
from .features import CustomerFeaturePlan


def _plan(spark: SparkSession, data_dir: str) -> CustomerFeaturePlan:
    return CustomerFeaturePlan(MarketTables.load(spark, data_dir))


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "mkt_orders")


# -- orders ------------------------------------------------------------------

def delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose status is exactly 'delivered'."""
    return od.delivered_orders(_orders(spark, data_dir))


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with a value in every column, any status."""
    return od.complete_rows(_orders(spark, data_dir))


def purchase_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.purchase_calendar(_orders(spark, data_dir))


def part_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.part_of_day_table(_orders(spark, data_dir))


def purchase_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.purchase_season_table(_orders(spark, data_dir))


def preprocessed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean orders (not stored; see ``plans.staging`` for the staged job)."""
    return od.preprocessed_orders(_orders(spark, data_dir))


def delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return od.delivery_days(od.preprocessed_orders(_orders(spark, data_dir)))


def typed_review_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review creation and answer texts as zone-less timestamps."""
    r = read_table(spark, data_dir, "mkt_reviews")
    return r.select("review_id", "order_id",
                    strict_timestamp_ntz(F.col("review_creation_date")).alias("review_created"),
                    strict_timestamp_ntz(F.col("review_answer_timestamp")).alias("review_answered"))


# -- fact and geography --------------------------------------------------------

def order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).fact


def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    return _zip_centroids(read_table(spark, data_dir, "mkt_geolocation"))


def fact_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    p = _plan(spark, data_dir)
    return _fact_coordinates(p.fact, p.centroids)


def locate_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    t = MarketTables.load(spark, data_dir)
    return _locate_parties(t.customers, t.sellers, _zip_centroids(t.geolocation))


def order_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).routes


def shipping_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).distances


def customer_avg_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).avg_distance


# -- person level ----------------------------------------------------------------

def customer_order_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).tallies.select(PERSON, "order_count")


def repeat_buyer_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).order_counts()


def last_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).measures.select(PERSON, "last_purchase")


def months_inactive(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).inactivity().select(PERSON, "months_inactive")


def repeat_buyer_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which persons bought more than once, and months since their last purchase."""
    return _plan(spark, data_dir).inactivity()


def distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).tallies.select(PERSON, "distinct_product_categories")


def customer_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).tallies.select(
        PERSON, "weekday_mode", "payment_type_mode", "customer_city_mode",
        "customer_state_mode", "season_mode")


def median_purchase_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).measures.select(PERSON, "hour_median")


def customer_sums_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).measures.select(PERSON, *SUMS_MEANS_COLUMNS)


def replace_zero_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).package().select(PERSON, "product_weight_g_mean")


def package_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).package().select(
        PERSON, "product_length_cm_mean", "product_width_cm_mean", "product_height_cm_mean",
        "volume_mean")


def package_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).package().select(
        PERSON, "cost_volume", "density_mean", "cost_weight", "lh_ratio", "lw_ratio", "hw_ratio")


def customer_category_english(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).category_english()


def attach_customer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _plan(spark, data_dir).customer_metrics()


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 35-column feature table (lazy; the staged job stores it)."""
    return _plan(spark, data_dir).features()


def seller_delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: clean orders and items shipped, late share, mean delivery days."""
    from ..operators.geo import seller_delivery_performance as perf

    orders = od.preprocessed_orders(_orders(spark, data_dir))
    return perf(orders, read_table(spark, data_dir, "mkt_order_items"))


def category_revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """True item revenue, items and orders per English category and month."""
    from ..operators.fact import category_revenue_by_month as revenue

    t = MarketTables.load(spark, data_dir)
    return revenue(od.preprocessed_orders(t.orders), t.order_items, t.products, t.category_translation)


def review_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per person: reviews with valid creation and answer times, and the
    mean days (exact elapsed time) from creation to answer."""
    t = MarketTables.load(spark, data_dir)
    typed = typed_review_timestamps(spark, data_dir).filter(
        F.col("review_created").isNotNull() & F.col("review_answered").isNotNull())
    days = F.timestamp_diff("MICROSECOND", F.col("review_created"), F.col("review_answered")) / F.lit(86_400e6)
    return (typed.join(t.orders.select("order_id", "customer_id"), "order_id")
            .join(t.customers.select("customer_id", PERSON), "customer_id")
            .groupBy(PERSON).agg(F.count(F.lit(1)).alias("review_count"),
                                 F.avg(days).alias("mean_response_days")))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per first-purchase month: persons and the share buying again within
    90 and 180 days, over clean orders."""
    from ..operators.customers import cohort_retention

    t = MarketTables.load(spark, data_dir)
    return cohort_retention(od.preprocessed_orders(t.orders), t.customers)


def orders_left_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that the order fact lacks, with every reason."""
    t = MarketTables.load(spark, data_dir)
    return od.orders_left_out(t.orders, t.order_items, t.payments, t.reviews, t.products, t.customers)


def customer_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loyal and high-value persons by true spend over clean orders."""
    t = MarketTables.load(spark, data_dir)
    return cu.customer_value(od.preprocessed_orders(t.orders), t.order_items, t.customers)


def city_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One name for all spellings of a city among customers, sellers and recorded points."""
    t = MarketTables.load(spark, data_dir)
    return _city_spellings(*[table.select(F.col(f"{prefix}_state").alias("state"), F.col(f"{prefix}_city").alias("spelling"))
                             for table, prefix in ((t.customers, "customer"), (t.sellers, "seller"), (t.geolocation, "geolocation"))])
