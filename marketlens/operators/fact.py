"""The order fact and its exact per-order compression.

The order fact joins each clean order with its items, payments and reviews
(and the items' products and the order's customer).  It multiplies:  an order
with 2 items, 1 payment and 2 reviews gives 4 fact rows, and the customer
features are sums, means, modes and medians over those rows.

``order_fact`` returns the fact row by row.  ``order_summary`` returns the
same information with one row per (clean order row x customer row): each
child table is aggregated per ``order_id`` first - row count, per-column sum
and non-null count - so a fact-level sum of an item column is the order's
item sum times (payments x reviews), and so on.  The fan-out is never
materialised, the three child joins are 1:1 on ``order_id`` and the person
level aggregation reads one row per order.  The values the modes need
(payment types, categories) ride along per order as small arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import elapsed_days, season
from ..functions.numeric import nan_to_null

ITEM_MEASURES = ("price", "freight_value")
PRODUCT_MEASURES = ("product_photos_qty", "product_weight_g", "product_length_cm",
                    "product_height_cm", "product_width_cm")
PAYMENT_MEASURES = ("payment_installments", "payment_value")
REVIEW_MEASURES = ("review_score",)

FACT_COLUMNS = (
    "order_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city",
    "customer_state", "order_purchase_timestamp", "order_delivered_customer_date",
    "weekday", "hour", "month", "price", "freight_value", "payment_type",
    "payment_installments", "payment_value", "review_score", "product_category_name",
    "product_photos_qty", "product_weight_g", "product_length_cm", "product_height_cm",
    "product_width_cm")


def _clean_doubles(df: DataFrame, cols: tuple[str, ...]) -> DataFrame:
    return df.withColumns({c: nan_to_null(F.col(c)) for c in cols})


def item_rows(items: DataFrame, products: DataFrame) -> DataFrame:
    """Items inner-joined with their product (items without one vanish)."""
    it = _clean_doubles(items.select("order_id", "product_id", *ITEM_MEASURES), ITEM_MEASURES)
    pr = _clean_doubles(products.select("product_id", "product_category_name", *PRODUCT_MEASURES),
                        PRODUCT_MEASURES)
    return it.join(pr, "product_id")


def order_fact(clean_orders: DataFrame, items: DataFrame, payments: DataFrame,
               reviews: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """The row-level order fact: every combination of a clean order, one
    item, one payment, one review, its product and its customer."""
    orders = clean_orders.select("order_id", "customer_id", "order_purchase_timestamp",
                                 "order_delivered_customer_date", "weekday", "hour", "month")
    pay = payments.select("order_id", "payment_type", "payment_installments",
                          nan_to_null(F.col("payment_value")).alias("payment_value"))
    rev = reviews.select("order_id", "review_score")
    cust = customers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                            "customer_city", "customer_state")
    return (orders.join(item_rows(items, products), "order_id")
            .join(pay, "order_id")
            .join(rev, "order_id")
            .join(cust, "customer_id")
            .select(*FACT_COLUMNS))


def fact_coordinates(fact: DataFrame, centroids: DataFrame) -> DataFrame:
    """Every fact row with the centroid of the customer's zip prefix."""
    c = centroids.select(F.col("geolocation_zip_code_prefix").alias("_zip"),
                         "geolocation_lat", "geolocation_lng")
    return (fact.join(c, fact["customer_zip_code_prefix"] == c["_zip"], "left")
            .select("order_id", "customer_unique_id", "customer_zip_code_prefix",
                    "geolocation_lat", "geolocation_lng"))


def _sum_count(cols: tuple[str, ...]) -> list:
    out = []
    for c in cols:
        out.append(F.sum(F.col(c).cast("double")).alias(f"{c}__sum"))
        out.append(F.count(c).alias(f"{c}__n"))
    return out


def order_summary(clean_orders: DataFrame, items: DataFrame, payments: DataFrame,
                  reviews: DataFrame, products: DataFrame, customers: DataFrame,
                  centroids: DataFrame, order_columns: tuple[str, ...] = (),
                  review_groups: tuple[str, ...] = ()) -> DataFrame:
    """One row per clean order row and matching customer row that reaches
    the fact, with the multiplicities that reproduce the fact exactly.

    Columns: order and customer attributes, ``n_items``, ``n_payments``,
    ``n_reviews``, ``<measure>__sum`` and ``<measure>__n`` for every item,
    product, payment and review measure, the customer zip centroid, the
    delivery days, and the order's non-null ``payment_types`` and
    ``categories`` (one entry per payment or item row; a single order's
    rows, so small).
    ``fact_rows`` = n_items x n_payments x n_reviews is the number of fact
    rows the order contributes.

    ``order_columns`` are kept from the clean orders.  With ``review_groups``,
    columns of the reviews, an order has one row for each of its groups; every
    fact row has one review, so the rows still add up to the whole fact.
    """
    rows = item_rows(items, products)
    per_items = rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_items"), *_sum_count(ITEM_MEASURES + PRODUCT_MEASURES),
        F.collect_list("product_category_name").alias("categories"))
    pay = payments.withColumn("payment_value", nan_to_null(F.col("payment_value")))
    per_pay = pay.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("n_payments"), *_sum_count(PAYMENT_MEASURES),
        F.collect_list("payment_type").alias("payment_types"))
    per_rev = reviews.groupBy("order_id", *review_groups).agg(F.count(F.lit(1)).alias("n_reviews"),
                                                              *_sum_count(REVIEW_MEASURES))

    c = centroids.select(F.col("geolocation_zip_code_prefix").alias("_zip"),
                         "geolocation_lat", "geolocation_lng")
    cust = customers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix",
                            "customer_city", "customer_state")
    cust = cust.join(c, cust["customer_zip_code_prefix"] == c["_zip"], "left").drop("_zip")

    orders = clean_orders.select(
        "order_id", "customer_id", "order_purchase_timestamp", "weekday", "hour", "month",
        elapsed_days("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"),
        *order_columns)
    return (orders
            .join(per_items, "order_id")
            .join(per_pay, "order_id")
            .join(per_rev, "order_id")
            .join(cust, "customer_id")
            .withColumn("season", season(F.col("month")))
            .withColumn("fact_rows", F.col("n_items") * F.col("n_payments") * F.col("n_reviews")))


def category_revenue_by_month(clean_orders: DataFrame, items: DataFrame, products: DataFrame,
                              translation: DataFrame) -> DataFrame:
    """True item revenue per English category and purchase month.

    Items are counted once each - no payment or review fan-out - so
    ``revenue`` is what the items sold for, unlike the fan-out ``price_sum``
    of the feature table.  Categories without a translation keep a null name.
    """
    orders = clean_orders.select("order_id", "year", "month")
    tr = translation.select(F.col("product_category_name").alias("_cat"), "product_category_name_english")
    it = (item_rows(items, products).select("order_id", "product_category_name", "price", "freight_value")
          .join(tr, F.col("product_category_name") == F.col("_cat"), "left"))
    per_order = (it.join(orders, "order_id")
                 .groupBy("product_category_name_english", "year", "month", "order_id")
                 .agg(F.count(F.lit(1)).alias("items"), F.sum("price").alias("revenue"),
                      F.sum("freight_value").alias("freight")))
    return per_order.groupBy("product_category_name_english", "year", "month").agg(
        F.count(F.lit(1)).alias("order_count"), F.sum("items").alias("item_count"),
        F.sum("revenue").alias("revenue"), F.sum("freight").alias("freight"))
