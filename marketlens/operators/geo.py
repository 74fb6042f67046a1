"""Zip-prefix centroids, party coordinates, order routes and distances."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geo import haversine_km
from ..functions.numeric import nan_to_null


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean latitude and longitude of all points of each zip prefix.

    Repeated points count each time; outliers stay in.  A plain hash
    aggregate: the map-side partial average keeps a hot prefix (one metro
    area holds a large share of points) from landing in one task.
    """
    return (geolocation
            .filter(F.col("geolocation_zip_code_prefix").isNotNull())
            .groupBy("geolocation_zip_code_prefix")
            .agg(F.avg(nan_to_null(F.col("geolocation_lat"))).alias("geolocation_lat"),
                 F.avg(nan_to_null(F.col("geolocation_lng"))).alias("geolocation_lng")))


def _locate(df: DataFrame, zip_col: str, centroids: DataFrame, lat: str, lng: str) -> DataFrame:
    c = centroids.select(F.col("geolocation_zip_code_prefix").alias("_zip"),
                         F.col("geolocation_lat").alias(lat), F.col("geolocation_lng").alias(lng))
    return df.join(c, df[zip_col] == c["_zip"], "left").drop("_zip")


def customer_coordinates(customers: DataFrame, centroids: DataFrame) -> DataFrame:
    """customer_id, customer_unique_id and the centroid of the customer's zip."""
    base = customers.select("customer_id", "customer_unique_id", "customer_zip_code_prefix")
    return _locate(base, "customer_zip_code_prefix", centroids, "customer_lat", "customer_lng")


def seller_coordinates(sellers: DataFrame, centroids: DataFrame) -> DataFrame:
    """seller_id and the centroid of the seller's zip."""
    base = sellers.select("seller_id", "seller_zip_code_prefix")
    return _locate(base, "seller_zip_code_prefix", centroids, "seller_lat", "seller_lng")


def locate_parties(customers: DataFrame, sellers: DataFrame, centroids: DataFrame) -> DataFrame:
    """One row per customer row and per seller row with its zip centroid;
    parties without coordinates are kept with null lat and lng."""
    cust = customers.select(F.lit("customer").alias("party"), F.col("customer_id").alias("party_id"),
                            F.col("customer_zip_code_prefix").alias("zip_code_prefix"))
    sell = sellers.select(F.lit("seller").alias("party"), F.col("seller_id").alias("party_id"),
                          F.col("seller_zip_code_prefix").alias("zip_code_prefix"))
    return _locate(cust.unionByName(sell), "zip_code_prefix", centroids, "lat", "lng")


def order_routes(clean_orders: DataFrame, customers: DataFrame, items: DataFrame,
                 sellers: DataFrame, centroids: DataFrame) -> DataFrame:
    """One route per clean order item, customer centroid to seller centroid.

    Payments, reviews and products play no part, so orders without them keep
    their routes.  The customer side is an order-grain equi-join; the seller
    side is a left join on seller_id where adaptive execution splits the
    partition of a hot seller.
    """
    cust = customer_coordinates(customers, centroids)
    sell = seller_coordinates(sellers, centroids).drop("seller_zip_code_prefix")
    it = items.select("order_id", "order_item_id", "seller_id")
    return (clean_orders.select("order_id", "customer_id")
            .join(cust, "customer_id")
            .join(it, "order_id")
            .join(sell, "seller_id", "left")
            .select("order_id", "order_item_id", "customer_unique_id", "seller_id",
                    "customer_lat", "customer_lng", "seller_lat", "seller_lng"))


def shipping_distance(routes: DataFrame) -> DataFrame:
    """Great-circle km from customer to seller; null when an end has no
    coordinates."""
    return routes.select(
        "order_id", "order_item_id", "customer_unique_id",
        haversine_km(F.col("customer_lat"), F.col("customer_lng"),
                     F.col("seller_lat"), F.col("seller_lng")).alias("distance_km"))


def customer_avg_distance(distances: DataFrame) -> DataFrame:
    """Mean non-null distance per person over all routes."""
    return distances.groupBy("customer_unique_id").agg(F.avg("distance_km").alias("avg_distance_km"))


def seller_delivery_performance(clean_orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller over clean orders: orders and items shipped, share of
    orders delivered after their estimated date and mean delivery days.

    Each (seller, order) pair is reduced first - an aggregate spread over all
    tasks by order - so a seller carrying a large share of items still ends
    in a partial aggregate, never one task holding its rows.
    """
    from ..functions.calendar import elapsed_days

    orders = clean_orders.select(
        "order_id",
        (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")).alias("late"),
        elapsed_days("order_purchase_timestamp", "order_delivered_customer_date").alias("days"))
    pairs = (items.filter(F.col("seller_id").isNotNull())
             .groupBy("seller_id", "order_id").agg(F.count(F.lit(1)).alias("items"))
             .join(orders, "order_id"))
    return pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("items").alias("item_count"),
        F.avg(F.col("late").cast("double")).alias("late_order_share"),
        F.avg("days").alias("mean_delivery_days"))


def plain_name(text: str) -> str:
    """``text`` without accents, case and white space at its ends."""
    bare = "".join(c for c in unicodedata.normalize("NFD", text) if not unicodedata.category(c).startswith("M"))
    return bare.casefold().strip()


def city_spellings(*places: DataFrame) -> DataFrame:
    """Every spelling of a city in ``places`` (``state``, ``spelling``) with the one to use for all.

    Spellings of a state that agree but for accents, case and outer white
    space are one city; its name is the spelling with the most rows, ties to
    the smallest.  Rows are counted per spelling first, so names are compared
    once each, however many rows hold them.
    """
    rows = places[0]
    for more in places[1:]:
        rows = rows.unionByName(more)
    counted = rows.dropna().groupBy("state", "spelling").agg(F.count(F.lit(1)).alias("row_count"))

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(plain=batch["spelling"].map(plain_name).astype(object))

    named = counted.mapInPandas(name, "state string, spelling string, row_count bigint, plain string")
    best = F.min(F.struct(-F.col("row_count"), F.col("spelling").alias("city"))).over(Window.partitionBy("state", "plain"))
    return named.select("state", "spelling", best["city"].alias("city"), "row_count")
