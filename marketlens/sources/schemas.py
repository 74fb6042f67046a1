"""Declared schemas of the nine raw marketplace tables.

Schemas are declared, never inferred.  Ids, names and review dates are text;
zip prefixes, item numbers, installments and scores are 64-bit integers;
money, sizes and coordinates are doubles; order times are zone-less
timestamps.  ``KEY_COLUMNS`` lists, per table, the join and group keys whose
null values send a row to quarantine at ingest.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, TS = T.StringType(), T.LongType(), T.DoubleType(), T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "mkt_orders": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS)),
    "mkt_customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", L),
        ("customer_city", S), ("customer_state", S)),
    "mkt_order_items": _schema(
        ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", TS), ("price", D), ("freight_value", D)),
    "mkt_payments": _schema(
        ("order_id", S), ("payment_sequential", L), ("payment_type", S),
        ("payment_installments", L), ("payment_value", D)),
    "mkt_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", L),
        ("review_comment_title", S), ("review_comment_message", S),
        ("review_creation_date", S), ("review_answer_timestamp", S)),
    "mkt_products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", D),
        ("product_description_lenght", D), ("product_photos_qty", D),
        ("product_weight_g", D), ("product_length_cm", D), ("product_height_cm", D),
        ("product_width_cm", D)),
    "mkt_sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", L), ("seller_city", S),
        ("seller_state", S)),
    "mkt_geolocation": _schema(
        ("geolocation_zip_code_prefix", L), ("geolocation_lat", D),
        ("geolocation_lng", D), ("geolocation_city", S), ("geolocation_state", S)),
    "mkt_category_translation": _schema(
        ("product_category_name", S), ("product_category_name_english", S)),
}

TABLE_NAMES: tuple[str, ...] = tuple(SCHEMAS)

KEY_COLUMNS: dict[str, tuple[str, ...]] = {
    "mkt_orders": ("order_id", "customer_id"),
    "mkt_customers": ("customer_id", "customer_unique_id"),
    "mkt_order_items": ("order_id", "product_id", "seller_id"),
    "mkt_payments": ("order_id",),
    "mkt_reviews": ("order_id",),
    "mkt_products": ("product_id",),
    "mkt_sellers": ("seller_id",),
    "mkt_geolocation": ("geolocation_zip_code_prefix",),
    "mkt_category_translation": ("product_category_name",),
}

#: The eight order columns whose nulls the cleaning step rejects.
ORDER_COLUMNS: tuple[str, ...] = tuple(SCHEMAS["mkt_orders"].fieldNames())
