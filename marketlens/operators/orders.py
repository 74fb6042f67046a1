"""Order cleaning and per-order calendar columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.calendar import calendar_columns, elapsed_days, part_of_day, season
from ..sources.schemas import ORDER_COLUMNS

DELIVERED = "delivered"


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly 'delivered' (case and spaces count)."""
    return orders.filter(F.col("order_status") == F.lit(DELIVERED))


def complete_rows(df: DataFrame, columns: tuple[str, ...] | None = None) -> DataFrame:
    """Rows with no null in ``columns`` (all columns by default)."""
    return df.dropna(how="any", subset=list(columns) if columns else None)


def purchase_calendar(orders: DataFrame) -> DataFrame:
    """order_id with purchase year, month, full weekday name and hour."""
    return orders.select("order_id", *[c.alias(n) for n, c in
                                       calendar_columns("order_purchase_timestamp").items()])


def with_calendar(orders: DataFrame) -> DataFrame:
    """Add year, month, weekday, hour and part_of_day of the purchase."""
    return (orders.withColumns(calendar_columns("order_purchase_timestamp"))
            .withColumn("part_of_day", part_of_day(F.col("hour"))))


def part_of_day_table(orders: DataFrame) -> DataFrame:
    hour = F.hour("order_purchase_timestamp").cast("int")
    return orders.select("order_id", hour.alias("hour"), part_of_day(hour).alias("part_of_day"))


def purchase_season_table(orders: DataFrame) -> DataFrame:
    month = F.month("order_purchase_timestamp").cast("int")
    return orders.select("order_id", month.alias("month"), season(month).alias("season"))


def preprocessed_orders(orders: DataFrame) -> DataFrame:
    """The clean orders: delivered, no null in the eight order columns, plus
    purchase year, month, weekday, hour and part of day.

    Filters are written first so that they reach the Parquet scan; the added
    columns are never null once the purchase time is present, so the order
    of filtering and deriving does not change the result.
    """
    cols = list(ORDER_COLUMNS)
    clean = complete_rows(delivered_orders(orders.select(*cols)), ORDER_COLUMNS)
    return with_calendar(clean)


def delivery_days(clean_orders: DataFrame) -> DataFrame:
    """Whole days from purchase to delivery for every clean order."""
    return clean_orders.select(
        "order_id",
        elapsed_days("order_purchase_timestamp", "order_delivered_customer_date").alias("delivery_days"))


def orders_left_out(orders: DataFrame, items: DataFrame, payments: DataFrame, reviews: DataFrame,
                    products: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders that never reach the order fact, with a flag for every reason.

    The reasons are judged independently, so several may hold.  Whether an
    order has a payment, a review and so on is an existence test, which
    neither multiplies orders nor gathers the rows of the other table.
    """
    missing = " OR ".join(f"o.{c} IS NULL" for c in ORDER_COLUMNS)
    known_items = items.select("order_id", "product_id").join(products.select("product_id"), "product_id", "left_semi")
    flagged = orders.sparkSession.sql(f"""
        SELECT order_id, order_status, coalesce(order_status <> '{DELIVERED}', true) AS not_delivered, {missing} AS value_missing,
               NOT EXISTS (SELECT 1 FROM {{items}} i WHERE i.order_id = o.order_id) AS no_known_product,
               NOT EXISTS (SELECT 1 FROM {{payments}} p WHERE p.order_id = o.order_id) AS no_payment,
               NOT EXISTS (SELECT 1 FROM {{reviews}} r WHERE r.order_id = o.order_id) AS no_review,
               NOT EXISTS (SELECT 1 FROM {{customers}} c WHERE c.customer_id = o.customer_id) AS no_customer
        FROM {{orders}} o""", orders=orders, items=known_items, payments=payments, reviews=reviews, customers=customers)
    reasons = flagged.columns[2:]
    return flagged.where(" OR ".join(reasons))
