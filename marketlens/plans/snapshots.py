"""The customer features as they stood at the start of every month.

A model that is tested on later data must not learn from it, so every month
has its own feature table, built from what was known then.  A row of the order
fact holds one order and one review.  It is known from the first snapshot after
both, and what persons' fact rows add up to is computed once per month in which
some became known.  Running totals over these few rows of a person then give
every snapshot; no month is rebuilt, and the plan is the same for two months
and two hundred.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.numeric import safe_ratio
from ..functions.text import strict_timestamp_ntz
from ..operators import customers as cu
from ..operators.fact import order_summary
from ..operators.geo import order_routes, shipping_distance, zip_centroids
from ..operators.orders import preprocessed_orders
from ..sources.storage import fresh_dir
from ..sources.tables import MarketTables
from .features import FEATURE_COLUMNS, complete_feature_row, with_derived_features

PERSON = cu.PERSON
COUNTED = {"distinct_product_categories": "product_category_name", "order_count": "order"}


def next_month(*times: Column) -> Column:
    """The first of the month after the latest of ``times``; null if one is null."""
    months = [F.add_months(F.trunc(t, "month"), 1) for t in times]
    return months[0] if len(months) == 1 else F.when(months[0].isNotNull() & months[1].isNotNull(), F.greatest(*months))


def until_next(df: DataFrame, keys: list[str], last: Column) -> DataFrame:
    """One row for every ``snapshot`` from a row's ``known`` month to the one before the next row's."""
    following = F.lead("known").over(Window.partitionBy(*keys).orderBy("known"))
    until = F.coalesce(F.add_months("following", -1), last)
    months = F.explode(F.sequence("known", until, F.expr("interval 1 month")))
    return df.withColumn("following", following).withColumn("snapshot", months).drop("known", "following")


def _measure_changes(summary: DataFrame) -> DataFrame:
    """Sums, hours and last purchase of the fact rows that became known in each month."""
    hours = [F.sum(F.when(F.col("hour") <= h, F.col("fact_rows")).otherwise(0)).alias(f"to_hour_{h}") for h in range(24)]
    return summary.groupBy(PERSON, "known").agg(*cu.measure_sums(), *hours, F.max("order_purchase_timestamp").alias("last_purchase"))


def _tally_changes(summary: DataFrame) -> DataFrame:
    """The heaviest values among those whose weight changed in each month, and the values that were new.

    Weights only grow, so the heaviest of all months so far is the mode.
    """
    upto = Window.partitionBy(PERSON, "attr", "value").orderBy("known")
    totals = (cu.value_weights(summary, "known").withColumns({"w": F.sum("w").over(upto), "new": F.row_number().over(upto) == 1}))
    return totals.groupBy(PERSON, "known").agg(
        *[cu.heaviest(attr).alias(name) for name, attr in cu.MODE_COLUMNS.items()],
        *[F.count(F.when((F.col("attr") == attr) & F.col("new"), 1)).alias(name) for name, attr in COUNTED.items()])


def _hour_median() -> Column:
    """The exact median hour from the numbers of fact rows up to each hour."""
    rows = F.col("to_hour_23")
    at = lambda place: sum((F.when(F.col(f"to_hour_{h}") <= place, 1).otherwise(0) for h in range(24)), F.lit(0))
    return F.when(rows > 0, (at(F.floor((rows - 1) / 2)) + at(F.ceil((rows - 1) / 2))) / 2)


def person_states(tables: MarketTables) -> DataFrame:
    """What is known of every person from each month on in which that changed."""
    clean = preprocessed_orders(tables.orders).withColumn(
        "order_known", next_month(F.col("order_purchase_timestamp"), F.col("order_delivered_customer_date")))
    last = tables.orders.agg(F.trunc(F.max("order_purchase_timestamp"), "month")).scalar()
    clean = clean.where(F.col("order_known") <= last)
    reviews = tables.reviews.withColumn("review_known", next_month(strict_timestamp_ntz(F.col("review_creation_date"))))
    centroids = zip_centroids(tables.geolocation)
    summary = (order_summary(clean, tables.order_items, tables.payments, reviews.where("review_known is not null"), tables.products,
                             tables.customers, centroids, order_columns=("order_known",), review_groups=("review_known",))
               .withColumn("known", F.greatest("order_known", "review_known")).where(F.col("known") <= last).checkpoint())
    distances = (shipping_distance(order_routes(clean, tables.customers, tables.order_items, tables.sellers, centroids))
                 .join(clean.select("order_id", F.col("order_known").alias("known")).distinct(), "order_id")
                 .groupBy(PERSON, "known").agg(F.sum("distance_km").alias("km"), F.count("distance_km").alias("routes")))

    changes = _measure_changes(summary)
    for more in (_tally_changes(summary), distances):
        changes = changes.unionByName(more, allowMissingColumns=True)
    kinds = {name: F.max if name == "last_purchase" else F.min if name in cu.MODE_COLUMNS else F.sum
             for name in changes.columns if name not in (PERSON, "known")}
    so_far = Window.partitionBy(PERSON).orderBy("known")
    return (changes.repartition(PERSON)  # up to three rows a month each, which one exchange serves from here on
            .groupBy(PERSON, "known").agg(*[take(name).alias(name) for name, take in kinds.items()])
            .select(PERSON, "known", *[take(name).over(so_far).alias(name) for name, take in kinds.items()]))


def monthly_features(tables: MarketTables) -> DataFrame:
    """The 35 feature columns of every person at every ``snapshot``.

    Snapshots are the firsts of a month after the earliest and up to the latest
    purchase.  An order counts once it was bought and delivered before the
    snapshot, a review once it was written before it; reviews whose date can't
    be read never count.  Recency is measured from the latest purchase known.
    Persons without a value in all columns are left out of that snapshot.
    """
    states = person_states(tables).where("last_purchase is not null").checkpoint()
    last = tables.orders.agg(F.trunc(F.max("order_purchase_timestamp"), "month")).scalar()
    months = states.groupBy("known").agg(F.max("last_purchase").alias("anchor"))
    anchors = until_next(months.withColumn("anchor", F.max("anchor").over(Window.orderBy("known"))), [], last)  # a row a month
    persons = states.select(
        PERSON, "known", *cu.sums_and_means(), "last_purchase", _hour_median().alias("hour_median"),
        *[F.col(name)["value"].alias(name) for name in cu.MODE_COLUMNS], *COUNTED,
        safe_ratio(F.col("km"), F.col("routes")).alias("avg_distance_km"))
    found = with_derived_features(until_next(persons, [PERSON], last).join(F.broadcast(anchors), "snapshot"),
                                  F.col("anchor"), tables.category_translation)
    return found.select("snapshot", *FEATURE_COLUMNS).where(complete_feature_row())


def monthly_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature tables of all months, stored by month and read back."""
    path = f"{fresh_dir(spark, 'stage')}/monthly_features"
    features = monthly_features(MarketTables.load(spark, data_dir))
    features.write.partitionBy("snapshot").parquet(path)
    return spark.read.parquet(path).select("snapshot", *FEATURE_COLUMNS)
