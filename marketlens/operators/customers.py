"""Person-level aggregates over the order fact.

Every function here reads ``order_summary`` (one row per order with its
fact multiplicities, see :mod:`marketlens.operators.fact`) and returns one
row per ``customer_unique_id``.  Each fact row counts once, so means, modes
and the median are weighted by the fan-out of items, payments and reviews,
and ``price_sum`` / ``payment_value_sum`` exceed true spend.

Scale notes.  One person may hold a large share of all orders.  Nothing here
collects a person's rows into one buffer:

* sums, counts and maxima are partial (map-side) hash aggregates;
* the exact median uses ``percentile`` with a frequency column, whose buffer
  is a value -> count map bounded by the 24 hours of the day;
* modes, distinct categories and distinct orders come from a two-level
  tally: (person, attribute, value) weights are summed first - spread over
  all tasks by the value - and the second level keeps, per person and
  attribute, only the best (weight, value) pair and a count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.calendar import MICROS_PER_DAY
from ..functions.numeric import nan_to_null, safe_ratio
from .fact import ITEM_MEASURES, PAYMENT_MEASURES, PRODUCT_MEASURES, REVIEW_MEASURES
from .ranking import quantile_buckets, running_totals

PERSON = "customer_unique_id"

#: Mode columns and the fact attribute each one summarises.
MODE_COLUMNS = {
    "weekday_mode": "weekday",
    "payment_type_mode": "payment_type",
    "product_category_name_mode": "product_category_name",
    "customer_city_mode": "customer_city",
    "customer_state_mode": "customer_state",
    "season_mode": "season",
}

MEAN_COLUMNS = (ITEM_MEASURES + PAYMENT_MEASURES + REVIEW_MEASURES + PRODUCT_MEASURES
                + ("geolocation_lat", "geolocation_lng", "delivery_time"))

SUMS_MEANS_COLUMNS = (
    "price_sum", "price_mean", "freight_value_mean", "payment_installments_mean",
    "payment_value_sum", "payment_value_mean", "review_score_mean", "product_photos_qty_mean",
    "product_weight_g_mean", "product_length_cm_mean", "product_height_cm_mean",
    "product_width_cm_mean", "geolocation_lat_mean", "geolocation_lng_mean",
    "delivery_time_mean")


def _weights() -> dict[str, Column]:
    n_i, n_p, n_r = F.col("n_items"), F.col("n_payments"), F.col("n_reviews")
    return {"item": n_p * n_r, "payment": n_i * n_r, "review": n_i * n_p,
            "order": F.col("fact_rows")}


def measure_sums() -> list[Column]:
    """Aggregates over ``order_summary`` that add up: the sum (``__s``) and
    count (``__c``) behind every mean."""
    w = _weights()
    groups = ([(c, "item") for c in ITEM_MEASURES + PRODUCT_MEASURES]
              + [(c, "payment") for c in PAYMENT_MEASURES]
              + [(c, "review") for c in REVIEW_MEASURES])
    aggs = []
    for c, level in groups:
        aggs.append(F.sum(F.col(f"{c}__sum") * w[level]).alias(f"{c}__s"))
        aggs.append(F.sum(F.col(f"{c}__n") * w[level]).alias(f"{c}__c"))
    for c, src in (("geolocation_lat", "geolocation_lat"), ("geolocation_lng", "geolocation_lng"),
                   ("delivery_time", "delivery_days")):
        aggs.append(F.sum(F.col(src) * w["order"]).alias(f"{c}__s"))
        aggs.append(F.sum(F.when(F.col(src).isNotNull(), w["order"])).alias(f"{c}__c"))
    return aggs


def sums_and_means() -> list[Column]:
    """The columns of customer_sums_means from the results of ``measure_sums``."""
    out = []
    for c in MEAN_COLUMNS:
        if c in ("price", "payment_value"):
            out.append(F.coalesce(F.col(f"{c}__s"), F.lit(0.0)).alias(f"{c}_sum"))
        out.append(safe_ratio(F.col(f"{c}__s"), F.col(f"{c}__c")).alias(f"{c}_mean"))
    return out


def person_measures(summary: DataFrame) -> DataFrame:
    """Sums and means of customer_sums_means, last_purchase and the exact
    hour_median, one row per person of the fact."""
    agg = summary.groupBy(PERSON).agg(
        *measure_sums(), F.max("order_purchase_timestamp").alias("last_purchase"),
        F.percentile(F.col("hour"), F.lit(0.5), _weights()["order"]).alias("hour_median"))
    return agg.select(PERSON, *sums_and_means(), "last_purchase", F.col("hour_median").cast("double"))


def value_weights(summary: DataFrame, *keys: str) -> DataFrame:
    """How many fact rows of a person hold each value: ``attr``, ``value`` and
    ``w`` per person and ``keys``; every order is a value of attribute 'order'."""
    def one(attr: str, value: Column, weight: Column) -> Column:
        return F.struct(F.lit(attr).alias("attr"), value.cast("string").alias("value"),
                        weight.cast("bigint").alias("w"))

    fact_rows = F.col("fact_rows")
    order_level = F.array(
        one("weekday", F.col("weekday"), fact_rows),
        one("season", F.col("season"), fact_rows),
        one("customer_city", F.col("customer_city"), fact_rows),
        one("customer_state", F.col("customer_state"), fact_rows),
        one("order", F.col("order_id"), F.lit(0)),
    )
    empty = F.array().cast("array<string>")
    pay = F.transform(F.coalesce(F.col("payment_types"), empty),
                      lambda v: one("payment_type", v, F.col("n_items") * F.col("n_reviews")))
    cat = F.transform(F.coalesce(F.col("categories"), empty),
                      lambda v: one("product_category_name", v, F.col("n_payments") * F.col("n_reviews")))
    exploded = (summary
                .select(PERSON, *keys, F.explode(F.concat(order_level, pay, cat)).alias("e"))
                .select(PERSON, *keys, "e.attr", "e.value", "e.w")
                .filter(F.col("value").isNotNull()))
    return exploded.groupBy(PERSON, "attr", "value", *keys).agg(F.sum("w").alias("w"))


def heaviest(attr: str) -> Column:
    """Weight (negated) and value of the heaviest value of ``attr``, ties to the smallest."""
    return F.min(F.when(F.col("attr") == attr, F.struct((-F.col("w")).alias("nw"), F.col("value"))))


def person_tallies(summary: DataFrame) -> DataFrame:
    """Modes (ties to the smallest value by code point, nulls ignored),
    distinct_product_categories and order_count, one row per person."""
    return value_weights(summary).groupBy(PERSON).agg(
        *[heaviest(attr)["value"].alias(name) for name, attr in MODE_COLUMNS.items()],
        F.count(F.when(F.col("attr") == "product_category_name", 1)).alias("distinct_product_categories"),
        F.count(F.when(F.col("attr") == "order", 1)).alias("order_count"),
    )


def fact_anchor(measures: DataFrame) -> Column:
    """The latest purchase over the whole fact, as a scalar subquery."""
    return measures.agg(F.max("last_purchase")).scalar()


def repeat_flag(order_count: Column) -> Column:
    return F.when(order_count > 1, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def replace_zero_weight(c: Column) -> Column:
    """A mean weight of exactly 0 becomes 0.1 gram (after averaging)."""
    return F.when(c == 0, F.lit(0.1)).otherwise(c)


def package_volume(length: Column, width: Column, height: Column) -> Column:
    """Product of the three dimension means (not the mean volume)."""
    return length * width * height


def package_ratios(price_mean: Column, weight_mean: Column, volume: Column,
                   length: Column, height: Column, width: Column) -> dict[str, Column]:
    """The six ratios; null when a side is null or the divisor is 0."""
    return {
        "cost_volume": safe_ratio(price_mean, volume),
        "density_mean": safe_ratio(weight_mean, volume),
        "cost_weight": safe_ratio(price_mean, weight_mean),
        "lh_ratio": safe_ratio(length, height),
        "lw_ratio": safe_ratio(length, width),
        "hw_ratio": safe_ratio(height, width),
    }


def translate_category(df: DataFrame, translation: DataFrame,
                       mode_col: str = "product_category_name_mode") -> DataFrame:
    """Left-join the English name of ``mode_col`` (exact text match)."""
    tr = translation.select(F.col("product_category_name").alias("_cat"),
                            "product_category_name_english")
    return df.join(tr, df[mode_col] == tr["_cat"], "left").drop("_cat")


def customer_value(clean_orders: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders, true spend and return habit of every person with a clean order.

    ``spend`` counts every item once.  ``high_value`` marks the persons whom
    fewer than a fifth of all persons outspend, so equal spends are treated
    alike.  That rank is taken over distinct spends in buckets; no task sorts
    all persons.  Orders without an item or a customer row are left out.
    """
    per_order = items.groupBy("order_id").agg(F.sum(nan_to_null(F.col("price"))).alias("spend"))
    person = (clean_orders.select("order_id", "customer_id", "order_purchase_timestamp").join(per_order, "order_id")
              .join(customers.select("customer_id", PERSON), "customer_id").groupBy(PERSON)
              .agg(F.count(F.lit(1)).alias("orders"), F.round(F.coalesce(F.sum("spend"), F.lit(0.0)), 2).alias("spend"),
                   F.min("order_purchase_timestamp").alias("first_purchase"),
                   F.max("order_purchase_timestamp").alias("last_purchase")).checkpoint())
    spends = person.groupBy("spend").agg(F.count(F.lit(1)).alias("persons"))
    ranked = running_totals(quantile_buckets(spends, [], "spend", descending=True), [], "_bucket", [F.desc("spend")], ["persons"])
    outspent_by = F.col("_cum_persons") - F.col("persons")
    least = ranked.where(5 * outspent_by < person.agg(F.count(F.lit(1))).scalar()).agg(F.min("spend")).scalar()
    days = F.timestamp_diff("MICROSECOND", F.col("first_purchase"), F.col("last_purchase")) / F.lit(MICROS_PER_DAY)
    return person.select(PERSON, "orders", "spend", "first_purchase", "last_purchase",
                         safe_ratio(days, F.col("orders") - 1).alias("days_between_orders"),
                         (F.col("orders") > 1).alias("loyal"), (F.col("spend") >= least).alias("high_value"))


def cohort_retention(clean_orders: DataFrame, customers: DataFrame,
                     windows_days: tuple[int, ...] = (90, 180)) -> DataFrame:
    """Per month of first purchase: persons, and the share who bought again
    within each window after their first purchase.

    A share is null until its window has passed for everyone in the cohort,
    counted to the last order there is; until then it would read too low.

    Two partial aggregates per person (first purchase, then whether a later
    order falls in each window) and one per cohort; a person with many
    orders never lands whole in one task.
    """
    orders = (clean_orders.select("customer_id", "order_purchase_timestamp")
              .join(customers.select("customer_id", PERSON), "customer_id"))
    first = orders.groupBy(PERSON).agg(F.min("order_purchase_timestamp").alias("first_purchase"))
    gap = F.timestamp_diff("MICROSECOND", F.col("first_purchase"), F.col("order_purchase_timestamp"))
    flags = (orders.join(first, PERSON)
             .groupBy(PERSON, "first_purchase")
             .agg(F.max("order_purchase_timestamp").alias("last_order"),
                  *[F.max(F.when((gap > 0) & (gap <= F.lit(d * MICROS_PER_DAY)), 1).otherwise(0))
                    .alias(f"back_{d}") for d in windows_days]))
    cohort = F.date_format(F.col("first_purchase"), "yyyy-MM").alias("cohort_month")
    cohorts = flags.groupBy(cohort).agg(
        F.count(F.lit(1)).alias("persons"), F.max("last_order").alias("last_order"),
        *[F.avg(f"back_{d}").alias(f"back_{d}") for d in windows_days])
    data_end = F.to_date(F.max("last_order").over(Window.partitionBy()))  # over one row a month
    cohort_end = F.add_months(F.to_date(F.concat("cohort_month", F.lit("-01"))), 1)
    return cohorts.select("cohort_month", "persons", *[
        F.when(data_end >= F.date_add(cohort_end, d), F.col(f"back_{d}")).alias(f"repeat_within_{d}d_share")
        for d in windows_days])
