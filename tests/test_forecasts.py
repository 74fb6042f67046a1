"""Forecasts see nothing that came later, and beat the plain guess where they should."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens.operators.evaluation import roc_auc
from marketlens.operators.sampling import time_split
from marketlens.plans import forecasts as FC
from marketlens.plans.relational import order_fact
from marketlens.sources.tables import MarketTables


def test_time_split_takes_the_latest_rows(spark):
    rows = [(f"k{i:02}", f"2022-01-{1 + i // 3:02} 10:00:00") for i in range(21)]
    df = spark.createDataFrame(rows, "key string, at string").withColumn("at", F.col("at").cast("timestamp_ntz"))
    assert sorted(r.key for r in time_split(df, "at", "key").where("split = 'test'").collect()) == ["k16", "k17", "k18", "k19", "k20"]


def test_first_orders_do_not_see_later_ones(spark, sf_mid):
    tables = MarketTables.load(spark, sf_mid)
    found = {r.customer_unique_id: r for r in FC.first_order_features(tables).collect()}
    fact = order_fact(spark, sf_mid).select("customer_unique_id", "order_id", "order_purchase_timestamp", "price").toPandas()
    orders = fact.sort_values(["order_purchase_timestamp", "order_id"]).groupby("customer_unique_id").order_id
    assert {p: r.first_order_id for p, r in found.items()} == {p: o for p, o in orders.first().items() if p in found}
    assert {p: r.bought_again for p, r in found.items()} == {p: int(n > 1) for p, n in orders.nunique().items() if p in found}
    firsts = spark.createDataFrame([(r.first_order_id,) for r in found.values()], "order_id string")
    alone = FC.first_order_features(tables.replace(orders=tables.orders.join(firsts, "order_id", "left_semi"))).collect()
    assert {r.customer_unique_id: tuple(r)[3:] for r in alone} == {p: pytest.approx(tuple(r)[3:]) for p, r in found.items()}


def test_forecast_of_second_purchases(spark, sf_mid):
    scored = FC.repeat_buyer_forecast(spark, sf_mid).checkpoint()
    area = {(r.split, r.positive_class): r.auc for r in roc_auc(scored).collect()}
    assert area["train", 1] > 0.5
    shares = {r.split: (r.n, r.share) for r in scored.groupBy("split").agg(F.count("*").alias("n"), F.avg("label").alias("share")).collect()}
    assert shares["test"][0] == -(-scored.count() // 5) and shares["test"][1] == pytest.approx(shares["train"][1], abs=0.01)


def test_checkout_estimates(spark, sf_mid):
    tables = MarketTables.load(spark, sf_mid)
    found = FC.checkout_estimates(spark, sf_mid).toPandas()
    test, train = found[found.split == "test"], found[found.split == "train"]
    assert len(test) == -(-len(found) // 5) and found.notna().all().all()
    for actual, estimate in (("freight", "freight_estimate"), ("delivery_days", "days_estimate")):
        assert (test[actual] - test[estimate]).abs().mean() < (test[actual] - train[actual].median()).abs().mean()
    # Other outcomes of the test orders leave all that the models see unchanged.
    is_test = F.broadcast(spark.createDataFrame([(o,) for o in test.order_id], "order_id string").withColumn("late", F.lit(True)))
    other = tables.replace(
        orders=tables.orders.join(is_test, "order_id", "left").withColumn("order_delivered_customer_date", F.when(
            F.col("late"), F.col("order_delivered_customer_date") + F.expr("interval 9 days")).otherwise(F.col("order_delivered_customer_date"))),
        order_items=tables.order_items.join(is_test, "order_id", "left").withColumn("freight_value", F.when(F.col("late"), 999.0).otherwise(F.col("freight_value"))))
    seen = lambda t: {r.order_id: pytest.approx(tuple(r)[2:]) for r in FC.checkout_table(t).select("order_id", "split", *FC.CHECKOUT_FEATURES).collect()}
    assert {k: v for k, v in seen(other).items()} == {r.order_id: tuple(r)[2:] for r in FC.checkout_table(tables).select("order_id", "split", *FC.CHECKOUT_FEATURES).collect()}
