"""Monthly feature tables against tables rebuilt from what was known at the time."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.functions.text import strict_timestamp_ntz
from marketlens.plans.features import customer_features
from marketlens.plans.snapshots import monthly_customer_features, monthly_features
from marketlens.sources.tables import MarketTables


def known_before(tables: MarketTables, snapshot: dt.date) -> MarketTables:
    before = lambda c: F.col(c) < F.lit(snapshot).cast("timestamp_ntz")
    return tables.replace(
        orders=tables.orders.where(before("order_purchase_timestamp") & before("order_delivered_customer_date")),
        reviews=tables.reviews.where(strict_timestamp_ntz(F.col("review_creation_date")) < F.lit(snapshot).cast("timestamp_ntz")))


def same(got: list[tuple], want: list[tuple]) -> None:
    assert len(got) == len(want)
    for a, b in zip(sorted(got), sorted(want)):
        assert a == pytest.approx(b, rel=1e-9, abs=1e-9) if None in a else all(
            x == pytest.approx(y, rel=1e-9, abs=1e-9) if isinstance(x, float) else x == y for x, y in zip(a, b)), (a, b)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_equals_a_rebuild_of_each_month(spark, data_root, folder):
    tables = MarketTables.load(spark, str(data_root / folder))
    found = monthly_customer_features(spark, str(data_root / folder)).toPandas()
    first, last = tables.orders.agg(F.min("order_purchase_timestamp"), F.max("order_purchase_timestamp")).first()
    assert found.snapshot.min() > first.date() and found.snapshot.max() == last.date().replace(day=1)
    for snapshot in (dt.date(2021, 4, 1), dt.date(2022, 2, 1), last.date().replace(day=1)):
        want = [tuple(r) for r in customer_features(known_before(tables, snapshot)).collect()]
        same(list(found[found.snapshot == snapshot].drop(columns="snapshot").itertuples(index=False, name=None)), want)


def test_later_events_change_no_earlier_snapshot(spark, sf_small):
    tables, cut = MarketTables.load(spark, sf_small), dt.date(2022, 6, 1)
    whole = [tuple(r) for r in monthly_features(tables).where(F.col("snapshot") <= F.lit(cut)).collect()]
    later = F.col("order_purchase_timestamp") >= F.lit(cut).cast("timestamp_ntz")
    changed = tables.replace(  # later orders bought by others, and later reviews all at the lowest score
        orders=tables.orders.withColumn("order_status", F.when(later, "canceled").otherwise(F.col("order_status"))),
        reviews=tables.reviews.withColumn("review_score", F.when(F.col("review_creation_date") >= str(cut), 1).otherwise(F.col("review_score"))))
    same([tuple(r) for r in monthly_features(changed).where(F.col("snapshot") <= F.lit(cut)).collect()], whole)
    assert whole
