"""Every relational job agrees with its row-level reference SQL."""

from __future__ import annotations

import pytest

from marketlens.plans import reference_sql as Q
from marketlens.plans import relational as R

from .comparison import assert_same

CASES = [
    ("delivered_orders", Q.DELIVERED_ORDERS_SQL),
    ("complete_rows", Q.COMPLETE_ROWS_SQL),
    ("purchase_calendar", Q.PURCHASE_CALENDAR_SQL),
    ("part_of_day", Q.PART_OF_DAY_SQL),
    ("purchase_season", Q.PURCHASE_SEASON_SQL),
    ("preprocessed_orders", Q.PREPROCESSED_ORDERS_SQL),
    ("delivery_days", Q.DELIVERY_DAYS_SQL),
    ("typed_review_timestamps", Q.TYPED_REVIEW_TIMESTAMPS_SQL),
    ("order_fact", Q.ORDER_FACT_SQL),
    ("zip_centroids", Q.ZIP_CENTROIDS_SQL),
    ("fact_coordinates", Q.FACT_COORDINATES_SQL),
    ("locate_parties", Q.LOCATE_PARTIES_SQL),
    ("order_routes", Q.ORDER_ROUTES_SQL),
    ("shipping_distance", Q.SHIPPING_DISTANCE_SQL),
    ("customer_avg_distance", Q.CUSTOMER_AVG_DISTANCE_SQL),
    ("customer_order_count", Q.CUSTOMER_ORDER_COUNT_SQL),
    ("repeat_buyer_label", Q.REPEAT_BUYER_LABEL_SQL),
    ("last_purchase", Q.LAST_PURCHASE_SQL),
    ("months_inactive", Q.MONTHS_INACTIVE_SQL),
    ("repeat_buyer_inactivity", Q.REPEAT_BUYER_INACTIVITY_SQL),
    ("distinct_categories", Q.DISTINCT_CATEGORIES_SQL),
    ("customer_modes", Q.CUSTOMER_MODES_SQL),
    ("median_purchase_hour", Q.MEDIAN_PURCHASE_HOUR_SQL),
    ("customer_sums_means", Q.CUSTOMER_SUMS_MEANS_SQL),
    ("replace_zero_weight", Q.REPLACE_ZERO_WEIGHT_SQL),
    ("package_volume", Q.PACKAGE_VOLUME_SQL),
    ("package_ratios", Q.PACKAGE_RATIOS_SQL),
    ("customer_category_english", Q.CUSTOMER_CATEGORY_ENGLISH_SQL),
    ("attach_customer_metrics", Q.ATTACH_CUSTOMER_METRICS_SQL),
    ("customer_features", Q.CUSTOMER_FEATURES_SQL),
    ("seller_delivery_performance", Q.SELLER_DELIVERY_PERFORMANCE_SQL),
    ("category_revenue_by_month", Q.CATEGORY_REVENUE_BY_MONTH_SQL),
    ("review_response_time", Q.REVIEW_RESPONSE_TIME_SQL),
    ("customer_cohort_retention", Q.CUSTOMER_COHORT_RETENTION_SQL),
    ("orders_left_out", Q.ORDERS_LEFT_OUT_SQL),
    ("customer_value", Q.CUSTOMER_VALUE_SQL),
    ("city_spellings", Q.CITY_SPELLINGS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf_mid, name, sql):
    assert assert_same(getattr(R, name)(spark, sf_mid), sql, sf_mid) > 0


@pytest.mark.parametrize("name", ["customer_features", "customer_modes", "order_fact",
                                  "customer_sums_means", "typed_review_timestamps",
                                  "orders_left_out", "customer_value", "city_spellings"])
def test_odd_tables(spark, data_root, name):
    odd = str(data_root / "odd")
    sql = dict(CASES)[name]
    assert_same(getattr(R, name)(spark, odd), sql, odd)
