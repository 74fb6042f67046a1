"""Readers, ingest, stores: small tables written by the tests themselves."""

from __future__ import annotations

import datetime as dt

from marketlens.plans.staging import write_table
from marketlens.sources.schemas import SCHEMAS, TABLE_NAMES
from marketlens.sources.tables import read_csv_table


def _write_tables(spark, folder):
    """Made-up raw tables for the test: one row each, plus rows with null keys."""
    ts = dt.datetime(2022, 5, 1, 10, 0, 0)
    rows = {
        "mkt_orders": [("o1", "c1", "delivered", ts, ts, ts, ts, ts), (None, "c2", "delivered", ts, ts, ts, ts, ts)],
        "mkt_customers": [("c1", "u1", 1001, "city", "SP"), ("c2", None, 1001, "city", "SP")],
        "mkt_order_items": [("o1", 1, "p1", "s1", ts, 10.0, 1.0), ("o1", 2, None, "s1", ts, 10.0, 1.0)],
        "mkt_payments": [("o1", 1, "boleto", 1, 11.0), ("o1", 1, "boleto", 1, 11.0)],
        "mkt_reviews": [("r1", "o1", 5, None, None, "2022-05-02 00:00:00", "2022-05-03 10:00:00")],
        "mkt_products": [("p1", "cat", 1.0, 1.0, 1.0, 100.0, 10.0, 10.0, 10.0)],
        "mkt_sellers": [("s1", 1001, "city", "SP")],
        "mkt_geolocation": [(1001, -23.5, -46.6, "city", "SP"), (None, 0.0, 0.0, "x", "XX")],
        "mkt_category_translation": [("cat", "category")],
    }
    for name in TABLE_NAMES:
        spark.createDataFrame(rows[name], SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")


def test_csv_reader_handles_bom_quotes_and_na(spark, tmp_path):
    p = tmp_path / "reviews.csv"
    # Made-up review rows for the test, with a quoted line break and an NA.
    p.write_bytes("\ufeffreview_id,order_id,review_score,review_comment_title,review_comment_message,"
                  "review_creation_date,review_answer_timestamp\n"
                  'r1,o1,5,NA,"good\r\nproduct, fast",2022-05-02 00:00:00,2022-05-03 10:00:00\n'.encode("utf-8"))
    (r,) = read_csv_table(spark, str(p), "mkt_reviews").collect()
    assert r.review_id == "r1" and r.review_score == 5 and r.review_comment_title is None
    assert r.review_comment_message == "good\r\nproduct, fast"
    z = tmp_path / "sellers.csv"
    z.write_text("seller_id,seller_zip_code_prefix,seller_city,seller_state\ns1,01001,city,SP\n")
    (s,) = read_csv_table(spark, str(z), "mkt_sellers").collect()
    assert s.seller_zip_code_prefix == 1001


def test_stage_overwrite_leaves_one_copy(spark, tmp_path):
    df = spark.range(5)
    write_table(df, str(tmp_path / "t"))
    assert write_table(df, str(tmp_path / "t")).count() == 5
