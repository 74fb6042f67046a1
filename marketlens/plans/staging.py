"""Stored stages: clean orders and the model input table.

The feature job reads the clean orders back from their stored copy and
stores the feature table, so the long join-and-aggregate lineage is cut at
two points and later jobs (training, reports) start from a plain Parquet
scan.  Every write overwrites: running twice leaves one copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.orders import preprocessed_orders as _clean
from ..sources.ingest import ingest_raw_tables
from ..sources.storage import fresh_dir
from ..sources.tables import MarketTables, read_table
from .features import CustomerFeaturePlan

CLEAN_ORDERS = "clean_orders"
MODEL_INPUT = "model_input_table"


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` and return the stored copy."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def stage_clean_orders(spark: SparkSession, tables: MarketTables, out_dir: str) -> DataFrame:
    return write_table(_clean(tables.orders), f"{out_dir}/{CLEAN_ORDERS}")


def stage_feature_table(spark: SparkSession, tables: MarketTables, out_dir: str) -> DataFrame:
    """Store the clean orders, build the features from the stored copy and
    store the model input table; returns the stored feature table."""
    clean = stage_clean_orders(spark, tables, out_dir)
    features = CustomerFeaturePlan(tables, clean).materialize().features()
    return write_table(features, f"{out_dir}/{MODEL_INPUT}")


def read_stage(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/{name}")


# -- (spark, data_dir) jobs -----------------------------------------------------

def raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed copies of the nine raw tables and a quarantine of null-key rows
    under a fresh shared folder; returns the per-table counts."""
    return ingest_raw_tables(spark, data_dir, fresh_dir(spark, "raw_ingest"))


def preprocessed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean orders, stored as the staged table and read back."""
    orders = read_table(spark, data_dir, "mkt_orders")
    return write_table(_clean(orders), f"{fresh_dir(spark, 'stage')}/{CLEAN_ORDERS}")


def customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship job: raw tables -> stored clean orders -> stored
    35-column model input table."""
    return stage_feature_table(spark, MarketTables.load(spark, data_dir), fresh_dir(spark, "stage"))


def parquet_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store clean orders and features (overwriting), then read the feature
    table back from storage."""
    out = fresh_dir(spark, "stage")
    stage_feature_table(spark, MarketTables.load(spark, data_dir), out)
    return read_stage(spark, out, MODEL_INPUT)
