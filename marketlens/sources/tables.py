"""Readers for the raw tables.

``read_table`` loads one table from a directory of ``<name>.parquet`` files and
conforms it to the declared schema by name: declared columns are cast to
their declared type and come first, extra columns are carried after them.
Column selection and filters written later still reach the Parquet scan,
because the conforming projection is a plain ``select`` Catalyst can prune.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, name: str, carry_extra: bool = True) -> DataFrame:
    """Cast ``df``'s declared columns to the schema of table ``name``.

    A declared column that is missing is an error; extra columns are kept
    (after the declared ones) when ``carry_extra`` is true.
    """
    schema = SCHEMAS[name]
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise ValueError(f"{name}: missing declared columns {missing}")
    declared = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    extra = [F.col(c) for c in df.columns if c not in set(schema.fieldNames())] if carry_extra else []
    return df.select(*declared, *extra)


def read_table(spark: SparkSession, data_dir: str, name: str, carry_extra: bool = False) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared types."""
    return conform(spark.read.parquet(table_path(data_dir, name)), name, carry_extra)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one raw table from CSV with a header, typed by the declared schema.

    Quoted fields may contain commas, quotes and (for the review table, which
    is read in multi-line mode) line breaks; the literal ``NA`` and empty
    fields are null; a byte-order mark before the header is ignored.  The
    text is read as strings first and cast by name, so column order in the
    file does not matter and zip prefixes such as ``01001`` become 1001.
    """
    reader = (spark.read.option("header", True).option("escape", '"')
              .option("nullValue", "NA").option("emptyValue", None)
              .option("encoding", "UTF-8"))
    if name == "mkt_reviews":
        reader = reader.option("multiLine", True)
    raw = reader.csv(path)
    # A UTF-8 byte-order mark may survive in the first header name.
    raw = raw.toDF(*[c.lstrip("\ufeff").strip() for c in raw.columns])
    raw = raw.select([F.when(F.col(c) == "NA", None).otherwise(F.col(c)).alias(c) for c in raw.columns])
    return conform(raw, name, carry_extra=True)


@dataclass(frozen=True)
class MarketTables:
    """The nine raw tables of one data directory, lazily read."""

    orders: DataFrame
    customers: DataFrame
    order_items: DataFrame
    payments: DataFrame
    reviews: DataFrame
    products: DataFrame
    sellers: DataFrame
    geolocation: DataFrame
    category_translation: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, data_dir: str) -> "MarketTables":
        def read(name: str) -> DataFrame:
            return read_table(spark, data_dir, name)

        return cls(read("mkt_orders"), read("mkt_customers"), read("mkt_order_items"),
                   read("mkt_payments"), read("mkt_reviews"), read("mkt_products"),
                   read("mkt_sellers"), read("mkt_geolocation"),
                   read("mkt_category_translation"))

    def replace(self, **changes: DataFrame) -> "MarketTables":
        values = {**self.__dict__, **changes}
        return MarketTables(**values)
