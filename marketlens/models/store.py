"""Versioned model store.

Each save writes the whole fitted pipeline (encoders included) to
``<root>/<name>/<version>`` and appends one row to the ``<root>/_versions``
table.  Versions are UTC timestamps, so the latest is the largest; earlier
versions are never touched.
"""

from __future__ import annotations

import datetime as dt
import itertools

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_counter = itertools.count()


class ModelStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _index(self) -> str:
        return f"{self.root}/_versions"

    def save(self, model: PipelineModel, name: str) -> str:
        now = dt.datetime.now(dt.timezone.utc)
        version = f"{now:%Y%m%dT%H%M%S%f}-{next(_counter):04d}"
        path = f"{self.root}/{name}/{version}"
        model.write().overwrite().save(path)
        row = [(name, version, path, now.replace(tzinfo=None))]
        (self.spark.createDataFrame(row, "name string, version string, path string, saved_at timestamp_ntz")
         .write.mode("append").parquet(self._index))
        return version

    def versions(self, name: str | None = None) -> DataFrame:
        df = self.spark.read.parquet(self._index)
        return df if name is None else df.filter(F.col("name") == name)

    def latest_version(self, name: str) -> str:
        v = self.versions(name).agg(F.max("version")).first()[0]
        if v is None:
            raise LookupError(f"no saved version of model {name}")
        return v

    def load(self, name: str, version: str | None = None) -> tuple[str, PipelineModel]:
        """(version, model) for the named or the latest version."""
        version = version or self.latest_version(name)
        return version, PipelineModel.load(f"{self.root}/{name}/{version}")
