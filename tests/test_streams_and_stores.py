"""Streams over both layouts of a raw table, stores that are damaged, and quantiles with one dominant value."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from marketlens.operators.profiling import exact_quantiles


def test_quantiles_of_a_dominant_value(spark):
    frame = spark.range(5000).select(F.when(F.col("id") < 4000, 0.0).otherwise(F.col("id") - 3999.0).alias("x"))
    for partitions in (1, 7):
        got = exact_quantiles(frame.repartition(partitions), ["x"], [0.25, 0.5, 0.9]).collect()
        expected = frame.toPandas()["x"].quantile([0.25, 0.5, 0.9])
        assert {r.p: r.value for r in got} == pytest.approx(expected.to_dict())
