"""Laws: partition independence, one row per person, distance symmetry."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from marketlens.functions.geo import EARTH_RADIUS_KM, haversine_km
from marketlens.plans.features import CustomerFeaturePlan
from marketlens.sources.tables import MarketTables

from .comparison import rows_of


def test_features_do_not_depend_on_partitioning(spark, sf_small):
    t = MarketTables.load(spark, sf_small)
    shuffled = t.replace(**{k: v.repartition(3) for k, v in t.__dict__.items()})
    a = CustomerFeaturePlan(t).features().toPandas()
    b = CustomerFeaturePlan(shuffled).features().toPandas()
    cols = list(a.columns)
    ra = sorted(rows_of(a, cols), key=str)
    rb = sorted(rows_of(b, cols), key=str)
    assert len(ra) == len(rb) > 0
    for x, y in zip(ra, rb):
        for u, v in zip(x, y):
            assert (u == v) or (isinstance(u, float) and math.isclose(u, v, rel_tol=1e-9))
    assert a.customer_unique_id.is_unique


def test_distance_laws(spark):
    rnd = random.Random(11)
    # Made-up coordinates for the test, antipodes and repeats included.
    pts = [(rnd.uniform(-90, 90), rnd.uniform(-180, 180), rnd.uniform(-90, 90), rnd.uniform(-180, 180))
           for _ in range(200)] + [(10.0, 20.0, 10.0, 20.0), (0.0, 0.0, 0.0, 180.0), (None, 1.0, 2.0, 3.0)]
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    a, b, c, d = (F.col(x) for x in "abcd")
    out = df.select(haversine_km(a, b, c, d).alias("x"), haversine_km(c, d, a, b).alias("y")).collect()
    for r in out[:-1]:
        assert math.isclose(r.x, r.y, rel_tol=1e-12, abs_tol=1e-9)
        assert 0 <= r.x <= math.pi * EARTH_RADIUS_KM + 1e-6
    assert out[-3].x == 0.0
    assert math.isclose(out[-2].x, math.pi * EARTH_RADIUS_KM, rel_tol=1e-12)
    assert out[-1].x is None
