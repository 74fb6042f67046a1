"""Great-circle distance as a native column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Haversine distance in km; null when any coordinate is null.

    a = sin²(Δφ/2) + cos φ1 · cos φ2 · sin²(Δλ/2), d = 2 R atan2(√a, √(1−a)).
    ``a`` is clamped to [0, 1] against rounding; ``when`` keeps nulls null.
    """
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lng2 - lng1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).when(a < 0.0, F.lit(0.0)).otherwise(a)
    return F.lit(2 * EARTH_RADIUS_KM) * F.atan2(F.sqrt(a), F.sqrt(F.lit(1.0) - a))
