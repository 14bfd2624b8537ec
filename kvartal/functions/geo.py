"""Point geometry on (lon, lat) in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius of WGS 84, in metres.
EARTH_RADIUS_M = 6371008.7714


def planar_d2(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Squared planar distance in degrees, the ordering used to choose a nearest station."""
    return (lon1 - lon2) * (lon1 - lon2) + (lat1 - lat2) * (lat1 - lat2)


def haversine_m(lon1: Column, lat1: Column, lon2: Column, lat2: Column) -> Column:
    """Great-circle distance in metres on a sphere of the mean Earth radius."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def rounded_meters(d: Column) -> Column:
    """Metres as an integer, halves rounded to even."""
    return F.bround(d, 0).cast("int")
