"""Great-circle distances and bounding boxes as Column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8
EARTH_RADIUS_KM = 6371.0


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def haversine(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_MILES) -> Column:
    """Haversine distance 2R·asin(sqrt(sin²(Δlat/2) + cos lat1·cos lat2·sin²(Δlon/2))).

    Inputs are degrees, latitude first; the unit follows ``radius``.
    """
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlat = p2 - p1
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    # Rounding can push h a hair above 1 for antipodal points; asin would give NaN.
    return F.lit(2 * radius) * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def cosine_law(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_KM) -> Column:
    """Spherical law of cosines, R·acos(x), with x clamped to [-1, 1]."""
    p1, p2 = F.radians(_col(lat1)), F.radians(_col(lat2))
    dlon = F.radians(_col(lon2)) - F.radians(_col(lon1))
    x = F.cos(p1) * F.cos(p2) * F.cos(dlon) + F.sin(p1) * F.sin(p2)
    clamped = F.when(x.isNull(), None).otherwise(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), x)))
    return F.lit(radius) * F.acos(clamped)


def bounding_box(lat: float, lon: float, distance: float, radius: float) -> tuple:
    """Latitude/longitude bounds of every point within ``distance`` of (lat, lon).

    Returns (lat_min, lat_max, lon_ranges) where lon_ranges is a list of
    (lo, hi) pairs; it is split at the antimeridian and covers every
    longitude when the circle reaches a pole.
    """
    d = distance / radius
    dlat = math.degrees(d)
    lat_min, lat_max = lat - dlat, lat + dlat
    if lat_max >= 90 or lat_min <= -90 or math.sin(d) >= math.cos(math.radians(lat)):
        return max(lat_min, -90.0), min(lat_max, 90.0), [(-180.0, 180.0)]
    dlon = math.degrees(math.asin(math.sin(d) / math.cos(math.radians(lat))))
    lo, hi = lon - dlon, lon + dlon
    if lo < -180:
        return lat_min, lat_max, [(lo + 360, 180.0), (-180.0, hi)]
    if hi > 180:
        return lat_min, lat_max, [(lo, 180.0), (-180.0, hi - 360)]
    return lat_min, lat_max, [(lo, hi)]


def in_box(lat, lon, box: tuple, margin: float = 1e-9) -> Column:
    """Predicate for a box from :func:`bounding_box`; a cheap prefilter before exact distance."""
    lat_min, lat_max, lon_ranges = box
    lat_c, lon_c = _col(lat), _col(lon)
    cond = lat_c.between(lat_min - margin, lat_max + margin)
    lon_cond = None
    for lo, hi in lon_ranges:
        part = lon_c.between(lo - margin, hi + margin)
        lon_cond = part if lon_cond is None else (lon_cond | part)
    return cond & lon_cond
