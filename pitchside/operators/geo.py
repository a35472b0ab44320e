"""Spatial operators: nearest venue within a radius, and place-to-venue distances.

The nearest-venue join never compares every place with every venue.  Each
venue is copied into the grid cells that its search circle's bounding box
touches, the cells are grouped into candidate lists, and every place is
equi-joined to the one list of its own cell.  The exact distance test and the
tie-break then run on that short list inside one projection, so places are
never shuffled when the (small, size-checked) cell table is broadcast, and the
plan stays an equi-join when the venue side is large.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.functions.geo import EARTH_RADIUS_KM, EARTH_RADIUS_MILES, cosine_law, haversine
from pitchside.session import collect_bounded, sized_broadcast

# A venue-cell table up to this many rows is broadcast; beyond it the join shuffles.
BROADCAST_CELL_ROWS = 200_000
# Venues inlined into a projection (every place against every venue) are capped here.
INLINE_VENUE_ROWS = 10_000


def _cell_index(deg: Column, offset: float, cell_deg: float) -> Column:
    return F.floor((deg + F.lit(offset)) / F.lit(cell_deg)).cast("int")


def venue_cells(venues: DataFrame, max_distance: float, radius: float = EARTH_RADIUS_MILES,
                cell_deg: float = 1.0, venue_ord: str = "venue_ord", venue: str = "venue",
                lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Grid cells (lat_cell, lon_cell) -> candidate venues whose circle may reach the cell."""
    n_lon = int(math.ceil(360.0 / cell_deg))
    d_rad = max_distance / radius
    d_deg = math.degrees(d_rad)
    eps = 1e-7  # widen the box a little: extra candidates are filtered exactly later
    vlat, vlon = F.col(lat), F.col(lon)
    # Longitude half-width of the circle's bounding box; a circle over a pole spans all longitudes.
    ratio = F.lit(math.sin(d_rad)) / F.cos(F.radians(vlat))
    covers_pole = (F.abs(vlat) + F.lit(d_deg) >= F.lit(90.0)) | (ratio >= F.lit(1.0))
    dlon = F.when(covers_pole, F.lit(180.0)).otherwise(F.degrees(F.asin(ratio)))
    lat_cells = F.sequence(_cell_index(vlat - F.lit(d_deg + eps), 90.0, cell_deg),
                           _cell_index(vlat + F.lit(d_deg + eps), 90.0, cell_deg))
    lon_lo = _cell_index(vlon - dlon - F.lit(eps), 180.0, cell_deg)
    lon_hi = _cell_index(vlon + dlon + F.lit(eps), 180.0, cell_deg)
    lon_cells = F.when(covers_pole | (lon_hi - lon_lo >= F.lit(n_lon - 1)), F.sequence(F.lit(0), F.lit(n_lon - 1))) \
        .otherwise(F.transform(F.sequence(lon_lo, lon_hi), lambda c: F.pmod(c, F.lit(n_lon))))
    cand = F.struct(F.col(venue_ord).cast("int").alias("ord"), F.col(venue).alias("name"),
                    vlat.alias("lat"), vlon.alias("lon"))
    return (venues
            .where(vlat.isNotNull() & vlon.isNotNull())
            .select(cand.alias("cand"), F.explode(lat_cells).alias("lat_cell"), lon_cells.alias("lon_cells"))
            .select("lat_cell", F.explode("lon_cells").alias("lon_cell"), "cand")
            .groupBy("lat_cell", "lon_cell")
            .agg(F.collect_list("cand").alias("cands")))


def nearest_venue(places: DataFrame, venues: DataFrame, max_distance: float = 20.0,
                  radius: float = EARTH_RADIUS_MILES, cell_deg: float = 1.0,
                  lat: str = "latitude", lon: str = "longitude",
                  out_venue: str = "nearest_venue", out_ord: str = "venue_ord",
                  out_distance: str = "distance_miles") -> DataFrame:
    """Attach the nearest venue within ``max_distance`` (inclusive) to each place.

    Distances are haversine great-circle distances with ``radius``.  Of equal
    distances the venue with the higher ``venue_ord`` wins.  Places with a
    missing coordinate or no venue in range are dropped.  Adds ``out_ord``,
    ``out_venue`` and ``out_distance``.
    """
    n_lon = int(math.ceil(360.0 / cell_deg))
    cells = sized_broadcast(venue_cells(venues, max_distance, radius, cell_deg), BROADCAST_CELL_ROWS)
    plat, plon = F.col(lat), F.col(lon)
    located = (places.where(plat.isNotNull() & plon.isNotNull())
               .withColumn("__lat_cell", _cell_index(plat, 90.0, cell_deg))
               .withColumn("__lon_cell", F.pmod(_cell_index(plon, 180.0, cell_deg), F.lit(n_lon))))
    joined = located.join(cells, (F.col("__lat_cell") == cells["lat_cell"]) & (F.col("__lon_cell") == cells["lon_cell"]),
                          "inner")
    scored = F.transform(F.col("cands"), lambda v: F.struct(
        haversine(plat, plon, v["lat"], v["lon"], radius).alias("d"),
        (-v["ord"]).alias("neg_ord"),
        v["ord"].alias("ord"),
        v["name"].alias("name")))
    # Filter by radius before taking the minimum: array_min would prefer a null distance.
    best = F.array_min(F.filter(scored, lambda s: s["d"] <= F.lit(float(max_distance))))
    out_cols = [c for c in places.columns]
    # The best candidate comes out of an outer generator, so the null test below stays above it instead
    # of being copied (with all the distance arithmetic) into the join condition.
    return (joined
            .select(*[F.col(c) for c in out_cols], F.explode_outer(F.array(best)).alias("__best"))
            .where(F.col("__best").isNotNull())
            .select(*[F.col(c) for c in out_cols],
                    F.col("__best.ord").alias(out_ord),
                    F.col("__best.name").alias(out_venue),
                    F.col("__best.d").alias(out_distance)))


def venue_distances(places: DataFrame, venues: DataFrame, key: str = "seq",
                    lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Distance from every located place to every venue: miles (haversine) and km (cosine law).

    The output has one row per place and venue by definition, so the venue
    dimension is inlined into the projection after a size check; places are
    neither shuffled nor joined.
    """
    rows = collect_bounded(venues.select("venue_ord", "latitude", "longitude").orderBy("venue_ord"),
                           INLINE_VENUE_ROWS, "venues")
    arr = F.array(*[F.struct(F.lit(int(r["venue_ord"])).alias("venue_ord"),
                             F.lit(float(r["latitude"])).alias("vlat"),
                             F.lit(float(r["longitude"])).alias("vlon")) for r in rows
                    if r["latitude"] is not None and r["longitude"] is not None])
    plat, plon = F.col(lat), F.col(lon)
    pairs = F.transform(arr, lambda v: F.struct(
        v["venue_ord"].alias("venue_ord"),
        haversine(plat, plon, v["vlat"], v["vlon"], EARTH_RADIUS_MILES).alias("miles"),
        cosine_law(plat, plon, v["vlat"], v["vlon"], EARTH_RADIUS_KM).alias("km")))
    return (places.where(plat.isNotNull() & plon.isNotNull())
            .select(F.col(key), F.inline(pairs)))
