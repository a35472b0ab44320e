"""Nearest neighbours of the same kind within a radius."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.geo import EARTH_RADIUS_KM, haversine
from pitchside.session import work_dir

# Sites of one kind in a grid cell beyond which a smaller radius is tried first, and the least radius.
CROWD = 100
LEAST_KM = 1e-4


class _Grid:
    """Cells about ``km`` high and wide: rows of latitude, each with fewer columns the nearer it lies to a pole."""

    def __init__(self, km: float):
        self.reach = math.degrees(km / EARTH_RADIUS_KM) * (1 + 1e-9)
        self.rows = max(1, math.floor(360 / self.reach))

    def row(self, latitude: Column) -> Column:
        return F.floor((latitude + 90) * self.rows / 360)

    def columns(self, row: Column) -> Column:
        """How many columns a row has."""
        edge = lambda r: F.abs(r * 360 / self.rows - 90)
        farthest = F.least(F.greatest(edge(row), edge(row + 1)), F.lit(90.0))
        return F.greatest(F.floor(self.rows * F.cos(F.radians(farthest))), F.lit(1).cast("long"))

    def column(self, longitude: Column, columns: Column) -> Column:
        return F.floor((longitude + 180) * columns / 360)

    def place(self, sites: DataFrame) -> DataFrame:
        """Add the ``row`` and ``column`` of each site."""
        placed = sites.withColumn("row", self.row(F.col("latitude")))
        columns = self.columns(F.col("row"))
        return placed.withColumn("column", F.pmod(self.column(F.col("longitude"), columns), columns))


def _within(sites: DataFrame, seekers: DataFrame, kind: str, km: float, k: int) -> DataFrame:
    """The k nearest others of each seeker within ``km``, through grid cells of that size."""
    grid = _Grid(km)
    # Meridians draw together towards the poles: the same distance spans more degrees of longitude there.
    ratio = math.sin(km / EARTH_RADIUS_KM) / F.cos(F.radians(F.least(F.abs("latitude") + grid.reach, F.lit(90.0))))
    wide = F.when(ratio < 1, F.degrees(F.asin(ratio)) * (1 + 1e-9)).otherwise(180.0)
    near = (seekers.select(F.col("gmap_id").alias("seeker"), F.col(kind).alias("kind"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                           wide.alias("wide"), F.explode(F.sequence(grid.row(F.col("latitude") - grid.reach), grid.row(F.col("latitude") + grid.reach))).alias("row"))
            .withColumn("columns", grid.columns(F.col("row"))))
    first, last = (grid.column(F.col("lon") + side * F.col("wide"), F.col("columns")) for side in (-1, 1))
    last = F.least(last, first + F.col("columns") - 1)
    near = (near.select("seeker", "kind", "lat", "lon", "row", "columns", F.explode(F.sequence(first, last)).alias("column"))
            .withColumn("column", F.pmod("column", "columns")).drop("columns"))
    pairs = (near.join(grid.place(sites).withColumn("kind", F.col(kind)), ["kind", "row", "column"]).where("gmap_id <> seeker")
             .withColumn("distance_km", haversine("lat", "lon", "latitude", "longitude", EARTH_RADIUS_KM))
             .where(F.col("distance_km") <= km))
    order = Window.partitionBy("seeker").orderBy("distance_km", "gmap_id")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("seeker", "rank", "gmap_id", "name", "avg_rating", "distance_km"))


def search_radii(sites: DataFrame, kind: str, km: float) -> list[float]:
    """Radii to search one after another: quarters of ``km`` down to one whose fullest cell is no crowd."""
    radii = [km]
    while radii[0] > LEAST_KM:
        fullest = _Grid(radii[0]).place(sites).groupBy(kind, "row", "column").count().agg(F.max("count")).first()[0]
        if (fullest or 0) <= CROWD:
            break
        radii.insert(0, radii[0] / 4)
    return radii


def nearest_alike(sites: DataFrame, kind: str = "category", km: float = 5.0, k: int = 5) -> DataFrame:
    """The k nearest other sites with exactly the same ``kind`` within ``km`` of each site.

    The search begins with a radius small enough for the densest quarter and
    widens only for sites that have fewer than k alternatives so far.  A site
    meets its close neighbours alone, so the pairs compared grow with the number
    of sites and not with the square of their density.  Of the sites at one
    point only the first k + 1 are looked at, since no other can be among the k
    nearest of any site.  Sites without kind or coordinates have no alternatives.
    """
    work_dir(sites.sparkSession)
    seekers = (sites.where((F.col(kind) != "") & F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
               .select("gmap_id", "name", "avg_rating", kind, "latitude", "longitude").checkpoint())
    point = Window.partitionBy(kind, "latitude", "longitude").orderBy("gmap_id")
    sites = seekers.withColumn("place", F.row_number().over(point)).where(F.col("place") <= k + 1).drop("place").checkpoint()
    parts = []
    for radius in search_radii(sites, kind, km):
        found = _within(sites, seekers, kind, radius, k)
        if radius < km:
            full = found.withColumn("full", F.max("rank").over(Window.partitionBy("seeker")) == k).where("full").drop("full")
            found = full.checkpoint()
            seekers = seekers.join(found.select(F.col("seeker").alias("gmap_id")).distinct(), "gmap_id", "left_anti")
        parts.append(found)
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result.select(F.col("seeker").alias("gmap_id"), "rank", F.col("gmap_id").alias("alternative_id"),
                         F.col("name").alias("alternative_name"), "avg_rating", "distance_km")
