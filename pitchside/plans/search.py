"""Search jobs: the search form's default request, stored requests and radius search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators import recommend
from pitchside.plans.sites import ETL_SITES_SQL as ETL_SITES_SQL_REF
from pitchside.plans.sites import SCORE_SITES_SQL, reused_sites, scored_sites, sites_frame
from pitchside.session import collect_bounded
from pitchside.sources.tables import Tables

# The search form's defaults: the first venue, cheap restaurants, under five miles.
DEFAULT_CATEGORY = "Restaurant"
DEFAULT_PRICE = "$"
DEFAULT_MAX_MILES = 5.0
DEFAULT_RADIUS_KM = 5.0


def _first_venue(spark: SparkSession, tables_dir: str):
    rows = collect_bounded(Tables(spark, tables_dir).venues.orderBy("venue_ord").limit(1), 1, "first venue")
    return rows[0]


def run_recommend_by_venue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best cheap restaurants under five miles from the first venue."""
    venue = _first_venue(spark, tables_dir)
    top = recommend.recommend_by_venue(scored_sites(spark, tables_dir), venue["venue"], DEFAULT_CATEGORY,
                                       DEFAULT_PRICE, DEFAULT_MAX_MILES, k=10)
    return top.select("rank", "gmap_id", "name", "category", "price", "distance_miles", "avg_rating",
                      "predicted_rating")


def run_recommend_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored search request answered with its ten best places."""
    requests = Tables(spark, tables_dir).search_requests
    return recommend.recommend_batch(requests, scored_sites(spark, tables_dir), k=10)


def run_recommend_by_radius(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five best restaurants by listed rating within 5 km of the first venue's city."""
    venue = _first_venue(spark, tables_dir)
    top = recommend.recommend_by_radius(sites_frame(spark, tables_dir), venue["latitude"], venue["longitude"],
                                        DEFAULT_CATEGORY, DEFAULT_PRICE, DEFAULT_RADIUS_KM, k=5)
    return top.select("rank", "gmap_id", "name", "description", "avg_rating", "price", "latitude", "longitude",
                      "distance_km")


def run_resolve_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return recommend.resolve_requests(t.search_requests, t.venues)


# Per-venue site count and mean listed rating, with the venue as a bound parameter.
VENUE_SUMMARY_SQL = """
SELECT CAST(:venue AS STRING) AS venue,
       COUNT(*) AS sites,
       AVG(avg_rating) AS mean_rating
FROM sites
WHERE nearest_venue = :venue
"""


def run_sql_over_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary SQL over the curated sites, run once per venue with a bound value.

    Values are bound as parameters, never spliced into the text, so a value
    holding quotes is plain text that matches nothing.
    """
    reused_sites(spark, tables_dir).createOrReplaceTempView("sites")
    venues = [r["venue"] for r in collect_bounded(Tables(spark, tables_dir).venues.select("venue"), 100_000, "venues")]
    probes = venues + ["Peachtree Dome' OR '1'='1"]
    result = None
    for v in probes:
        part = spark.sql(VENUE_SUMMARY_SQL, args={"venue": v})
        result = part if result is None else result.unionByName(part)
    return result.select("venue", F.col("sites").cast("bigint"), "mean_rating")


# Reference SQL (DuckDB dialect) for the search jobs.


_SCORED_SITES_SQL = SCORE_SITES_SQL.replace(
    "SELECT s.gmap_id, s.nearest_venue,", "SELECT s.gmap_id, s.name, s.category, s.price, s.nearest_venue,", 1)

RECOMMEND_BY_VENUE_SQL = f"""
WITH scored AS ({_SCORED_SITES_SQL})
SELECT (row_number() OVER (ORDER BY predicted_rating DESC NULLS LAST, gmap_id))::INTEGER AS rank,
       gmap_id, name, category, price, distance_miles, avg_rating, predicted_rating
FROM scored
WHERE nearest_venue = (SELECT venue FROM venues ORDER BY venue_ord LIMIT 1)
  AND category ILIKE '%Restaurant%' AND distance_miles < 5 AND price = '$'
ORDER BY rank LIMIT 10
"""

RECOMMEND_BATCH_SQL = f"""
WITH scored AS ({_SCORED_SITES_SQL}),
m AS (
  SELECT r.request_id, s.gmap_id, s.nearest_venue, s.distance_miles, s.predicted_rating
  FROM search_requests r JOIN scored s
    ON (r.venue IS NULL OR r.venue = '' OR s.nearest_venue = r.venue)
   AND (r.category IS NULL OR r.category = '' OR s.category ILIKE '%' || r.category || '%')
   AND (r.price IS NULL OR r.price = '' OR s.price = r.price)
   AND (r.max_miles IS NULL OR s.distance_miles < r.max_miles)
)
SELECT request_id, rank, gmap_id, nearest_venue, distance_miles, predicted_rating FROM (
  SELECT *, (row_number() OVER (PARTITION BY request_id ORDER BY predicted_rating DESC NULLS LAST, gmap_id))::INTEGER
         AS rank FROM m)
WHERE rank <= 10
"""

RECOMMEND_BY_RADIUS_SQL = f"""
WITH sites AS ({ETL_SITES_SQL_REF}),
c AS (SELECT latitude AS lat0, longitude AS lon0 FROM venues ORDER BY venue_ord LIMIT 1),
d AS (
  SELECT s.*, 6371 * acos(greatest(-1.0, least(1.0, cos(radians(lat0)) * cos(radians(s.latitude))
           * cos(radians(s.longitude) - radians(lon0)) + sin(radians(lat0)) * sin(radians(s.latitude))))) AS distance_km
  FROM sites s, c WHERE s.category = 'Restaurant' AND s.price = '$'
)
SELECT (row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, gmap_id))::INTEGER AS rank,
       gmap_id, name, description, avg_rating, price, latitude, longitude, distance_km
FROM d WHERE distance_km <= 5
ORDER BY rank LIMIT 5
"""

RESOLVE_REQUESTS_SQL = """
SELECT r.request_id, v.latitude, v.longitude, r.category,
       CASE r.budget_label WHEN '$ (0-9)' THEN '$' WHEN '$$ (10-99)' THEN '$$'
            WHEN '$$$ (100-999)' THEN '$$$' WHEN '$$$$ (+1000)' THEN '$$$$' END AS price_signs,
       CASE r.radius_band WHEN '0-1 km' THEN 1.0 WHEN '1-5 km' THEN 5.0 WHEN '5-10 km' THEN 10.0 ELSE 0.0 END
         ::DOUBLE AS radius_km
FROM search_requests r
LEFT JOIN (SELECT city, arg_min(latitude, venue_ord) AS latitude, arg_min(longitude, venue_ord) AS longitude
           FROM venues GROUP BY city) v ON r.city = v.city
"""

SQL_OVER_TABLES_SQL = f"""
WITH sites AS ({ETL_SITES_SQL_REF}),
probe AS (SELECT venue FROM venues UNION ALL SELECT 'Peachtree Dome'' OR ''1''=''1')
SELECT p.venue, count(s.gmap_id) AS sites, avg(s.avg_rating) AS mean_rating
FROM probe p LEFT JOIN sites s ON s.nearest_venue = p.venue
GROUP BY p.venue
"""
