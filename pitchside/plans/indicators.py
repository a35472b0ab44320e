"""Indicator jobs: monthly negative reviews, restaurant demand and hotel growth per host city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators import kpi
from pitchside.operators.dedup import row_fingerprint
from pitchside.operators.recommend import contains_ignore_case
from pitchside.plans.sites import ETL_SITES_SQL, sites_frame
from pitchside.session import sized_broadcast
from pitchside.sources.tables import REVIEW_FLAT_COLUMNS, Tables

CITY_ROWS = 100_000


def places_of_kind(spark: SparkSession, tables_dir: str, word: str) -> DataFrame:
    """Sites whose category text contains ``word`` (ignoring case), with their venue's city."""
    venues = sized_broadcast(Tables(spark, tables_dir).venues.select(F.col("venue").alias("nearest_venue"), "city"),
                             CITY_ROWS)
    return (sites_frame(spark, tables_dir).where(contains_ignore_case(F.col("category"), word))
            .select("gmap_id", "nearest_venue").join(venues, "nearest_venue").select("gmap_id", "city"))


def distinct_facts(reviews: DataFrame, facts: list[str]) -> DataFrame:
    """The given columns of the distinct reviews; copies are told by a fingerprint, so no text is shuffled."""
    return reviews.select(*facts, row_fingerprint(REVIEW_FLAT_COLUMNS).alias("fingerprint")).distinct().drop("fingerprint")


def run_kpi_negative_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kpi.monthly_negative_kpi(distinct_facts(Tables(spark, tables_dir).place_reviews, ["time", "rating"]))


def run_kpi_restaurant_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    places = places_of_kind(spark, tables_dir, "restaurant")
    reviews = Tables(spark, tables_dir).place_reviews.join(places.select("gmap_id"), "gmap_id", "left_semi")
    return kpi.demand_kpi(distinct_facts(reviews, ["gmap_id", "time"]), places)


def run_kpi_hotel_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews = Tables(spark, tables_dir).place_reviews.select("gmap_id", "time")
    return kpi.growth_kpi(reviews, places_of_kind(spark, tables_dir, "hotel"))


# ---- reference SQL (DuckDB dialect) -----------------------------------------------------------------------------------

_DISTINCT_REVIEWS = "SELECT DISTINCT user_id, name, time, rating, text, gmap_id, state FROM place_reviews"


def _change_sql(partition: str, order: str, test: str) -> str:
    over = f"OVER ({'PARTITION BY ' + partition + ' ' if partition else ''}ORDER BY {order})"
    return (f"lag(value) {over} AS previous, "
            f"CASE WHEN lag(value) {over} <> 0 THEN 100.0 * (value - lag(value) {over}) / lag(value) {over} END "
            f"AS pct_change")


KPI_NEGATIVE_REVIEWS_SQL = f"""
WITH r AS (SELECT date_trunc('month', epoch_ms(time))::DATE AS month, rating FROM ({_DISTINCT_REVIEWS})),
c AS (SELECT month, count(*) FILTER (rating <= 2) AS value FROM r GROUP BY month),
s AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM c),
v AS (SELECT s.month, coalesce(c.value, 0) AS value FROM s LEFT JOIN c USING (month)),
p AS (SELECT month, value, {_change_sql("", "month", "")} FROM v)
SELECT month, value, previous, pct_change, CASE WHEN pct_change IS NOT NULL THEN pct_change <= -2 END AS target_met
FROM p
"""

_PLACES_SQL = """
SELECT s.gmap_id, v.city FROM ({sites}) s JOIN venues v ON v.venue = s.nearest_venue
WHERE s.category ILIKE '%{word}%'
"""

KPI_RESTAURANT_DEMAND_SQL = f"""
WITH pl AS ({_PLACES_SQL.format(sites=ETL_SITES_SQL, word="restaurant")}),
r AS (SELECT pl.city, make_date(year(epoch_ms(time)), CASE WHEN month(epoch_ms(time)) <= 6 THEN 1 ELSE 7 END, 1)
             AS period
      FROM ({_DISTINCT_REVIEWS}) x JOIN pl USING (gmap_id)),
c AS (SELECT city, period, count(*) AS value FROM r GROUP BY ALL),
s AS (SELECT city, unnest(generate_series(min(period), max(period), INTERVAL 6 MONTH))::DATE AS period
      FROM c GROUP BY city),
v AS (SELECT s.city, s.period, coalesce(c.value, 0) AS value FROM s LEFT JOIN c USING (city, period)),
p AS (SELECT city, period, value, {_change_sql("city", "period", "")} FROM v)
SELECT city, period, value, previous, pct_change, CASE WHEN pct_change IS NOT NULL THEN pct_change >= 2 END AS target_met
FROM p
"""

KPI_HOTEL_GROWTH_SQL = f"""
WITH pl AS ({_PLACES_SQL.format(sites=ETL_SITES_SQL, word="hotel")}),
f AS (SELECT pl.city, min(year(epoch_ms(r.time))) AS first_year
      FROM place_reviews r JOIN pl USING (gmap_id) GROUP BY pl.gmap_id, pl.city),
last AS (SELECT max(year(epoch_ms(time))) AS last_year FROM place_reviews),
s AS (SELECT city, unnest(generate_series(min(first_year), greatest(min(first_year), (SELECT last_year FROM last))))
        AS year FROM f GROUP BY city),
v AS (SELECT s.city, s.year::INTEGER AS year,
             (SELECT count(*) FROM f WHERE f.city = s.city AND f.first_year <= s.year) AS value FROM s),
p AS (SELECT city, year, value, {_change_sql("city", "year", "")} FROM v)
SELECT city, year, value, previous, pct_change, CASE WHEN pct_change IS NOT NULL THEN pct_change >= 20 END AS target_met
FROM p
"""
