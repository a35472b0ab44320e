"""Reviewer activity and venue rating trends over the cleaned place reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions.geo import EARTH_RADIUS_MILES, haversine
from pitchside.functions.numeric import safe_share
from pitchside.operators.kpi import pct_change
from pitchside.operators.stats import month_of, utc_date_of_millis
from pitchside.plans.place_reviews import CLEAN_REVIEWS_SQL, clean_reviews_frame, site_reviews
from pitchside.plans.sites import ETL_SITES_SQL, sites_frame
from pitchside.session import sized_broadcast
from pitchside.sources.tables import Tables

TOP_REVIEWERS = 10


def reviewer_activity(clean_reviews: DataFrame, k: int = TOP_REVIEWERS) -> DataFrame:
    """Per state, the k most active reviewers: reviews, mean rating and first and last review month.

    Counts are combined map-side per (state, reviewer), so a very active
    reviewer costs one partial row per task; the top-k filter on the row
    number is applied per partition before the final shuffle.
    """
    month = month_of(utc_date_of_millis("time"))
    per_user = (clean_reviews.where(F.col("user_id").isNotNull())
                .groupBy("state", "user_id")
                .agg(F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("mean_rating"),
                     F.min(month).alias("first_month"), F.max(month).alias("last_month")))
    w = Window.partitionBy("state").orderBy(F.col("reviews").desc(), F.col("user_id").asc())
    return (per_user.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select("state", "rank", "user_id", "reviews", "mean_rating", "first_month", "last_month"))


def reviewer_overlap(sites: DataFrame, reviews: DataFrame, venues: DataFrame) -> DataFrame:
    """For each pair of venues: their distance, the reviewers who rate near each, and those who rate near both.

    Reviewers are counted by the set of venues that they rate near, and only
    different sets are taken apart into pairs, so the work after the first
    grouping doesn't grow with the reviewers.  Reviews without rating or
    reviewer don't count.  The venue list is small and travels as one row.
    """
    rated = reviews.where("rating IS NOT NULL AND user_id IS NOT NULL").select("user_id", "gmap_id")
    near = rated.join(sites.select("gmap_id", "nearest_venue"), "gmap_id").groupBy("user_id").agg(F.sort_array(F.collect_set("nearest_venue")).alias("near"))
    both = (near.groupBy("near").agg(F.count(F.lit(1)).alias("n"))
            .select("n", "near", F.explode("near").alias("a")).select("n", "a", F.explode("near").alias("b"))
            .groupBy("a", "b").agg(F.sum("n").alias("n")))
    own = both.where("a = b")
    listed = venues.agg(F.collect_list(F.struct("venue_ord", "venue", "latitude", "longitude")).alias("all"))
    pairs = listed.select("all", F.explode("all").alias("a")).select("a", F.explode("all").alias("b")).where("a < b").select(
        F.col("a.venue").alias("venue_a"), F.col("b.venue").alias("venue_b"),
        haversine("a.latitude", "a.longitude", "b.latitude", "b.longitude").alias("distance_miles"))
    counts = {"reviewers_a": (own, ["venue_a", "venue_a"]), "reviewers_b": (own, ["venue_b", "venue_b"]), "shared_reviewers": (both, ["venue_a", "venue_b"])}
    for name, (counted, keys) in counts.items():
        counted = counted.select(F.col("a").alias("__a"), F.col("b").alias("__b"), F.col("n").alias(name))
        pairs = pairs.join(counted, (F.col(keys[0]) == F.col("__a")) & (F.col(keys[1]) == F.col("__b")), "left").drop("__a", "__b")
    return pairs.select("venue_a", "venue_b", "distance_miles", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts])


def run_reviewer_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return reviewer_overlap(sites_frame(spark, tables_dir), t.place_reviews, t.venues)


def venue_rating_trend(sites: DataFrame, clean_reviews: DataFrame, venues: DataFrame) -> DataFrame:
    """Per venue and month: reviews of its sites, their mean rating, and the change from the calendar month before.

    A month whose predecessor has no reviews has no previous mean.
    """
    month = month_of(utc_date_of_millis("time"))
    per_place = (clean_reviews.where(F.col("gmap_id").isNotNull())
                 .groupBy("gmap_id", month.alias("month"))
                 .agg(F.count(F.lit(1)).alias("n"), F.count("rating").alias("rated"), F.sum("rating").alias("s")))
    venue_names = sized_broadcast(venues.select(F.col("venue").alias("nearest_venue")), 100_000)
    site_venues = sites.select("gmap_id", "nearest_venue").join(venue_names, "nearest_venue", "left_semi")
    monthly = (per_place.join(site_venues, "gmap_id")
               .groupBy(F.col("nearest_venue").alias("venue"), "month")
               .agg(F.sum("n").alias("reviews"), F.sum("rated").alias("rated"), F.sum("s").alias("rating_sum")))
    w = Window.partitionBy("venue").orderBy("month")
    mean = safe_share("rating_sum", F.when(F.col("rated") > 0, F.col("rated")))
    return (monthly.withColumn("mean_rating", mean)
            .withColumn("previous_mean", F.when(F.lag("month").over(w) == F.add_months("month", -1),
                                                F.lag("mean_rating").over(w)))
            .withColumn("pct_change", pct_change(F.col("mean_rating"), F.col("previous_mean")))
            .select("venue", "month", "reviews", "mean_rating", "previous_mean", "pct_change"))


def run_reviewer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reviewer_activity(clean_reviews_frame(spark, tables_dir))


def run_venue_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, sites = Tables(spark, tables_dir), sites_frame(spark, tables_dir)
    return venue_rating_trend(sites, site_reviews(t.place_reviews, sites), t.venues)


# ---- reference SQL (DuckDB dialect) -----------------------------------------------------------------------------------

REVIEWER_ACTIVITY_SQL = f"""
WITH u AS (
  SELECT state, user_id, count(*) AS reviews, avg(rating) AS mean_rating,
         min(date_trunc('month', epoch_ms(time))::DATE) AS first_month,
         max(date_trunc('month', epoch_ms(time))::DATE) AS last_month
  FROM ({CLEAN_REVIEWS_SQL}) WHERE user_id IS NOT NULL GROUP BY state, user_id
), r AS (SELECT *, (row_number() OVER (PARTITION BY state ORDER BY reviews DESC, user_id))::INTEGER AS rank FROM u)
SELECT state, rank, user_id, reviews, mean_rating, first_month, last_month FROM r WHERE rank <= {TOP_REVIEWERS}
"""

VENUE_RATING_TREND_SQL = f"""
WITH s AS ({ETL_SITES_SQL}),
m AS (
  SELECT s.nearest_venue AS venue, date_trunc('month', epoch_ms(r.time))::DATE AS month, count(*) AS reviews,
         sum(r.rating) / nullif(count(r.rating), 0) AS mean_rating
  FROM ({CLEAN_REVIEWS_SQL}) r JOIN s USING (gmap_id)
  WHERE s.nearest_venue IN (SELECT venue FROM venues)
  GROUP BY 1, 2
)
SELECT m.venue, m.month, m.reviews, m.mean_rating, p.mean_rating AS previous_mean,
       CASE WHEN p.mean_rating <> 0 THEN 100.0 * (m.mean_rating - p.mean_rating) / p.mean_rating END AS pct_change
FROM m LEFT JOIN m p ON p.venue = m.venue AND p.month = m.month - INTERVAL 1 MONTH
"""

REVIEWER_OVERLAP_SQL = f"""
WITH near AS (SELECT DISTINCT r.user_id, s.nearest_venue AS venue
              FROM place_reviews r JOIN ({ETL_SITES_SQL}) s USING (gmap_id) WHERE r.rating IS NOT NULL AND r.user_id IS NOT NULL)
SELECT a.venue AS venue_a, b.venue AS venue_b,
       2 * {EARTH_RADIUS_MILES} * asin(sqrt(least(1.0, pow(sin(radians(b.latitude - a.latitude) / 2), 2)
         + cos(radians(a.latitude)) * cos(radians(b.latitude)) * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_miles,
       (SELECT count(*) FROM near n WHERE n.venue = a.venue) AS reviewers_a,
       (SELECT count(*) FROM near n WHERE n.venue = b.venue) AS reviewers_b,
       (SELECT count(*) FROM near n JOIN near m USING (user_id) WHERE n.venue = a.venue AND m.venue = b.venue) AS shared_reviewers
FROM venues a JOIN venues b ON (a.venue_ord, a.venue) < (b.venue_ord, b.venue)
"""
