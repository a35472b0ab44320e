"""Place-review jobs: cleaning, quality profiles, rating and reply statistics, venue summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.nested import first_picture_url, response_fields
from pitchside.functions.numeric import safe_share
from pitchside.operators import profile, stats
from pitchside.operators.dedup import row_fingerprint
from pitchside.plans.sites import ETL_SITES_SQL, sites_frame
from pitchside.session import fresh_dir
from pitchside.sources.sinks import write_table_and_read
from pitchside.sources.tables import REVIEW_FLAT_COLUMNS, Tables

CLEAN_REVIEW_COLUMNS = REVIEW_FLAT_COLUMNS + ["pic_url", "resp_time", "resp_text"]
# Placeholder written where a rated review has no text ("the customer left no comment on their rating").
MISSING_TEXT_PLACEHOLDER = "El cliente no dejó comentarios para su valoración"
NEGATIVE_MAX_RATING = 2


def flatten_reviews(reviews: DataFrame) -> DataFrame:
    """Flat review rows: first picture url and reply fields instead of the nested columns."""
    return reviews.select(*REVIEW_FLAT_COLUMNS, first_picture_url("pics").alias("pic_url"), *response_fields("resp"))


def clean_place_reviews(reviews: DataFrame) -> DataFrame:
    """Flatten, drop the nested and file columns, and keep each distinct review once (nulls equal)."""
    return flatten_reviews(reviews).distinct()


def fill_missing_text(reviews: DataFrame, placeholder: str = MISSING_TEXT_PLACEHOLDER) -> DataFrame:
    """Fill null text with a placeholder only where the review has a rating; flag the changed rows."""
    fill = F.col("text").isNull() & F.col("rating").isNotNull()
    return reviews.select(*[F.when(fill, F.lit(placeholder)).otherwise(F.col("text")).alias("text")
                            if c == "text" else F.col(c) for c in REVIEW_FLAT_COLUMNS + ["source_file"]],
                          fill.alias("filled"))


def per_place_review_stats(reviews: DataFrame) -> DataFrame:
    """Per gmap_id: reviews, rated reviews, rating sum, replies and negative reviews (map-side combined)."""
    return (reviews.groupBy("gmap_id")
            .agg(F.count(F.lit(1)).alias("reviews"), F.count("rating").alias("rated"),
                 F.sum("rating").alias("rating_sum"), F.count_if("replied").alias("replied"),
                 F.count_if(F.col("rating") <= NEGATIVE_MAX_RATING).alias("negative")))


def venue_review_summary(sites: DataFrame, reviews_of_sites: DataFrame, venues: DataFrame) -> DataFrame:
    """Per venue: sites, their reviews, mean rating, reply share and negative share."""
    place = per_place_review_stats(reviews_of_sites)
    site_stats = (sites.select("gmap_id", "nearest_venue").join(place, "gmap_id", "left")
                  .groupBy("nearest_venue")
                  .agg(F.count(F.lit(1)).alias("sites"), F.sum("reviews").alias("reviews"),
                       F.sum("rated").alias("rated"), F.sum("rating_sum").alias("rating_sum"),
                       F.sum("replied").alias("replied"), F.sum("negative").alias("negative")))
    joined = venues.select("venue").join(site_stats, venues["venue"] == site_stats["nearest_venue"], "left")
    reviews = F.coalesce(F.col("reviews"), F.lit(0))
    return joined.select(
        "venue", F.coalesce(F.col("sites"), F.lit(0)).cast("bigint").alias("sites"),
        reviews.cast("bigint").alias("reviews"),
        safe_share("rating_sum", F.when(F.col("rated") > 0, F.col("rated"))).alias("mean_rating"),
        safe_share("replied", F.when(reviews > 0, reviews)).alias("reply_share"),
        safe_share("negative", F.when(F.col("rated") > 0, F.col("rated"))).alias("negative_share"))


def place_rating_drift(sites: DataFrame, reviews_of_sites: DataFrame) -> DataFrame:
    """Listed rating and review count against the reviews present for each site."""
    place = per_place_review_stats(reviews_of_sites)
    j = sites.select("gmap_id", "avg_rating", "num_of_reviews").join(place, "gmap_id", "left")
    reviews = F.coalesce(F.col("reviews"), F.lit(0)).cast("bigint")
    rated = F.coalesce(F.col("rated"), F.lit(0)).cast("bigint")
    mean = safe_share("rating_sum", F.when(rated > 0, rated))
    return j.select("gmap_id", "avg_rating", "num_of_reviews", reviews.alias("reviews"), rated.alias("rated"),
                    mean.alias("review_mean"), (mean - F.col("avg_rating")).alias("drift"),
                    safe_share(reviews, F.when(F.col("num_of_reviews") != 0, F.col("num_of_reviews")))
                    .alias("coverage"))


def response_latency(clean_reviews: DataFrame) -> DataFrame:
    """Owner reply latency in hours per state: count, mean, exact median and replies before the review."""
    replies = (clean_reviews.where(F.col("resp_time").isNotNull())
               .select("state", ((F.col("resp_time") - F.col("time")) / F.lit(3_600_000.0)).alias("hours"),
                       (F.col("resp_time") < F.col("time")).alias("early")))
    summary = replies.groupBy("state").agg(F.count(F.lit(1)).alias("replies"), F.avg("hours").alias("mean_hours"),
                                           F.count_if("early").alias("early_replies"))
    median = stats.exact_quantiles(replies, "state", "hours", [0.5]).select("state", F.col("q0").alias("median_hours"))
    return summary.join(median, "state", "left").select("state", "replies", "mean_hours", "median_hours",
                                                        "early_replies")


def quality_rollup(reviews: DataFrame) -> DataFrame:
    """Per year of ``date`` and in total: rows, clean rows, null texts and repeated review ids.

    Rows are shuffled once by review_id; per (review_id, year) and per
    review_id counts are both computed on that partitioning, so the yearly
    and the whole-table duplicate counts need no second shuffle of raw rows.
    """
    clean = F.col("stars").isNotNull() & F.col("business_id").isNotNull()
    base = reviews.select("review_id", F.year("date").cast("int").alias("year"), clean.alias("clean"),
                          F.col("text").isNull().alias("no_text")).repartition("review_id")
    by_id_year = base.groupBy("review_id", "year").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if("clean").alias("clean_rows"),
        F.count_if("no_text").alias("null_text"))
    surplus = F.greatest(F.col("clean_rows") - 1, F.lit(0))
    yearly = by_id_year.groupBy("year").agg(
        F.sum("rows").alias("rows"), F.sum("clean_rows").alias("clean_rows"), F.sum("null_text").alias("null_text"),
        F.sum(surplus).alias("duplicate_ids"))
    per_id = by_id_year.groupBy("review_id").agg(F.sum("clean_rows").alias("clean_rows"))
    total_dup = per_id.agg(F.sum(surplus).alias("duplicate_ids"))
    zero = F.lit(0).cast("bigint")
    # The total row sums the yearly counts and takes the whole-table duplicate count; no join needed.
    total = (yearly.select("rows", "clean_rows", "null_text", zero.alias("duplicate_ids"))
             .unionByName(total_dup.select(zero.alias("rows"), zero.alias("clean_rows"), zero.alias("null_text"),
                                           "duplicate_ids"))
             .agg(*[F.sum(c).alias(c) for c in ("rows", "clean_rows", "null_text", "duplicate_ids")])
             .select(F.lit(None).cast("int").alias("year"), "rows", "clean_rows", "null_text", "duplicate_ids"))
    out = yearly.select("year", "rows", "clean_rows", "null_text", "duplicate_ids").unionByName(total)
    return out.select(
        "year", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                  for c in ("rows", "clean_rows", "null_text", "duplicate_ids")]) \
        .withColumn("null_text_pct", F.lit(100.0) * safe_share("null_text", "rows")) \
        .withColumn("duplicate_pct", F.coalesce(F.lit(100.0) * safe_share("duplicate_ids", "clean_rows"), F.lit(0.0)))


def site_reviews(reviews: DataFrame, sites: DataFrame) -> DataFrame:
    """The distinct reviews of given sites, without their text.

    Reviews of other places are dropped first, and copies are told by a
    fingerprint of the whole flat row, so no review text is shuffled.
    ``replied`` is true where the owner wrote an answer.
    """
    facts = ["gmap_id", "state", "user_id", "time", "rating"]
    flat = flatten_reviews(reviews).join(sites.select("gmap_id"), "gmap_id", "left_semi")
    return (flat.select(*facts, F.col("resp_text").isNotNull().alias("replied"), row_fingerprint(CLEAN_REVIEW_COLUMNS).alias("fingerprint"))
            .distinct().drop("fingerprint"))


def clean_reviews_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_place_reviews(Tables(spark, tables_dir).place_reviews)


# ---- jobs over a folder of raw tables -------------------------------------------------------------------------------

def run_etl_place_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten and deduplicate the review shards and write the cleaned review table."""
    return write_table_and_read(spark, clean_reviews_frame(spark, tables_dir), fresh_dir(spark, "place_reviews"))


def run_fill_missing_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_missing_text(Tables(spark, tables_dir).place_reviews)


def run_rating_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = stats.value_distribution(Tables(spark, tables_dir).place_reviews, "state", "rating")
    return d.select("state", "rating", "reviews", "pct")


def run_monthly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.monthly_counts(Tables(spark, tables_dir).place_reviews)


def run_response_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.response_rate(Tables(spark, tables_dir).place_reviews)


def run_vote_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.vote_shares(Tables(spark, tables_dir).biz_users)


def run_voted_review_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.voted_review_rates(Tables(spark, tables_dir).biz_reviews)


def run_signup_date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.date_part_counts(Tables(spark, tables_dir).biz_users, "user_id", "member_since")


def run_global_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return stats.rating_totals(t.place_reviews, "place_reviews", "rating").unionByName(
        stats.rating_totals(t.biz_reviews, "biz_reviews", "stars"))


def run_describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.describe_numeric(Tables(spark, tables_dir).biz_reviews, ["stars", "useful", "funny", "cool"])


def run_boxplot_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.boxplot_stats(Tables(spark, tables_dir).place_reviews, "state", "rating")


def run_quality_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality_rollup(Tables(spark, tables_dir).biz_reviews)


def run_approx_distinct_reviewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct reviewers per state by HyperLogLog++ (1% standard error), one pass, mergeable."""
    return (Tables(spark, tables_dir).place_reviews.groupBy("state")
            .agg(F.approx_count_distinct("user_id", 0.01).alias("reviewers")))


def run_approx_text_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of text length per state from a mergeable quantile sketch."""
    lengths = Tables(spark, tables_dir).place_reviews.select("state", F.char_length("text").alias("len"))
    q = stats.approx_quantiles(lengths, "state", "len", [0.5, 0.9, 0.99], accuracy=10_000)
    return q.select("state", F.col("n").alias("texts"), F.get("q", 0).cast("int").alias("p50"),
                    F.get("q", 1).cast("int").alias("p90"), F.get("q", 2).cast("int").alias("p99"))


def run_response_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return response_latency(clean_reviews_frame(spark, tables_dir))


def run_venue_review_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    sites = sites_frame(spark, tables_dir)
    return venue_review_summary(sites, site_reviews(t.place_reviews, sites), t.venues)


def run_place_rating_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    sites = sites_frame(spark, tables_dir)
    return place_rating_drift(sites, site_reviews(Tables(spark, tables_dir).place_reviews, sites))


def run_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return profile.schema_profile(t.place_reviews, "place_reviews").unionByName(
        profile.schema_profile(t.place_sites, "place_sites"))


def run_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.null_profile(Tables(spark, tables_dir).place_reviews)


def run_duplicate_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews = Tables(spark, tables_dir).place_reviews
    return profile.duplicate_count(reviews, {
        "all": reviews.columns,
        "no_file": [c for c in reviews.columns if c != "source_file"],
        "user_place": ["user_id", "gmap_id"],
    })


def run_duplicate_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.duplicate_profile(Tables(spark, tables_dir).place_reviews)


def run_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return profile.completeness(t.place_reviews, "place_reviews").unionByName(
        profile.completeness(t.place_sites, "place_sites"))


def run_usable_rows_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.usable_rows_funnel(Tables(spark, tables_dir).place_reviews, REVIEW_FLAT_COLUMNS)


# ---- reference SQL (DuckDB dialect) -----------------------------------------------------------------------------------

PLACE_REVIEW_COLUMNS = ["user_id", "name", "time", "rating", "text", "pics", "resp", "gmap_id", "state", "source_file"]
PLACE_SITE_COLUMNS = ["gmap_id", "name", "address", "description", "latitude", "longitude", "category", "avg_rating",
                      "num_of_reviews", "price", "hours", "misc", "state", "relative_results", "url", "seq"]


def _round2(x: str) -> str:
    return f"round_even(({x}) * 100, 0) / 100"


CLEAN_REVIEWS_SQL = """
SELECT DISTINCT user_id, name, time, rating, text, gmap_id, state,
       pics[1].url[1] AS pic_url, resp.time AS resp_time, resp.text AS resp_text
FROM place_reviews
"""

ETL_PLACE_REVIEWS_SQL = CLEAN_REVIEWS_SQL

FILL_MISSING_TEXT_SQL = f"""
SELECT user_id, name, time, rating,
       CASE WHEN text IS NULL AND rating IS NOT NULL THEN '{MISSING_TEXT_PLACEHOLDER}' ELSE text END AS text,
       gmap_id, state, source_file, (text IS NULL AND rating IS NOT NULL) AS filled
FROM place_reviews
"""

RATING_DISTRIBUTION_SQL = f"""
SELECT state, rating, count(*) AS reviews,
       {_round2("100.0 * count(*) / sum(count(*)) OVER (PARTITION BY state)")} AS pct
FROM place_reviews WHERE rating IS NOT NULL GROUP BY state, rating
"""

MONTHLY_COUNTS_SQL = """
SELECT state, date_trunc('month', epoch_ms(time))::DATE AS month, count(*) AS reviews
FROM place_reviews GROUP BY ALL
"""

RESPONSE_RATE_SQL = """
SELECT state, count(*) AS reviews, count(*) FILTER (resp IS NOT NULL AND resp.text IS NOT NULL) AS replied,
       count(*) - count(*) FILTER (resp IS NOT NULL AND resp.text IS NOT NULL) AS not_replied,
       100.0 * count(*) FILTER (resp IS NOT NULL AND resp.text IS NOT NULL) / count(*) AS reply_pct
FROM place_reviews GROUP BY state
"""

VOTE_SHARES_SQL = """
WITH s AS (SELECT coalesce(sum(useful), 0) AS u, coalesce(sum(funny), 0) AS f, coalesce(sum(cool), 0) AS c
           FROM biz_users)
SELECT 'useful' AS vote, u::BIGINT AS total, u / nullif(u + f + c, 0) AS share FROM s
UNION ALL SELECT 'funny', f::BIGINT, f / nullif(u + f + c, 0) FROM s
UNION ALL SELECT 'cool', c::BIGINT, c / nullif(u + f + c, 0) FROM s
"""

VOTED_REVIEW_RATES_SQL = """
WITH c AS (SELECT * FROM biz_reviews WHERE stars IS NOT NULL AND business_id IS NOT NULL)
SELECT 'useful' AS vote, count(*) FILTER (useful > 0) AS voted,
       count(*) FILTER (useful > 0) / nullif(count(*), 0) AS share FROM c
UNION ALL SELECT 'funny', count(*) FILTER (funny > 0), count(*) FILTER (funny > 0) / nullif(count(*), 0) FROM c
UNION ALL SELECT 'cool', count(*) FILTER (cool > 0), count(*) FILTER (cool > 0) / nullif(count(*), 0) FROM c
"""

SIGNUP_DATE_PARTS_SQL = """
WITH u AS (
  SELECT DISTINCT user_id, try_strptime(member_since, '%Y-%m-%d %H:%M:%S') AS ts FROM biz_users
), p AS (
  SELECT user_id, 'year' AS part, year(ts) AS value FROM u WHERE ts IS NOT NULL
  UNION ALL SELECT user_id, 'month', month(ts) FROM u WHERE ts IS NOT NULL
  UNION ALL SELECT user_id, 'day', day(ts) FROM u WHERE ts IS NOT NULL
  UNION ALL SELECT user_id, 'hour', hour(ts) FROM u WHERE ts IS NOT NULL
  UNION ALL SELECT user_id, 'minute', minute(ts) FROM u WHERE ts IS NOT NULL
  UNION ALL SELECT user_id, 'second', second(ts) FROM u WHERE ts IS NOT NULL
)
SELECT part, value::INTEGER AS value, count(DISTINCT user_id) AS users FROM p GROUP BY part, value
"""

GLOBAL_TOTALS_SQL = """
SELECT 'place_reviews' AS table_name, count(*) AS rows, count(rating) AS rated, sum(rating)::BIGINT AS rating_sum,
       sum(rating) / nullif(count(rating), 0) AS mean_rating FROM place_reviews
UNION ALL
SELECT 'biz_reviews', count(*), count(stars), sum(stars)::BIGINT, sum(stars) / nullif(count(stars), 0) FROM biz_reviews
"""

DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std, min({c})::DOUBLE AS min,
       quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS p50, quantile_cont({c}, 0.75) AS p75,
       max({c})::DOUBLE AS max
FROM biz_reviews""" for c in ("stars", "useful", "funny", "cool"))

BOXPLOT_STATS_SQL = """
WITH q AS (
  SELECT state, count(*) AS ratings, quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS median,
         quantile_cont(rating, 0.75) AS q3
  FROM place_reviews WHERE rating IS NOT NULL GROUP BY state
)
SELECT q.state, ratings, q1, median, q3, q3 - q1 AS iqr,
       min(r.rating) FILTER (r.rating >= q1 - 1.5 * (q3 - q1))::DOUBLE AS lower_whisker,
       max(r.rating) FILTER (r.rating <= q3 + 1.5 * (q3 - q1))::DOUBLE AS upper_whisker,
       count(*) FILTER (r.rating < q1 - 1.5 * (q3 - q1) OR r.rating > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN place_reviews r ON r.state = q.state AND r.rating IS NOT NULL
GROUP BY q.state, ratings, q1, median, q3
"""

QUALITY_ROLLUP_SQL = """
WITH r AS (
  SELECT review_id, year(date)::INTEGER AS year, (stars IS NOT NULL AND business_id IS NOT NULL) AS clean,
         text IS NULL AS no_text FROM biz_reviews
), yearly AS (
  SELECT year, count(*) AS rows, count(*) FILTER (clean) AS clean_rows, count(*) FILTER (no_text) AS null_text,
         count(*) FILTER (clean) - count(DISTINCT review_id) FILTER (clean) AS duplicate_ids
  FROM r GROUP BY year
), total AS (
  SELECT NULL::INTEGER AS year, count(*) AS rows, count(*) FILTER (clean) AS clean_rows,
         count(*) FILTER (no_text) AS null_text,
         count(*) FILTER (clean) - count(DISTINCT review_id) FILTER (clean) AS duplicate_ids
  FROM r
)
SELECT *, 100.0 * null_text / rows AS null_text_pct,
       coalesce(100.0 * duplicate_ids / nullif(clean_rows, 0), 0.0) AS duplicate_pct
FROM (SELECT * FROM yearly UNION ALL SELECT * FROM total)
"""

RESPONSE_LATENCY_SQL = f"""
WITH r AS (SELECT state, (resp_time - time) / 3600000.0 AS hours, resp_time < time AS early
           FROM ({CLEAN_REVIEWS_SQL}) WHERE resp_time IS NOT NULL)
SELECT state, count(*) AS replies, avg(hours) AS mean_hours, quantile_cont(hours, 0.5) AS median_hours,
       count(*) FILTER (early) AS early_replies
FROM r GROUP BY state
"""

_PLACE_STATS_SQL = f"""
SELECT gmap_id, count(*) AS reviews, count(rating) AS rated, sum(rating) AS rating_sum,
       count(resp_text) AS replied, count(*) FILTER (rating <= 2) AS negative
FROM ({CLEAN_REVIEWS_SQL}) WHERE gmap_id IS NOT NULL GROUP BY gmap_id
"""

VENUE_REVIEW_SUMMARY_SQL = f"""
WITH sites AS ({ETL_SITES_SQL}),
s AS (
  SELECT s.nearest_venue, count(*) AS sites, sum(coalesce(p.reviews, 0)) AS reviews, sum(p.rated) AS rated,
         sum(p.rating_sum) AS rating_sum, sum(p.replied) AS replied, sum(p.negative) AS negative
  FROM sites s LEFT JOIN ({_PLACE_STATS_SQL}) p USING (gmap_id) GROUP BY s.nearest_venue
)
SELECT v.venue, coalesce(s.sites, 0) AS sites, coalesce(s.reviews, 0)::BIGINT AS reviews,
       s.rating_sum / nullif(s.rated, 0) AS mean_rating, s.replied / nullif(s.reviews, 0) AS reply_share,
       s.negative / nullif(s.rated, 0) AS negative_share
FROM venues v LEFT JOIN s ON s.nearest_venue = v.venue
"""

PLACE_RATING_DRIFT_SQL = f"""
WITH sites AS ({ETL_SITES_SQL})
SELECT s.gmap_id, s.avg_rating, s.num_of_reviews, coalesce(p.reviews, 0) AS reviews, coalesce(p.rated, 0) AS rated,
       p.rating_sum / nullif(p.rated, 0) AS review_mean, p.rating_sum / nullif(p.rated, 0) - s.avg_rating AS drift,
       coalesce(p.reviews, 0) / nullif(s.num_of_reviews, 0) AS coverage
FROM sites s LEFT JOIN ({_PLACE_STATS_SQL}) p USING (gmap_id)
"""

SCHEMA_PROFILE_SQL = " UNION ALL ".join(
    [f"SELECT 'place_reviews' AS table_name, '{c}' AS column_name, {i + 1} AS position, "
     f"'{t}' AS data_type, count({c}) AS non_null, {str(n).lower()} AS nested FROM place_reviews"
     for i, (c, t, n) in enumerate(zip(PLACE_REVIEW_COLUMNS,
                                       ["string", "string", "bigint", "int", "string",
                                        "array<struct<url:array<string>>>", "struct<time:bigint,text:string>",
                                        "string", "string", "string"],
                                       [False] * 5 + [True, True] + [False] * 3))]
    + [f"SELECT 'place_sites', '{c}', {i + 1}, '{t}', count({c}), {str(n).lower()} FROM place_sites"
       for i, (c, t, n) in enumerate(zip(PLACE_SITE_COLUMNS,
                                         ["string", "string", "string", "string", "double", "double", "array<string>",
                                          "double", "bigint", "string", "array<array<string>>",
                                          "struct<service_options:array<string>,accessibility:array<string>,"
                                          "payments:array<string>>", "string", "array<string>", "string", "bigint"],
                                         [False] * 6 + [True] + [False] * 3 + [True, True, False, True, False,
                                                                               False]))])

NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER ({c} IS NULL) AS nulls, "
    f"{_round2(f'100.0 * count(*) FILTER ({c} IS NULL) / count(*)')} AS null_pct, "
    f"printf('%.2f%%', {_round2(f'100.0 * count(*) FILTER ({c} IS NULL) / count(*)')}) AS null_label "
    f"FROM place_reviews" for c in PLACE_REVIEW_COLUMNS)

DUPLICATE_COUNT_SQL = f"""
SELECT 'all' AS subset, (SELECT count(*) FROM place_reviews) AS rows,
       (SELECT count(*) FROM place_reviews) - (SELECT count(*) FROM (SELECT DISTINCT * FROM place_reviews)) AS surplus
UNION ALL
SELECT 'no_file', (SELECT count(*) FROM place_reviews),
       (SELECT count(*) FROM place_reviews)
       - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (source_file) FROM place_reviews))
UNION ALL
SELECT 'user_place', (SELECT count(*) FROM place_reviews),
       (SELECT count(*) FROM place_reviews) - (SELECT count(*) FROM (SELECT DISTINCT user_id, gmap_id FROM place_reviews))
"""

DUPLICATE_PROFILE_SQL = f"""
WITH g AS (SELECT *, count(*) AS c FROM place_reviews GROUP BY ALL),
t AS (SELECT sum(c) AS rows FROM g)
""" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, coalesce(sum(c - 1) FILTER ({c} IS NOT NULL), 0)::BIGINT AS dup_cells, "
    f"{_round2(f'100.0 * coalesce(sum(c - 1) FILTER ({c} IS NOT NULL), 0) / (SELECT rows FROM t)')} AS dup_pct "
    f"FROM g" for c in PLACE_REVIEW_COLUMNS)


def _completeness_sql(table: str, cols: list[str]) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
             f"{_round2(f'100.0 * count({c}) / count(*)')} AS complete_pct FROM {table}" for c in cols]
    body = " UNION ALL ".join(parts)
    return (f"SELECT * FROM ({body}) UNION ALL SELECT '{table}', '(table)', avg(complete_pct) "
            f"FROM ({body})")


COMPLETENESS_SQL = (_completeness_sql("place_reviews", PLACE_REVIEW_COLUMNS) + " UNION ALL "
                    + _completeness_sql("place_sites", PLACE_SITE_COLUMNS))

USABLE_ROWS_FUNNEL_SQL = """
WITH c AS (SELECT user_id, name, time, rating, text, gmap_id, state FROM place_reviews
           WHERE user_id IS NOT NULL AND name IS NOT NULL AND time IS NOT NULL AND rating IS NOT NULL
             AND text IS NOT NULL AND gmap_id IS NOT NULL AND state IS NOT NULL)
SELECT (SELECT count(*) FROM place_reviews) AS rows, (SELECT count(*) FROM c) AS complete_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM c)) AS distinct_rows,
       100.0 * (SELECT count(*) FROM c) / (SELECT count(*) FROM place_reviews) AS complete_pct,
       100.0 * (SELECT count(*) FROM (SELECT DISTINCT * FROM c)) / (SELECT count(*) FROM place_reviews) AS distinct_pct
"""
