"""Demand around the venues: what visitors look for, what they complain about, and where else they could go."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.functions.numeric import safe_share
from pitchside.functions.text import strip_tokens, without_words
from pitchside.operators.dedup import latest_per_key
from pitchside.operators.neighbours import nearest_alike
from pitchside.operators.recommend import recommend_batch
from pitchside.operators.stats import utc_date_of_millis
from pitchside.operators.text import ranked_top, stop_word_list
from pitchside.plans.place_reviews import site_reviews
from pitchside.plans.sites import scored_sites, sites_frame
from pitchside.sources.tables import REVIEW_FLAT_COLUMNS, Tables


def run_site_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other sites of the same category within 5 km of each site."""
    return nearest_alike(sites_frame(spark, tables_dir))


def phrases(tokens: str, length: int) -> Column:
    """Every run of ``length`` tokens of an array column, joined by spaces."""
    count = F.greatest(F.size(tokens) - length + 1, F.lit(0))
    runs = F.slice(tokens, 1, count)
    for k in range(2, length + 1):
        runs = F.zip_with(runs, F.slice(tokens, k, count), lambda a, b: F.concat_ws(" ", a, b))
    return runs


def complaint_phrases(reviews: DataFrame, sites: DataFrame, stop_words: list[str], length: int = 3, k: int = 20) -> DataFrame:
    """Per venue, the k most frequent phrases of ``length`` words in reviews of its sites rated 1 or 2.

    Ratings and sites are filtered before copies are removed, so only the
    text of negative reviews is shuffled.
    """
    negative = (reviews.select(*REVIEW_FLAT_COLUMNS).where("text IS NOT NULL AND rating <= 2")
                .join(sites.select("gmap_id", F.col("nearest_venue").alias("venue")), "gmap_id").distinct())
    tokens = negative.select("venue", without_words(strip_tokens("text"), stop_words).alias("tokens"))
    counts = (tokens.select("venue", F.explode_outer(phrases("tokens", length)).alias("phrase")).where("phrase IS NOT NULL")
              .groupBy("venue", "phrase").agg(F.count(F.lit(1)).alias("n")))
    return ranked_top(counts, k, [F.col("n").desc(), F.col("phrase").asc()], ["venue"]).select("venue", "rank", "phrase", "n")


def run_complaint_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return complaint_phrases(t.place_reviews, sites_frame(spark, tables_dir), stop_word_list(t.stop_words))


def category_trends(sites: DataFrame, labels: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per venue, label and year: reviews of sites with the label, their share of the venue's reviews, and its change.

    ``labels`` has gmap_id and an array of labels.  Years run from a label's
    first to its last review at a venue; years between without reviews count
    as 0.  Reviews are counted per site and year before anything is joined.
    """
    yearly = reviews.where("gmap_id IS NOT NULL").groupBy("gmap_id", F.year(utc_date_of_millis("time")).alias("year")).count()
    placed = yearly.join(sites.select("gmap_id", F.col("nearest_venue").alias("venue")), "gmap_id")
    totals = placed.groupBy("venue", "year").agg(F.sum("count").alias("total"))
    known = labels.select("gmap_id", F.explode(F.array_distinct(F.array_compact("labels"))).alias("label"))
    counted = placed.join(known, "gmap_id").groupBy("venue", "label", "year").agg(F.sum("count").alias("reviews"))
    years = counted.groupBy("venue", "label").agg(F.explode(F.sequence(F.min("year"), F.max("year"))).alias("year"))
    rows = (years.join(counted, ["venue", "label", "year"], "left").join(totals, ["venue", "year"], "left")
            .withColumn("reviews", F.coalesce("reviews", F.lit(0)))
            .withColumn("share", safe_share("reviews", "total")))
    before = F.lag("share").over(Window.partitionBy("venue", "label").orderBy("year"))
    return rows.withColumn("share_change", F.col("share") - before).select("venue", "label", "year", "reviews", "share", "share_change")


def run_category_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    t, sites = Tables(spark, tables_dir), sites_frame(spark, tables_dir)
    latest = latest_per_key(t.place_sites.select("gmap_id", "seq", "category"), ["gmap_id"], "seq")
    return category_trends(sites, latest.select("gmap_id", F.col("category").alias("labels")), site_reviews(t.place_reviews, sites))


def search_demand_gaps(requests: DataFrame, scored: DataFrame) -> DataFrame:
    """Per venue and category text: the requests, and how many of them no site answers."""
    answered = recommend_batch(requests, scored, k=1).select("request_id", F.lit(1).alias("answered"))
    asked = requests.select("request_id", F.nullif("venue", F.lit("")).alias("venue"), F.nullif(F.lower("category"), F.lit("")).alias("category"))
    return (asked.join(answered, "request_id", "left").groupBy("venue", "category")
            .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("answered").isNull()).alias("unanswered"))
            .withColumn("unanswered_share", F.col("unanswered") / F.col("requests")))


def run_search_demand_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Searches that find nothing, from the stored scored sites."""
    return search_demand_gaps(Tables(spark, tables_dir).search_requests, scored_sites(spark, tables_dir))
