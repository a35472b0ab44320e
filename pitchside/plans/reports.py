"""Exploratory reports: every per-state view of the place reviews, and the directory review report.

Both are long tables, one row per (section, state or group, item) with a
numeric ``value`` and an optional ``text``, so one report collects sections
of different shapes.  Each section is an existing distributed operator; the
report only stacks their small results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.text import strip_tokens, without_words, word_tokens
from pitchside.operators import sentiment, stats, text
from pitchside.operators.sampling import sample_n
from pitchside.plans.place_reviews import clean_place_reviews, quality_rollup
from pitchside.sources.tables import REVIEW_FLAT_COLUMNS, Tables

REPORT_SCHEMA = "section string, grp string, item string, value double, text string"


def _rows(df: DataFrame, section: str, grp, item, value, text_col=None) -> DataFrame:
    def c(x):
        return F.col(x) if isinstance(x, str) else x
    return df.select(F.lit(section).alias("section"), c(grp).cast("string").alias("grp"),
                     c(item).cast("string").alias("item"), c(value).cast("double").alias("value"),
                     (c(text_col) if text_col is not None else F.lit(None)).cast("string").alias("text"))


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def state_review_report(reviews: DataFrame, lexicon: DataFrame, stop_words: list[str]) -> DataFrame:
    """Per state: rows loaded, nulls in each column, duplicate share, rating distribution, reply rate, sentiment shares,
    top words and top adjacent word pairs."""
    clean = clean_place_reviews(reviews)
    docs = reviews.select(*REVIEW_FLAT_COLUMNS).distinct()
    with_text = docs.where(F.col("text").isNotNull())
    loaded = reviews.groupBy("state").agg(F.count(F.lit(1)).alias("n"), F.array(*[
        F.struct(F.lit(c).alias("item"), F.count_if(F.col(c).isNull()).alias("nulls"))
        for c in reviews.columns if c != "state"]).alias("columns"))
    nulls = loaded.select("state", "n", F.inline("columns"))
    per_state_dups = (reviews.groupBy(*reviews.columns).agg(F.count(F.lit(1)).alias("c"))
                      .groupBy("state").agg(F.sum(F.col("c") - 1).alias("surplus")))
    ratings = stats.value_distribution(reviews, "state", "rating")
    replies = stats.response_rate(reviews)
    polar = sentiment.polarity(docs, lexicon)
    shares = sentiment.sentiment_distribution(polar)
    words = text.top_words(with_text, without_words(word_tokens("text"), stop_words), 10, ["state"])
    pairs = text.top_ngrams(with_text, without_words(strip_tokens("text"), stop_words), 10, ["state"])
    cleaned = clean.groupBy("state").agg(F.count(F.lit(1)).alias("n"))
    return _stack([
        _rows(loaded, "loading", "state", F.lit("rows"), "n"),
        _rows(cleaned, "loading", "state", F.lit("distinct_flat_rows"), "n"),
        _rows(nulls, "quality", "state", F.concat(F.lit("null_"), F.col("item"), F.lit("_pct")), F.col("nulls") * 100.0 / F.col("n")),
        _rows(per_state_dups.join(loaded, "state"), "quality", "state", F.lit("duplicate_pct"),
              F.col("surplus") * 100.0 / F.col("n")),
        _rows(ratings, "ratings", "state", F.concat(F.lit("rating_"), F.col("rating").cast("string")), "pct"),
        _rows(replies, "replies", "state", F.lit("reply_pct"), "reply_pct"),
        _rows(shares, "sentiment", "state", "label", "share"),
        _rows(words, "top_words", "state", F.col("rank"), "n", "word"),
        _rows(pairs, "top_word_pairs", "state", F.col("rank"), "n", F.concat_ws(" ", "first_word", "second_word")),
    ])


def directory_review_report(reviews: DataFrame, tips: DataFrame, users: DataFrame) -> DataFrame:
    """Yearly quality counts, star and vote summaries, vote rates, a 20-review sample, tip figures and sign-ups
    by each calendar part."""
    rollup = quality_rollup(reviews)
    described = stats.describe_numeric(reviews, ["stars", "useful", "funny", "cool"])
    rates = stats.voted_review_rates(reviews)
    sample = sample_n(reviews, 20, 1)
    signup = stats.date_part_counts(users, "user_id", "member_since")
    tip_totals = tips.agg(F.count(F.lit(1)).alias("rows"), F.count("text").alias("with_text"),
                          F.sum("compliment_count").alias("compliments"))
    desc_cols = ["count", "mean", "std", "min", "p25", "p50", "p75", "max"]
    return _stack([
        _rows(rollup, "quality_by_year", F.coalesce(F.col("year").cast("string"), F.lit("all")), F.lit("rows"), "rows"),
        _rows(rollup, "quality_by_year", F.coalesce(F.col("year").cast("string"), F.lit("all")),
              F.lit("null_text_pct"), "null_text_pct"),
        _rows(rollup, "quality_by_year", F.coalesce(F.col("year").cast("string"), F.lit("all")),
              F.lit("duplicate_pct"), "duplicate_pct"),
        _rows(described.select("column_name", F.inline(F.array(*[
            F.struct(F.lit(c).alias("item"), F.col(c).cast("double").alias("value")) for c in desc_cols]))),
            "describe", "column_name", "item", "value"),
        _rows(rates, "voted_share", "vote", F.lit("share"), "share"),
        _rows(sample, "sample", "review_id", F.lit("stars"), "stars", "text"),
        _rows(signup, "signup_parts", "part", "value", "users"),
        _rows(tip_totals, "tips", F.lit("all"), F.lit("rows"), "rows"),
        _rows(tip_totals, "tips", F.lit("all"), F.lit("with_text"), "with_text"),
        _rows(tip_totals, "tips", F.lit("all"), F.lit("compliments"), "compliments"),
    ])


def run_state_review_eda(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return state_review_report(t.place_reviews, t.sentiment_lexicon, text.stop_word_list(t.stop_words))


def run_biz_reviews_eda(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return directory_review_report(t.biz_reviews, t.biz_tips, t.biz_users)
