"""Text jobs over place reviews and directory tips: words, word pairs, co-occurrence and sentiment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.functions.text import (alpha_tokens, min_length, strip_tokens, term_counts, without_words,
                                      word_tokens)
from pitchside.operators import sentiment, text
from pitchside.sources.tables import REVIEW_FLAT_COLUMNS, Tables


def distinct_reviews(spark: SparkSession, tables_dir: str, with_text: bool) -> DataFrame:
    """Distinct place reviews over the flat columns (optionally only those with text)."""
    reviews = Tables(spark, tables_dir).place_reviews.select(*REVIEW_FLAT_COLUMNS)
    if with_text:
        reviews = reviews.where(F.col("text").isNotNull())
    return reviews.distinct()


def _stops(spark: SparkSession, tables_dir: str) -> list[str]:
    return text.stop_word_list(Tables(spark, tables_dir).stop_words)


def run_top_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 most frequent review words (letter/digit/underscore runs), stop words removed."""
    docs = distinct_reviews(spark, tables_dir, True)
    toks = without_words(word_tokens("text"), _stops(spark, tables_dir))
    return text.top_words(docs, toks, 20).select("rank", "word", "n")


def run_word_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = distinct_reviews(spark, tables_dir, True)
    toks = without_words(word_tokens("text"), _stops(spark, tables_dir))
    return text.word_weights(docs, toks, "state", 20).select("state", "rank", "word", "n", "weight")


def _min2_terms(spark: SparkSession, tables_dir: str):
    return without_words(min_length(word_tokens("text"), 2), _stops(spark, tables_dir))


def run_document_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review and term (two or more characters, stop words removed): the term's count in the review."""
    docs = distinct_reviews(spark, tables_dir, True)
    return text.document_term_counts(docs, _min2_terms(spark, tables_dir), ["user_id", "gmap_id", "time"]) \
        .select("user_id", "gmap_id", "time", "term", "tf")


def run_top_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = distinct_reviews(spark, tables_dir, True)
    toks = without_words(strip_tokens("text"), _stops(spark, tables_dir))
    return text.top_ngrams(docs, toks, 20).select("rank", "first_word", "second_word", "n")


def run_top_cooccurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = term_counts(distinct_reviews(spark, tables_dir, True), _min2_terms(spark, tables_dir))
    return text.top_cooccurrences(docs, "terms", k=5)


def scored_reviews(spark: SparkSession, tables_dir: str, kind: str) -> DataFrame:
    docs = distinct_reviews(spark, tables_dir, False)
    lex = Tables(spark, tables_dir).sentiment_lexicon
    return sentiment.polarity(docs, lex) if kind == "polarity" else sentiment.compound(docs, lex)


def run_sentiment_polarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_reviews(spark, tables_dir, "polarity").select("user_id", "gmap_id", "time", "state", "rating",
                                                                "polarity")


def run_sentiment_compound(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scored_reviews(spark, tables_dir, "compound").select("user_id", "gmap_id", "time", "state", "rating",
                                                                "compound")


def run_sentiment_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment.sentiment_distribution(scored_reviews(spark, tables_dir, "polarity"))


def run_sentiment_polar_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment.polar_shares(scored_reviews(spark, tables_dir, "polarity"))


def run_sentiment_binned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sentiment.binned(scored_reviews(spark, tables_dir, "compound"))


def polar_tips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct tips with text, labelled positive or negative by polarity (others left out)."""
    t = Tables(spark, tables_dir)
    tips = t.biz_tips.where(F.col("text").isNotNull()).distinct()
    scored = sentiment.polarity(tips, t.sentiment_lexicon)
    return (scored.where(F.col("polarity") != 0)
            .withColumn("sentiment", F.when(F.col("polarity") > 0, "positive").otherwise("negative")))


def run_top_words_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    toks = without_words(alpha_tokens("text"), _stops(spark, tables_dir))
    return text.top_words(polar_tips(spark, tables_dir), toks, 10, ["sentiment"]) \
        .select("sentiment", "rank", "word", "n")


def run_top_ngrams_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    toks = without_words(alpha_tokens("text"), _stops(spark, tables_dir))
    return text.top_ngrams(polar_tips(spark, tables_dir), toks, 20, ["sentiment"]) \
        .select("sentiment", "rank", "first_word", "second_word", "n")


# ---- reference SQL (DuckDB dialect) -----------------------------------------------------------------------------------

_REVIEWS_SQL = "SELECT DISTINCT user_id, name, time, rating, text, gmap_id, state FROM place_reviews"
_WORDS_SQL = r"regexp_extract_all(lower(text), '[\p{L}\p{N}_]+')"
_STRIP_SQL = (r"list_filter(regexp_split_to_array(regexp_replace(lower(text), '[^\p{L}\p{N}_\s\p{Z}]', '', 'g'),"
              r" '[\s\p{Z}]+'), lambda x: x <> '')")
_ALPHA_SQL = (r"list_filter(list_transform(regexp_split_to_array(lower(text), '[\s\p{Z}]+'),"
              r" lambda x: regexp_replace(x, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g')),"
              r" lambda x: regexp_full_match(x, '\p{L}+'))")
_NO_STOPS = "list_filter({toks}, lambda x: NOT list_contains(sw.stops, x))"
_STOPS_FROM = "(SELECT list(word) AS stops FROM stop_words) sw"

TOP_WORDS_SQL = f"""
WITH w AS (SELECT unnest({_NO_STOPS.format(toks=_WORDS_SQL)}) AS word FROM ({_REVIEWS_SQL}), {_STOPS_FROM}
           WHERE text IS NOT NULL),
c AS (SELECT word, count(*) AS n FROM w GROUP BY word)
SELECT (row_number() OVER (ORDER BY n DESC, word))::INTEGER AS rank, word, n FROM c ORDER BY rank LIMIT 20
"""

WORD_WEIGHTS_SQL = f"""
WITH w AS (SELECT state, unnest({_NO_STOPS.format(toks=_WORDS_SQL)}) AS word
           FROM ({_REVIEWS_SQL}), {_STOPS_FROM} WHERE text IS NOT NULL),
c AS (SELECT state, word, count(*) AS n FROM w GROUP BY state, word),
r AS (SELECT *, (row_number() OVER (PARTITION BY state ORDER BY n DESC, word))::INTEGER AS rank FROM c)
SELECT state, rank, word, n, n / max(n) OVER (PARTITION BY state) AS weight FROM r WHERE rank <= 20
"""

_MIN2_SQL = _NO_STOPS.format(toks=f"list_filter({_WORDS_SQL}, lambda x: length(x) >= 2)")

DOCUMENT_TERM_COUNTS_SQL = f"""
WITH d AS (SELECT row_number() OVER () AS rid, user_id, gmap_id, time, {_MIN2_SQL} AS toks
           FROM ({_REVIEWS_SQL}), {_STOPS_FROM} WHERE text IS NOT NULL),
t AS (SELECT rid, user_id, gmap_id, time, unnest(toks) AS term FROM d)
SELECT user_id, gmap_id, time, term, count(*) AS tf FROM t GROUP BY rid, user_id, gmap_id, time, term
"""

TOP_COOCCURRENCES_SQL = f"""
WITH d AS (SELECT row_number() OVER () AS rid, {_MIN2_SQL} AS toks FROM ({_REVIEWS_SQL}), {_STOPS_FROM}
           WHERE text IS NOT NULL),
t AS (SELECT rid, term, count(*) AS tf FROM (SELECT rid, unnest(toks) AS term FROM d) GROUP BY rid, term),
p AS (SELECT a.term AS word_a, b.term AS word_b, sum(a.tf * b.tf) AS weight
      FROM t a JOIN t b ON a.rid = b.rid AND a.term < b.term GROUP BY a.term, b.term)
SELECT (row_number() OVER (ORDER BY weight DESC, word_a, word_b))::INTEGER AS rank, word_a, word_b, weight::BIGINT AS weight
FROM p ORDER BY rank LIMIT 5
"""

TOP_NGRAMS_SQL = f"""
WITH d AS (SELECT {_NO_STOPS.format(toks=_STRIP_SQL)} AS toks FROM ({_REVIEWS_SQL}), {_STOPS_FROM}
           WHERE text IS NOT NULL),
p AS (SELECT toks[i] AS first_word, toks[i + 1] AS second_word FROM (SELECT toks, unnest(range(1, len(toks))) AS i FROM d)),
c AS (SELECT first_word, second_word, count(*) AS n FROM p GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY n DESC, first_word, second_word))::INTEGER AS rank, first_word, second_word, n
FROM c ORDER BY rank LIMIT 20
"""


def _scored_sql(source: str, value: str) -> str:
    """Per row of ``source`` (with rid): matches and summed negation-adjusted lexicon values."""
    return f"""
WITH d AS (SELECT *, {_WORDS_SQL} AS toks FROM {source}),
e AS (SELECT rid, toks[i] AS tok, CASE WHEN i > 1 THEN toks[i - 1] END AS prev
      FROM (SELECT rid, toks, unnest(range(1, len(toks) + 1)) AS i FROM d)),
h AS (SELECT rid, count(*) AS m,
             sum(l.{value} * CASE WHEN prev IN ('not', 'no', 'never') THEN -0.5 ELSE 1.0 END) AS s
      FROM e JOIN sentiment_lexicon l ON l.term = e.tok GROUP BY rid)
SELECT d.*, coalesce(h.m, 0) AS m, coalesce(h.s, 0.0) AS s,
       (d.text IS NULL OR NOT regexp_matches(d.text, '[^\\s\\p{{Z}}]')) AS blank
FROM d LEFT JOIN h USING (rid)
"""


_REVIEWS_RID_SQL = f"(SELECT row_number() OVER () AS rid, * FROM ({_REVIEWS_SQL}))"
_POLARITY_SQL = f"""
SELECT user_id, gmap_id, time, state, rating,
       CASE WHEN blank THEN NULL WHEN m > 0 THEN s / m ELSE 0.0 END AS polarity
FROM ({_scored_sql(_REVIEWS_RID_SQL, "polarity")})
"""
_COMPOUND_SQL = f"""
SELECT user_id, gmap_id, time, state, rating, CASE WHEN blank THEN NULL ELSE s / sqrt(s * s + 15) END AS compound
FROM ({_scored_sql(_REVIEWS_RID_SQL, "valence")})
"""

SENTIMENT_POLARITY_SQL = _POLARITY_SQL
SENTIMENT_COMPOUND_SQL = _COMPOUND_SQL

SENTIMENT_DISTRIBUTION_SQL = f"""
SELECT state, CASE WHEN polarity > 0 THEN 'positive' WHEN polarity < 0 THEN 'negative' ELSE 'neutral' END AS label,
       count(*) AS reviews, count(*) / sum(count(*)) OVER (PARTITION BY state) AS share
FROM ({_POLARITY_SQL}) WHERE polarity IS NOT NULL GROUP BY 1, 2
"""

SENTIMENT_POLAR_SHARES_SQL = f"""
SELECT state, count(*) FILTER (polarity > 0) AS positive, count(*) FILTER (polarity < 0) AS negative,
       count(*) FILTER (polarity > 0) / count(*) AS positive_share,
       count(*) FILTER (polarity < 0) / count(*) AS negative_share
FROM ({_POLARITY_SQL}) WHERE polarity IS NOT NULL AND polarity <> 0 GROUP BY state
"""

SENTIMENT_BINNED_SQL = f"""
SELECT state, count(*) AS scored, avg(compound) AS mean_compound, count(*) FILTER (compound <= 0) AS negative,
       count(*) FILTER (compound > 0) AS positive
FROM ({_COMPOUND_SQL}) WHERE compound IS NOT NULL GROUP BY state
"""

_TIPS_RID_SQL = "(SELECT row_number() OVER () AS rid, * FROM (SELECT DISTINCT * FROM biz_tips WHERE text IS NOT NULL))"
_POLAR_TIPS_SQL = f"""
SELECT *, CASE WHEN s / m > 0 THEN 'positive' ELSE 'negative' END AS sentiment
FROM ({_scored_sql(_TIPS_RID_SQL, "polarity")}) WHERE NOT blank AND m > 0 AND s <> 0
"""

TOP_WORDS_BY_SENTIMENT_SQL = f"""
WITH w AS (SELECT sentiment, unnest({_NO_STOPS.format(toks=_ALPHA_SQL)}) AS word FROM ({_POLAR_TIPS_SQL}), {_STOPS_FROM}),
c AS (SELECT sentiment, word, count(*) AS n FROM w GROUP BY ALL),
r AS (SELECT *, (row_number() OVER (PARTITION BY sentiment ORDER BY n DESC, word))::INTEGER AS rank FROM c)
SELECT sentiment, rank, word, n FROM r WHERE rank <= 10
"""

TOP_NGRAMS_BY_SENTIMENT_SQL = f"""
WITH d AS (SELECT sentiment, {_NO_STOPS.format(toks=_ALPHA_SQL)} AS toks FROM ({_POLAR_TIPS_SQL}), {_STOPS_FROM}),
p AS (SELECT sentiment, toks[i] AS first_word, toks[i + 1] AS second_word
      FROM (SELECT sentiment, toks, unnest(range(1, len(toks))) AS i FROM d)),
c AS (SELECT sentiment, first_word, second_word, count(*) AS n FROM p GROUP BY ALL),
r AS (SELECT *, (row_number() OVER (PARTITION BY sentiment ORDER BY n DESC, first_word, second_word))::INTEGER
         AS rank FROM c)
SELECT sentiment, rank, first_word, second_word, n FROM r WHERE rank <= 20
"""
