"""Lexicon sentiment: per-review polarity (mean) and compound (scaled sum) scores.

A token that equals a lexicon term contributes the term's value, multiplied
by -0.5 when the token just before it is a negation (not, no, never).  The
scores are transparent lexicon averages, not the output of any particular
third-party sentiment library.

A lexicon of bounded size is inlined: a hashed membership test picks the
matching tokens and a map lookup gives their values, all inside one
projection, so reviews are never shuffled or joined.  A larger lexicon is
joined to exploded tokens instead (broadcast when small enough).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.text import has_visible_text, word_tokens
from pitchside.session import sized_broadcast, work_dir

# Words that flip (and damp) the sentiment of the word right after them.
NEGATIONS = ("not", "no", "never")
NEGATION_FACTOR = -0.5
# Scaling constant of the compound score s / sqrt(s² + alpha).
COMPOUND_ALPHA = 15.0
INLINE_LEXICON_ROWS = 5_000
LEXICON_BROADCAST_ROWS = 5_000_000


def _score(tokens: Column, terms: list[str], lookup: Column, text: Column, how: str) -> Column:
    """One pass over the tokens: the accumulator carries the running sum, the match count and the previous token.

    The token array is referenced exactly once, so the score stays linear in
    the text even where the optimizer copies the expression into a filter.
    """
    init = F.struct(F.lit(0.0).alias("s"), F.lit(0).alias("m"), F.lit(None).cast("string").alias("prev"))

    def step(acc, t):
        hit = t.isin(terms)
        factor = F.when(acc["prev"].isin(list(NEGATIONS)), F.lit(NEGATION_FACTOR)).otherwise(F.lit(1.0))
        return F.struct(F.when(hit, acc["s"] + F.try_element_at(lookup, t) * factor).otherwise(acc["s"]).alias("s"),
                        F.when(hit, acc["m"] + 1).otherwise(acc["m"]).alias("m"),
                        t.alias("prev"))

    return F.aggregate(tokens, init, step, lambda acc: _finish(acc["s"], acc["m"], text, how))


def _finish(score_sum: Column, matches: Column, text: Column, how: str) -> Column:
    if how == "mean":
        value = F.when(matches > 0, score_sum / matches).otherwise(F.lit(0.0))
    else:
        value = score_sum / F.sqrt(score_sum * score_sum + F.lit(COMPOUND_ALPHA))
    return F.when(text.isNull() | ~has_visible_text(text), F.lit(None).cast("double")).otherwise(value)


def score_reviews(docs: DataFrame, lexicon: DataFrame, value_col: str, how: str, out: str,
                  text_col: str = "text") -> DataFrame:
    """Add ``out``: the mean (``how='mean'``) or scaled sum (``how='compound'``) of token values."""
    text = F.col(text_col)
    rows = lexicon.select("term", value_col).where(F.col("term").isNotNull()).limit(INLINE_LEXICON_ROWS + 1).collect()
    if len(rows) <= INLINE_LEXICON_ROWS:
        terms = [r["term"] for r in rows]
        lookup = F.create_map(*[v for r in rows for v in (F.lit(r["term"]), F.lit(float(r[value_col])))]) \
            if rows else F.create_map().cast("map<string,double>")
        return docs.withColumn(out, _score(word_tokens(text), terms, lookup, text, how))
    return _score_by_join(docs, lexicon, value_col, how, out, text_col)


def _score_by_join(docs: DataFrame, lexicon: DataFrame, value_col: str, how: str, out: str,
                   text_col: str) -> DataFrame:
    """Large lexicon: explode tokens with their predecessor, join the lexicon, regroup per review."""
    work_dir(docs.sparkSession)
    ided = docs.withColumn("__doc", F.monotonically_increasing_id()).checkpoint()
    # Each token with the one before it, paired up once per review.
    toks = ided.select("__doc", word_tokens(F.col(text_col)).alias("__toks"))
    pairs = F.arrays_zip(F.col("__toks").alias("term"), F.concat(F.array(F.lit(None).cast("string")), "__toks").alias("__prev"))
    exploded = toks.select("__doc", F.inline(pairs)).where(F.col("term").isNotNull())
    prev = F.col("__prev")
    lex = sized_broadcast(lexicon.select("term", F.col(value_col).alias("__v")), LEXICON_BROADCAST_ROWS)
    hits = (exploded.join(lex, "term")
            .select("__doc", (F.col("__v") * F.when(prev.isin(list(NEGATIONS)), F.lit(NEGATION_FACTOR))
                              .otherwise(F.lit(1.0))).alias("__c"))
            .groupBy("__doc").agg(F.sum("__c").alias("__s"), F.count(F.lit(1)).alias("__m")))
    scored = ided.join(hits, "__doc", "left")
    total = F.coalesce(F.col("__s"), F.lit(0.0))
    matches = F.coalesce(F.col("__m"), F.lit(0))
    return scored.withColumn(out, _finish(total, matches, F.col(text_col), how)).drop("__doc", "__s", "__m")


def polarity(docs: DataFrame, lexicon: DataFrame, text_col: str = "text") -> DataFrame:
    return score_reviews(docs, lexicon, "polarity", "mean", "polarity", text_col)


def compound(docs: DataFrame, lexicon: DataFrame, text_col: str = "text") -> DataFrame:
    return score_reviews(docs, lexicon, "valence", "compound", "compound", text_col)


def sign_label(score: Column) -> Column:
    return F.when(score > 0, "positive").when(score < 0, "negative").otherwise("neutral")


def sentiment_distribution(scored: DataFrame, group: str = "state", score: str = "polarity") -> DataFrame:
    """Per group and sign label: reviews and their share of the group's scored reviews."""
    counts = (scored.where(F.col(score).isNotNull())
              .groupBy(group, sign_label(F.col(score)).alias("label")).agg(F.count(F.lit(1)).alias("reviews")))
    return counts.withColumn("share", F.col("reviews") / F.sum("reviews").over(Window.partitionBy(group)))


def polar_shares(scored: DataFrame, group: str = "state", score: str = "polarity") -> DataFrame:
    """Per group: positive and negative counts and shares, neutral reviews left out."""
    s = F.col(score)
    return (scored.where(s.isNotNull() & (s != 0))
            .groupBy(group).agg(F.count_if(s > 0).alias("positive"), F.count_if(s < 0).alias("negative"))
            .withColumn("positive_share", F.col("positive") / (F.col("positive") + F.col("negative")))
            .withColumn("negative_share", F.col("negative") / (F.col("positive") + F.col("negative"))))


def binned(scored: DataFrame, group: str = "state", score: str = "compound") -> DataFrame:
    """Per group: scored reviews, mean score, and counts at or below zero and above zero."""
    s = F.col(score)
    return (scored.where(s.isNotNull()).groupBy(group)
            .agg(F.count(F.lit(1)).alias("scored"), F.avg(s).alias("mean_compound"),
                 F.count_if(s <= 0).alias("negative"), F.count_if(s > 0).alias("positive")))
