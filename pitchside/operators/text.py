"""Word, phrase and co-occurrence statistics over review text.

Tokenizing, stop-word removal, pairing and per-review term counting all run
inside one projection per row; the only shuffles are the final counts, which
combine map-side, so frequent words and a hot review never concentrate work
in one task.

Arrays are expanded with the ``_outer`` generators followed by an explicit
null filter: for the plain generators Spark infers a ``size(array) > 0``
filter and pushes it below the deduplication, copying the whole tokenizing
expression (lambdas included) into the scan, which is far slower.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.text import adjacent_pairs, term_counts
from pitchside.session import collect_bounded, work_dir

STOP_WORD_ROWS = 100_000
# Groups of words that share an upper limit on their weight when co-occurrences are pruned.
WORD_GROUPS = 1 << 17


def stop_word_list(stop_words: DataFrame, column: str = "word") -> list[str]:
    """The stop-word table as a list (a fixed, size-checked dimension)."""
    return [r[0] for r in collect_bounded(stop_words.select(column).where(F.col(column).isNotNull()),
                                          STOP_WORD_ROWS, "stop words")]


def ranked_top(counts: DataFrame, k: int, order: list[Column], partition: list[str] | None = None) -> DataFrame:
    """Top k rows by ``order`` (globally, or per partition) with a 1-based ``rank``."""
    if partition:
        w = Window.partitionBy(*partition).orderBy(*order)
        return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    top = counts.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def word_counts(docs: DataFrame, tokens: Column, group: list[str] | None = None) -> DataFrame:
    """Occurrences of each word (per group) over all documents."""
    group = group or []
    return (docs.select(*group, F.explode_outer(tokens).alias("word"))
            .where(F.col("word").isNotNull())
            .groupBy(*group, "word").agg(F.count(F.lit(1)).alias("n")))


def top_words(docs: DataFrame, tokens: Column, k: int = 20, group: list[str] | None = None) -> DataFrame:
    counts = word_counts(docs, tokens, group)
    return ranked_top(counts, k, [F.col("n").desc(), F.col("word").asc()], group)


def pair_counts(docs: DataFrame, tokens: Column, group: list[str] | None = None) -> DataFrame:
    """Occurrences of adjacent ordered word pairs (per group); pairs never span documents."""
    group = group or []
    return (docs.select(*group, tokens.alias("__tokens"))
            .select(*group, F.inline_outer(adjacent_pairs(F.col("__tokens"))))
            .where(F.col("first_word").isNotNull())
            .groupBy(*group, "first_word", "second_word").agg(F.count(F.lit(1)).alias("n")))


def top_ngrams(docs: DataFrame, tokens: Column, k: int = 20, group: list[str] | None = None) -> DataFrame:
    counts = pair_counts(docs, tokens, group)
    return ranked_top(counts, k, [F.col("n").desc(), F.col("first_word").asc(), F.col("second_word").asc()], group)


def word_weights(docs: DataFrame, tokens: Column, group: str, k: int = 20) -> DataFrame:
    """Top k words per group with weight = n / (the group's top count)."""
    top = top_words(docs, tokens, k, [group])
    return top.withColumn("weight", F.col("n") / F.max("n").over(Window.partitionBy(group)))


def document_term_counts(docs: DataFrame, tokens: Column, keep: list[str]) -> DataFrame:
    """One row per document and distinct term with its count; documents without tokens give no rows."""
    counted = term_counts(docs.select(*keep, tokens.alias("__tokens")), F.col("__tokens"))
    return counted.select(*keep, F.inline_outer("terms")).where(F.col("term").isNotNull())


def _word_group(term: Column) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(WORD_GROUPS))


def _weighted_pairs(docs: DataFrame, limits: DataFrame, least: float) -> DataFrame:
    """Σ tf(a)·tf(b) of the word pairs within a document whose groups' limits multiply to ``least`` or more.

    Pairs are made inside each document's row; words of groups without a limit take no part.
    """
    def limit(x: str) -> DataFrame:
        return F.broadcast(limits.select(F.col("word_group").alias(f"group_{x}"), F.col("s").alias(f"s_{x}")))

    return (docs.select("terms", F.explode_outer("terms").alias("a"))
            .join(limit("a"), _word_group(F.col("a.term")) == F.col("group_a"))
            .select("a", "s_a", F.explode_outer("terms").alias("b")).where(F.col("a.term") < F.col("b.term"))
            .join(limit("b"), (_word_group(F.col("b.term")) == F.col("group_b")) & (F.col("s_a") * F.col("s_b") >= least))
            .groupBy(F.col("a.term").alias("word_a"), F.col("b.term").alias("word_b"))
            .agg(F.sum(F.col("a.tf") * F.col("b.tf")).cast("bigint").alias("weight")))


def top_cooccurrences(docs: DataFrame, terms_col: str = "terms", k: int = 5, seed_words: int = 30) -> DataFrame:
    """The k word pairs with the largest same-document weight Σ tf(a)·tf(b), exactly, with pruning.

    ``docs`` holds one row per document with ``terms_col`` = array<struct<term, tf>>.
    Let S(w) = Σ tf(w)² over documents. By Cauchy–Schwarz a pair's weight is
    at most sqrt(S(a)·S(b)).  The exact weights among the ``seed_words``
    words of largest S give a lower bound T on the k-th best weight; every
    pair of the true top k then has S(a)·S(b) ≥ T².  Words are hashed into
    ``WORD_GROUPS`` groups, and the largest S of a group stands for each of
    its words: a few more pairs are counted than needed, none is missed, and
    the table of limits stays small enough to broadcast for any vocabulary.
    Documents are therefore never shuffled, only the partly summed pairs.
    The whole vocabulary is considered; nothing is capped.
    """
    # The terms feed three passes; a reliable checkpoint computes them once.
    work_dir(docs.sparkSession)
    docs = docs.select(F.col(terms_col).alias("terms")).checkpoint()
    squares = (docs.select(F.explode_outer("terms").alias("a")).select("a.term", "a.tf").where(F.col("term").isNotNull())
               .groupBy("term").agg(F.sum(F.col("tf").cast("double") * F.col("tf")).alias("s")).checkpoint())
    seeds = squares.orderBy(F.col("s").desc(), F.col("term").asc()).limit(seed_words).collect()
    if not seeds or seeds[0]["s"] is None:
        return docs.sparkSession.createDataFrame([], "rank int, word_a string, word_b string, weight bigint")
    limits = squares.groupBy(_word_group(F.col("term")).alias("word_group")).agg(F.max("s").alias("s"))
    heaviest = [r["term"] for r in seeds]
    seed_docs = docs.select(F.filter("terms", lambda t: t["term"].isin(heaviest)).alias("terms"))
    seed_top = _weighted_pairs(seed_docs, limits, 0.0).orderBy(F.col("weight").desc()).limit(k).collect()
    # A little below the bound, so that rounding never excludes a pair that reaches it.
    bound = float(seed_top[-1]["weight"]) ** 2 * (1 - 1e-9) if len(seed_top) >= k else 0.0
    pairs = _weighted_pairs(docs, limits.where(F.col("s") * seeds[0]["s"] >= bound), bound)
    return ranked_top(pairs, k, [F.col("weight").desc(), F.col("word_a").asc(), F.col("word_b").asc()]) \
        .select("rank", "word_a", "word_b", "weight")
