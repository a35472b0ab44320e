"""Tokenizers and per-row token-array transforms, all as native Column expressions.

Profiles (all lower-case first):

* ``word_tokens``  - maximal runs of Unicode letters, digits and underscore
  (``don't`` gives ``don`` and ``t``; ``café`` stays whole; emoji give nothing).
* ``strip_tokens`` - delete every character that is not a letter, digit,
  underscore or white space, then split on white space (``don't`` gives ``dont``).
* ``alpha_tokens`` - split on white space, trim outer non-alphanumerics, keep
  pieces made only of letters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_RUN = r"[\p{L}\p{N}_]+"
SPACE_RUN = r"[\s\p{Z}]+"
NOT_WORD_OR_SPACE = r"[^\p{L}\p{N}_\s\p{Z}]"
OUTER_NON_ALNUM = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"
LETTERS_ONLY = r"^\p{L}+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_tokens(text) -> Column:
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_RUN), 0)


def strip_tokens(text) -> Column:
    cleaned = F.regexp_replace(F.lower(_col(text)), NOT_WORD_OR_SPACE, "")
    return F.filter(F.split(cleaned, SPACE_RUN), lambda t: t != "")


def alpha_tokens(text) -> Column:
    pieces = F.split(F.lower(_col(text)), SPACE_RUN)
    trimmed = F.transform(pieces, lambda t: F.regexp_replace(t, OUTER_NON_ALNUM, ""))
    return F.filter(trimmed, lambda t: t.rlike(LETTERS_ONLY))


def min_length(tokens: Column, n: int) -> Column:
    return F.filter(tokens, lambda t: F.char_length(t) >= n)


def without_words(tokens: Column, words: list[str]) -> Column:
    """Drop tokens in ``words``, keeping order and repeats (a hashed IN set per token)."""
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(list(words)))


def adjacent_pairs(tokens: Column) -> Column:
    """(token i, token i+1) structs of a token array; empty for fewer than two tokens."""
    n = F.greatest(F.size(tokens) - 1, F.lit(0))
    return F.zip_with(F.slice(tokens, 1, n), F.slice(tokens, 2, n),
                      lambda a, b: F.struct(a.alias("first_word"), b.alias("second_word")))


def with_previous(tokens: Column) -> Column:
    """Each token paired with the token before it: ``array<struct<t, prev>>`` (prev null for the first).

    Lambdas that need a neighbour use this pairing instead of indexing the
    outer array: Spark evaluates an outer expression inside a lambda once per
    element, which would make long texts quadratic.
    """
    n = F.size(tokens)
    prev = F.concat(F.array(F.lit(None).cast("string")), F.slice(tokens, 1, F.greatest(n - 1, F.lit(0))))
    return F.filter(F.zip_with(tokens, prev, lambda t, p: F.struct(t.alias("t"), p.alias("prev"))),
                    lambda e: e["t"].isNotNull())


def term_counts(df: DataFrame, tokens: Column, out: str = "terms") -> DataFrame:
    """Add ``out``: the distinct terms of a token array with their counts, ``array<struct<term, tf>>``.

    The tokens are sorted; a run of equal tokens starts where a token differs
    from its predecessor, and its length is the distance to the next run
    start.  O(n log n) per row and no shuffle.  Every intermediate array is
    a column of its own (used more than once, so Spark keeps the projections
    apart and computes each once), and no lambda reads an outer array.
    """
    staged = df.withColumn("__sorted", F.sort_array(tokens))
    n = F.size("__sorted")
    staged = staged.withColumn("__starts", F.filter(
        F.transform(with_previous(F.col("__sorted")),
                    lambda e, i: F.struct(e["t"].alias("t"), e["prev"].alias("prev"), i.alias("i"))),
        lambda e: e["prev"].isNull() | (e["t"] != e["prev"])))
    starts = F.col("__starts")
    m = F.size(starts)
    next_start = F.concat(F.slice(F.transform(starts, lambda e: e["i"]), 2, F.greatest(m - 1, F.lit(0))),
                          F.array(n))
    counted = F.zip_with(starts, next_start, lambda e, nx: F.struct(
        e["t"].alias("term"), (nx - e["i"]).cast("bigint").alias("tf")))
    empty = F.array().cast("array<struct<term:string,tf:bigint>>")
    return (staged.withColumn(out, F.when(F.coalesce(n, F.lit(0)) > 0, counted).otherwise(empty))
            .drop("__sorted", "__starts"))


def has_visible_text(text) -> Column:
    """True when the text holds at least one non-white-space character."""
    return _col(text).rlike(r"[^\s\p{Z}]")
