"""Deduplication operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_fingerprint(columns: list[str]) -> Column:
    """A 256-bit fingerprint of a row's values, nulls included; equal for equal rows only."""
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in columns])), 256))


def latest_per_key(df: DataFrame, keys: list[str], order_col: str, columns: list[str] | None = None) -> DataFrame:
    """Keep, per key, the row with the highest ``order_col``.

    Written as a ``max_by`` aggregate rather than a window: the hash aggregate
    combines map-side, so a hot key costs one partial row per task instead of
    a sort of all its rows in one task.  ``order_col`` must be unique per key.
    """
    cols = columns or [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in cols])
    return (df.groupBy(*keys)
            .agg(F.max_by(packed, F.col(order_col)).alias("__row"))
            .select(*keys, *[F.col(f"__row.{c}").alias(c) for c in cols]))


def earliest_per_key(df: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """Keep, per key, the row with the least ``order_col``; a null order value counts as earliest.

    Computed as the minimum of a struct (null flag, order value, other
    columns), so ties go repeatably to the least remaining values and the
    aggregate combines map-side, which keeps hot keys cheap.
    """
    rest = [c for c in df.columns if c not in keys and c != order_col]
    packed = F.struct(F.col(order_col).isNotNull().alias("__has"), F.col(order_col).alias(order_col),
                      *[F.col(c) for c in rest])
    return (df.groupBy(*keys).agg(F.min(packed).alias("__row"))
            .select(*[F.col(c) for c in df.columns if c in keys],
                    *[F.col(f"__row.{c}").alias(c) for c in [order_col] + rest])
            .select(*df.columns))


def one_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key: the least row by its remaining columns (nulls first); exact copies collapse.

    Any row would do, but a repeatable choice keeps everything derived from
    it (such as the set of reviewers) the same on every run and every retry.
    Computed as a ``min`` of a struct, so it combines map-side.
    """
    rest = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys).agg(F.min(F.struct(*[F.col(c) for c in rest])).alias("__row"))
            .select(*keys, *[F.col(f"__row.{c}").alias(c) for c in rest])
            .select(*df.columns))


def distinct_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact duplicate removal; nulls compare equal."""
    return (df.select(*columns) if columns else df).distinct()
