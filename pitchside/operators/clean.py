"""Column-level cleaning: projections, null handling, placeholders, dictionary widening and stacking.

Small building blocks used by the cleaning jobs and available to callers
through ``DataFrame.transform``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchside.session import collect_bounded

WIDEN_KEY_LIMIT = 10_000


def project_leading_columns(df: DataFrame, n: int) -> DataFrame:
    """Keep the first ``n`` columns by their place, for tables whose names come more than once."""
    return df.toDF(*[f"c{i}" for i in range(len(df.columns))]).select(*[F.col(f"c{i}").alias(name) for i, name in enumerate(df.columns[:n])])


def drop_nulls(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows with a null in ``columns`` (or in any column)."""
    return df.na.drop(how="any", subset=columns)


def fill_nulls(df: DataFrame, value, columns: list[str] | None = None) -> DataFrame:
    """Fill nulls with a constant; a text value fills text columns only."""
    return df.na.fill(value, subset=columns)


def fill_where(df: DataFrame, column: str, value, condition: Column) -> DataFrame:
    """Fill nulls of ``column`` with ``value`` only on rows meeting ``condition``."""
    c = F.col(column)
    return df.withColumn(column, F.when(condition, F.coalesce(c, F.lit(value))).otherwise(c))


def sentinel_to_null(df: DataFrame, column: str, sentinel) -> DataFrame:
    """Turn a placeholder value back into null."""
    return df.withColumn(column, F.nullif(F.col(column), F.lit(sentinel)))


def map_sentinel_to_null(map_col, sentinel: str) -> Column:
    """A map in which values that are exactly the placeholder are null."""
    return F.transform_values(F.col(map_col) if isinstance(map_col, str) else map_col, lambda _, value: F.nullif(value, F.lit(sentinel)))


def map_keys_present(df: DataFrame, map_col: str, limit: int = WIDEN_KEY_LIMIT) -> list[str]:
    """The distinct keys of a map column (a small dimension, checked against ``limit``), sorted."""
    keys = df.select(F.explode(F.map_keys(map_col)).alias("k")).distinct()
    return sorted(r["k"] for r in collect_bounded(keys, limit, f"keys of {map_col}"))


def widen_map(df: DataFrame, map_col: str, keys: list[str] | None = None, prefix: str = "") -> DataFrame:
    """One column per dictionary key (``keys``, or every key present); a missing map or key gives null."""
    keys = keys if keys is not None else map_keys_present(df, map_col)
    m = F.col(map_col)
    return df.select("*", *[F.try_element_at(m, F.lit(k)).alias(f"{prefix}{k}") for k in keys])


def map_as_text(map_col) -> Column:
    """A map as JSON text with its keys in code-point order; null values are kept, and an empty map is ``{}``."""
    m = F.col(map_col) if isinstance(map_col, str) else map_col
    return F.to_json(F.map_from_entries(F.array_sort(F.map_entries(m))))


def union_shards(frames: list[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping duplicates; a column missing from a shard is null there."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
