"""Repeatable sampling and ordered limits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.operators.dedup import row_fingerprint


def sample_n(df: DataFrame, n: int, seed: int) -> DataFrame:
    """Exactly ``n`` rows (all rows if fewer), each drawn at most once, the same for the same seed.

    Equal rows are counted by a fingerprint of their values and numbered, and
    every numbered row gets a pseudo-random key from the seed, its fingerprint
    and its number; the ``n`` smallest keys win.  Copies are thus drawn as
    independently as other rows, and the draw never depends on partitioning.
    Only fingerprints are shuffled; the drawn rows are then looked up.
    """
    row = row_fingerprint(df.columns).alias("__row")
    numbered = (df.select(row).groupBy("__row").agg(F.count(F.lit(1)).alias("__n"))
                .select("__row", F.explode(F.sequence(F.lit(1), F.col("__n"))).alias("__copy")))
    drawn = (numbered.orderBy(F.xxhash64(F.lit(int(seed)), "__row", "__copy"), "__row", "__copy").limit(n)
             .groupBy("__row").agg(F.count(F.lit(1)).alias("__times")))
    # At most n fingerprints; equal rows combine map-side before one of them is repeated as often as it was drawn.
    values = F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("__values")
    found = df.select(values, row).join(F.broadcast(drawn), "__row")
    one = found.groupBy("__row", "__times").agg(F.first("__values").alias("__values"))
    return one.select("__values", F.explode(F.sequence(F.lit(1), F.col("__times")))).select("__values.*")


def sort_limit(df: DataFrame, n: int, order: list) -> DataFrame:
    """First ``n`` rows by ``order`` (append a key column for a repeatable result)."""
    return df.orderBy(*order).limit(n)
