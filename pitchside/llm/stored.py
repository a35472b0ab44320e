"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitchside.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to shared storage once and read it from there.

    It is computed a single time, its lineage ends at the files, and losing an
    executor costs no more than the tasks that ran on it.
    """
    folder = fresh_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
