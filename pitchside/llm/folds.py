"""Fixed folds of documents for held-out measurements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """The fold (0 to folds - 1) of a row, from a checksum of its doc_id as text; a missing id counts as ''."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds
