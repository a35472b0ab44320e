"""Rounding, clipping and share helpers as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clip(c, lower: float, upper: float) -> Column:
    """Clamp to [lower, upper]; null stays null (least/greatest would skip it)."""
    x = _col(c)
    return F.when(x.isNull(), F.lit(None)).otherwise(F.greatest(F.lit(float(lower)), F.least(F.lit(float(upper)), x)))


def percent_of(part, whole) -> Column:
    """``part`` as a percentage of ``whole`` (both counts) to two places, exact halves to even; null for a whole of 0.

    Whole numbers are divided, so a share of exactly 1.015 % is seen as the half that it is.
    """
    part, whole = _col(part).cast("long"), _col(whole).cast("long")
    whole = F.when(whole != 0, whole)
    down, rest = F.call_function("div", part * 10_000, whole), part * 10_000 % whole * 2
    return (down + F.when((rest > whole) | ((rest == whole) & (down % 2 == 1)), 1).otherwise(0)) / 100.0


def round_half_up(c, digits: int = 4) -> Column:
    """Round to ``digits`` places, halves away from zero."""
    return F.round(_col(c).cast("double"), digits)


def safe_share(numerator, denominator) -> Column:
    """numerator / denominator as a double, null when the denominator is 0 or null."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def percent_label(c) -> Column:
    """A percentage with exactly two decimals and a trailing %, e.g. ``42.07%``."""
    return F.concat(F.format_string("%.2f", _col(c)), F.lit("%"))
