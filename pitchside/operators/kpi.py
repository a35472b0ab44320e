"""Period-over-period indicators: value, previous value, percentage change and target check.

Counts are aggregated per period first (map-side combined, so a hot place or
month costs one partial row per task); gap filling and ``lag`` then run on
the small per-period series.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.operators.stats import half_year_of, month_of, utc_date_of_millis


def pct_change(value: Column, previous: Column) -> Column:
    """100·(value − previous)/previous; null when previous is null or 0."""
    return F.when(previous.isNotNull() & (previous != 0),
                  F.lit(100.0) * (value - previous).cast("double") / previous.cast("double"))


def with_change(series: DataFrame, keys: list[str], period: str, target: Column) -> DataFrame:
    """Add previous (lag by period within keys), pct_change and target_met (null without a change)."""
    w = Window.partitionBy(*keys).orderBy(period) if keys else Window.orderBy(period)
    out = series.withColumn("previous", F.lag("value").over(w))
    out = out.withColumn("pct_change", pct_change(F.col("value"), F.col("previous")))
    return out.withColumn("target_met", F.when(F.col("pct_change").isNotNull(), target))


def fill_periods(counts: DataFrame, keys: list[str], period: str, step: str) -> DataFrame:
    """Every period from each key's first to last with value 0 for gaps.

    ``counts`` has keys, ``period`` (a date) and ``value``.  ``step`` is an
    interval such as ``1 month``.  The spine is generated per key with
    ``sequence``, so it costs one row per period and never pairs all keys
    with all periods.
    """
    span = counts.groupBy(*keys).agg(F.min(period).alias("__first"), F.max(period).alias("__last"))
    spine = span.select(*keys, F.explode(F.sequence("__first", "__last", F.expr(f"INTERVAL {step}"))).alias(period))
    filled = spine.join(counts, keys + [period], "left")
    return filled.select(*keys, period, F.coalesce(F.col("value"), F.lit(0)).cast("bigint").alias("value"))


def monthly_negative_kpi(reviews: DataFrame, max_rating: int = 2, target_pct: float = -2.0) -> DataFrame:
    """Monthly count of reviews rated at most ``max_rating``; target: a fall of 2% or more month on month."""
    month = month_of(utc_date_of_millis("time"))
    counts = (reviews.groupBy(month.alias("month"))
              .agg(F.count_if(F.col("rating") <= max_rating).alias("value")))
    series = fill_periods(counts, [], "month", "1 month")
    return with_change(series, [], "month", F.col("pct_change") <= F.lit(target_pct)) \
        .select("month", "value", "previous", "pct_change", "target_met")


def demand_kpi(reviews: DataFrame, places: DataFrame, target_pct: float = 2.0) -> DataFrame:
    """Reviews per city and half-year for the given places (gmap_id, city); target: 2% growth."""
    per_place = (reviews.groupBy("gmap_id", half_year_of(utc_date_of_millis("time")).alias("period"))
                 .agg(F.count(F.lit(1)).alias("n")))
    counts = per_place.join(places, "gmap_id").groupBy("city", "period").agg(F.sum("n").alias("value"))
    series = fill_periods(counts, ["city"], "period", "6 months")
    return with_change(series, ["city"], "period", F.col("pct_change") >= F.lit(target_pct)) \
        .select("city", "period", "value", "previous", "pct_change", "target_met")


def growth_kpi(reviews: DataFrame, places: DataFrame, target_pct: float = 20.0) -> DataFrame:
    """Reviewed places per city and year, counted from each place's first review year; target: 20% growth.

    Each city runs from its earliest first year to the latest review year in
    ``reviews``; ``value`` is a running count of places first reviewed by then.
    """
    year = F.year(utc_date_of_millis("time"))
    first = (reviews.where(F.col("gmap_id").isNotNull()).groupBy("gmap_id").agg(F.min(year).alias("first_year"))
             .join(places, "gmap_id"))
    new_per_year = first.groupBy("city", "first_year").agg(F.count(F.lit(1)).alias("new"))
    last_year = reviews.agg(F.max(year)).first()[0]
    if last_year is None:
        return reviews.sparkSession.createDataFrame(
            [], "city string, year int, value bigint, previous bigint, pct_change double, target_met boolean")
    spine = (new_per_year.groupBy("city").agg(F.min("first_year").alias("__first"))
             .select("city", F.explode(F.sequence("__first", F.greatest("__first", F.lit(int(last_year)))))
                     .alias("year")))
    filled = spine.join(new_per_year.withColumnRenamed("first_year", "year"), ["city", "year"], "left")
    running = Window.partitionBy("city").orderBy("year").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    series = filled.select("city", F.col("year").cast("int").alias("year"),
                           F.sum(F.coalesce(F.col("new"), F.lit(0))).over(running).cast("bigint").alias("value"))
    return with_change(series, ["city"], "year", F.col("pct_change") >= F.lit(target_pct)) \
        .select("city", "year", "value", "previous", "pct_change", "target_met")
