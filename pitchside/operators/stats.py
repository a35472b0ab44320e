"""Aggregate statistics over review tables: distributions, rates, summaries and quantiles.

Skew note: every aggregate here is grouped by a low-cardinality key (state,
month, rating) and combines map-side, so a state or place holding a third of
the rows still only ships one partial row per task.  Exact quantiles of
high-cardinality values come from counts per value that are spread over many
tasks in value order, never from a sort of a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchside.functions.numeric import percent_of, safe_share
from pitchside.functions.time import parse_wall_time
from pitchside.session import fresh_dir
from pitchside.sources.sinks import write_table_and_read

MILLIS_PER_DAY = 86_400_000


def utc_date_of_millis(c="time") -> Column:
    """The UTC calendar date of an epoch-millisecond time, by day arithmetic (independent of the session zone)."""
    ms = F.col(c) if isinstance(c, str) else c
    return F.date_from_unix_date(F.floor(ms / F.lit(MILLIS_PER_DAY)).cast("int"))


def month_of(day: Column) -> Column:
    """First day of the calendar month of a date."""
    return F.trunc(day, "month")


def half_year_of(day: Column) -> Column:
    """1 January or 1 July starting the half-year of a date."""
    return F.make_date(F.year(day), F.when(F.month(day) <= 6, F.lit(1)).otherwise(F.lit(7)), F.lit(1))


def value_distribution(df: DataFrame, group: str, value: str, count_name: str = "reviews") -> DataFrame:
    """Count and percentage (2 places, halves to even) of each non-null value per group."""
    counts = (df.where(F.col(value).isNotNull()).groupBy(group, value)
              .agg(F.count(F.lit(1)).alias(count_name)))
    total = F.sum(count_name).over(Window.partitionBy(group))
    return counts.withColumn("pct", percent_of(count_name, total))


def monthly_counts(reviews: DataFrame, group: str = "state", time_col: str = "time") -> DataFrame:
    """Rows per group and calendar month of an epoch-millisecond time; empty months are absent."""
    return (reviews.groupBy(group, month_of(utc_date_of_millis(time_col)).alias("month"))
            .agg(F.count(F.lit(1)).alias("reviews")))


def response_rate(reviews: DataFrame, group: str = "state") -> DataFrame:
    """Reviews, replied (a reply with text), not replied and the reply percentage per group."""
    replied = F.col("resp").isNotNull() & F.col("resp.text").isNotNull()
    return (reviews.groupBy(group)
            .agg(F.count(F.lit(1)).alias("reviews"), F.count_if(replied).alias("replied"))
            .withColumn("not_replied", F.col("reviews") - F.col("replied"))
            .withColumn("reply_pct", F.lit(100.0) * safe_share("replied", "reviews")))


VOTE_KINDS = ("useful", "funny", "cool")


def vote_shares(users: DataFrame, kinds=VOTE_KINDS) -> DataFrame:
    """Total of each vote kind and its share of all votes (null when there are none)."""
    sums = users.agg(*[F.sum(k).alias(k) for k in kinds])
    all_votes = sum((F.coalesce(F.col(k), F.lit(0)) for k in kinds[1:]), F.coalesce(F.col(kinds[0]), F.lit(0)))
    entries = F.array(*[F.struct(F.lit(k).alias("vote"), F.coalesce(F.col(k), F.lit(0)).cast("bigint").alias("total"))
                        for k in kinds])
    return (sums.select(all_votes.alias("__all"), F.inline(entries))
            .select("vote", "total", safe_share("total", F.when(F.col("__all") != 0, F.col("__all"))).alias("share")))


def voted_review_rates(reviews: DataFrame, kinds=VOTE_KINDS) -> DataFrame:
    """Per vote kind: clean reviews with at least one such vote, and their share of clean reviews."""
    clean = reviews.where(F.col("stars").isNotNull() & F.col("business_id").isNotNull())
    sums = clean.agg(F.count(F.lit(1)).alias("__n"), *[F.count_if(F.col(k) > 0).alias(k) for k in kinds])
    entries = F.array(*[F.struct(F.lit(k).alias("vote"), F.col(k).alias("voted")) for k in kinds])
    return sums.select("__n", F.inline(entries)).select("vote", "voted", safe_share("voted", "__n").alias("share"))


DATE_PARTS = ("year", "month", "day", "hour", "minute", "second")


def date_part_counts(df: DataFrame, key: str, text_col: str) -> DataFrame:
    """Distinct keys per calendar part (year .. second) of a ``YYYY-MM-DD HH:MM:SS`` text time; other text is left out."""
    ts = parse_wall_time(F.col(text_col))
    parts = F.array(F.struct(F.lit("year").alias("part"), F.year("__ts").alias("value")),
                    F.struct(F.lit("month").alias("part"), F.month("__ts").alias("value")),
                    F.struct(F.lit("day").alias("part"), F.dayofmonth("__ts").alias("value")),
                    F.struct(F.lit("hour").alias("part"), F.hour("__ts").alias("value")),
                    F.struct(F.lit("minute").alias("part"), F.minute("__ts").alias("value")),
                    F.struct(F.lit("second").alias("part"), F.second("__ts").alias("value")))
    return (df.select(key, text_col).distinct()
            .select(key, ts.alias("__ts")).where(F.col("__ts").isNotNull())
            .select(key, F.inline(parts))
            .select("part", F.col("value").cast("int"), key).distinct()
            .groupBy("part", "value").agg(F.count(F.lit(1)).alias("users")))


def rating_totals(df: DataFrame, table_name: str, rating: str) -> DataFrame:
    """Rows, rated rows, rating sum and mean rating of one table."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count(rating).alias("rated"),
                  F.sum(rating).cast("bigint").alias("rating_sum")) \
        .select(F.lit(table_name).alias("table_name"), "rows", "rated", "rating_sum",
                safe_share("rating_sum", F.when(F.col("rated") > 0, F.col("rated"))).alias("mean_rating"))


def describe_numeric(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column; nulls are left out."""
    values = df.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns])))
    summary = values.groupBy("column_name").agg(
        F.count("v").alias("count"), F.avg("v").alias("mean"), F.stddev_samp("v").alias("std"), F.min("v").alias("min"), F.max("v").alias("max"))
    quartiles = exact_quantiles(values, "column_name", "v", [0.25, 0.5, 0.75]).toDF("name", "n", "p25", "p50", "p75")
    # A table without rows still describes its columns.
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    return (names.join(summary, "column_name", "left").join(quartiles, F.col("column_name") == F.col("name"), "left")
            .select("column_name", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "mean", "std", "min", "p25", "p50", "p75", "max"))


def boxplot_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Quartiles, 1.5·IQR whiskers and outlier count per group, from a per-group value histogram.

    The histogram (group, value, count) is built with a map-side combined
    aggregate and everything after it works on that small table.
    """
    hist = (df.where(F.col(value).isNotNull())
            .groupBy(group, F.col(value).cast("double").alias("v")).agg(F.count(F.lit(1)).alias("c")))
    quart = (hist.groupBy(group)
             .agg(F.sum("c").alias("ratings"), F.percentile("v", [0.25, 0.5, 0.75], F.col("c")).alias("q"))
             .select(group, "ratings", F.get("q", 0).alias("q1"), F.get("q", 1).alias("median"),
                     F.get("q", 2).alias("q3"))
             .withColumn("iqr", F.col("q3") - F.col("q1")))
    lo = F.col("q1") - F.lit(1.5) * F.col("iqr")
    hi = F.col("q3") + F.lit(1.5) * F.col("iqr")
    joined = hist.join(quart, group)
    return (joined.groupBy(group, "ratings", "q1", "median", "q3", "iqr")
            .agg(F.min(F.when(F.col("v") >= lo, F.col("v"))).alias("lower_whisker"),
                 F.max(F.when(F.col("v") <= hi, F.col("v"))).alias("upper_whisker"),
                 F.sum(F.when((F.col("v") < lo) | (F.col("v") > hi), F.col("c")).otherwise(0)).cast("bigint")
                 .alias("outliers"))
            .select(group, F.col("ratings").cast("bigint"), "q1", "median", "q3", "iqr", "lower_whisker",
                    "upper_whisker", "outliers"))


def exact_quantiles(df: DataFrame, group: str, value: str, probs: list[float]) -> DataFrame:
    """Exact linear-interpolation quantiles of a value per group, however many rows or values a group has.

    The input is read once into counts per value, stored in value order over
    many tasks.  Running sums of the tasks' counts then tell which task's
    values hold the wanted ranks, and only those are numbered.

    Returns ``group``, ``n`` and one column ``q{i}`` per probability; nulls don't count.
    """
    spark = df.sparkSession
    counts = (df.select(F.col(group).alias("g"), F.col(value).cast("double").alias("v")).where("v IS NOT NULL")
              .groupBy("g", "v").agg(F.count(F.lit(1)).alias("c")))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    spread = counts.repartitionByRange(tasks, "g", "v").withColumn("task", F.spark_partition_id())
    spread = write_table_and_read(spark, spread, fresh_dir(spark, "value-counts"))
    # One short row for each task and group that meet; values ascend with the tasks.
    earlier = Window.partitionBy("g").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (spread.groupBy("g", "task").agg(F.sum("c").alias("size"))
              .withColumns({"start": F.coalesce(F.sum("size").over(earlier), F.lit(0)), "n": F.sum("size").over(Window.partitionBy("g"))}))
    place = lambda p: (F.col("n") - 1) * F.lit(float(p))
    wanted = F.array_distinct(F.flatten(F.array(*[F.array(F.floor(place(p)), F.ceil(place(p))) for p in probs])))
    ranges = (ranges.withColumn("ranks", F.filter(wanted, lambda r: (r >= F.col("start")) & (r < F.col("start") + F.col("size"))))
              .where(F.size("ranks") > 0).select(F.col("g").alias("own"), "task", "start", "n", "ranks"))
    near = spread.join(ranges, (F.col("g").eqNullSafe(F.col("own"))) & (spread["task"] == ranges["task"])).drop(ranges["task"])
    below = F.col("start") + F.sum("c").over(Window.partitionBy("g", "task").orderBy("v")) - F.col("c")
    found = (near.withColumn("below", below)
             .select("g", "n", "v", F.explode(F.filter("ranks", lambda r: (r >= F.col("below")) & (r < F.col("below") + F.col("c")))).alias("rank")))
    at = lambda rank: F.max(F.when(F.col("rank") == rank, F.col("v")))
    ends = found.groupBy("g", "n").agg(*[at(f(place(p))).alias(f"{name}{i}") for i, p in enumerate(probs) for name, f in (("lo", F.floor), ("hi", F.ceil))])
    return ends.select(F.col("g").alias(group), "n", *[
        (F.col(f"lo{i}") + (F.col(f"hi{i}") - F.col(f"lo{i}")) * (place(p) - F.floor(place(p)))).alias(f"q{i}") for i, p in enumerate(probs)])


def approx_quantiles(df: DataFrame, group: str, value: str, probs: list[float],
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (rank error about 1/accuracy) per group, each an actual data value."""
    return df.where(F.col(value).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx(value, probs, accuracy).alias("q"))
