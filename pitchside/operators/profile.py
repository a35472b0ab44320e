"""Data-quality profiling: schema, nulls, duplicates, completeness and usable rows.

Every per-column profile is a single aggregate with one expression per
column, unpivoted afterwards, so the number of scans does not grow with the
number of columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.functions.numeric import percent_label, percent_of, safe_share
from pitchside.operators.dedup import row_fingerprint


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def is_nested(dt: T.DataType) -> bool:
    return isinstance(dt, (T.ArrayType, T.StructType, T.MapType))


def schema_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: 1-based position, SQL type, non-null count and whether the type is nested."""
    fields = df.schema.fields
    counts = df.agg(*[F.count(_q(f.name)).alias(f"__n{i}") for i, f in enumerate(fields)])
    entries = F.array(*[F.struct(F.lit(table_name).alias("table_name"), F.lit(f.name).alias("column_name"),
                                 F.lit(i + 1).alias("position"), F.lit(f.dataType.simpleString()).alias("data_type"),
                                 F.col(f"__n{i}").cast("bigint").alias("non_null"),
                                 F.lit(is_nested(f.dataType)).alias("nested"))
                        for i, f in enumerate(fields)])
    return counts.select(F.inline(entries))


def null_profile(df: DataFrame) -> DataFrame:
    """Per column: null count, null percentage (2 places, halves to even) and a ``12.50%`` label."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count_if(_q(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("nulls"))
                        for i, c in enumerate(cols)])
    return (counts.select("__rows", F.inline(entries))
            .select("column_name", "nulls", percent_of("nulls", "__rows").alias("null_pct"))
            .withColumn("null_label", percent_label("null_pct")))


def duplicate_count(df: DataFrame, subsets: dict[str, list[str]]) -> DataFrame:
    """Per named column subset: rows and surplus rows (rows beyond the first of each group).

    All subsets are counted in one pass over fingerprints of their values, so
    neither texts nor nested values are shuffled.
    """
    marks = F.array(*[F.struct(F.lit(i).alias("subset"), row_fingerprint(cols).alias("fingerprint")) for i, cols in enumerate(subsets.values())])
    groups = df.select(F.inline(marks)).groupBy("subset", "fingerprint").agg(F.count(F.lit(1)).alias("copies"))
    own = [F.col("subset") == i for i in range(len(subsets))]
    sums = groups.agg(*[F.sum(F.when(o, F.col("copies"))).alias(f"rows{i}") for i, o in enumerate(own)],
                      *[F.count_if(o).alias(f"groups{i}") for i, o in enumerate(own)])
    rows = [F.coalesce(F.col(f"rows{i}"), F.lit(0)).cast("bigint") for i in range(len(subsets))]
    return sums.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("subset"), rows[i].alias("rows"), (rows[i] - F.col(f"groups{i}")).alias("surplus"))
        for i, name in enumerate(subsets)])))


def duplicate_profile(df: DataFrame) -> DataFrame:
    """Per column: non-null cells among surplus copies of whole rows, and their share of all rows."""
    cols = df.columns
    present = [_q(c).isNotNull().alias(f"__p{i}") for i, c in enumerate(cols)]
    groups = (df.select(row_fingerprint(cols).alias("__fingerprint"), *present)
              .groupBy("__fingerprint", *[f"__p{i}" for i in range(len(cols))]).agg(F.count(F.lit(1)).alias("__c")))
    sums = groups.agg(F.sum("__c").alias("__rows"),
                      *[F.sum(F.when(F.col(f"__p{i}"), F.col("__c") - 1).otherwise(0)).alias(f"__d{i}") for i in range(len(cols))])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                 F.coalesce(F.col(f"__d{i}"), F.lit(0)).cast("bigint").alias("dup_cells"))
                        for i, c in enumerate(cols)])
    return (sums.select("__rows", F.inline(entries))
            .select("column_name", "dup_cells", percent_of("dup_cells", "__rows").alias("dup_pct")))


def completeness(df: DataFrame, table_name: str, table_row_label: str = "(table)") -> DataFrame:
    """Per column: present-value percentage (2 places); plus a table row with the mean of those rounded values."""
    cols = df.columns
    counts = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(_q(c)).alias(f"__n{i}") for i, c in enumerate(cols)])
    pcts = [percent_of(f"__n{i}", "__rows") for i in range(len(cols))]
    entries = [F.struct(F.lit(c).alias("column_name"), p.alias("complete_pct")) for c, p in zip(cols, pcts)]
    mean = sum(pcts[1:], pcts[0]) / F.lit(float(len(pcts)))
    entries.append(F.struct(F.lit(table_row_label).alias("column_name"), mean.alias("complete_pct")))
    return counts.select(F.lit(table_name).alias("table_name"), F.inline(F.array(*entries)))


def usable_rows_funnel(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows, rows with no null in ``columns``, and distinct such rows, with shares of all rows."""
    complete = F.lit(True)
    for c in columns:
        complete = complete & _q(c).isNotNull()
    # Incomplete rows are only counted, so they all fall into one group.
    per_row = (df.select(complete.alias("__ok"), F.when(complete, row_fingerprint(columns)).alias("__fingerprint"))
               .groupBy("__ok", "__fingerprint").agg(F.count(F.lit(1)).alias("__c")))
    return (per_row.agg(F.sum("__c").alias("rows"),
                        F.sum(F.when(F.col("__ok"), F.col("__c")).otherwise(0)).alias("complete_rows"),
                        F.count_if(F.col("__ok")).alias("distinct_rows"))
            .select(F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
                    F.coalesce(F.col("complete_rows"), F.lit(0)).cast("bigint").alias("complete_rows"),
                    F.col("distinct_rows").cast("bigint").alias("distinct_rows"))
            .withColumn("complete_pct", F.lit(100.0) * safe_share("complete_rows", "rows"))
            .withColumn("distinct_pct", F.lit(100.0) * safe_share("distinct_rows", "rows")))
