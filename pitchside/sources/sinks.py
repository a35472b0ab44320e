"""Writers: Parquet tables, published key tables, JSON lines and CSV exports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None,
                  compression: str = "snappy") -> None:
    """Write a Parquet table; ``overwrite`` replaces earlier contents in one job commit."""
    writer = df.write.mode(mode).option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_table_and_read(spark: SparkSession, df: DataFrame, path: str, mode: str = "overwrite",
                         partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` and return the stored table; later steps read the written data, not the lineage."""
    write_parquet(df, path, mode, partition_by)
    return spark.read.parquet(path)


def publish_key_table(df: DataFrame, key: str, path: str) -> DataFrame:
    """Publish the distinct non-null values of ``key`` as a one-column key table for later jobs."""
    keys = df.select(key).where(df[key].isNotNull()).distinct()
    write_parquet(keys, path)
    return keys.sparkSession.read.parquet(path)


def read_key_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_jsonl(df: DataFrame, path: str, mode: str = "overwrite", explicit_nulls: bool = True) -> None:
    """JSON lines, UTF-8; with ``explicit_nulls`` every field appears in every object."""
    (df.write.mode(mode)
     .option("ignoreNullFields", str(not explicit_nulls).lower())
     .option("encoding", "UTF-8")
     .json(path))


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False) -> None:
    """CSV with a header; quotes doubled; line breaks kept inside quotes; padding kept.

    Null is written as an empty unquoted field and empty text as ``""``, so
    :func:`pitchside.sources.files.read_csv` reads both back as they were.
    """
    out = df.coalesce(1) if single_file else df
    (out.write.mode(mode)
     .option("header", "true")
     .option("quote", '"').option("escape", '"')
     .option("nullValue", "").option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
     .csv(path))


def quoted_csv_value(schema: T.StructType) -> Column:
    """A CSV text line of the row: text in double quotes with inner quotes doubled, null as empty unquoted."""
    fields = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.StringType):
            text = F.concat(F.lit('"'), F.replace(c, F.lit('"'), F.lit('""')), F.lit('"'))
        elif isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            text = F.date_format(c, "yyyy-MM-dd HH:mm:ss")
        else:
            text = c.cast("string")
        fields.append(F.coalesce(text, F.lit("")))
    return F.concat_ws(",", *fields)


def quoted_csv_line(df: DataFrame) -> DataFrame:
    return df.select(quoted_csv_value(df.schema).alias("value"))


def write_quoted_csv_file(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """One CSV file with a header line and every text field quoted (for small exports such as samples)."""
    header = df.sparkSession.createDataFrame([(",".join(f'"{c}"' for c in df.columns),)], "value string")
    body = quoted_csv_line(df)
    lines = (header.withColumn("__o", F.lit(0)).unionByName(body.withColumn("__o", F.lit(1)))
             .coalesce(1).sortWithinPartitions("__o").drop("__o"))
    lines.write.mode(mode).text(path)


def register_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Name a written Parquet table in the session catalog (an external table over ``path``) and return it.

    Re-registering a name points it at the new path; the files of the old
    path are left alone.
    """
    if spark.catalog.tableExists(name):
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path=path, source="parquet")
    return spark.table(name)
