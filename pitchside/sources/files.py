"""File readers: JSON-lines shard trees, tolerant JSON lines, JSON documents, CSV, XML and mixed folders.

Every reader takes a fixed schema; nothing is inferred, so long numeric ids
stay text and a bad file cannot change column types.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.sources import storage
from pitchside.sources.tables import PLACE_REVIEW_FIELDS

# CSV: a sentinel that never occurs in data stands for null, so an unquoted
# empty field reads as null and a quoted empty field ("") as empty text.
CSV_NULL_SENTINEL = "\u0001"
CORRUPT_COLUMN = "_corrupt_record"


def _relative_path(path: Column, root_uri: str) -> Column:
    """A file's path below the root; ``path`` is percent-encoded as Spark reports it, ``root_uri`` is not."""
    prefix = root_uri.rstrip("/") + "/"
    path = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.when(F.startswith(path, F.lit(prefix)), F.substring(path, len(prefix) + 1, 1 << 30)).otherwise(path)


def _state_from_folder(rel: Column, folder_prefix: str) -> Column:
    """State name from a relative path's folder ``<prefix><state>/...``."""
    return F.regexp_extract(rel, f"(?:^|/){folder_prefix}([^/]+)/[^/]+$", 1)


def read_review_shards(spark: SparkSession, root: str, schema: T.StructType = PLACE_REVIEW_FIELDS,
                       folder_prefix: str = "review-", extension: str = "json") -> DataFrame:
    """A folder tree of JSON-lines shards as one table: state from the folder, source_file relative to the root.

    Only files ending in ``.<extension>`` are read.  Shards are split across
    tasks like any line-delimited file.  A malformed line fails the job; use
    :func:`read_review_shards_tolerant` to set such lines aside.
    """
    root_uri = storage.qualify(spark, root)
    df = (spark.read.schema(schema)
          .option("recursiveFileLookup", "true").option("pathGlobFilter", f"*.{extension}")
          .option("mode", "FAILFAST")
          .json(root))
    rel = _relative_path(F.col("_metadata.file_path"), root_uri)
    return df.select(*schema.fieldNames(), _state_from_folder(rel, folder_prefix).alias("state"),
                     rel.alias("source_file"))


def read_review_shards_tolerant(spark: SparkSession, root: str, schema: T.StructType = PLACE_REVIEW_FIELDS,
                                folder_prefix: str = "review-", extension: str = "json") -> tuple[DataFrame, DataFrame]:
    """Like :func:`read_review_shards`, but malformed lines are set aside instead of failing the job.

    A line is malformed when it is not JSON or its values do not fit the
    schema.  Returns ``(rows, rejects)``; rejects hold ``source_file`` and the
    raw ``line``.  Blank lines are neither.
    """
    root_uri = storage.qualify(spark, root)
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", f"*.{extension}")
             .text(root)
             .select("value", _relative_path(F.col("_metadata.file_path"), root_uri).alias("source_file"))
             .where(F.trim("value") != ""))
    parse_schema = T.StructType(schema.fields + [T.StructField(CORRUPT_COLUMN, T.StringType())])
    parsed = lines.select(
        F.from_json("value", parse_schema, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN})
        .alias("r"), "value", "source_file")
    bad = F.col("r").isNull() | F.col(f"r.{CORRUPT_COLUMN}").isNotNull()
    rows = parsed.where(~bad).select(*[F.col(f"r.{n}").alias(n) for n in schema.fieldNames()],
                                     _state_from_folder(F.col("source_file"), folder_prefix).alias("state"),
                                     "source_file")
    rejects = parsed.where(bad).select("source_file", F.col("value").alias("line"))
    return rows, rejects


def reject_counts(rejects: DataFrame) -> DataFrame:
    """Rejected lines per file."""
    return rejects.groupBy("source_file").agg(F.count(F.lit(1)).alias("rejected"))


def _balanced(depth: int) -> str:
    """A regular expression for a JSON object or array with up to ``depth`` levels inside."""
    inner = f"|{_balanced(depth - 1)}" if depth else ""
    return r'[\[{](?:[^\[\]{}"]++|"(?:[^"\\]++|\\.)*+"' + inner + r")*+[\]}]"


# A line with one whole record and nothing else but the comma after it.
RECORD_LINE = rf"^\s*+(?=\{{){_balanced(12)}\s*+,?+\s*+$"


def _documents_read_whole(spark: SparkSession, path: str) -> list[str]:
    """The documents that are not laid out as a bracket, one record on each line, and a bracket."""
    line, record = F.trim(F.regexp_replace("value", r"\s+$", "")), F.col("value").rlike(RECORD_LINE)
    kind = (F.when(record, F.when(F.endswith(line, F.lit(",")), ",").otherwise("last"))
            .when(line.isin("[", "]"), line).when(line == "", "blank").otherwise("other"))
    counts = (spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), kind.alias("kind"))
              .groupBy("file").agg(*[F.count_if(F.col("kind") == k).alias(k) for k in ("[", "last", "]", "other")]))
    by_line = (F.col("[") == 1) & (F.col("last") == 1) & (F.col("]") == 1) & (F.col("other") == 0)
    return [r["file"] for r in counts.where(~by_line).select("file").collect()]


def read_json_documents(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Whole-file JSON documents (each an array of records, possibly over many lines).

    A string field keeps the exact text of a bare JSON number, so 21-digit
    ids are never rounded.  Documents with one record on each line are split
    across tasks, however large they are; a first pass over the lines finds
    them.  One task parses a document of any other layout and holds it in
    memory, so producers should write those as many moderate files.  A
    malformed record fails the job.
    """
    whole = _documents_read_whole(spark, path)
    file, bad = F.col("_metadata.file_path"), F.col(CORRUPT_COLUMN)
    # The message names every field, so all are parsed and checked even where a query needs none of them.
    error = F.concat(F.lit("malformed JSON record: "), bad, F.lit(" read as "), F.to_json(F.struct(*schema.fieldNames())))
    lines = (spark.read.schema(T.StructType([*schema.fields, T.StructField(CORRUPT_COLUMN, T.StringType())]))
             .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT_COLUMN).json(path))
    if whole:
        lines = lines.where(~file.isin(whole))
    rows = lines.where(F.when(bad.isNull(), True).when(F.regexp_replace(bad, r"\s", "").isin("[", "]"), False)
                       .otherwise(F.raise_error(error).cast("boolean"))).drop(CORRUPT_COLUMN)
    if whole:
        documents = spark.read.schema(schema).option("multiLine", "true").option("mode", "FAILFAST").json(path)
        rows = rows.unionByName(documents.where(file.isin(whole)))
    return rows


def read_csv(spark: SparkSession, path, schema: T.StructType) -> DataFrame:
    """CSV with a header; quoted fields may hold commas, doubled quotes and line breaks; padding is kept."""
    return (spark.read.schema(schema)
            .option("header", "true").option("multiLine", "true")
            .option("quote", '"').option("escape", '"')
            .option("nullValue", CSV_NULL_SENTINEL)
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
            .option("mode", "FAILFAST")
            .csv(path))


def read_xml(spark: SparkSession, path, schema: T.StructType, row_tag: str = "row") -> DataFrame:
    """Flat XML, one ``row_tag`` element per row: a missing child is null, an empty one is empty text."""
    return (spark.read.format("xml").schema(schema)
            .option("rowTag", row_tag).option("ignoreSurroundingSpaces", "false")
            .option("mode", "FAILFAST")
            .load(path))


def read_parquet(spark: SparkSession, path, schema: T.StructType | None = None) -> DataFrame:
    df = spark.read.parquet(*path) if isinstance(path, list) else spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]) if schema else df


def read_json_lines(spark: SparkSession, path, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


READERS = {
    "json": read_json_lines,
    "jsonl": read_json_lines,
    "csv": read_csv,
    "xml": read_xml,
    "parquet": read_parquet,
}


def read_mixed_folder(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Every file of a folder, each read by its extension (case ignored), stacked by column name.

    A file with any other extension stops the job with an error naming it,
    so nothing is skipped silently.  Files of one format are read in a single
    scan; hidden and marker files (``_``/``.`` prefixes) are ignored.
    """
    by_format: dict[str, list[str]] = {}
    for path in storage.list_files(spark, folder, recursive=True):
        name = path.rsplit("/", 1)[-1]
        if name.startswith("_") or name.startswith("."):
            continue
        ext = os.path.splitext(name)[1].lower().lstrip(".")
        if ext not in READERS:
            raise ValueError(f"unsupported file type: {path}")
        by_format.setdefault(ext, []).append(path)
    if not by_format:
        return spark.createDataFrame([], schema)
    parts = []
    for ext, paths in sorted(by_format.items()):
        reader = READERS[ext]
        df = reader(spark, paths, schema)
        parts.append(df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
