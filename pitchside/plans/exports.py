"""Export jobs: a state's reviews as JSON lines, and a repeatable review sample as CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.operators.sampling import sample_n
from pitchside.session import fresh_dir
from pitchside.sources.files import read_csv, read_json_lines
from pitchside.sources.sinks import write_jsonl, write_quoted_csv_file
from pitchside.sources.tables import BIZ_REVIEWS_SCHEMA, PLACE_REVIEWS_SCHEMA, Tables

EXPORT_STATE = "New_Jersey"
SAMPLE_ROWS = 20
SAMPLE_SEED = 1


def export_state_reviews(reviews: DataFrame, state: str, path: str) -> None:
    """Write one state's reviews as JSON lines, every field present and nulls written as null."""
    write_jsonl(reviews.where(F.col("state") == state), path, explicit_nulls=True)


def run_sink_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the New Jersey reviews and read the export back with the review schema."""
    path = fresh_dir(spark, "export_jsonl")
    export_state_reviews(Tables(spark, tables_dir).place_reviews, EXPORT_STATE, path)
    return read_json_lines(spark, path, PLACE_REVIEWS_SCHEMA)


def run_sample_n(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_n(Tables(spark, tables_dir).biz_reviews, SAMPLE_ROWS, SAMPLE_SEED)


def run_sink_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the 20-review sample as one quoted CSV file with a header and read it back."""
    path = fresh_dir(spark, "export_csv")
    write_quoted_csv_file(run_sample_n(spark, tables_dir), path)
    return read_csv(spark, path, BIZ_REVIEWS_SCHEMA)


SINK_JSONL_SQL = "SELECT * FROM place_reviews WHERE state = 'New_Jersey'"
