"""Raw table layout and Parquet table loading."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Fixed schemas of the raw inputs. Text formats are always read with these,
# never with inference, so long numeric ids stay text.
PICS_TYPE = T.ArrayType(T.StructType([T.StructField("url", T.ArrayType(T.StringType()))]))
RESP_TYPE = T.StructType([T.StructField("time", T.LongType()), T.StructField("text", T.StringType())])

PLACE_REVIEW_FIELDS = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("time", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("text", T.StringType()),
    T.StructField("pics", PICS_TYPE),
    T.StructField("resp", RESP_TYPE),
    T.StructField("gmap_id", T.StringType()),
])

PLACE_REVIEWS_SCHEMA = T.StructType(PLACE_REVIEW_FIELDS.fields + [
    T.StructField("state", T.StringType()),
    T.StructField("source_file", T.StringType()),
])

# Flat place listing columns (nested hours, misc and related places left out).
FLAT_SITES_SCHEMA = T.StructType([
    T.StructField("gmap_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("description", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("avg_rating", T.DoubleType()),
    T.StructField("num_of_reviews", T.LongType()),
    T.StructField("price", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("seq", T.LongType()),
])

BIZ_REVIEWS_SCHEMA = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.LongType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
])

REVIEW_FLAT_COLUMNS = ["user_id", "name", "time", "rating", "text", "gmap_id", "state"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a table folder (``<dir>/<name>.parquet``)."""
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).place_reviews``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.tables_dir, name)
