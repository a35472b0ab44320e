"""Streaming versions of the review jobs: running monthly counts and cleaned reviews as shards land.

Both read a folder of JSON-lines shards as a file stream, keep their
progress in a checkpoint on shared storage, and can be stopped and resumed:
a restart continues with files the checkpoint has not seen, so no row is
counted or written twice.  Late reviews are never dropped: there is no
watermark, because a review may be copied into any later shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.operators.dedup import row_fingerprint
from pitchside.operators.stats import month_of, utc_date_of_millis
from pitchside.plans.place_reviews import flatten_reviews
from pitchside.session import keep_stream_state_on_disk
from pitchside.sources import storage
from pitchside.sources.tables import PLACE_REVIEWS_SCHEMA, REVIEW_FLAT_COLUMNS

CLEAN_COLUMNS = REVIEW_FLAT_COLUMNS + ["pic_url", "resp_time", "resp_text"]


def review_stream(spark: SparkSession, source_dir: str, schema: T.StructType = PLACE_REVIEWS_SCHEMA,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """New shards as they land; a malformed line stops the stream instead of counting as an empty review."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", "*.json").option("mode", "FAILFAST")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(source_dir)


def _month(time_col: str = "time"):
    return month_of(utc_date_of_millis(time_col))


def run_monthly_counts_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str, result_dir: str) -> None:
    """Process every shard not yet seen and refresh the running (state, month) counts table.

    The aggregation state lives in the checkpoint; after each micro-batch
    the complete result (one row per state and month, so it does not grow
    with the rows) is written as a new numbered version under ``result_dir``.
    """
    counts = (review_stream(spark, source_dir)
              .groupBy("state", _month().alias("month")).agg(F.count(F.lit(1)).alias("reviews")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{result_dir}/version={batch_id:012d}")

    query = (counts.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start())
    query.awaitTermination()


def latest_result(spark: SparkSession, result_dir: str, schema: str) -> DataFrame:
    """The newest complete version written by :func:`run_monthly_counts_stream`."""
    versions = sorted(d for d in storage.list_dirs(spark, result_dir) if d.rsplit("/", 1)[-1].startswith("version="))
    committed = [v for v in versions if storage.exists(spark, f"{v}/_SUCCESS")]
    if not committed:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(committed[-1])


def run_clean_reviews_stream(spark: SparkSession, source_dir: str, checkpoint_dir: str, output_dir: str) -> None:
    """Flatten newly landed shards and append each review not seen before to the cleaned table.

    Dedup state holds one fingerprint per distinct review, on disk, so a copy that
    lands in a much later shard is still recognised; the file sink and the
    checkpoint together make each append exactly-once across restarts.
    """
    keep_stream_state_on_disk(spark)
    flat = flatten_reviews(review_stream(spark, source_dir))
    deduped = (flat.withColumn("row_fp", row_fingerprint(CLEAN_COLUMNS))
               .dropDuplicates(["row_fp"]))
    query = (deduped.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint_dir).option("path", output_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_clean_reviews(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(output_dir).select(*CLEAN_COLUMNS)
