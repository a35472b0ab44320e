"""Incremental check-in cleaning: process only check-in files not seen before.

The check-in folder is read as a file stream; the checkpoint records which
files were processed, so a rerun with no new file adds nothing and a file is
never read twice.  Each new file's rows are kept when their business is in
the published business key table (a stream-static semi-join), exploded into
events and deduplicated against every event seen so far.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pitchside.plans.directory import explode_checkins
from pitchside.session import keep_stream_state_on_disk

CHECKIN_SCHEMA = T.StructType([T.StructField("business_id", T.StringType()), T.StructField("date", T.StringType())])


def run_incremental_checkins(spark: SparkSession, source_dir: str, business_keys: DataFrame, checkpoint_dir: str,
                             output_dir: str, file_format: str = "parquet") -> None:
    """Append the new distinct (business_id, checkin_ts) events of kept businesses to ``output_dir``."""
    keep_stream_state_on_disk(spark)
    stream = spark.readStream.schema(CHECKIN_SCHEMA).format(file_format).load(source_dir)
    kept = stream.join(business_keys.select("business_id"), "business_id", "left_semi")
    events = explode_checkins(kept).dropDuplicates(["business_id", "checkin_ts"])
    query = (events.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint_dir).option("path", output_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_checkins(spark: SparkSession, output_dir: str) -> DataFrame:
    return spark.read.parquet(output_dir).select("business_id", "checkin_ts")
