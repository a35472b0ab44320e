"""From raw documents to packed training sequences.

Each stage reads what the one before it wrote and keeps the columns of
``documents``; the last one returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm.decontamination import find_contamination
from pitchside.llm.packing import pack_documents
from pitchside.llm.quality_classifier import score_quality, train_quality
from pitchside.llm.simhash_dedup import near_duplicates
from pitchside.llm.stored import stored
from pitchside.llm.substring_dedup import remove_repeats
from pitchside.sources.tables import read_table

LEAST_QUALITY = 0.3
END_OF_TEXT = 1


def bundled(docs: DataFrame) -> DataFrame:
    """doc_id, text, and the whole row in one column, so that no operator's columns clash with the caller's."""
    return docs.select("doc_id", "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects; it learns from the labelled ones among them.

    A null text counts as empty.  Repeated rows are judged alike, and all columns stay as they are.
    """
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return score_quality(bundled(docs), train_quality(docs, labels)).where(F.col("score") >= LEAST_QUALITY).select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates; rows without id are left alone.

    Rows are told apart by id and text, so different texts that share an id are
    not taken for copies; of repeated rows one stays.  Null texts and those
    without words form a group.  All columns stay as they are.
    """
    keyed = bundled(docs.where("doc_id IS NOT NULL")).withColumn("key", F.xxhash64("doc_id", "text"))
    groups = near_duplicates(keyed.select(F.col("key").alias("doc_id"), "text"), shingle_words=3, max_bits=2)
    members = groups.select(F.col("doc_id").alias("key"), "component_id").distinct().join(keyed.select("key", "doc_id").distinct(), "key")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "key")).alias("least")).select("least.key")
    kept = keyed.join(first, "key", "left_semi").dropDuplicates(["key"])
    return kept.select("row.*").unionByName(docs.where("doc_id IS NULL"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that a document with a smaller id has; documents of which nothing is left go.

    Repeated rows don't cut each other.  A null text becomes empty, and n_chars
    counts what is left; all other columns stay as they are.
    """
    left = remove_repeats(bundled(docs)).where("n_removed = 0 OR n_removed < n_words")
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    return left.select(*[new[f.name].cast(f.dataType).alias(f.name) if f.name in new else F.col("row").getField(f.name).alias(f.name)
                         for f in docs.schema])


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark; all others stay as they are, repeated rows and null texts too."""
    return find_contamination(bundled(docs), read_table(spark, sf_dir, "benchmark")).where("n_hit = 0").select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences of 2,048 tokens; a null text is just an end, and other columns don't matter."""
    return pack_documents(docs, end_id=END_OF_TEXT)


STAGES = [
    ("quality classifier", keep_good),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("substring dedup", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_text),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a table folder, each written to shared storage and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
