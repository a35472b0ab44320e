"""Document quality by gradient-boosted trees over statistics of the text.

The statistics need one pass over a text's bytes and words.  The trees are
trained on the driver from a bounded sample of labelled documents and sent to
the tasks as flat arrays, where all rows of a batch walk down a tree together.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import words
from pitchside.llm.boosted_trees import BoostedTrees, train
from pitchside.llm.folds import fold
from pitchside.sources.tables import read_table

# Labelled documents used for training.
SAMPLE_ROWS = 20_000

_CLASSES = {
    "upper": range(ord("A"), ord("Z") + 1), "lower": range(ord("a"), ord("z") + 1), "digit": range(ord("0"), ord("9") + 1),
    "other_script": range(0x80, 0x100), "symbol": b"#*$%&|<>", "bracket": b"()[]{}", "quote": b"\"'`", "stop": b".", "comma": b",;:",
    "stress": b"!?", "link": b"/\\@_=+~^-", "line": b"\n",
}
_CLASS_TABLE = np.zeros((256, len(_CLASSES)))
for _column, _members in enumerate(_CLASSES.values()):
    _CLASS_TABLE[list(_members), _column] = 1

STATISTICS = [*_CLASSES, "log_words", "word_bytes", "distinct_words", "distinct_runs", "repeated_next", "spaces"]


def _distinct(rows: np.ndarray, keys: np.ndarray, size: int) -> np.ndarray:
    """How many different keys each row has."""
    unique = np.unique(words.mix(rows.astype(np.uint64)) ^ keys, return_index=True)[1]
    return np.bincount(rows[unique], minlength=size)


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS for each text; all zero for an empty one."""
    found = words.find_words(texts)
    size, length = len(texts), np.maximum(np.diff(found.offsets), 1)
    byte_rows = np.repeat(np.arange(size) * 256, np.diff(found.offsets))
    by_byte = np.bincount(byte_rows + found.data, minlength=size * 256).reshape(size, 256)
    shares = by_byte @ _CLASS_TABLE / length[:, None]
    hashes, owners, counts = found.hashes(), found.owners(), found.counts()
    some = np.maximum(counts, 1)
    places = words.window_starts(found.bounds, 5)
    runs = _distinct(owners[places], words.window_hashes(hashes, 5)[places], size)
    again = np.flatnonzero((hashes[1:] == hashes[:-1]) & (owners[1:] == owners[:-1]))
    return np.column_stack([
        shares, np.log1p(counts), np.bincount(owners, found.ends - found.starts, size) / some,
        _distinct(owners, hashes, size) / some, np.where(counts > 4, runs / np.maximum(counts - 4, 1), 1),
        np.bincount(owners[again], minlength=size) / some, by_byte[:, 0x20] / length])


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in words.slices(batch):
            rows = [r.tolist() for r in statistics(piece.column("text"))]
            yield pa.record_batch([piece.column("label"), pa.array(rows, pa.list_(pa.float64()))], names=["label", "statistics"])


def train_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> BoostedTrees:
    """Trees that tell label 1 from 0, from ``labels`` (doc_id, label) of ``docs`` (doc_id, text).

    At most ``sample_rows`` labelled rows are used, picked by a hash of their
    id.  Rows without label, id or document are left out; without both labels
    every document gets the same score.
    """
    chosen = (labels.where("label IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", F.col("label").cast("int"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .mapInArrow(_describe, "label int, statistics array<double>").toArrow())
    flat = np.asarray(rows.column("statistics").combine_chunks().flatten()).reshape(-1, len(STATISTICS))
    return train(flat, np.asarray(rows.column("label")).astype(float))


def _score(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in words.slices(batch):
            yield piece.append_column("score", pa.array(model.value.scores(statistics(piece.column("text")))))


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1; higher means that label 1 is likelier.

    Only ``text`` is looked at; null counts as empty.  All other columns stay,
    but an existing ``score`` is replaced.
    """
    docs = docs.drop("score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    fields = docs.withColumn("score", F.lit(0.0)).schema
    return docs.mapInArrow(partial(_score, model=shared), fields)


def run_quality_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality score of each document, learned without the fifth of the labels that is held out."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").withColumnRenamed("quality", "label")
    scored = score_quality(docs, train_quality(docs, labels.where(fold(5) != 0)))
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
