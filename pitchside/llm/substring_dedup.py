"""Removal of word passages that an earlier document already has.

Every document is cut into non-overlapping reference blocks of seven words,
and every rolling seven-word window of all documents probes that index.  A
passage of thirteen words always holds one whole block, so each repeated
passage is hit at least once.  Hits are then extended: the thirteen-word
windows around them are compared across documents, and neighbouring windows
that repeat join up into the maximal exact repeat.

Windows are grouped by hash and only the least document id of a group counts,
so thousands of copies cost no more than as many different texts, and no pairs
of documents are made.  Texts are shuffled once, by document id; both later
steps read that shuffle again.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.llm import keyed, words
from pitchside.sources.tables import read_table

FOUND = "owner long, found binary"
# Repeated windows of each document; no column of the caller's has this name.
FOUND_COLUMN = "__repeats"


def _found(column: pa.Array, dtype=np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """The keys found for each row and the row each belongs to."""
    parts = [np.frombuffer(b"".join(x or ()), dtype) for x in column.to_pylist()]
    rows = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    return (np.concatenate(parts) if parts else np.zeros(0, dtype)), rows


def _members(keys: np.ndarray, rows: np.ndarray, found: np.ndarray, found_rows: np.ndarray) -> np.ndarray:
    """Which keys are among those found for their own row."""
    salt = lambda r: words.mix(r.astype(np.uint64) + np.uint64(1))
    return np.isin(keys ^ salt(rows), found ^ salt(found_rows))


def _probes(batches: Iterator[pa.RecordBatch], block: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Every rolling window of ``block`` words; those on a block boundary are marked as reference blocks."""
    def parts():
        for batch in batches:
            for piece in words.slices(batch):
                found = words.find_words(piece.column("text"))
                places = words.window_starts(found.bounds, block)
                rows = found.owners()[places]
                keys = words.window_hashes(found.hashes(), block)[places]
                yield keys, np.asarray(piece.column("doc_id"))[rows], (places - found.bounds[rows]) % block == 0
    for rows in keyed.packed_rows(parts(), buckets):
        # The bucket holds the upper half of a key; four bytes are enough to look for candidates.
        short = [np.frombuffer(x, np.uint64).astype(np.uint32).tobytes() for x in rows.column("keys").to_pylist()]
        yield rows.set_column(1, "keys", pa.array(short, pa.binary()))


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that sorts the keys, where each distinct key begins in it, and each sorted key's group."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    fresh = np.ones(len(ranked), bool)
    fresh[1:] = ranked[1:] != ranked[:-1]
    return order, np.flatnonzero(fresh), np.cumsum(fresh) - 1


def _anchored(table: pa.Table) -> pa.Table:
    """Windows that equal a reference block and occur in two documents, for each document that has them."""
    keys, owners, blocks = keyed.unpack(table, np.uint32)
    order, first, group = _groups(keys)
    owned = owners[order]
    hit = (np.minimum.reduceat(owned, first) < np.maximum.reduceat(owned, first)) & np.logical_or.reduceat(blocks[order], first)
    chosen = hit[group]
    return keyed.by_owner(owned[chosen], keys[order][chosen])


def _extensions(batches: Iterator[pa.RecordBatch], block: int, window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """The windows of ``window`` words that hold a hit."""
    def parts():
        for batch in batches:
            for piece in words.slices(batch):
                found = words.find_words(piece.column("text"))
                hashes, owners = found.hashes(), found.owners()
                short = words.window_starts(found.bounds, block)
                keys = words.window_hashes(hashes, block)[short].astype(np.uint32).astype(np.uint64)
                hits = short[_members(keys, owners[short], *(lambda k, r: (k.astype(np.uint64), r))(*_found(piece.column(FOUND_COLUMN), np.uint32)))]
                reach = window - block
                near = words.spread(hits, reach + 1, len(owners) + reach)[reach:]
                places = words.window_starts(found.bounds, window)
                places = places[near[places]]
                yield (words.window_hashes(hashes, window)[places], np.asarray(piece.column("doc_id"))[owners[places]],
                       np.zeros(len(places), bool))
    yield from keyed.packed_rows(parts(), buckets)


def _repeated(table: pa.Table) -> pa.Table:
    """Windows that a smaller document id has too, for each document that has to give them up."""
    keys, owners, _ = keyed.unpack(table)
    order, first, group = _groups(keys)
    owned = owners[order]
    chosen = np.minimum.reduceat(owned, first)[group] < owned
    return keyed.by_owner(owned[chosen], keys[order][chosen])


def _cut(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in words.slices(batch):
            found = words.find_words(piece.column("text"))
            places = words.window_starts(found.bounds, window)
            keys = words.window_hashes(found.hashes(), window)[places]
            repeats = places[_members(keys, found.owners()[places], *_found(piece.column(FOUND_COLUMN)))]
            gone = words.spread(repeats, window, len(found.starts))
            # A removed word takes the white space after it along.
            until = np.append(found.starts[1:], len(found.data))
            until = np.minimum(until, found.offsets[1:][found.owners()]) if len(gone) else until[:0]
            keep = ~words.spread_bytes(found.starts[gone], until[gone], len(found.data))
            offsets = np.concatenate([[0], np.cumsum(keep)])[found.offsets]
            texts = pa.LargeStringArray.from_buffers(len(piece), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(found.data[keep]))
            removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[found.bounds])
            columns = [c for i, c in enumerate(piece.columns) if piece.schema.names[i] not in ("text", FOUND_COLUMN)]
            names = [n for n in piece.schema.names if n not in ("text", FOUND_COLUMN)]
            yield pa.record_batch([*columns, texts.cast(pa.string()), pa.array(found.counts()), pa.array(removed)],
                                  names=[*names, "text", "n_words", "n_removed"])


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """Cut out of each text every word that lies in a run of ``window`` words which a smaller doc_id has too.

    ``docs`` has ``doc_id`` (long) and ``text``.  Returns its rows with the text
    that is left (with its white space), n_words and n_removed, which replace
    columns of these names.
    Repeats are judged on the input texts.  A null text counts as empty; rows
    that share a doc_id do not remove each other's words; a row without doc_id
    keeps its text and removes nothing elsewhere.  ``window`` must be odd.
    """
    if window < 3 or window % 2 == 0:
        raise ValueError("window must be an odd number of words, three at least")
    spark = docs.sparkSession
    block, buckets = (window + 1) // 2, keyed.bucket_count(spark)
    docs = docs.drop("n_words", "n_removed")
    # All three uses below plan the same exchange, so Spark shuffles the texts once.
    known = docs.where("doc_id IS NOT NULL").repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id")

    def answers(packed: DataFrame, match) -> DataFrame:
        rows = packed.groupBy("bucket").applyInArrow(match, FOUND)
        return rows.groupBy(F.col("owner").alias("doc_id")).agg(F.collect_list("found").alias(FOUND_COLUMN))

    probes = known.mapInArrow(partial(_probes, block=block, buckets=buckets), keyed.PACKED)
    candidates = known.join(answers(probes, _anchored), "doc_id")
    windows = candidates.mapInArrow(partial(_extensions, block=block, window=window, buckets=buckets), keyed.PACKED)
    marked = known.join(answers(windows, _repeated), "doc_id", "left").unionByName(
        docs.where("doc_id IS NULL").withColumn(FOUND_COLUMN, F.lit(None).cast("array<binary>")))
    others = [f for f in marked.schema if f.name not in ("text", FOUND_COLUMN)]
    result = T.StructType(others).add("text", "string").add("n_words", "long").add("n_removed", "long")
    return marked.mapInArrow(partial(_cut, window=window), result)


def run_substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's words, how many of them an earlier document already has, and a digest of the rest."""
    left = remove_repeats(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    kept = F.trim(F.regexp_replace("text", "[\\x20\\x09-\\x0D]+", " "))
    return left.select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
