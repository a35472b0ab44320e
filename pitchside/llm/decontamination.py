"""Removal of benchmark passages from training documents.

Benchmark items are normalised to lower-case alphanumeric words and cut into
n-grams (a shorter item is one n-gram).  Their hashes form a sorted array that
is broadcast to the tasks; every word window of every document is looked up in
it, and each hit is verified word by word.  Items are taken in blocks of
``ITEM_BYTES``.  A stage looks for a few blocks; what it found is written before
the next ones, so neither the driver nor a task holds more of a large benchmark.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pitchside.llm import words
from pitchside.llm.stored import stored
from pitchside.sources.tables import read_table

# Bytes of benchmark text that one broadcast index covers.
ITEM_BYTES = 4 << 20
# Blocks that one stage looks for; each has a Python worker of its own.
STAGE_BLOCKS = 4

# What was found in each document so far; no column of the caller's has this name.
HITS_COLUMN = "__benchmark_hits"
HITS = "array<struct<first: int, width: int, item: string>>"
HITS_ARROW = pa.list_(pa.struct([("first", pa.int32()), ("width", pa.int32()), ("item", pa.string())]))


@dataclass
class ItemIndex:
    """N-grams of some benchmark items, sorted by hash within each width."""

    items: list[str]
    found: words.Words
    owners: np.ndarray
    data: bytes
    widths: dict[int, tuple[np.ndarray, np.ndarray]]

    @classmethod
    def build(cls, items: list[str], texts: list[str | None], ngram: int) -> ItemIndex:
        found = words.find_words(pa.array(texts, pa.string()), words.ALPHANUMERIC, fold=True)
        hashes, counts, owners = found.hashes(), found.counts(), found.owners()
        widths = {}
        for width in np.unique(np.minimum(counts[counts > 0], ngram)).tolist():
            places = words.window_starts(found.bounds, width)
            if width < ngram:
                places = places[counts[owners[places]] == width]
            keys = words.window_hashes(hashes, width)[places]
            order = np.argsort(keys, kind="stable")
            widths[width] = keys[order], places[order]
        return cls(items, found, owners, found.data.tobytes(), widths)

    def hits(self, text: words.Words) -> Iterator[tuple[int, int, int]]:
        """(place of the first word, width, item number) of each verified n-gram."""
        hashes, data = text.hashes(), text.data.tobytes()
        for width, (keys, places) in self.widths.items():
            starts = words.window_starts(text.bounds, width)
            wanted = words.window_hashes(hashes, width)[starts]
            low = np.searchsorted(keys, wanted)
            hit = np.flatnonzero(keys[np.minimum(low, len(keys) - 1)] == wanted)
            high = np.searchsorted(keys, wanted[hit], "right")
            for start, a, b in zip(starts[hit].tolist(), low[hit].tolist(), high.tolist()):
                passage = _passage(text, data, start, width)
                for item, place in {int(self.owners[p]): p for p in places[a:b].tolist()}.items():
                    if _passage(self.found, self.data, place, width) == passage:
                        yield start, width, item


def _passage(found: words.Words, data: bytes, first: int, width: int) -> list[bytes]:
    """Words ``first`` to ``first + width``, cut out of the bytes of all texts."""
    run = slice(first, first + width)
    return [data[a:b] for a, b in zip(found.starts[run].tolist(), found.ends[run].tolist())]


def _scan(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    index = shared.value
    for batch in batches:
        for piece in words.slices(batch):
            text = words.find_words(piece.column("text"), words.ALPHANUMERIC, fold=True)
            hits = piece.column(HITS_COLUMN).to_pylist()
            for start, width, item in index.hits(text):
                row = int(np.searchsorted(text.bounds, start, "right")) - 1
                hits[row] = [*(hits[row] or ()), {"first": start - int(text.bounds[row]), "width": width, "item": index.items[item]}]
            yield piece.set_column(piece.schema.get_field_index(HITS_COLUMN), HITS_COLUMN, pa.array(hits, HITS_ARROW))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words and hit words, and cut the hit words out of the text."""
    for batch in batches:
        for piece in words.slices(batch):
            text = words.find_words(piece.column("text"), words.ALPHANUMERIC)
            hits = piece.column(HITS_COLUMN).to_pylist()
            found = [(h["first"] + int(text.bounds[row]), h["width"]) for row, own in enumerate(hits) for h in own or ()]
            gone = np.zeros(len(text.starts), bool)
            for width in {w for _, w in found}:
                gone |= words.spread(np.array([s for s, w in found if w == width]), width, len(gone))
            until = np.minimum(np.append(text.starts[1:], len(text.data)), text.offsets[1:][text.owners()]) if len(gone) else text.ends
            keep = ~words.spread_bytes(text.starts[gone], until[gone], len(text.data))
            offsets = np.concatenate([[0], np.cumsum(keep)])[text.offsets]
            cleaned = pa.LargeStringArray.from_buffers(len(piece), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(text.data[keep]))
            n_hit = np.diff(np.concatenate([[0], np.cumsum(gone)])[text.bounds])
            items = [sorted({h["item"] for h in own or ()}) for own in hits]
            others = [n for n in piece.schema.names if n not in ("text", HITS_COLUMN)]
            yield pa.record_batch(
                [*(piece.column(n) for n in others), cleaned.cast(pa.string()), pa.array(text.counts()), pa.array(n_hit), pa.array(items, pa.list_(pa.string()))],
                names=[*others, "text", "n_words", "n_hit", "items"])


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list[str], list[str | None]]]:
    """The items in blocks of about ITEM_BYTES of text, split by a hash of the text."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    number = 1 + size // ITEM_BYTES
    for k in range(number):
        rows = benchmark.where(F.pmod(F.xxhash64("text", "item"), F.lit(number)) == k).collect()
        if rows:
            yield [r["item"] for r in rows], [r["text"] for r in rows]


def find_contamination(docs: DataFrame, benchmark: DataFrame, ngram: int = 10) -> DataFrame:
    """Mark and cut benchmark passages in documents.

    ``docs`` has text, ``benchmark`` item_id and text.  Returns each row of
    ``docs`` with its text cut (without the words of any hit) and n_words, n_hit
    (words inside a hit) and items (sorted item ids, as text), which replace
    columns of these names.  A null text becomes empty; items without words match nothing; an item without id
    counts as ''.  Repeated rows are kept and judged alike.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text").where("text IS NOT NULL").distinct()
    marked = docs.drop("n_words", "n_hit", "items").withColumn(HITS_COLUMN, F.lit(None).cast(HITS))
    schema = marked.schema
    for number, (names, texts) in enumerate(_blocks(items)):
        if number and number % STAGE_BLOCKS == 0:
            marked = stored(marked, "benchmark-hits")
        shared = spark.sparkContext.broadcast(ItemIndex.build(names, texts, ngram))
        marked = marked.mapInArrow(partial(_scan, shared=shared), schema)
    others = [f for f in schema if f.name not in ("text", HITS_COLUMN)]
    result = T.StructType(others).add("text", "string").add("n_words", "long").add("n_hit", "long").add("items", T.ArrayType(T.StringType()))
    return marked.mapInArrow(_measure, result)


def run_decontamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and a digest of the items it comes from."""
    found = find_contamination(read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
