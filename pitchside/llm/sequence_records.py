"""Token sequences as length-delimited binary records with an offset index.

A shard ``<name>.rec`` is a run of records; each frames one document:

    uint64 length | uint32 masked CRC of the length | payload | uint32 masked CRC of the payload

all little-endian.  The payload is the document id (int64) and the token ids
(uint16 if the vocabulary fits, else uint32; the shard's index says which).
``<name>.idx`` holds one row a record - byte offset, length and token count,
each uint64 - after an 8-byte header with the id width, so that a reader can
jump to any record and read a shard in shuffled order.  Checksums are CRC-32,
masked so that a CRC over data that holds CRCs stays sound.

Shards follow each other in ascending document id.  A task writes under a
temporary name and renames, so a task that runs twice leaves the same files.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm import tokens, words
from pitchside.session import fresh_dir
from pitchside.sources.tables import read_table

# Bytes after which a task begins its next shard.
SHARD_BYTES = 64 << 20
# Stands for a missing document id.
NO_ID = -(2**63)

SHARDS = "shard string, records long, tokens long, width int"

_MASK = 0xA282EAD8


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + _MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def read_record(shard: bytes | memoryview, offset: int) -> bytes:
    """The payload of the record at ``offset``; raises ValueError if a checksum does not match."""
    length = bytes(shard[offset:offset + 8])
    size, crc = struct.unpack("<QI", bytes(shard[offset:offset + 12]))
    if masked_crc(length) != crc:
        raise ValueError(f"damaged record length at byte {offset}")
    payload = bytes(shard[offset + 12:offset + 12 + size])
    if len(payload) < size or struct.unpack("<I", bytes(shard[offset + 12 + size:offset + 16 + size]))[0] != masked_crc(payload):
        raise ValueError(f"damaged record at byte {offset}")
    return payload


class _ShardWriter:
    """Writes a shard and its index through the file system that the folder's URI names."""

    def __init__(self, folder: str, name: str, width: int):
        self.files, root = fs.FileSystem.from_uri(folder)
        self.name, self.path, self.tag = name, f"{root}/{name}", uuid.uuid4().hex
        self.out = self.files.open_output_stream(f"{self.path}.rec.{self.tag}")
        self.index, self.size, self.tokens = [], 0, 0
        self.width = width

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        record = frame(struct.pack("<q", doc_id) + ids.tobytes())
        self.out.write(record)
        self.index.append((self.size, len(record), len(ids)))
        self.size += len(record)
        self.tokens += len(ids)

    def close(self) -> tuple[str, int, int]:
        self.out.close()
        with self.files.open_output_stream(f"{self.path}.idx.{self.tag}") as out:
            out.write(struct.pack("<Q", self.width) + np.array(self.index, "<u8").tobytes())
        for kind in ("idx", "rec"):
            self.files.move(f"{self.path}.{kind}.{self.tag}", f"{self.path}.{kind}")
        return self.name, len(self.index), self.tokens


def _write(batches: Iterator[pa.RecordBatch], folder: str, definition, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = tokens.TokenEncoder(definition.value)
    width = 2 if max(encoder.size, end_id + 1) <= 1 << 16 else 4
    part, done, writer = TaskContext.get().partitionId(), [], None
    for batch in batches:
        for piece in words.slices(batch, limit=tokens.SLICE_BYTES):
            ids, bounds = encoder.encode(piece.column("text"))
            ids = ids.astype(f"<u{width}")
            end = np.array([end_id], ids.dtype)
            for row, doc_id in enumerate(piece.column("doc_id").to_pylist()):
                if writer is None:
                    writer = _ShardWriter(folder, f"part-{part:06d}-{len(done):06d}", width)
                writer.add(NO_ID if doc_id is None else doc_id, np.concatenate([ids[bounds[row]:bounds[row + 1]], end]))
                if writer.size >= SHARD_BYTES:
                    done.append(writer.close())
                    writer = None
    if writer is not None:
        done.append(writer.close())
    names, records, counts = zip(*done) if done else ((), (), ())
    yield pa.record_batch([pa.array(names, pa.string()), pa.array(records, pa.int64()), pa.array(counts, pa.int64()),
                           pa.array([width] * len(done), pa.int32())], names=["shard", "records", "tokens", "width"])


def write_records(docs: DataFrame, folder: str, end_id: int, definition: str | None = None) -> DataFrame:
    """Tokenise documents (doc_id, text) and write them to ``folder`` in ascending doc_id.

    ``folder`` is a new or empty folder on storage that all executors share,
    as a path or URI.  ``end_id`` is appended to every document; a null text is
    empty otherwise, and rows without doc_id come first.  Rows with equal ids
    are ordered by a hash of their text.  Returns the shards with their record
    and token counts and the bytes of an id, in order.
    """
    spark = docs.sparkSession
    files, root = fs.FileSystem.from_uri(folder)
    files.create_dir(root)
    shared = spark.sparkContext.broadcast(definition or tokens.tokenizer_file())
    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), "doc_id")
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    written = ordered.mapInArrow(partial(_write, folder=folder, definition=shared, end_id=end_id), SHARDS)
    # One row for each 64 MB of tokens.
    return spark.createDataFrame(sorted(written.collect()), SHARDS)


def parse_payload(payload: bytes, width: int) -> tuple[int | None, np.ndarray]:
    """A record's document id and token ids."""
    doc_id = struct.unpack("<q", payload[:8])[0]
    return None if doc_id == NO_ID else doc_id, np.frombuffer(payload[8:], f"<u{width}")


def read_shuffled(folder: str, shard: str, seed: int) -> Iterator[tuple[int | None, np.ndarray]]:
    """All records of a shard in random order: its index says where each one lies."""
    files, root = fs.FileSystem.from_uri(folder)
    with files.open_input_file(f"{root}/{shard}.idx") as file:
        index = file.read()
    width, table = struct.unpack("<Q", index[:8])[0], np.frombuffer(index[8:], "<u8").reshape(-1, 3)
    with files.open_input_file(f"{root}/{shard}.rec") as file:
        for row in np.random.default_rng(seed).permutation(len(table)):
            offset, length, _ = table[row].tolist()
            yield parse_payload(read_record(file.read_at(length, offset), 0), width)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for content, width, start in zip(*(batch.column(c) for c in ("content", "width", "start"))):
            content, width, start, offset = memoryview(content.as_buffer()), width.as_py(), start.as_py(), 0
            while offset < len(content):
                rows = []
                while offset < len(content) and len(rows) < 1000:
                    payload = read_record(content, offset)
                    offset += len(payload) + 16
                    doc_id, ids = parse_payload(payload, width)
                    rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes()))
                    start += len(ids)
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                                      names=["doc_id", "start", "n_tokens", "ids"])


def read_records(spark: SparkSession, folder: str, shards: DataFrame) -> DataFrame:
    """Read shards back: doc_id, start (tokens of all records before), n_tokens and ids (little-endian uint32)."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    placed = shards.select("shard", "width", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start"))
    records = (spark.read.format("binaryFile").option("pathGlobFilter", "*.rec").load(folder)
               .select(F.regexp_extract("path", r"([^/]+)\.rec$", 1).alias("shard"), "content"))
    # One short row for each shard of up to 64 MB, so the files stay where they are read.
    return records.join(F.broadcast(placed), "shard").mapInArrow(_read, "doc_id long, start long, n_tokens long, ids binary")


def run_sequence_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token records, read the files back and report each record's place and checksum."""
    folder = fresh_dir(spark, "records")
    documents = read_table(spark, tables_dir, "documents")
    if documents.isEmpty():
        return spark.createDataFrame([], "doc_id long, start long, n_tokens long, ids_crc32 long")
    shards = write_records(documents, folder, end_id=2)
    return read_records(spark, folder, shards).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
