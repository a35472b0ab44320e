"""Large sets of 64-bit keys moved between Spark tasks as packed columns.

Operators that compare every window of every document would shuffle one row
per window.  Here a task packs the keys that go to one bucket into a single
row of binary columns, which needs a third of the bytes, and each bucket is
then handled by numpy in a grouped Arrow function.  Rows stay small: a bucket
holds its share of all keys, and the number of buckets follows the session's
shuffle partitions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from pitchside.llm.words import release_memory

# Keys gathered by a task before it sends a row to each bucket.
FLUSH_KEYS = 1 << 20

PACKED = "bucket int, keys binary, owners binary, marks binary"
PACKED_ARROW = pa.schema([("bucket", pa.int32()), ("keys", pa.binary()), ("owners", pa.binary()), ("marks", pa.binary())])


def bucket_count(spark: SparkSession) -> int:
    """Buckets to spread keys over: four for each shuffle partition, so that partitions come out even, and 256 at least."""
    return min(max(256, 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))), 1 << 16)


def pack_integers(values: np.ndarray) -> bytes:
    """Differences of 64-bit integers, byte plane by byte plane, which the shuffle's compression shrinks to little."""
    steps = np.diff(values.astype(np.int64), prepend=np.int64(0))
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack_integers(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()
    return np.cumsum(steps)


def packed_rows(parts: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], buckets: int) -> Iterator[pa.RecordBatch]:
    """Pack (keys, owners, marks) parts into one row a bucket, about a million keys at a time."""
    held, size = [], 0
    for part in parts:
        held.append(part)
        size += len(part[0])
        if size >= FLUSH_KEYS:
            yield _packed(held, buckets)
            held, size = [], 0
    if size:
        yield _packed(held, buckets)


def _packed(parts: list, buckets: int) -> pa.RecordBatch:
    keys, owners, marks = (np.concatenate(column) for column in zip(*parts))
    bucket = ((keys >> np.uint64(32)) % np.uint64(buckets)).astype(np.uint16)
    order = np.argsort(bucket, kind="stable")
    keys, owners, marks = keys[order], owners[order], marks[order]
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    filled = np.flatnonzero(np.diff(cuts))
    ranges = [slice(cuts[b], cuts[b + 1]) for b in filled]
    return pa.record_batch([
        pa.array(filled, pa.int32()),
        pa.array([keys[r].tobytes() for r in ranges], pa.binary()),
        pa.array([pack_integers(owners[r]) for r in ranges], pa.binary()),
        pa.array([np.packbits(marks[r]).tobytes() for r in ranges], pa.binary()),
    ], schema=PACKED_ARROW)


def unpack(table: pa.Table, dtype=np.uint64) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All keys, owners and marks of one bucket."""
    release_memory()
    keys = [np.frombuffer(x, dtype) for x in table.column("keys").to_pylist()]
    owners = [unpack_integers(x) for x in table.column("owners").to_pylist()]
    marks = [np.unpackbits(np.frombuffer(x, np.uint8), count=len(k)) for x, k in zip(table.column("marks").to_pylist(), keys)]
    return np.concatenate(keys), np.concatenate(owners), np.concatenate(marks).astype(bool)


def by_owner(owners: np.ndarray, keys: np.ndarray) -> pa.Table:
    """One row an owner with its keys."""
    order = np.argsort(owners, kind="stable")
    owners, keys = owners[order], keys[order]
    first = np.flatnonzero(np.diff(owners, prepend=owners[0] - 1)) if len(owners) else np.zeros(0, int)
    cuts = [*first.tolist(), len(owners)]
    return pa.table({
        "owner": pa.array(owners[first], pa.int64()),
        "found": pa.array([keys[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()),
    })
