"""Words of whole Arrow text columns, found and hashed with numpy inside Spark tasks.

A batch of texts is one UTF-8 buffer.  Splitting and hashing work on that
buffer at once, so the cost is a few array operations per byte and no Python
object is made per word.  Hashes are 64 bits wide; two different words (or
windows) share one with a probability of about the number of distinct ones
over 2^64.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# Bytes of texts handled at once; one longer text is a slice of its own.
SLICE_BYTES = 1 << 19

_SPACES = [0x20, *range(0x09, 0x0E)]
_RNG = np.random.default_rng(20240607)
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_STEP = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[str, np.ndarray] = {}

#: Byte classes: True where a byte belongs to a word.
SPACE_SEPARATED = np.ones(256, bool)
SPACE_SEPARATED[_SPACES] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[0x80:] = True
for _first, _last in (("0", "9"), ("A", "Z"), ("a", "z")):
    ALPHANUMERIC[ord(_first):ord(_last) + 1] = True

#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


_trim = getattr(ctypes.CDLL(None), "malloc_trim", None)


def release_memory() -> None:
    """Give freed memory back to the system.

    Python workers outlive their tasks and share an executor's memory limit;
    without this, idle ones would hold on to the most they ever used.
    """
    pa.default_memory_pool().release_unused()
    if _trim is not None:
        _trim(0)


def _power_table(name: str, base: int, size: int) -> np.ndarray:
    table = _powers.get(name)
    if table is None or len(table) < size:
        table = np.full(max(size, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        _powers[name] = table = np.multiply.accumulate(table)
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = values ^ (values >> np.uint64(32))
    values = values * _STEP
    values ^= values >> np.uint64(29)
    values *= np.uint64(_BASE)
    return values ^ (values >> np.uint64(32))


@dataclass
class Words:
    """The words of some texts, in order.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text
    ``i`` are those from ``bounds[i]`` to ``bounds[i + 1]``, its bytes those
    from ``offsets[i]`` to ``offsets[i + 1]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts())

    def prefix_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Arrays p and q such that mix((p[b] - p[a]) * q[a]) is the hash of the bytes from a to b."""
        size = len(self.data)
        prefix = np.zeros(size + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[self.data] * _power_table("up", _BASE, size + 1)[:size], out=prefix[1:])
        return prefix, _power_table("down", pow(_BASE, -1, 2**64), size + 1)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        prefix, inverse = self.prefix_hashes()
        return mix((prefix[self.ends] - prefix[self.starts]) * inverse[self.starts])

    def bytes_at(self, index: np.ndarray) -> list[bytes]:
        """The words at the given places."""
        buffer = self.data.tobytes()
        return [buffer[a:b] for a, b in zip(self.starts[index].tolist(), self.ends[index].tolist())]


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the byte position where each begins (nulls are empty)."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def find_words(texts: pa.Array, word_bytes: np.ndarray = SPACE_SEPARATED, fold: bool = False) -> Words:
    """Split texts into the longest runs of word bytes; ``fold`` lower-cases A-Z first."""
    data, offsets = text_buffer(texts)
    return split_words(LOWER[data] if fold else data, offsets, word_bytes)


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> Words:
    """The longest runs of word bytes of the texts that begin at ``offsets`` in ``data``."""
    inside = word_bytes[data]
    opens, closes = inside.copy(), inside.copy()
    if len(data):
        opens[1:] &= ~inside[:-1]
        closes[:-1] &= ~inside[1:]
        filled = offsets[1:] > offsets[:-1]
        first, last = offsets[:-1][filled], offsets[1:][filled] - 1
        opens[first], closes[last] = inside[first], inside[last]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` consecutive word hashes, by the place of its first word."""
    count = max(0, len(hashes) - width + 1)
    total = np.zeros(count, np.uint64)
    for k in range(width):
        total *= np.uint64(_BASE)
        total += hashes[k:k + count]
    return mix(total)


def window_starts(bounds: np.ndarray, width: int) -> np.ndarray:
    """The places where ``width`` words of one text begin."""
    places = np.arange(max(0, int(bounds[-1]) - width + 1))
    ends = np.repeat(bounds[1:], np.diff(bounds))[:len(places)]
    return places[places + width <= ends]


def spread(places: np.ndarray, width: int, size: int) -> np.ndarray:
    """Marks every position that a run of ``width`` starting at one of ``places`` covers."""
    steps = np.zeros(size + width + 1, np.int32)
    np.add.at(steps, places, 1)
    np.add.at(steps, places + width, -1)
    return np.cumsum(steps[:size]) > 0


def spread_bytes(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Marks every position inside one of the given ranges, which may touch but not overlap."""
    steps = np.zeros(size + 1, np.int8)
    np.add.at(steps, starts, 1)
    np.add.at(steps, ends, -1)
    return np.cumsum(steps[:size], dtype=np.int8) > 0


def slices(batch: pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes; one row at least."""
    _, offsets = text_buffer(batch.column(column))
    begin = 0
    while begin < len(batch):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + limit, "right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end
    release_memory()
