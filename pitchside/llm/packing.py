"""Packing of token sequences by cutting-stock column generation.

Documents are cut into full sequences and a rest.  The rests of a block of
documents form a length histogram, and a linear program decides how often to
use each pattern (a set of rest lengths that fills one sequence).  Patterns
are generated as needed: the program's dual prices make a knapsack problem,
solved by dynamic programming, whose best answer is the next pattern.  Pattern
counts are rounded down and their places given to the documents ranked by
length; what is left over is joined and cut at powers of two, which need no
padding.

A block holds the documents that one task reads, up to ``BLOCK_TOKENS``
tokens.  That is thousands of sequences, enough for the program to fill them,
so packing needs no shuffle and costs the same for each byte at any scale.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import tokens, words
from pitchside.sources.tables import read_table

BLOCK_TOKENS = 1 << 22
# Lengths are rounded up to so many classes for the linear program.
CLASSES = 128

SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def price_pattern(prices: np.ndarray) -> tuple[float, np.ndarray]:
    """The most valuable multiset of lengths 1, 2, ... (worth ``prices``) that fits into len(prices)."""
    size = len(prices)
    value, chosen = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    for room in range(1, size + 1):
        options = prices[:room] + value[room - 1::-1]
        best = int(options.argmax())
        if options[best] > value[room - 1]:
            value[room], chosen[room] = options[best], best + 1
        else:
            value[room] = value[room - 1]
    pattern, room = np.zeros(size), size
    while room:
        if chosen[room]:
            pattern[chosen[room] - 1] += 1
            room -= chosen[room]
        else:
            room -= 1
    return float(value[size]), pattern


def plan_patterns(demand: np.ndarray, tolerance: float = 1e-3) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one a column) and how often to use each, so that ``demand`` is met with the fewest sequences.

    ``demand[k]`` pieces have length k + 1, and a sequence has length len(demand).
    The simplex method on the linear program; a new pattern enters while one
    is worth more than a sequence.
    """
    size = len(demand)
    basis = np.diag(np.floor(size / np.arange(1, size + 1)))
    inverse = np.diag(1 / np.diag(basis))
    uses = inverse @ demand
    for _ in range(50 * size):
        prices = inverse.sum(axis=0)
        value, pattern = price_pattern(np.maximum(prices, 0))
        if value <= 1 + tolerance:
            break
        change = inverse @ pattern
        usable = change > 1e-9
        ratios = np.where(usable, uses / np.where(usable, change, 1), np.inf)
        leaving = int(ratios.argmin())
        uses = np.maximum(uses - ratios[leaving] * change, 0)
        uses[leaving] = ratios[leaving]
        row = inverse[leaving] / change[leaving]
        inverse -= np.outer(change, row)
        inverse[leaving] = row
        basis[:, leaving] = pattern
    return basis, uses


def pack_lengths(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign pieces of 1 to ``size`` tokens to sequences: piece, sequence and sequence count from 0.

    Returns for each piece its sequence, for each piece its rank within it,
    and a mark on the pieces that no pattern took.
    """
    sequence, rank = np.full(len(lengths), -1), np.zeros(len(lengths), np.int64)
    classes = min(CLASSES, size)
    kind = -(-lengths * classes // size) - 1
    order = np.lexsort((-lengths, kind))
    demand = np.bincount(kind, minlength=classes)
    patterns, uses = plan_patterns(demand.astype(float))
    next_piece, end = np.cumsum(demand) - demand, np.cumsum(demand)
    used = 0
    for column in np.argsort(-uses, kind="stable"):
        pattern = patterns[:, column].astype(np.int64)
        kinds = np.flatnonzero(pattern)
        times = int(min(uses[column] + 1e-6, *((end[kinds] - next_piece[kinds]) // pattern[kinds])))
        if times <= 0:
            continue
        filled = 0
        for k in kinds:
            taken = order[next_piece[k]:next_piece[k] + times * pattern[k]]
            sequence[taken] = used + np.arange(len(taken)) % times
            rank[taken] = filled + np.arange(len(taken)) // times
            next_piece[k] += len(taken)
            filled += pattern[k]
        used += times
    return sequence, rank, sequence < 0


def _join_rest(lengths: np.ndarray, size: int) -> Iterator[list[tuple[int, int, int]]]:
    """Put whole pieces together, longest first, then cut what is left at powers of two.

    Yields sequences of (piece, from, to).
    """
    room, bins = np.zeros(0, np.int64), []
    for piece in np.argsort(-lengths, kind="stable").tolist():
        fits = np.flatnonzero(room >= lengths[piece])
        if len(fits):
            place = int(fits[room[fits].argmin()])
        else:
            place = len(bins)
            room, bins = np.append(room, size), [*bins, []]
        bins[place].append((piece, 0, int(lengths[piece])))
        room[place] -= lengths[piece]
    loose = []
    for place, pieces in enumerate(bins):
        if room[place] * 64 <= size:
            yield pieces
        else:
            loose += pieces
    left = sum(b - a for _, a, b in loose)
    while left:
        want = min(size, 1 << (left.bit_length() - 1))
        left -= want
        taken = []
        while want:
            piece, a, b = loose.pop(0)
            cut = min(b, a + want)
            taken.append((piece, a, cut))
            want -= cut - a
            if cut < b:
                loose.insert(0, (piece, cut, b))
        yield taken


def pack_block(doc_tokens: np.ndarray, size: int) -> np.ndarray:
    """Cut and place documents of the given lengths: rows of (document, start, length, sequence, offset)."""
    full, rest = doc_tokens // size, doc_tokens % size
    owner = np.repeat(np.arange(len(doc_tokens)), full)
    number = np.arange(len(owner)) - np.repeat(np.cumsum(full) - full, full)
    rows = [np.stack([owner, number * size, np.full(len(owner), size), np.arange(len(owner)), np.zeros(len(owner), np.int64)], axis=1)]
    count = len(owner)
    parts = np.flatnonzero(rest)
    if len(parts):
        lengths = rest[parts]
        sequence, rank, left = pack_lengths(lengths, size)
        placed = np.flatnonzero(~left)
        placed = placed[np.lexsort((rank[placed], sequence[placed]))]
        if len(placed):
            total = np.cumsum(lengths[placed]) - lengths[placed]
            first = np.flatnonzero(np.diff(sequence[placed], prepend=-1))
            offset = total - np.repeat(total[first], np.diff(np.append(first, len(placed))))
            rows.append(np.stack([parts[placed], (full * size)[parts[placed]], lengths[placed], sequence[placed] + count, offset], axis=1))
            count += int(sequence[placed[-1]]) + 1
        others = parts[left]
        for pieces in _join_rest(rest[others], size):
            at = 0
            for piece, a, b in pieces:
                rows.append(np.array([[others[piece], full[others[piece]] * size + a, b - a, count, at]]))
                at += b - a
            count += 1
    return np.concatenate(rows)


def _pack(batches: Iterator[pa.RecordBatch], definition, end_id: int, size: int) -> Iterator[pa.RecordBatch]:
    encoder = tokens.TokenEncoder(definition.value)
    sequence_base = TaskContext.get().partitionId() << 32

    def blocks():
        held, total = [], 0
        for batch in batches:
            for piece in words.slices(batch, limit=tokens.SLICE_BYTES):
                ids, bounds = encoder.encode(piece.column("text"))
                # Every document's end id goes in front of where the next begins.
                held.append((piece.column("doc_id"), np.insert(ids, bounds[1:], end_id), np.diff(bounds) + 1))
                total += len(held[-1][1])
                if total >= BLOCK_TOKENS:
                    yield held
                    held, total = [], 0
        if held:
            yield held

    for held in blocks():
        doc_ids = pa.concat_arrays([h[0] for h in held])
        ids, counts = np.concatenate([h[1] for h in held]), np.concatenate([h[2] for h in held])
        held.clear()
        begin = np.cumsum(counts) - counts
        placed = pack_block(counts, size)
        for a in range(0, len(placed), 2000):
            document, start, length, sequence, offset = placed[a:a + 2000].T
            first = begin[document] + start
            yield pa.record_batch([
                doc_ids.take(pa.array(document)), pa.array(start), pa.array(length), pa.array(counts[document]),
                pa.array(sequence_base + sequence), pa.array(offset),
                pa.array([ids[f:f + n].astype("<u4").tobytes() for f, n in zip(first.tolist(), length.tolist())], pa.binary()),
            ], names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
        sequence_base += int(placed[:, 3].max()) + 1
        del ids, counts, placed
        words.release_memory()


def pack_documents(docs: DataFrame, end_id: int, sequence_tokens: int = 2048, definition: str | None = None) -> DataFrame:
    """Tokenise documents (doc_id, text) and pack them into sequences of at most ``sequence_tokens`` tokens.

    Returns one row a piece: doc_id, start (its document's tokens before it),
    length, doc_tokens, sequence_id, offset (its place in the sequence) and ids
    (little-endian uint32).  ``end_id`` closes every document; a null text is
    empty otherwise.  Rows without doc_id and repeated rows are packed too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition or tokens.tokenizer_file())
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_pack, definition=shared, end_id=end_id, size=sequence_tokens), SCHEMA)


def run_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in 2,048-token sequences, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), end_id=1)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
