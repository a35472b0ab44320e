"""Unigram probabilities of words over all their segmentations into known pieces."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pitchside.llm import words

# Bytes of words whose lattices are built at once; one longer word is handled alone.
CHUNK_BYTES = 1 << 18
# With fewer pieces than this to a step, plain numbers are faster than arrays.
SCALAR_PIECES = 24
# Pieces turned into plain numbers at once.
SCALAR_BLOCK = 1 << 16
_FILTER_BITS = np.uint64(44)


@dataclass
class Lattice:
    """The places between the bytes of some words, and the pieces that lead from one place to another.

    ``first`` and ``last`` are each word's outer places.  Piece ``piece[i]``
    leads from ``source[i]`` to ``target[i]``, places of word ``owner[i]``.
    """

    first: np.ndarray
    last: np.ndarray
    source: np.ndarray
    target: np.ndarray
    owner: np.ndarray
    piece: np.ndarray

    def __post_init__(self) -> None:
        self.forward = _Steps(self.source, self.target, self.target - self.first[self.owner])

    def ahead(self, log_p: np.ndarray) -> np.ndarray:
        """Log probability of all ways from a word's begin to each place; ``log_p`` has that of each piece here."""
        return self.forward.sum_ways(log_p, self.first, self.last[-1] + 1)

    def behind(self, log_p: np.ndarray) -> np.ndarray:
        """Log probability of all ways from each place to its word's end."""
        return _Steps(self.target, self.source, self.last[self.owner] - self.source).sum_ways(log_p, self.last, self.last[-1] + 1)


class _Steps:
    """Pieces in the order of their targets' distance from where the ways begin."""

    def __init__(self, source: np.ndarray, target: np.ndarray, step: np.ndarray) -> None:
        self.order = np.argsort(step * (int(target.max()) + 1) + target)
        self.source, self.target, step = source[self.order], target[self.order], step[self.order]
        # Where a new distance begins, and where a new target does.
        self.cuts = np.flatnonzero(np.diff(step, prepend=0, append=-1))
        self.heads = np.flatnonzero(np.diff(self.target, prepend=-1))

    def sum_ways(self, log_p: np.ndarray, begin: np.ndarray, places: int) -> np.ndarray:
        """Sum the ways to each place in log space, all places of one distance at once."""
        log_p, total = log_p[self.order], np.full(places, -np.inf)
        total[begin] = 0
        if len(log_p) < SCALAR_PIECES * len(self.cuts):
            return self._sum_few_ways(log_p, total)
        own = np.searchsorted(self.heads, self.cuts)
        for a, b, h, g in zip(self.cuts.tolist(), self.cuts[1:].tolist(), own.tolist(), own[1:].tolist()):
            heads = self.heads[h:g]
            total[self.target[heads]] = np.logaddexp.reduceat(total[self.source[a:b]] + log_p[a:b], heads - a)
        return total

    def _sum_few_ways(self, log_p: np.ndarray, total: np.ndarray) -> np.ndarray:
        exp, log1p, known = math.exp, math.log1p, total.tolist()
        for a in range(0, len(log_p), SCALAR_BLOCK):
            part = slice(a, a + SCALAR_BLOCK)
            for begin, end, weight in zip(self.source[part].tolist(), self.target[part].tolist(), log_p[part].tolist()):
                way, rest = known[begin] + weight, known[end]
                known[end] = way + log1p(exp(rest - way)) if way > rest else rest + log1p(exp(way - rest))
        return np.array(known)


@dataclass
class PieceModel:
    """Pieces of words as sorted hashes with their natural log probabilities.

    A word begins with a space here, and so do the pieces that can open one.
    ``lengths`` has the different lengths of pieces in bytes, ascending.
    """

    keys: np.ndarray
    log_p: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, pieces: list[bytes]) -> PieceModel:
        """All given pieces and every single byte, the first given being the likeliest."""
        pieces = list(dict.fromkeys([*(p for p in pieces if p), *(bytes([b]) for b in range(256))]))
        keys = _whole(pieces).hashes()
        weight = 1 / (np.arange(len(pieces)) + 10.0)
        order = np.argsort(keys)
        return cls(keys[order], np.log(weight / weight.sum())[order], np.unique([len(p) for p in pieces]))

    def lattice(self, items: list[bytes]) -> Lattice:
        """Every place where a piece lies in one of the words."""
        found = _whole([b" " + w for w in items])
        prefix, inverse = found.prefix_hashes()
        known = np.zeros(1 << 20, bool)
        known[self.keys >> _FILTER_BITS] = True
        size = found.ends - found.starts
        left = np.repeat(found.ends, size) - np.arange(len(found.data))
        begins, ends, pieces = [], [], []
        for length in self.lengths.tolist():
            at = np.flatnonzero(left >= length)
            if not len(at):
                break
            key = words.mix((prefix[at + length] - prefix[at]) * inverse[at])
            maybe = np.flatnonzero(known[key >> _FILTER_BITS])
            place = np.minimum(np.searchsorted(self.keys, key[maybe]), len(self.keys) - 1)
            hit = self.keys[place] == key[maybe]
            begins.append(at[maybe[hit]])
            ends.append(begins[-1] + length)
            pieces.append(place[hit])
        begin, end = np.concatenate(begins), np.concatenate(ends)
        # A word has one place more than bytes.
        shift = np.arange(len(items))
        own = np.repeat(shift, size)[begin]
        return Lattice(found.starts + shift, found.ends + shift, begin + own, end + own, own, np.concatenate(pieces))

    def log_likelihoods(self, items: list[bytes], weights: list[np.ndarray]) -> np.ndarray:
        """The log probability of each word, summed over all its segmentations, under each of several weights of the pieces."""
        result = np.zeros((len(weights), len(items)))
        for part in chunks(items):
            lattice = self.lattice([items[i] for i in part.tolist()])
            for own, log_p in zip(result, weights):
                own[part] = lattice.ahead(log_p[lattice.piece])[lattice.last]
        return result

    def log_likelihood(self, items: list[bytes]) -> np.ndarray:
        """The log probability of each word under the model's own weights."""
        return self.log_likelihoods(items, [self.log_p])[0]

    def expected_uses(self, items: list[bytes], counts: np.ndarray) -> np.ndarray:
        """How often each piece is used in ``counts`` copies of the words, weighted over all segmentations."""
        uses = np.zeros(len(self.keys))
        for part in chunks(items):
            lattice = self.lattice([items[i] for i in part.tolist()])
            log_p, own = self.log_p[lattice.piece], lattice.owner
            ahead, behind = lattice.ahead(log_p), lattice.behind(log_p)
            share = np.exp(ahead[lattice.source] + log_p + behind[lattice.target] - ahead[lattice.last][own])
            uses += np.bincount(lattice.piece, share * counts[part][own], len(uses))
        return uses


def chunks(items: list[bytes]) -> Iterator[np.ndarray]:
    """Places of words of like length that have about ``CHUNK_BYTES`` together; one at least."""
    size = np.array([len(w) + 1 for w in items], np.int64)
    order = np.argsort(size, kind="stable")
    total = np.concatenate([[0], np.cumsum(size[order])])
    begin = 0
    while begin < len(items):
        end = max(begin + 1, int(np.searchsorted(total, total[begin] + CHUNK_BYTES, "right")) - 1)
        yield order[begin:end]
        begin = end


def _whole(items: list[bytes]) -> words.Words:
    """Each item as one word, white space included."""
    data, offsets = words.text_buffer(pa.array(items, pa.binary()))
    return words.Words(data, offsets, offsets[:-1], offsets[1:], np.arange(len(items) + 1))
