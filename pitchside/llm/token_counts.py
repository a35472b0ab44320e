"""Greedy word-piece token counts in linear time.

Longest-match-first splitting takes the longest vocabulary piece that begins a
word, then the longest continuation piece, and so on.  The automaton walks a
trie of the pieces one character at a time; where the trie ends, a failure
link leads to the state that has the same text left over after some pieces
were taken, and carries the number of those pieces.  Counting a word is then a
sum over one pass, and no piece is ever built.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.llm import words
from pitchside.llm.lm_scoring import vocabulary_pieces
from pitchside.sources.tables import read_table

# Distinct words whose counts a task remembers; beyond it the memory starts anew.
REMEMBERED = 500_000


class PieceAutomaton:
    """Counts the greedy pieces of a word over ``opening`` pieces (first in a word) and ``inner`` ones.

    State 0 is the start of a word, state 1 the place after a taken piece.  An
    empty opening piece takes no character: words that no other one begins
    count it and go on with inner pieces.
    """

    def __init__(self, opening: set[str], inner: set[str]):
        self.step: list[dict[str, int]] = [{}, {}]
        self.fail, self.popped = ([1, -1], [1, 0]) if "" in opening else ([-1, -1], [0, 0])
        ends = {0: False, 1: False}
        for root, pieces in ((0, opening), (1, inner)):
            for piece in sorted(pieces - {""}):
                state = root
                for char in piece:
                    if char not in self.step[state]:
                        self.step[state][char] = len(self.step)
                        self.step.append({})
                        self.fail.append(-1)
                        self.popped.append(0)
                    state = self.step[state][char]
                ends[state] = True
        queue = deque((root, child, char) for root in (0, 1) for char, child in self.step[root].items())
        while queue:
            parent, state, char = queue.popleft()
            if ends.get(state):
                # The whole text read so far is a piece: take it.
                self.fail[state], self.popped[state] = 1, 1
            else:
                # Take the pieces that the parent would, and go on with this character after them.
                back, taken = self.fail[parent], self.popped[parent]
                while back >= 0 and char not in self.step[back]:
                    taken += self.popped[back]
                    back = self.fail[back]
                if back >= 0:
                    self.fail[state], self.popped[state] = self.step[back][char], taken
            queue.extend((state, child, c) for c, child in self.step[state].items())

    def count(self, word: str) -> int:
        """The number of pieces; 0 if the word cannot be split into pieces."""
        step, fail, popped = self.step, self.fail, self.popped
        state = total = 0
        for char in word:
            while char not in step[state]:
                total += popped[state]
                state = fail[state]
                if state < 0:
                    return 0
            state = step[state][char]
        while state != 1:
            total += popped[state]
            state = fail[state]
            if state < 0:
                return 0
        return total


def _count(batches: Iterator[pa.RecordBatch], automaton) -> Iterator[pa.RecordBatch]:
    count, seen = automaton.value.count, {}
    for batch in batches:
        for piece in words.slices(batch):
            found = words.find_words(piece.column("text"), fold=True)
            coded = pa.array(found.hashes()).dictionary_encode()
            codes, keys = np.asarray(coded.indices), coded.dictionary.to_pylist()
            example = np.zeros(len(keys), np.int64)
            example[codes] = np.arange(len(codes))
            if len(seen) > REMEMBERED:
                seen.clear()
            new = [i for i, key in enumerate(keys) if key not in seen]
            for i, word in zip(new, found.bytes_at(example[new])):
                seen[keys[i]] = count(word.decode("utf-8", "replace"))
            pieces = np.array([seen[key] for key in keys], np.int64)[codes]
            unknown = np.bincount(found.owners()[pieces == 0], minlength=len(piece))
            known = np.bincount(found.owners(), pieces, len(piece)).astype(np.int64)
            yield pa.record_batch([piece.column("doc_id"), pa.array(found.counts()), pa.array(known + unknown), pa.array(unknown)],
                                  names=["doc_id", "n_words", "n_tokens", "n_unknown"])


def count_tokens(docs: DataFrame, pieces: list[bytes] | None = None) -> DataFrame:
    """doc_id, n_words, n_tokens (greedy word pieces) and n_unknown for each document (doc_id, text).

    ``pieces`` is the vocabulary; a leading space marks a piece that opens a
    word.  Words are lower-cased (A-Z).  A word of any length is
    split; one that no pieces cover is one unknown token.  A null text has none.
    """
    known = [p.decode("utf-8") for p in (pieces if pieces is not None else vocabulary_pieces())]
    automaton = PieceAutomaton({p[1:] for p in known if p.startswith(" ")}, {p for p in known if not p.startswith(" ")})
    shared = docs.sparkSession.sparkContext.broadcast(automaton)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        partial(_count, automaton=shared), f"doc_id {id_type}, n_words long, n_tokens long, n_unknown long")


def run_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many word-piece tokens each document has."""
    return count_tokens(read_table(spark, tables_dir, "documents"))
