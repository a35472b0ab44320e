"""Token ids of whole Arrow text columns.

A byte-level BPE tokenizer first splits a text into words and then merges each
word on its own, so equal words always give equal ids.  ``TokenEncoder`` cuts
texts where the tokenizer is sure to split, encodes every distinct piece once
and puts the ids of whole texts together with numpy.  That is several times
faster than encoding each text, and the ids are the same.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa

from pitchside.llm import words

# Distinct pieces remembered by a task; beyond it the memory starts anew.
REMEMBERED = 1_000_000
# Bytes of text to encode at once: more than other operators take, since equal words then meet more often.
SLICE_BYTES = 1 << 20
# Pieces encoded in one string.
JOINED = 500

_SPACE = 0x20
_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
# Signs that never join the letters before them; an apostrophe may ("it's").
_SIGN = np.zeros(256, bool)
_SIGN[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = True
_SIGN[0x27] = False
# First bytes of characters that are certainly no white space.
_SOLID = np.zeros(256, bool)
_SOLID[[*range(0x21, 0x7F), *range(0xC3, 0xE0), *range(0xE4, 0xF5)]] = True
# Bytes of words made of ASCII and Latin-1 letters only.
_PLAIN = _LETTER.copy()
_PLAIN[0xC3] = True
_PLAIN[0x80:0xC0] = True
_PLAIN[[0x97, 0xB7]] = False


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """The text of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class TokenEncoder:
    """Encodes Arrow text columns with a byte-level BPE of the ``tokenizers`` library.

    Strings of special tokens inside a text are ordinary text.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer, pre_tokenizers

        self._whole = Tokenizer.from_str(definition)
        self._whole.encode_special_tokens = True
        # For single words: the general pattern would find one word too, only slower.
        self._word = Tokenizer.from_str(definition)
        self._word.encode_special_tokens = True
        self._word.pre_tokenizer = pre_tokenizers.Sequence([
            pre_tokenizers.Split(" ", "merged_with_next"),
            pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
        self.size = self._whole.get_vocab_size()
        self._opens = np.array([(self._whole.id_to_token(i) or "").startswith("Ġ") for i in range(self.size)])
        self._forget()

    def _forget(self) -> None:
        self._keys = np.zeros(0, np.uint64)
        self._first = np.zeros(0, np.int64)
        self._length = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)

    @staticmethod
    def _pieces(texts: pa.Array) -> words.Words:
        """Texts cut before a space that opens a word, and between a letter and a sign."""
        data, offsets = words.text_buffer(texts)
        cut = np.zeros(len(data) + 1, bool)
        if len(data) > 1:
            cut[:-2] = (data[:-1] == _SPACE) & _SOLID[data[1:]]
            cut[1:-1] |= _LETTER[data[:-1]] & _SIGN[data[1:]]
        # A space that ends one text must not look at the next text.
        ends = offsets[1:][offsets[1:] > offsets[:-1]] - 1
        ends = ends[data[ends] == _SPACE]
        cut[ends] = False
        cut[offsets] = True
        starts = np.flatnonzero(cut)
        return words.Words(data, offsets, starts[:-1], starts[1:], np.searchsorted(starts, offsets))

    def _encode_new(self, pieces: words.Words, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the pieces at the given places, one after another, and how many each has."""
        texts = pieces.bytes_at(index)
        starts, ends = pieces.starts[index], pieces.ends[index]
        odd = np.concatenate([[0], np.cumsum(~_PLAIN[pieces.data])])
        plain = (pieces.data[starts] == _SPACE) & (odd[ends] - odd[starts] == 1) & (ends - starts > 1)
        ids, lengths = [], np.zeros(len(index), np.int64)
        single = np.flatnonzero(plain)
        if len(single):
            joined = [b"".join(texts[i] for i in single[a:a + JOINED].tolist()).decode() for a in range(0, len(single), JOINED)]
            flat = np.concatenate([np.array(e.ids, np.uint32) for e in self._word.encode_batch_fast(joined, add_special_tokens=False)])
            opens = np.flatnonzero(self._opens[flat])
            lengths[single] = np.diff(np.append(opens, len(flat)))
            ids.append(flat)
        others = np.flatnonzero(~plain)
        if len(others):
            coded = [e.ids for e in self._whole.encode_batch_fast([texts[i].decode() for i in others.tolist()], add_special_tokens=False)]
            lengths[others] = [len(c) for c in coded]
            ids.append(np.array([i for c in coded for i in c], np.uint32))
        order = np.concatenate([single, others])
        # The ids lie in the order of ``order``; tell where each piece's begin.
        first = np.zeros(len(index), np.int64)
        first[order] = np.cumsum(lengths[order]) - lengths[order]
        self._first = np.concatenate([self._first, first + len(self._ids)])
        self._length = np.concatenate([self._length, lengths])
        self._ids = np.concatenate([self._ids, *ids])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row (uint32) and where each text's begin; a null text has none."""
        pieces = self._pieces(texts)
        if not len(pieces.starts):
            return np.zeros(0, np.uint32), np.zeros(len(texts) + 1, np.int64)
        coded = pa.array(pieces.hashes()).dictionary_encode()
        keys, codes = np.asarray(coded.dictionary), np.asarray(coded.indices)
        if len(self._keys) > REMEMBERED:
            self._forget()
        at = np.minimum(np.searchsorted(self._keys, keys), max(len(self._keys) - 1, 0))
        new = np.flatnonzero(self._keys[at] != keys) if len(self._keys) else np.arange(len(keys))
        new = new[np.argsort(keys[new])]
        if len(new):
            example = np.zeros(len(keys), np.int64)
            example[codes[::-1]] = np.arange(len(codes))[::-1]
            self._encode_new(pieces, example[new])
            # Two sorted runs, which a stable sort merges in one pass.
            merged = np.concatenate([self._keys, keys[new]])
            order = np.argsort(merged, kind="stable")
            self._keys, self._first, self._length = merged[order], self._first[order], self._length[order]
            at = np.searchsorted(self._keys, keys)
        first, length = self._first[at][codes], self._length[at][codes]
        ends = np.cumsum(length)
        source = np.repeat(first - (ends - length), length)
        source += np.arange(len(source))
        return self._ids[source], np.concatenate([[0], ends])[pieces.bounds]
