"""Token ids of many texts, encoding each distinct piece of text once.

A byte-level BPE tokenizer first cuts a text into pieces (a word with the blank
before it, a number, a run of signs or of white space) and then encodes each
piece by itself. Here numpy finds the pieces of a whole run of texts, and the
tokenizer encodes only those that it hasn't met.
"""

from __future__ import annotations

import os
import unicodedata
from functools import lru_cache

import numpy as np
import pandas as pd
from tokenizers import Tokenizer

from playlens.llm.words import span_hashes

#: Pieces kept with their ids; beyond that the store starts anew.
KNOWN_PIECES = 1 << 21

_SPACE, _LETTER, _NUMBER, _SIGN, _OTHER = range(5)
_BLANK, _APOSTROPHE = 0x20, 0x27
#: Endings that are pieces of their own after an apostrophe.
_ENDINGS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def _kind(code: int) -> int:
    category = unicodedata.category(chr(code))
    if code in (*range(0x09, 0x0E), _BLANK, 0x85, 0xA0):
        return _SPACE
    return {"L": _LETTER, "N": _NUMBER}.get(category[0], _OTHER if category == "Cn" else _SIGN)


#: Kinds of the characters up to Cyrillic. Texts with others go to the tokenizer whole.
_KINDS = np.array([_kind(code) for code in range(0x0500)], dtype=np.uint8)


def tokenizer_file(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Content of a tokenizer's file, so that executors need no access to the folder."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of every piece of a run of texts, and which texts hold characters that aren't in the table.

    The pieces of those texts have no meaning.
    """
    n = len(data)
    kinds = _KINDS[data]
    lead = np.flatnonzero(data >= 0xC0)
    strange = np.zeros(len(offsets) - 1, dtype=bool)
    if len(lead):
        code = (data[lead].astype(np.int64) & 0x1F) << 6 | (data[np.minimum(lead + 1, n - 1)] & 0x3F)
        known = (data[lead] < 0xE0) & (code < len(_KINDS))
        kind = np.where(known, _KINDS[np.where(known, code, 0)], _OTHER)
        kinds[lead] = kind
        kinds[np.minimum(lead + 1, n - 1)] = kind
        strange[np.searchsorted(offsets, lead[kind == _OTHER], side="right") - 1] = True
    first = np.zeros(n + 1, dtype=bool)
    first[offsets] = True
    starts = first[:n].copy()
    starts[1:] |= kinds[1:] != kinds[:-1]
    # A blank belongs to what follows; of longer white space, the last character stands alone.
    after_space = np.flatnonzero(starts[1:] & ~first[1:n] & (kinds[:-1] == _SPACE)) + 1
    starts[after_space[data[after_space - 1] == _BLANK]] = False
    starts[after_space - 1 - ((data[after_space - 1] & 0xC0) == 0x80)] = True
    quotes = np.flatnonzero(starts & (data == _APOSTROPHE))
    text_end = offsets[np.searchsorted(offsets, quotes, side="right")] if len(quotes) else quotes
    for ending in _ENDINGS:
        fits = quotes + len(ending) < text_end
        for k, byte in enumerate(ending, 1):
            fits &= data[np.minimum(quotes + k, n - 1)] == byte
        found = quotes[fits]
        starts[found + 1] = False
        rest = found + len(ending) + 1
        starts[rest[rest < n]] = True
    return np.flatnonzero(starts), strange


# The characters by which a byte-level vocabulary writes bytes: printable ones stand for themselves, the others
# follow from U+0100 on.
_PRINTABLE = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_WRITTEN = {b: 0x100 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTABLE)}


def _put(store: np.ndarray, at: int, values: np.ndarray) -> np.ndarray:
    """Write values into an array that doubles when it is full."""
    if at + len(values) > len(store):
        store = np.concatenate([store, np.zeros(max(len(store), len(values)), store.dtype)])
    store[at:at + len(values)] = values
    return store


class PieceEncoder:
    """Encodes runs of texts with a byte-level BPE tokenizer."""

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.added = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self._forget()

    def _forget(self) -> None:
        self.slot_key, self.slot_row = np.zeros(KNOWN_PIECES, np.uint64), np.full(KNOWN_PIECES, -1, np.int64)
        self.pieces, self.total = 0, 0
        self.sizes, self.begins, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def _learn(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> None:
        """Encode pieces and append their ids to the store."""
        raw, tokenize = data.tobytes().decode("latin-1"), self.tokenizer.model.tokenize
        ids = [[token.id for token in tokenize(raw[a:b].translate(_WRITTEN))]
               for a, b in zip(start.tolist(), end.tolist())]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        upto = self.total + np.cumsum(sizes)
        self.sizes, self.begins = _put(self.sizes, self.pieces, sizes), _put(self.begins, self.pieces, upto - sizes)
        self.ids = _put(self.ids, self.total, np.fromiter((i for x in ids for i in x), np.uint32))
        self.pieces, self.total = self.pieces + len(ids), int(upto[-1])

    def piece_ids(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
        """Number of ids of each piece, and where they begin in the third array.

        A piece is kept in a slot given by its hash until another one takes it.
        """
        codes, hashes = pd.factorize(span_hashes(data, start, end))
        if self.pieces > KNOWN_PIECES:
            self._forget()
        slot = (hashes % np.uint64(KNOWN_PIECES)).astype(np.int64)
        rows = np.where(self.slot_key[slot] == hashes, self.slot_row[slot], -1)
        new = np.flatnonzero(rows < 0)
        if len(new):
            at = np.empty(len(hashes), dtype=np.int64)
            at[codes] = np.arange(len(codes))
            rows[new] = np.arange(self.pieces, self.pieces + len(new))
            self.slot_key[slot[new]], self.slot_row[slot[new]] = hashes[new], rows[new]
            self._learn(data, start[at[new]], end[at[new]])
        return self.sizes[rows][codes], self.begins[rows][codes], self.ids

    def with_added(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which texts hold the string of an added token, which is a single id and no piece."""
        found, raw = np.zeros(len(offsets) - 1, dtype=bool), data.tobytes()
        for token in self.added:
            at = raw.find(token)
            while at >= 0:
                text = int(np.searchsorted(offsets, at, side="right")) - 1
                found[text] = True
                at = raw.find(token, int(offsets[text + 1]))
        return found

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the number of ids of each text."""
        start, strange = pieces(data, offsets)
        strange |= self.with_added(data, offsets)
        end = np.append(start[1:], len(data))
        owner = np.searchsorted(offsets, start, side="right") - 1
        if strange.any():
            plain = ~strange[owner]
            start, end, owner = start[plain], end[plain], owner[plain]
        size, begin, pool = self.piece_ids(data, start, end)
        counts = np.bincount(owner, size, minlength=len(strange)).astype(np.int64)
        ids = pool[gathered(begin, size)]
        if not strange.any():
            return ids, counts
        parts = np.split(ids, np.cumsum(counts)[:-1])
        for text in np.flatnonzero(strange):
            whole = data[offsets[text]:offsets[text + 1]].tobytes().decode()
            parts[text] = np.array(self.tokenizer.encode(whole, add_special_tokens=False).ids, dtype=np.uint32)
        return np.concatenate(parts), np.array([len(x) for x in parts])


@lru_cache(maxsize=1)
def piece_encoder(tokenizer: str) -> PieceEncoder:
    """The encoder of a tokenizer's file, which the next tasks of a worker find with all that it has met."""
    return PieceEncoder(tokenizer)


def gathered(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Indices of the spans ``begin[i] .. begin[i] + size[i] - 1`` in a row."""
    ahead = np.cumsum(size) - size
    return np.arange(size.sum()) + np.repeat(begin - ahead, size)
