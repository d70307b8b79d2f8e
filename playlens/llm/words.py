"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A word is hashed from its bytes with a polynomial whose prefix sums give the
hash of any span in constant time, so no Python object is made for a word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are taken in runs of so many bytes and texts; a longer text forms a run alone.
RUN_BYTES, RUN_TEXTS = 2 << 20, 2048

_CODES = np.arange(256)
#: Bytes of words that end at white space (space, tab, line feed, vertical tab, form feed, return).
NOT_SPACE = ~np.isin(_CODES, [0x20, *range(0x09, 0x0E)])
#: Bytes of words made of ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = np.array([bytes([b]).isalnum() or b >= 0x80 for b in range(256)])

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_EXACT = np.random.default_rng(20240).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _EXACT.copy()
_FOLDED[65:91] = _EXACT[97:123]
_powers: dict[str, np.ndarray] = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2 ** 64, kept for the next call."""
    known = _powers.get(str(base))
    if known is None or len(known) < n:
        steps = np.full(max(n, RUN_BYTES), base, dtype=np.uint64)
        steps[0] = 1
        known = np.multiply.accumulate(steps)
        if n <= 4 * RUN_BYTES:  # a very long text's table isn't worth its memory afterwards
            _powers[str(base)] = known
    return known[:n]


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray,
                keys: np.ndarray = _EXACT) -> np.ndarray:
    """64-bit hashes of the spans ``data[start:end]`` of bytes."""
    sums = np.empty(len(data) + 1, dtype=np.uint64)
    sums[0] = 0
    np.cumsum(keys[data] * powers(_BASE, len(data)), out=sums[1:])
    return mixed((sums[end] - sums[start]) * powers(_INVERSE, len(data) + 1)[start])


def text_runs(column: pa.Array, most: int = RUN_TEXTS) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs ``(first, last, bytes, offsets)`` of up to ``most`` texts; null counts as empty."""
    column = pc.fill_null(column, "") if column.null_count else column
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    at = np.frombuffer(column.buffers()[1] or bytes(8), dtype=wide)
    at = at[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(at, at[first] + RUN_BYTES, side="right")) - 1
        last = min(max(last, first + 1), first + most, len(column))
        yield first, last, data[at[first]:at[last]], at[first:last + 1] - at[first]
        first = last


@dataclass
class Words:
    """Words of a run of texts: text ``i`` has those from ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray
    start: np.ndarray
    end: np.ndarray
    keys: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def owner(self) -> np.ndarray:
        """Number of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def split_words(data: np.ndarray, offsets: np.ndarray, is_word: np.ndarray = NOT_SPACE,
                fold_case: bool = True) -> Words:
    """Find and hash the words of a run of texts; none reaches over two texts.

    ``fold_case`` makes A-Z equal to a-z.
    """
    inside = np.zeros(len(data) + 2, dtype=bool)
    inside[1:-1] = is_word[data]
    begins, ends = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    some = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][some], offsets[1:][some] - 1
    begins[heads], ends[tails] = inside[heads + 1], inside[tails + 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    keys = span_hashes(data, start, end, _FOLDED if fold_case else _EXACT)
    return Words(np.searchsorted(start, offsets), start, end, keys)


def shingles(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Text number and hash of every window of ``length`` consecutive words.

    The words of a text that has fewer, but some, form its only window.
    """
    keys, counts = words.keys, words.counts
    total = np.zeros(len(keys), dtype=np.uint64)
    short_texts, short_hashes = [], []
    for k in range(length):
        total[:max(len(keys) - k, 0)] += keys[k:] * np.uint64(2 * k + 3)
        if k + 1 < length:
            short = np.flatnonzero(counts == k + 1)
            short_texts.append(short)
            short_hashes.append(total[words.first[short]])
    full = np.maximum(counts - length + 1, 0)
    owner = np.repeat(np.arange(len(counts)), full)
    ahead = np.cumsum(full) - full
    at = np.arange(len(owner)) + np.repeat(words.first[:-1] - ahead, full)
    return (np.concatenate([owner, *short_texts]),
            mixed(np.concatenate([total[at], *short_hashes])))
