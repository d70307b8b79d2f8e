"""SuperMinHash signatures of shingle sets.

Every element of a set deals out the ranks 0, 1, 2 ... over the slots of the
signature by a random permutation of its own; a slot keeps the smallest
``rank + fraction`` dealt to it. As each element gives every slot another rank,
slots are less alike by chance than independent minima, so estimates vary less.
A slot filled at one rank can't be bettered at a later one: a set stops as soon
as all its slots are filled, which large sets reach at the first ranks.
"""

from __future__ import annotations

import numpy as np

from playlens.llm.words import Words, mixed, shingles

_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)
_TEXT_BITS = 14


def shingle_sets(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text of a run: text numbers (ascending) and 50-bit hashes."""
    owner, hashes = shingles(words, length)
    texts = len(words.first) - 1
    if texts > 1 << _TEXT_BITS:
        order = np.lexsort((hashes, owner))
        owner, hashes = owner[order], hashes[order] >> np.uint64(_TEXT_BITS)
    else:  # one sort of single numbers, with the text in the upper bits
        both = np.sort((owner.astype(np.uint64) << np.uint64(64 - _TEXT_BITS))
                       | (hashes >> np.uint64(_TEXT_BITS)))
        owner = (both >> np.uint64(64 - _TEXT_BITS)).astype(np.int64)
        hashes = both & np.uint64((1 << (64 - _TEXT_BITS)) - 1)
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return owner[new], hashes[new]


def signatures(owner: np.ndarray, elements: np.ndarray, texts: int, slots: int) -> np.ndarray:
    """One row of ``slots`` values for each text; two sets agree in a slot as often as they are alike.

    A text without elements keeps the largest value in all slots.
    """
    kept = np.full(texts * slots, _NONE, dtype=np.uint64)
    row, seed = owner * slots, mixed(elements + np.uint64(0x51ED270B))
    chosen: list[np.ndarray] = []
    for rank in range(slots):
        if not len(row):
            break
        draw = mixed(seed + np.uint64((2 * rank + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        pick = rank + ((draw >> np.uint64(40)) * np.uint64(slots - rank) >> np.uint64(24)).astype(np.int32)
        slot = pick.copy()
        for earlier in range(rank - 1, -1, -1):  # undo the shuffle's swaps to find who stands there
            slot[slot == chosen[earlier]] = earlier
        at = row + slot
        free = kept[at] == _NONE
        np.minimum.at(kept, at[free], draw[free])
        chosen.append(pick)
        open_texts = (kept.reshape(texts, slots) == _NONE).any(axis=1)
        going = open_texts[row // slots]
        if not going.all():
            row, seed = row[going], seed[going]
            chosen = [c[going] for c in chosen]
    return kept.reshape(texts, slots)


def bands(signature: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key for each band of ``rows`` slots; the band's number is part of the key."""
    texts, slots = signature.shape
    parts = signature.reshape(texts, slots // rows, rows)
    keys = np.broadcast_to(np.arange(1, slots // rows + 1, dtype=np.uint64), parts.shape[:2])
    for k in range(rows):
        keys = mixed(keys + parts[:, :, k])
    return keys
