"""Re-Pair grammars over rows of token ids, with numpy.

Frequent pairs of neighbouring symbols are replaced by new symbols, again and
again. Each rule is a pair of earlier symbols; the number of ids that a symbol
stands for is stored with it, so a reader can skip to any id without expanding
what lies before.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from playlens.llm.tokens import gathered

#: A pair is replaced if it occurs at least so often in a shard.
LEAST_COUNT = 24

_SLOT_BITS, _SPREAD = 17, np.uint64(0x9E3779B97F4A7C15)


@dataclass
class Grammar:
    """Rules of a shard: symbol ``base + i`` stands for the pair ``rules[i]`` and ``sizes[i]`` ids."""

    base: int
    rules: np.ndarray
    sizes: np.ndarray

    def symbol_sizes(self, symbols: np.ndarray) -> np.ndarray:
        """Number of ids that each symbol stands for."""
        return np.concatenate([[1], self.sizes])[np.maximum(symbols.astype(np.int64) - self.base + 1, 0)]

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that a row of symbols stands for."""
        begin = np.cumsum(self.sizes) - self.sizes
        pool = np.zeros(int(self.sizes.sum()), dtype=np.uint32)
        for i, (left, right) in enumerate(self.rules.tolist()):
            at = begin[i]
            for part in (left, right):
                rule = part - self.base
                size = 1 if rule < 0 else self.sizes[rule]
                pool[at:at + size] = part if rule < 0 else pool[begin[rule]:begin[rule] + size]
                at += size
        rule = symbols.astype(np.int64) - self.base
        size = self.symbol_sizes(symbols)
        both = np.concatenate([pool, symbols.astype(np.uint32)])
        starts = np.where(rule < 0, len(pool) + np.arange(len(symbols)), np.append(begin, 0)[np.maximum(rule, 0)])
        return both[gathered(starts, size)]


def _apart(found: np.ndarray) -> np.ndarray:
    """Of positions whose pairs may overlap, those to replace: every other one of a run."""
    if not len(found):
        return found
    new = np.append(True, np.diff(found) > 1)
    begin = found[new][np.cumsum(new) - 1]
    return found[(found - begin) % 2 == 0]


def compress(ids: np.ndarray, last: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray, Grammar]:
    """Symbols and rules of a row of ids below ``base``.

    ``last`` marks ids after which a document ends. No pair reaches over such
    an end; the marks of the remaining symbols are returned too.
    """
    symbols, rules = ids.astype(np.uint32), np.zeros((0, 2), dtype=np.uint32)
    sizes = np.zeros(0, dtype=np.int64)
    while len(symbols) > 1:
        pairs = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        # Pairs share slots, so only those in well-filled ones can be frequent; these are counted exactly.
        slot = (pairs * _SPREAD >> np.uint64(64 - _SLOT_BITS)).astype(np.int64)
        filled = np.bincount(slot[~last[:-1]], minlength=1 << _SLOT_BITS) >= LEAST_COUNT
        maybe = np.flatnonzero(filled[slot] & ~last[:-1])
        code, distinct = pd.factorize(pairs[maybe])
        frequent = np.bincount(code, minlength=len(distinct)) >= LEAST_COUNT
        at = _apart(maybe[frequent[code]])
        if not len(at):
            break
        used, rule = np.unique(pairs[at], return_inverse=True)
        grammar = Grammar(base, rules, sizes)
        chosen = np.stack([used >> np.uint64(32), used & np.uint64(0xFFFFFFFF)], axis=1)
        sizes = np.concatenate([sizes, grammar.symbol_sizes(chosen).sum(axis=1)])
        symbols[at] = base + len(rules) + rule
        rules = np.concatenate([rules, chosen.astype(np.uint32)])
        keep = np.ones(len(symbols), dtype=bool)
        keep[at + 1] = False
        last = last.copy()
        last[at] = last[at + 1]
        symbols, last = symbols[keep], last[keep]
    return symbols, last, Grammar(base, rules, sizes)
