"""Longest common extensions of a sequence by recompression.

Block compression turns each repeat of one symbol into a single symbol, pair compression does so with
pairs whose first symbol is in one random half of the alphabet and whose second is in the other.  Both
depend on nearby symbols only, so equal stretches become equal symbols but for a few at their ends.
"""

from __future__ import annotations

import numpy as np
import pandas as pd


class Grammar:
    """Levels of ever shorter sequences, each naming the blocks or pairs of the one before.

    ``text`` holds non-negative numbers; its last one must occur only there.  All levels lie one after
    another in the same arrays, the text first.
    """

    def __init__(self, text: np.ndarray, seed: int = 7):
        random = np.random.default_rng(seed)
        symbols, sizes, below, start = text.astype(np.int64), np.ones(len(text), np.int64), np.full(len(text), -1), 0
        levels = []
        for turn in range(6 * len(text).bit_length()):
            if len(symbols) < 3:
                break
            repeats = np.ones(len(symbols), np.int64)
            if turn % 2 == 0:
                heads = np.flatnonzero(np.diff(symbols, prepend=-1))
                counts = np.diff(heads, append=len(symbols))
                repeats = np.repeat(heads + counts, counts) - np.arange(len(symbols))
                second = counts
            else:
                in_left = random.integers(0, 2, size=int(symbols.max()) + 1).astype(bool)[symbols]
                opens = np.append(in_left[:-1] & ~in_left[1:], False)
                heads = np.flatnonzero(~np.append(False, opens[:-1]))
                second = np.where(opens[heads], symbols[np.minimum(heads + 1, len(symbols) - 1)] + 1, 0)
            if len(heads) == len(symbols):
                continue
            above = np.full(len(symbols), -1)
            above[heads] = start + len(symbols) + np.arange(len(heads))
            levels.append((symbols, sizes, repeats, above, below))
            names = pd.factorize(symbols[heads] * (int(second.max()) + 1) + second)[0]
            sizes, below, start = np.add.reduceat(sizes, heads), start + heads, start + len(symbols)
            symbols = names.astype(np.int64)
        levels.append((symbols, sizes, np.ones(len(symbols), np.int64), np.full(len(symbols), -1), below))
        self.symbols, self.sizes, self.repeats, self.above, self.below = map(np.concatenate, zip(*levels))

    def common_length(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """How far the text continues alike from each position in ``one`` and its counterpart in ``other``.

        Equal symbols are passed over and the comparison moves a level up where it can; at unequal ones
        it moves a level down, until single words differ.
        """
        one, other, total = one.copy(), other.copy(), np.zeros(len(one), np.int64)
        open_ = np.arange(len(one))
        while len(open_):
            a, b = one[open_], other[open_]
            same = self.symbols[a] == self.symbols[b]
            steps = np.minimum(self.repeats[a], self.repeats[b])
            total[open_] += np.where(same, steps * self.sizes[a], 0)
            a, b = np.where(same, a + steps, self.below[a]), np.where(same, b + steps, self.below[b])
            up_a, up_b = self.above[a], self.above[b]
            rises = same & (up_a >= 0) & (up_b >= 0)
            a, b = np.where(rises, up_a, a), np.where(rises, up_b, b)
            one[open_], other[open_] = a, b
            open_ = open_[a >= 0]
        return total
