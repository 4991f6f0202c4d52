"""An FM-index of a sequence of symbols: where do many short phrases occur in it?"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start of every suffix in sorted order, by doubling the length compared; 0 ends a suffix."""
    ends = symbols == 0
    rank = symbols.astype(np.int64) + int(ends.sum())
    rank[ends] = np.arange(ends.sum())
    step = 1
    while True:
        following = np.zeros(len(rank), np.int64)
        following[:-step] = rank[step:] + 1
        key = rank * (int(rank.max()) + 2) + following
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty_like(new)
        rank[order] = new
        if new[-1] == len(new) - 1:
            return order
        step *= 2


class WaveletTree:
    """Ranks in a sequence: how often a symbol stands before a place."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in reversed(range(bits)):
            ones = (symbols >> bit & 1).astype(bool)
            before = np.zeros(len(ones) + 1, np.int32)
            np.cumsum(ones, out=before[1:])
            zeros = len(ones) - int(before[-1])
            self.levels.append((bit, before, zeros))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        start = np.zeros_like(place)
        for bit, before, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            start = np.where(one, zeros + before[start], start - before[start])
            place = np.where(one, zeros + before[place], place - before[place])
        return place - start


class FMIndex:
    """Index of ``symbols`` 1 and up, with 0 between the pieces and at the end."""

    def __init__(self, symbols: np.ndarray, largest: int, every: int = 8):
        order = suffix_order(symbols)
        self.last = symbols[order - 1]
        self.tree = WaveletTree(self.last, int(largest).bit_length())
        self.smaller = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=largest + 1))])
        self.size = len(symbols)
        sampled = (order % every == 0) | (self.last == 0)
        self.sample = np.where(sampled, order, -1)

    def _back(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        return self.smaller[symbol] + self.tree.rank(symbol, place)

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Occurrences of phrases (rows, filled up with -1 in front): the phrase and the start of each."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for symbol in phrases.T[::-1]:
            live = np.flatnonzero((symbol >= 0) & (low < high))
            low[live], high[live] = self._back(symbol[live], low[live]), self._back(symbol[live], high[live])
        found = np.maximum(high - low, 0)
        phrase = np.repeat(np.arange(len(phrases)), found)
        row = np.arange(len(phrase)) - np.repeat(np.cumsum(found) - found, found) + low[phrase]
        start, steps = self.sample[row], np.zeros(len(row), np.int64)
        while (open_ := np.flatnonzero(start < 0)).size:
            row[open_] = self._back(self.last[row[open_]], row[open_])
            steps[open_] += 1
            start[open_] = self.sample[row[open_]]
        return phrase, start + steps
