"""A full-text index of a sequence of symbols: backward search over wavelet-tree ranks."""

from __future__ import annotations

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """The order of all suffixes, where every zero is a separate end mark.

    Ranks by the first symbols double in length each round; as no two end marks are equal, this
    ends after the longest repeated run without one.
    """
    marks = symbols == 0
    rank = np.where(marks, np.cumsum(marks) - 1, symbols.astype(np.int64) + int(marks.sum()))
    n, length = len(symbols), 1
    while True:
        beyond = np.zeros(n, np.int64)
        beyond[:n - length] = rank[length:] + 1
        beyond[marks] = 0
        key = rank * (int(rank.max()) + int(beyond.max()) + 2) + beyond
        order = np.argsort(key, kind="stable")
        changed = np.r_[False, key[order[1:]] != key[order[:-1]]]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(changed)
        length *= 2
        if changed.sum() == n - 1 or length >= n:
            return order


class WaveletTree:
    """Ranks of symbols in a sequence, from one bit vector for each binary digit, highest first."""

    def __init__(self, symbols: np.ndarray, largest: int):
        self.digits = range(max(1, int(largest).bit_length()) - 1, -1, -1)
        self.ones, self.zeros = [], []
        for digit in self.digits:
            bits = symbols >> digit & 1
            self.ones.append(np.r_[0, np.cumsum(bits)].astype(np.int32))
            self.zeros.append(len(symbols) - int(self.ones[-1][-1]))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def rank(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its end position."""
        start = np.zeros_like(ends)
        for digit, ones, zeros in zip(self.digits, self.ones, self.zeros):
            one = (symbols >> digit & 1).astype(bool)
            start = np.where(one, zeros + ones[start], start - ones[start])
            ends = np.where(one, zeros + ones[ends], ends - ones[ends])
        return ends - start

    def symbol_at(self, places: np.ndarray) -> np.ndarray:
        symbols = np.zeros_like(places)
        for ones, zeros in zip(self.ones, self.zeros):
            one = ones[places + 1] - ones[places]
            symbols = symbols * 2 + one
            places = np.where(one == 1, zeros + ones[places], places - ones[places])
        return symbols


class FMIndex:
    """Finds phrases of positive symbols in a sequence in which zeros are end marks.

    Only every ``sample``-th suffix position is kept, and those that follow an end mark. Other places
    are found by walking back through the text until a kept position is met.
    """

    def __init__(self, symbols: np.ndarray, largest: int, sample: int = 16):
        symbols = np.r_[symbols, 0].astype(np.int64)
        order = suffix_array(symbols)
        before = symbols[order - 1]
        self.size = len(symbols)
        self.tree = WaveletTree(before, largest)
        self.smaller = np.r_[0, np.cumsum(np.bincount(symbols, minlength=largest + 1))]
        self.kept = np.where((order % sample == 0) | (before == 0), order, -1)

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last-plus-one suffix rows of each phrase (a row, padded with zeros at its start)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for column in phrases.T[::-1]:
            at = np.flatnonzero((column > 0) & (low < high))
            symbol = column[at]
            low[at] = self.smaller[symbol] + self.tree.rank(symbol, low[at])
            high[at] = self.smaller[symbol] + self.tree.rank(symbol, high[at])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffix rows."""
        found, steps = self.kept[rows], np.zeros(len(rows), np.int64)
        away = np.flatnonzero(found < 0)
        rows = rows[away]
        walked = 0
        while len(away):
            walked += 1
            symbol = self.tree.symbol_at(rows)
            rows = self.smaller[symbol] + self.tree.rank(symbol, rows)
            at = self.kept[rows]
            found[away], steps[away] = at, walked
            away, rows = away[at < 0], rows[at < 0]
        return found + steps
