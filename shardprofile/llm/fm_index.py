"""FM-index of a sequence of word numbers: finds phrases without scanning the text."""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 16


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes of ``text`` in sorted order.

    Zeros separate runs.  Each counts as a symbol of its own, so comparisons end
    with the run and prefix doubling takes as many turns as the logarithm of the
    longest repeated passage.
    """
    n = len(text)
    zeros = text == 0
    rank = np.where(zeros, np.cumsum(zeros), text + np.int64(zeros.sum() + 1))
    reach = 1
    while True:
        ahead = np.zeros(n, np.int64)
        ahead[: max(0, n - reach)] = rank[reach:]
        keys = rank * (max(n, int(rank.max(initial=0))) + 1) + ahead
        order = np.argsort(keys, kind="stable")
        ordered = keys[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.r_[1, ordered[1:] != ordered[:-1]]) if n else 0
        if not n or rank[order[-1]] == n:
            return order
        reach *= 2


class FMIndex:
    """Index of ``text``, an array of word numbers from 1 with runs ended by 0."""

    def __init__(self, text: np.ndarray):
        order = suffix_order(text)
        before = text[order - 1]  # the Burrows-Wheeler transform; position 0 follows the final 0
        self.symbols = before
        self.starts = np.searchsorted(text[order], np.arange(int(text.max(initial=0)) + 2))
        # Wavelet matrix: per bit of the symbols, from the highest, the ones up to each place.
        self.levels = []
        level = before
        for bit in range(int(text.max(initial=0)).bit_length() - 1, -1, -1):
            ones = (level >> bit) & 1
            counts = np.concatenate([[0], np.cumsum(ones)])
            self.levels.append((bit, counts, len(level) - counts[-1]))
            level = np.concatenate([level[ones == 0], level[ones == 1]])
        # Where runs start the position is always kept, so no walk leaves its run.
        kept = (order % SAMPLE_EVERY == 0) | (before == 0)
        self.sampled, self.sample_rank, self.positions = kept, np.cumsum(kept) - 1, order[kept]

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs in the transform before each place."""
        first = np.zeros_like(places)
        for bit, ones, zeros in self.levels:
            one = (symbols >> bit) & 1 == 1
            first = np.where(one, zeros + ones[first], first - ones[first])
            places = np.where(one, zeros + ones[places], places - ones[places])
        return places - first

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of equally long ``phrases``: row numbers and start positions."""
        which = np.arange(len(phrases))
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.symbols), np.int64)
        for column in range(phrases.shape[1] - 1, -1, -1):
            known = phrases[which, column] < len(self.starts) - 1
            which, low, high = which[known], low[known], high[known]
            symbols = phrases[which, column]
            low = self.starts[symbols] + self.rank(symbols, low)
            high = self.starts[symbols] + self.rank(symbols, high)
            found = low < high
            which, low, high = which[found], low[found], high[found]
        sizes = high - low
        rows = np.repeat(low - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        return np.repeat(which, sizes), self.locate(rows)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes by row, walking back to the nearest sampled one."""
        found, walking, steps = np.empty(len(rows), np.int64), np.arange(len(rows)), 0
        while len(walking):
            done = self.sampled[rows]
            found[walking[done]] = self.positions[self.sample_rank[rows[done]]] + steps
            walking, rows, steps = walking[~done], rows[~done], steps + 1
            symbols = self.symbols[rows]
            rows = self.starts[symbols] + self.rank(symbols, rows)
        return found
