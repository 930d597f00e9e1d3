"""Wavelet matrix: counts of a symbol before any place of a long sequence."""

from __future__ import annotations

import numpy as np


class BitRanks:
    """A row of bits, packed, that counts its ones before any place."""

    def __init__(self, bits: np.ndarray):
        words = np.zeros(len(bits) // 64 + 1, np.uint64)
        packed = np.packbits(bits, bitorder="little")
        words.view(np.uint8)[: len(packed)] = packed
        self.words = words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    def ones(self, places: np.ndarray) -> np.ndarray:
        word, bit = places >> 6, (places & 63).astype(np.uint64)
        below = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
        return self.before[word] + np.bitwise_count(below)


class WaveletMatrix:
    """Index of ``symbols``, small numbers from 0, at one bit per place and level."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.levels = []
        for bit in range(bits - 1, -1, -1):
            one = (symbols >> bit) & 1 == 1
            self.levels.append((bit, BitRanks(one), len(symbols) - int(np.count_nonzero(one))))
            symbols = np.concatenate([symbols[~one], symbols[one]])

    def rank(self, symbol: int, places: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before each place."""
        first = np.zeros_like(places)
        for bit, ranks, zeros in self.levels:
            if symbol >> bit & 1:
                first, places = zeros + ranks.ones(first), zeros + ranks.ones(places)
            else:
                first, places = first - ranks.ones(first), places - ranks.ones(places)
        return places - first
