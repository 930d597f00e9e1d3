"""Exact nearest vectors by cosine among sparse vectors, with an inverted index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

DENSE = 32  # a term that one vector in so many has is kept as a full row
QUERIES = 64  # queries whose frequent terms are multiplied at a time
ROUNDING = 2.0**-23  # twice what single precision loses in a step of a sum that is 1 at most


class CosineIndex:
    """Index of sparse unit vectors, given end to end: their terms in order, weights and sizes.

    Postings list each term's vectors.  The few terms that many vectors have make up
    most of them and are kept as full rows instead, which a query adds up without
    looking up places.  These sums are in single precision; they leave the nearest
    vectors and any that rounding could hide among them, which are computed exactly.
    """

    def __init__(self, terms: np.ndarray, weights: np.ndarray, sizes: np.ndarray, n_terms: int):
        self.size, self.n_terms = len(sizes), n_terms
        self.terms, self.values = terms.astype(np.int32, copy=False), weights.astype(np.float32, copy=False)
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        rows = np.repeat(np.arange(self.size), sizes)
        order = np.argsort(self.terms, kind="stable")
        self.rows, self.weights = rows[order], self.values[order]
        self.bounds = np.searchsorted(self.terms[order], np.arange(n_terms + 1))
        frequent = np.flatnonzero(np.diff(self.bounds) * DENSE > self.size)
        self.dense_row = np.full(n_terms, -1, np.int32)
        self.dense_row[frequent] = np.arange(len(frequent))
        self.dense = np.zeros((len(frequent), self.size), np.float32)
        places = self.dense_row[self.terms]
        self.dense[places[places >= 0], rows[places >= 0]] = self.values[places >= 0]

    def _sums(self, terms: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Per vector the sum of ``weights`` times its own weights of the terms."""
        starts = self.bounds[terms]
        sizes = self.bounds[terms + 1] - starts
        at = _ranges(starts, sizes)
        return np.bincount(self.rows[at], np.repeat(weights, sizes) * self.weights[at], minlength=self.size)

    def _scores(self, queries: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[np.ndarray]:
        """For each query its cosine with every vector, as exact as single precision is."""
        for start in range(0, len(queries), QUERIES):
            some = queries[start : start + QUERIES]
            frequent = np.zeros((len(some), len(self.dense)), np.float32)
            rare = []
            for row, (terms, weights) in zip(frequent, some):
                places = self.dense_row[terms]
                full = places >= 0
                row[places[full]] = weights[full]
                rare.append((terms[~full], weights[~full]))
            for scores, few in zip(frequent @ self.dense, rare):
                yield scores + self._sums(*few)

    def nearest(self, queries: list[tuple[np.ndarray, np.ndarray]], k: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the ``k`` nearest vectors that share a term, nearest first, and their cosines.

        Vectors equally near come in order of their number.
        """
        query = np.zeros(self.n_terms)
        for (terms, weights), scores in zip(queries, self._scores(queries)):
            least = np.partition(scores, -k)[-k] - ROUNDING * (len(terms) + 2) if self.size > k else 0.0
            rows = np.flatnonzero((scores >= least) & (scores > 0))
            query[terms] = weights
            starts, sizes = self.starts[rows], self.starts[rows + 1] - self.starts[rows]
            at = _ranges(starts, sizes)
            products = query[self.terms[at]] * self.values[at]
            exact = np.round(np.add.reduceat(products, np.cumsum(sizes) - sizes), 12) if len(rows) else np.empty(0)
            query[terms] = 0
            first = np.lexsort((rows, -exact))[:k]
            first = first[exact[first] > 0]
            yield rows[first], exact[first]


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges of ``sizes`` from ``starts`` on, end to end."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
