"""Text quality learned from trusted good texts and unlabelled ones.

Good examples are at hand, bad ones are not: they hide among the unlabelled
texts.  The classifier therefore minimises the non-negative unbiased risk of
positive-unlabelled learning.  Errors on bad texts are estimated as errors on
unlabelled texts less the part that their good texts cause, which needs the
share of good texts.  That class prior is estimated first.

A text is described by how it is written: the shape of each word, such as
``Aa`` or ``A!!``, together with the shape before it, and whether a word only
repeats the last one.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardprofile.llm.batches import ROWS, text_blocks, with_columns

LETTERS = re.compile(r"[^\W\d_]+")
DIGITS = re.compile(r"\d+")
FEATURES = 1 << 16
MOST_WORDS = 300_000  # words whose shapes a task remembers
LENGTHS = (1, 3, 7, 12)
REPEATED = 0  # feature of every word that equals the one before it


def _case(letters: str) -> str:
    return "a" if not letters[0].isupper() else "A" if letters.isupper() else "Aa"


def word_shape(word: str) -> str:
    """The word with each run of letters as A, Aa or a, each number as 9, and a class of its length."""
    last = word[-1]
    if last in ".,":  # most words are letters with no more than such an end
        bare = word[:-1]
    else:
        bare, last = word, ""
    shape = _case(bare) + last if bare.isalpha() else DIGITS.sub("9", LETTERS.sub(lambda m: _case(m.group()), word))
    return f"{shape} {bisect_left(LENGTHS, len(word))}"


class _Shapes(dict):
    """Numbers words in order of first lookup and keeps the code of each one's shape."""

    def __init__(self):
        super().__init__()
        self.codes: list[int] = []
        self.known: dict[str, int] = {}

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        shape = word_shape(word)
        code = self.known.get(shape)
        if code is None:
            code = self.known[shape] = zlib.crc32(shape.encode())
        self.codes.append(code)
        return number


@dataclass
class Vectors:
    """Sparse unit vectors: row, feature and value of each entry."""

    size: int
    rows: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Weighted sum of each vector; the last weight counts for all."""
        return np.bincount(self.rows, self.values * weights[self.features], minlength=self.size) + weights[-1]

    def slope(self, by_row: np.ndarray) -> np.ndarray:
        """Change of the sum of ``by_row * scores`` with each weight."""
        slope = np.bincount(self.features, self.values * by_row[self.rows], minlength=FEATURES + 1)
        slope[-1] = by_row.sum()
        return slope

    def take(self, chosen: np.ndarray) -> Vectors:
        """The vectors of the rows where ``chosen`` is true."""
        entries, places = chosen[self.rows], np.cumsum(chosen) - 1
        return Vectors(int(chosen.sum()), places[self.rows[entries]], self.features[entries], self.values[entries])


def describe(texts: list[str], shapes: _Shapes) -> Vectors:
    """One vector per text: the root of the share of each word shape and pair of shapes."""
    if len(shapes) > MOST_WORDS:
        shapes.clear()
        shapes.codes.clear()
        shapes.known.clear()
    numbers = [np.fromiter(map(shapes.__getitem__, words), np.int64, len(words)) for words in map(str.split, texts)]
    sizes = np.array([len(n) for n in numbers], np.int64)
    words, rows = np.concatenate([*numbers, np.empty(0, np.int64)]), np.repeat(np.arange(len(texts)), sizes)
    codes = np.fromiter(map(shapes.codes.__getitem__, words), np.uint64, len(words))
    follows = np.concatenate([[False], rows[1:] == rows[:-1]])[: len(words)]
    before = np.where(follows, np.roll(codes, 1), 0).astype(np.uint64)
    pairs = (codes * np.uint64(0x9E3779B97F4A7C15) + before * np.uint64(0xC2B2AE3D27D4EB4F)) >> np.uint64(17)
    repeats = follows & (words == np.roll(words, 1))
    features = np.where(repeats, REPEATED, [codes, pairs]).ravel().astype(np.int64) & (FEATURES - 1)
    entries, counts = np.unique(np.tile(rows, 2) * FEATURES + features, return_counts=True)
    rows, features = entries // FEATURES, entries % FEATURES
    return Vectors(len(texts), rows, features, np.sqrt(counts / (2 * sizes[rows])))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -50, 50)))


def _loss(x: np.ndarray) -> float:
    """Mean logistic loss of scores that should be positive."""
    return float(np.logaddexp(0, -x).mean())


def fit(good: Vectors, unlabelled: Vectors, prior: float, rounds: int = 200, penalty: float = 1e-5) -> np.ndarray:
    """Weights that minimise the non-negative risk for a share ``prior`` of good texts."""
    weights = np.zeros(FEATURES + 1)
    moments, total = np.zeros((2, FEATURES + 1)), np.zeros(FEATURES + 1)
    for turn in range(1, rounds + 1):
        g, u = good.scores(weights), unlabelled.scores(weights)
        bad_risk = _loss(-u) - prior * _loss(-g)
        of_bad = unlabelled.slope(_sigmoid(u) / u.size) - prior * good.slope(_sigmoid(g) / g.size)
        # A negative estimate means that good texts are learned by heart: that part is taken back.
        slope = of_bad - prior * good.slope(_sigmoid(-g) / g.size) if bad_risk >= 0 else -of_bad
        slope += penalty * weights
        moments[0] = 0.9 * moments[0] + 0.1 * slope
        moments[1] = 0.99 * moments[1] + 0.01 * slope * slope
        weights -= 0.1 * (moments[0] / (1 - 0.9**turn)) / (np.sqrt(moments[1] / (1 - 0.99**turn)) + 1e-8)
        total += weights if turn > rounds // 2 else 0  # the mean of the later rounds does not sway
    return total / (rounds - rounds // 2)


def estimate_prior(good: Vectors, unlabelled: Vectors) -> float:
    """The share of good texts among the unlabelled ones.

    A first classifier tells the two samples apart on one half of each.  On the
    other half, where scores are highest nearly all texts are good, so there the
    unlabelled sample is thinner than the good one by just that share.  The cut
    is chosen where the ratio is small even with its sampling error.  The result
    is two standard errors below the ratio: a share too high lets bad texts pass
    for good ones, one too low hardly matters.
    """
    halves = [np.arange(v.size) % 2 == 0 for v in (good, unlabelled)]
    weights = fit(good.take(halves[0]), unlabelled.take(halves[1]), 0.5, rounds=60)
    g, u = np.sort(good.take(~halves[0]).scores(weights)), np.sort(unlabelled.take(~halves[1]).scores(weights))
    if not (g.size and u.size):
        return 0.5
    of_good = 1 - np.searchsorted(g, g) / g.size
    of_unlabelled = 1 - np.searchsorted(u, g) / u.size
    error = np.sqrt(np.log(40) / 2) * (g.size**-0.5 + u.size**-0.5)
    best = int(np.argmin((of_unlabelled + error) / of_good))
    ratio = of_unlabelled[best] / of_good[best]
    spread = np.sqrt((1 / max(of_unlabelled[best], 1 / u.size) - 1) / u.size + (1 / of_good[best] - 1) / g.size)
    return float(np.clip(ratio * (1 - 2 * spread), 0.01, 0.99))


def _describe_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shapes = _Shapes()
    for batch in batches:
        for start, texts in enumerate(text_blocks(batch)):
            found = describe(texts, shapes)
            bounds = pa.array(np.searchsorted(found.rows, np.arange(len(texts) + 1)), pa.int32())
            yield with_columns(
                batch.slice(start * ROWS, ROWS), drop=("text",),
                features=pa.ListArray.from_arrays(bounds, pa.array(found.features, pa.int32())),
                weights=pa.ListArray.from_arrays(bounds, pa.array(found.values, pa.float32())),
            )


def _vectors(examples: pa.Table) -> Vectors:
    features, values = (examples.column(c).combine_chunks() for c in ("features", "weights"))
    sizes = np.diff(features.offsets.to_numpy()) if len(examples) else np.empty(0, np.int64)
    rows = np.repeat(np.arange(len(examples)), sizes)
    return Vectors(len(examples), rows, features.flatten().to_numpy().astype(np.int64), values.flatten().to_numpy().astype(float))


def train(docs: DataFrame, good: DataFrame, key: str = "doc_id", text: str = "text", max_examples: int = 8_000) -> np.ndarray | None:
    """Weights learned from the texts of ``good`` keys and from unlabelled texts of ``docs``.

    About ``max_examples`` texts of either kind are read, chosen by a hash of the
    key; without any good text there is no model.
    """
    def drawn(kind: str, of: int):
        return F.pmod(F.xxhash64(F.lit(kind), F.col("key")), F.lit(1 << 20)) < int(min(1.0, max_examples / max(1, of)) * (1 << 20))

    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    keys = good.select(F.col(key).alias("key")).where("key is not null").distinct()
    chosen = keys.where(drawn("good", keys.count())).withColumn("good", F.lit(True))
    marked = texts.join(F.broadcast(chosen), "key", "left").select(  # at most about max_examples keys
        "text", F.coalesce("good", F.lit(False)).alias("good"), F.coalesce(drawn("unlabelled", docs.count()), F.lit(False)).alias("unlabelled"), "key",
    )
    examples = marked.where("good or unlabelled").mapInArrow(
        _describe_examples, "good boolean, unlabelled boolean, key bigint, features array<int>, weights array<float>"
    ).toArrow().sort_by("key")
    every = _vectors(examples)
    good_ones, unlabelled = (every.take(examples.column(c).to_numpy(zero_copy_only=False).astype(bool)) for c in ("good", "unlabelled"))
    if not (good_ones.size and unlabelled.size):
        return None
    return fit(good_ones, unlabelled, estimate_prior(good_ones, unlabelled))


def _score(weights: np.ndarray | None):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes = _Shapes()
        for batch in batches:
            scores = [np.zeros(0)]
            for texts in text_blocks(batch, "_text"):
                scores.append(np.full(len(texts), 0.5) if weights is None else _sigmoid(describe(texts, shapes).scores(weights)))
            yield with_columns(batch, drop=("_text",), score=pa.array(np.concatenate(scores), pa.float64()))

    return run


def score_quality(docs: DataFrame, weights: np.ndarray | None, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the probability that a text is good, in place of the text.

    A null, empty or blank text gets the score of a text about which nothing is
    known, and every text gets 0.5 without a model.  A column already called
    ``score`` is replaced.
    """
    kept = [f"`{c}`" for c in docs.columns if c.lower() not in (text.lower(), "score")]
    schema = docs.select(*kept, F.lit(0.0).alias("score")).schema
    return docs.select(*kept, F.col(text).alias("_text")).mapInArrow(_score(weights), schema)
