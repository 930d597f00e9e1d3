"""Toxicity scores from the nearest labelled examples.

Texts are compared by the cosine of their TF-IDF vectors over words, and word
beginnings, which also catch forms that no example has.  Every term of the
examples counts, the more the better it tells toxic examples from others.  The
nearest examples vote, the nearer the more, and the vote is calibrated on the
examples themselves, each scored without its own label.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardprofile.llm.batches import ROWS, text_blocks, with_columns
from shardprofile.llm.cosine_index import CosineIndex

LETTER = re.compile(r"[^\W\d_]")
BEGINNINGS = (4, 6)
MOST_WORDS = 200_000  # words whose terms a task remembers
EVIDENCE = pa.list_(pa.struct([("key", pa.int64()), ("cosine", pa.float64()), ("toxic_share", pa.float64())]))


class _Gaps(dict):
    """Translation of characters that leaves letters and turns all others into spaces."""

    def __missing__(self, code: int) -> int:
        self[code] = found = code if LETTER.match(chr(code)) else 32
        return found


GAPS = _Gaps()


def words_of(text: str) -> list[str]:
    """The runs of letters of a text, in lower case."""
    return text.lower().translate(GAPS).split()


def word_terms(word: str) -> list[str]:
    """The word and its beginnings, which end in ``*``."""
    return [word, *(word[:k] + "*" for k in BEGINNINGS if len(word) > k)]


def _terms_of_examples(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every term of the texts, repeats within a block removed."""
    for batch in batches:
        for texts in text_blocks(batch):
            words = {w for text in texts for w in words_of(text)}
            yield pa.RecordBatch.from_pydict({"term": pa.array({t for w in words for t in word_terms(w)}, pa.string())})


class _TermNumbers(dict):
    """Numbers words in order of first lookup and keeps the numbers of each one's known terms, -1 for others."""

    def __init__(self, terms: pa.ChunkedArray):
        super().__init__()
        numbers = {term: i for i, term in enumerate(terms.to_pylist())}
        self.size = len(numbers)
        self.beginnings = {term[:-1]: i for term, i in numbers.items() if term[-1] == "*"}
        self.words = {term: i for term, i in numbers.items() if term[-1] != "*"}
        self.table = array("i")

    def __missing__(self, word: str) -> int:
        self[word] = row = len(self)
        beginning, length = self.beginnings.get, len(word)
        self.table.append(self.words.get(word, -1))
        for k in BEGINNINGS:
            self.table.append(beginning(word[:k], -1) if length > k else -1)
        return row

    def count(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(text, term, count) of the known terms of each text, in order of text and term."""
        if len(self) > MOST_WORDS:
            self.clear()
            self.table = array("i")
        words = [np.fromiter(map(self.__getitem__, found), np.int32, len(found)) for found in map(words_of, texts)]
        rows = np.repeat(np.arange(len(texts)), [len(w) for w in words])
        table = np.array(self.table, np.int32).reshape(-1, 1 + len(BEGINNINGS))
        terms = table[np.concatenate([*words, np.empty(0, np.int32)])]
        known = terms >= 0
        width = max(1, self.size)
        entries, counts = np.unique((rows[:, None] * width + terms)[known], return_counts=True)
        return entries // width, entries % width, counts


def _count_documents(vocabulary):
    """Map step to (term, documents, n, k): texts, labelled texts and toxic texts of the task that hold each term."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = _TermNumbers(vocabulary.value)
        seen = np.zeros((3, len(vocabulary.value)), np.int64)
        for batch in batches:
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False).astype(float)  # null becomes NaN
            for start, texts in enumerate(text_blocks(batch)):
                rows, terms, _ = numbers.count(texts)
                label = toxic[start * ROWS : start * ROWS + ROWS][rows]
                for counts, some in zip(seen, (slice(None), ~np.isnan(label), label == 1)):
                    counts += np.bincount(terms[some], minlength=len(counts))
        some = np.flatnonzero(seen[0])
        yield pa.RecordBatch.from_pydict({"term": pa.array(some, pa.int64())} | {c: pa.array(v[some]) for c, v in zip(("documents", "n", "k"), seen)})

    return run


def _term_counts(vocabulary):
    """Map step that replaces ``text`` by the numbers and counts of its terms."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = _TermNumbers(vocabulary.value)
        for batch in batches:
            for start, texts in enumerate(text_blocks(batch)):
                rows, terms, counts = numbers.count(texts)
                bounds = pa.array(np.searchsorted(rows, np.arange(len(texts) + 1)), pa.int32())
                yield with_columns(batch.slice(start * ROWS, ROWS), drop=("text",), **{
                    name: pa.ListArray.from_arrays(bounds, pa.array(v, pa.int32())) for name, v in (("terms", terms), ("counts", counts))
                })

    return run


def evidence_of_terms(n: np.ndarray, k: np.ndarray, texts: int, toxic: int) -> np.ndarray:
    """How well each term, found in ``n`` labelled texts and ``k`` toxic ones, tells toxic from others.

    This is the likelihood ratio statistic less 1, which is what it comes to on
    average for a term that tells nothing; the rest of such terms get 0.
    """
    rate = toxic / max(1, texts)

    def part(seen: np.ndarray, chance: float) -> np.ndarray:
        some = seen > 0
        return np.where(some, seen * np.log(np.where(some, seen, 1) / np.where(some, n * chance, 1)), 0)

    return np.maximum(0, 2 * (part(k, rate) + part(n - k, 1 - rate)) - 1)


def unit_vectors(rows: np.ndarray, terms: np.ndarray, counts: np.ndarray, weights: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Terms and weights of the unit TF-IDF vector of each of ``size`` texts, without terms of no weight."""
    values = (1 + np.log(counts)) * weights[terms]
    some = values > 0
    rows, terms, values = rows[some], terms[some], values[some]
    values = values / np.sqrt(np.bincount(rows, values * values, minlength=size))[rows]
    bounds = np.searchsorted(rows, np.arange(size + 1))
    return [(terms[a:b], values[a:b]) for a, b in zip(bounds, bounds[1:])]


@dataclass
class Examples:
    """Labelled examples with terms, one after the other, as every task receives them."""

    weights: np.ndarray  # of each term: inverse document frequency times evidence
    keys: np.ndarray
    toxic: np.ndarray
    vectors: tuple[np.ndarray, np.ndarray, np.ndarray]  # terms, weights and number of terms
    rate_without_terms: float
    rates: np.ndarray | None = None
    k: int = 15

    def index(self) -> CosineIndex:
        return CosineIndex(*self.vectors, len(self.weights))

    def vote(self, rows: np.ndarray, cosines: np.ndarray) -> float:
        """Toxic share of the examples of ``rows``, weighted by nearness."""
        nearness = 1 / (1.05 - np.minimum(cosines, 1))
        return float((nearness * self.toxic[rows]).sum() / nearness.sum()) if len(rows) else self.rate_without_terms

    def calibrate(self, most: int) -> None:
        """Learn the share of toxic texts by tenths of the vote, never falling as the vote rises.

        Up to ``most`` examples, evenly spread, are scored by the votes of the others.
        """
        index, (terms, weights, sizes) = self.index(), self.vectors
        starts = np.cumsum(sizes) - sizes
        chosen = np.arange(0, len(sizes), len(sizes) // most + 1)
        votes = np.zeros(len(chosen))
        queries = [(terms[a : a + n], weights[a : a + n].astype(float)) for a, n in zip(starts[chosen], sizes[chosen])]
        for i, (rows, cosines) in enumerate(index.nearest(queries, self.k + 1)):
            others = rows != chosen[i]
            votes[i] = self.vote(rows[others][: self.k], cosines[others][: self.k])
        tenth = np.minimum((votes * 10).astype(int), 9)
        toxic, every = np.bincount(tenth, self.toxic[chosen], minlength=10), np.bincount(tenth, minlength=10)
        self.rates = np.maximum.accumulate((toxic + np.arange(0.05, 1, 0.1)) / (every + 1))

    def score(self, index: CosineIndex, vectors: list[tuple[np.ndarray, np.ndarray]], evidence: int) -> Iterator[tuple[float, list[dict]]]:
        """Calibrated score of each text and the examples nearest to it."""
        for (terms, _), (rows, cosines) in zip(vectors, index.nearest(vectors, self.k)):
            if not len(terms):
                yield self.rate_without_terms, []
                continue
            score = float(np.interp(self.vote(rows, cosines), np.arange(0.05, 1, 0.1), self.rates))
            yield min(1.0, score), [
                {"key": int(self.keys[r]), "cosine": min(1.0, float(c)), "toxic_share": float(self.toxic[r])}
                for r, c in zip(rows[:evidence], cosines[:evidence])
            ]


def _score(vocabulary, examples, evidence: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, known = _TermNumbers(vocabulary.value), examples.value
        index = known.index()
        for batch in batches:
            results = []
            for texts in text_blocks(batch, "_text"):
                results.extend(known.score(index, unit_vectors(*numbers.count(texts), known.weights, len(texts)), evidence))
            yield with_columns(
                batch, drop=("_text",),
                score=pa.array([s for s, _ in results], pa.float64()), evidence=pa.array([e for _, e in results], EVIDENCE),
            )

    return run


def _ends(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def score_toxicity(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
    max_labels: int = 20_000, max_examples: int = 2_000, max_calibration: int = 2_000, evidence: int = 3,
) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``evidence`` in place of the text.

    ``labels`` has ``key`` and ``toxic`` (0 or 1) for some of ``docs``; rows with
    a null label are left out.  About ``max_labels`` of them, chosen by a hash of
    the key, show how well terms tell toxic texts from others.  About
    ``max_examples`` of these are the examples that texts are compared with, and
    ``max_calibration`` of those calibrate the vote.  Document frequencies come
    from all documents.  ``evidence`` lists the nearest examples with their cosine.
    A text without any term of an example, such as an empty or null one, gets the
    share of toxic texts among such examples, and 0 when there are none.  Columns
    already called by one of the new names are replaced.
    """
    spark = docs.sparkSession
    labels = labels.where(F.col("toxic").isNotNull()).groupBy(key).agg(F.max("toxic").cast("int").alias("toxic"))
    draw = F.pmod(F.xxhash64(F.lit("examples"), F.col(key)), F.lit(1 << 20)) * (max(1, labels.count()) / float(1 << 20))
    chosen = labels.where(draw < max_labels).select(F.col(key).alias("key"), "toxic", (draw < max_examples).alias("example"))
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    labelled = texts.join(F.broadcast(chosen), "key", "left")  # at most about max_labels keys
    examples = labelled.where("example")

    terms = examples.select("text").mapInArrow(_terms_of_examples, "term string").distinct().toArrow()
    vocabulary = spark.sparkContext.broadcast(terms.column("term"))
    found = labelled.select("text", "toxic").mapInArrow(_count_documents(vocabulary), "term bigint, documents bigint, n bigint, k bigint")
    found = found.groupBy("term").agg(*(F.sum(c).alias(c) for c in ("documents", "n", "k"))).toArrow()
    counts = np.zeros((3, len(terms)))
    for row, column in zip(counts, ("documents", "n", "k")):
        row[found.column("term").to_numpy()] = found.column(column).to_numpy()
    n_texts, n_labelled, n_toxic = labelled.agg(F.count(F.lit(1)), F.count("toxic"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    weights = (np.log((1 + n_texts) / (1 + counts[0])) + 1) * evidence_of_terms(counts[1], counts[2], n_labelled, n_toxic)

    held = examples.select("key", "toxic", "text").mapInArrow(_term_counts(vocabulary), "key bigint, toxic int, terms array<int>, counts array<int>").toArrow()
    sizes = np.array([len(v) for v in held.column("terms")], np.int64)
    rows = np.repeat(np.arange(len(held)), sizes)
    vectors = unit_vectors(rows, _ends(held.column("terms")), _ends(held.column("counts")), weights, len(held)) if len(held) else []
    keys, toxic = held.column("key").to_numpy(), held.column("toxic").to_numpy()
    plain = [i for i, (t, _) in enumerate(vectors) if not len(t)]
    # Examples with the same weightiest term stand together, so that block maxima differ.
    order = sorted((i for i, (t, _) in enumerate(vectors) if len(t)), key=lambda i: (int(vectors[i][0][vectors[i][1].argmax()]), keys[i]))
    known = Examples(
        weights, keys[order], toxic[order].astype(float),
        (
            np.concatenate([*(vectors[i][0] for i in order), np.empty(0, int)]).astype(np.int32),
            np.concatenate([*(vectors[i][1] for i in order), np.empty(0)]).astype(np.float32),
            np.array([len(vectors[i][0]) for i in order], np.int64),
        ),
        float(toxic[plain].mean()) if plain else 0.0,
    )
    known.calibrate(max_calibration)
    kept = [f"`{c}`" for c in docs.columns if c.lower() not in (text.lower(), "score", "evidence")]
    inputs = docs.select(F.struct(*kept).alias("row"), F.col(text).alias("_text"))
    result = "array<struct<key: bigint, cosine: double, toxic_share: double>>"
    scored = inputs.drop("_text").withColumns({"score": F.lit(0.0), "evidence": F.lit(None).cast(result)})
    step = _score(vocabulary, spark.sparkContext.broadcast(known), evidence)
    return inputs.mapInArrow(step, scored.schema).select("row.*", "score", "evidence")
