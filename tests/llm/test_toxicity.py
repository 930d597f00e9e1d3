"""Nearest examples against brute force where the index can skip, and runs without labels."""

from __future__ import annotations

import re

import numpy as np

from shardprofile.llm import toxicity
from shardprofile.llm.cosine_index import CosineIndex


def test_skipping_loses_no_neighbour():
    rng = np.random.default_rng(6)
    # A few terms weigh far more than the rest, as telling words do, and rows with the same one stand together.
    weights = 1 + 200 * (np.arange(300) < 12)
    dense = (rng.random((1200, 300)) < np.where(weights > 1, 0.02, 0.1)) * rng.random((1200, 300)) * weights
    dense = dense[dense.any(axis=1)]
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    dense = dense[np.argsort(dense.argmax(axis=1), kind="stable")]
    index = CosineIndex(np.nonzero(dense)[1], dense[dense > 0], (dense > 0).sum(axis=1), 300)
    taken = []
    sums = index._sums
    index._sums = lambda terms, *rest: taken.append(len(terms)) or sums(terms, *rest)
    queries = dense[::7]
    for query, (rows, cosines) in zip(queries, index.nearest([(np.flatnonzero(q), q[q > 0]) for q in queries], 15), strict=True):
        want = np.sort(dense @ query)[::-1][:15]
        assert np.allclose(cosines, want[want > 0], atol=1e-6) and np.allclose((dense @ query)[rows], cosines, atol=1e-6)
    assert sum(taken) < 1.9 * sum((q > 0).sum() for q in queries)  # most terms need no look-up of places


def test_frequent_terms_are_added_up_without_their_postings():
    rng = np.random.default_rng(7)
    dense = rng.random((500, 40)) * (rng.random((500, 40)) < 0.3)
    dense = dense[dense.any(axis=1)]
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    index = CosineIndex(np.nonzero(dense)[1], dense[dense > 0], (dense > 0).sum(axis=1), 40)
    looked_up = []
    sums = index._sums
    index._sums = lambda terms, *rest: looked_up.extend(terms) or sums(terms, *rest)
    for query, (_, cosines) in zip(dense[:9], index.nearest([(np.flatnonzero(q), q[q > 0]) for q in dense[:9]], 5), strict=True):
        assert np.allclose(cosines, np.sort(dense @ query)[::-1][:5], atol=1e-6)
    assert looked_up == []


def test_words_are_runs_of_letters_in_any_script():
    text = "Ab1c_\u00c9t\u00e9 x\u00b2 \u0130z\u00a0\u4f60\u597d-\u0663\u0905\u0902 \u01c5"
    assert toxicity.words_of(text) == re.findall(r"[^\W\d_]+", text.lower())


def test_scores_without_any_label(spark):
    docs = spark.createDataFrame([(1, "a text"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    for known in (labels, labels.limit(0)):
        rows = toxicity.score_toxicity(docs, known).collect()
        assert [(r["score"], r["evidence"]) for r in rows] == [(0.0, []), (0.0, [])]
