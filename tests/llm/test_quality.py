"""Text quality learned without bad examples, on made-up texts."""

from __future__ import annotations

import random

import pytest

from shardprofile.llm import jobs, quality

WORDS = ["house", "the", "with", "walking", "green", "a", "river", "slowly", "and", "it"]


def good_text(rng):
    return " ".join(rng.choice(WORDS) for _ in range(rng.randint(20, 60))).capitalize() + "."


def bad_text(rng):
    """Shouting, one word over and over, or a menu."""
    words = good_text(rng).split()
    return rng.choice([" ".join(w.upper() + "!!" for w in words), " ".join(words[:1] * 40), " | ".join(words)])


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    kinds = [rng.random() < 0.8 for _ in range(1500)]
    return kinds, [good_text(rng) if k else bad_text(rng) for k in kinds]


def test_bad_texts_are_found_from_good_and_unlabelled_ones(spark, texts):
    kinds, bodies = texts
    docs = spark.createDataFrame(list(enumerate(bodies)), "doc_id long, text string")
    good = spark.createDataFrame([(i,) for i, k in enumerate(kinds[:700]) if k], "doc_id long")
    scores = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, quality.train(docs, good)).collect()}
    found = [scores[i] < 0.3 for i, k in enumerate(kinds) if i >= 700 and not k]
    kept = [scores[i] >= 0.3 for i, k in enumerate(kinds) if i >= 700 and k]
    assert sum(found) > 0.95 * len(found) and sum(kept) > 0.98 * len(kept)


def test_share_of_good_texts_is_estimated(texts):
    kinds, bodies = texts
    shapes = quality._Shapes()
    good = quality.describe([t for t, k in zip(bodies[:700], kinds) if k], shapes)
    assert 0.7 < quality.estimate_prior(good, quality.describe(bodies[700:], shapes)) < 0.85


def test_odd_rows_missing_labels_and_empty_tables(spark, tmp_path):
    texts = [None, "", " \t\n", "one", "one", "?!", "long " * 50_000]
    docs = spark.createDataFrame([(i if i else None, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1), (3, 1), (4, 1), (6, 0), (2, None), (None, 1)], "doc_id long, quality int")
    for frame, known in ((docs, labels), (docs, labels.limit(0)), (docs.limit(0), labels)):
        rows = quality.score_quality(frame, quality.train(frame, known.where("quality = 1"))).collect()
        assert len(rows) == frame.count() and all(0 <= r["score"] <= 1 for r in rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    rows = jobs.document_quality(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts) and all(r["predicted"] == (r["score"] >= 0.3) for r in rows)


def test_shapes_of_words():
    assert [quality.word_shape(w)[:-2] for w in ("a", "Word,", "NO!!", "x-Ray7", "2024.", "|", ".")] == ["a", "Aa,", "A!!", "a-Aa9", "9.", "|", "."]
