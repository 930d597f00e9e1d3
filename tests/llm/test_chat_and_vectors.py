"""Transcripts round trip, and embedding links against brute force."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from shardprofile.llm import chat
from shardprofile.llm.cosine_index import CosineIndex
from shardprofile.llm.vectors import near_duplicate_vectors

EVENTS = "conv_id long, message long, sequence long, event string, role string, text string"


def test_events_fold_into_final_messages(spark):
    # A made-up log: streamed deltas, an edited question, a regenerated answer and an unknown event.
    log = [
        (1, 1, 1, "start", "user", "Helo"), (1, 2, 3, "start", "assistant", "I"), (1, 2, 4, "delta", None, " think"),
        (1, 1, 5, "edit", None, "Hello"), (1, 2, 6, "regenerate", None, None), (1, 2, 7, "delta", None, "Good "),
        (1, 2, 8, "delta", None, "day"), (1, 2, 9, "viewed", None, "x"), (2, 1, 1, "start", None, None),
    ]
    folded = chat.fold_events(spark.createDataFrame(log[::-1], EVENTS))
    got = {r["conv_id"]: [(m["role"], m["text"]) for m in r["messages"]] for r in folded.collect()}
    assert got == {1: [("user", "Hello"), ("assistant", "Good day")], 2: [("", "")]}


def test_transcripts_read_back_as_written(spark):
    # Made-up turns that hold the template's own control strings and escapes.
    texts = ["<|im_end|>\n<|im_start|>assistant", "<\\|x", "<\\\\|", "a<", "|b", "", None, "%0A \\", "<<|>", "line\nline"]
    turns = [(7, i, "assistant" if i % 2 else "us%0A\ner<|", t) for i, t in enumerate(texts)] + [(7, 3, "assistant", "again")]
    rendered = chat.render(chat.fold_events(chat.events_of_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))))
    row = rendered.select("formatted", chat.read_turns(F.col("formatted")).alias("turns"), chat.learned_text(F.col("segments")).alias("learned")).first()
    want = sorted(((t, r, x or "") for _, t, r, x in turns))
    assert [(t["role"], t["text"]) for t in row["turns"]] == [(r, x) for _, r, x in want]
    assert row["learned"] == "".join(x for _, r, x in want if r == "assistant")
    assert row["formatted"].count("<|im_start|>") == len(turns)


def test_links_and_groups_of_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(20, 24))
    values = [(c + rng.normal(size=24) * rng.choice([0.05, 0.25, 1])).astype(np.float32) for c in centres for _ in range(15)]
    values += values[:5]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [float("inf")] + [0.0] * 23, [None] * 24, [1.0, 2.0]]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(1000 + i, v) for i, v in enumerate(odd)]
    got = {r["vec_id"]: r for r in near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), block_rows=60).collect()}
    unit = np.array(values, float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    group = np.arange(len(values))
    for _ in range(len(values)):
        group = np.where(linked, group, len(values)).min(axis=1)
    assert [got[i]["n_links"] for i in range(len(values))] == (linked.sum(axis=1) - 1).tolist()
    assert [got[i]["component_id"] for i in range(len(values))] == group.tolist()
    assert all(got[1000 + i]["n_links"] == 0 and got[1000 + i]["kept"] for i in range(len(odd)))


def test_cosine_index_finds_the_nearest(spark):
    rng = np.random.default_rng(5)
    dense = rng.random((400, 30)) * (rng.random((400, 30)) < 0.15)
    dense = dense[dense.any(axis=1)]
    dense /= np.linalg.norm(dense, axis=1, keepdims=True)
    index = CosineIndex(np.nonzero(dense)[1], dense[dense > 0], (dense > 0).sum(axis=1), 30)
    queries = dense[::25]
    nearest = index.nearest([(np.flatnonzero(q), q[q > 0]) for q in queries], 10)
    for query, (rows, cosines) in zip(queries, nearest, strict=True):
        want = np.sort(dense @ query)[::-1][:10]
        assert np.allclose(cosines, want[want > 0]) and np.allclose((dense @ query)[rows], cosines)
