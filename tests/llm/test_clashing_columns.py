"""Operators leave further columns of their input alone, whatever these are called."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shardprofile.llm import contamination, language, lines, mixing, shards, simhash, toxicity

# Names that the operators use for results or on the way to them.
NAMES = [
    "lang", "version", "dropped", "pos", "line", "key", "row", "terms", "counts", "toxic", "first", "simhash",
    "component", "component_id", "draw", "words", "served", "stretch", "budget", "bytes", "place", "cell", "bits",
    "prefix", "content", "rank", "item", "items_found", "copies", "target", "size", "held_out", "N_Lines",
]
TEXTS = ["one shared line of text\nfirst own words", "one shared line of text\nsecond", None, "", "!?", "a third text here"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 6 else None, t, None if i == 2 else "web") for i, t in enumerate(TEXTS, 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return frame.select("*", *[F.lit("own").alias(n) for n in NAMES])


def test_operators_keep_every_row_and_column(spark, docs):
    benchmark = spark.createDataFrame([(1, "no such passage")], "item_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    model = language.fit(["one shared line"], ["en"])
    for result in (
        language.identify(docs, model), toxicity.score_toxicity(docs, labels), contamination.find_passages(docs, benchmark),
        lines.drop_repeated_lines(docs), shards.deal_into_shards(docs, 30), mixing.mix(docs),
    ):
        rows = result.collect()
        assert len(rows) == len(TEXTS) and all(r["version"] == r["key"] == "own" for r in rows)
        assert len({c.lower() for c in result.columns}) == len(result.columns)


def test_pipeline_stages_return_their_input_columns_unchanged(spark, docs, tmp_path):
    spark.createDataFrame([(1, "no such passage")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, str(tmp_path))
        assert result.columns == docs.columns
        assert all(r[n] == "own" for r in result.collect() for n in NAMES)


def test_one_document_of_each_group_stays(spark):
    text = "the same words in every copy"
    rows = [(7, text), (None, text), (8, text), (8, "another text altogether"), (None, "without a number"), (3, None), (4, "")]
    kept = simhash.first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(str, map(tuple, kept))) == sorted(map(str, [rows[0], *rows[3:6]]))
