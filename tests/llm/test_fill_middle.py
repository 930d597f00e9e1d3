"""Fill-in-the-middle examples against a plain regular expression and exact round trips."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from shardprofile.llm import fill_middle, jobs
from shardprofile.llm.wavelet import WaveletMatrix

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_example(key, text):
    """(units, form, prefix, middle, output) cut from a list of all units."""
    units = UNIT.findall(text)
    h = [int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[i : i + 8], 16) for i in (0, 8, 16, 24)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def odd_texts():
    rng = random.Random(5)
    made = ["".join(rng.choice("ab é😀\n\t\x0b<S>\x85\xa0 ") for _ in range(rng.randint(0, 40))) for _ in range(300)]
    return [None, "", " ", "a", " a", "a ", "<P>", "x <M> y", "<", "S> <P", *made, "long words " * 20_000, "w" * 70_000]


def test_examples_equal_those_cut_from_lists_of_units(spark):
    texts = odd_texts()
    docs = spark.createDataFrame(list(enumerate(texts)) + [(3, texts[3])], "doc_id long, text string")
    docs = docs.withColumns({"form": F.lit("own"), "_x": F.lit("own")})
    for most in (4_000_000, 50):
        made = fill_middle.fill_in_middle(docs, most_characters=most).withColumn("restored", fill_middle.restore(F.col("fim_text"), F.col("form")))
        rows = made.collect()
        assert len(rows) == len(texts) + 1 and made.columns.count("form") == 1
        for r in rows:
            text = texts[r["doc_id"]] or ""
            assert (r["n_units"], r["form"], r["prefix_chars"], r["middle_chars"], r["fim_text"]) == plain_example(r["doc_id"], text)
            assert r["restored"] == text and r["_x"] == "own"
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}


def test_job_gives_digests_of_whole_texts_and_takes_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([(1, "one two three"), (2, None), (None, "x y")], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r["doc_id"]: r for r in jobs.document_fill_in_middle(spark, str(tmp_path)).collect()}
    assert rows[1]["restored_sha256"] == hashlib.sha256(b"one two three").hexdigest()
    assert rows[2]["output_sha256"] == hashlib.sha256(b"").hexdigest() and rows[2]["n"] == 0
    assert rows[None]["restored_sha256"] == hashlib.sha256(b"x y").hexdigest()
    assert fill_middle.fill_in_middle(docs.limit(0)).count() == 0


def test_ranks_count_symbols_before_each_place():
    symbols = np.random.default_rng(1).integers(0, 8, 1000).astype(np.uint8)
    index, places = WaveletMatrix(symbols, 3), np.arange(1001)
    for symbol in range(8):
        assert (index.rank(symbol, places) == np.concatenate([[0], np.cumsum(symbols == symbol)])).all()
