"""Text operators against brute force on small made-up documents, odd rows included."""

from __future__ import annotations

import hashlib
import json
import random

import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from shardprofile.llm import contamination, language, lines, mixing, shards, simhash, tokens, toxicity
from shardprofile.llm.components import components
from shardprofile.llm.groups import with_smallest

SCHEMA = "doc_id long, text string, source string, score string, n_lines string, size string, shard string"
WORDS = {"en": ["the", "house", "with", "walking", "thing"], "de": ["der", "haus", "mit", "gehen", "schön"]}


def table(spark, texts, source="a"):
    """Documents numbered from 1, with columns whose names clash with those of results."""
    rows = [(i, t, source, "own", "own", "own", "own") for i, t in enumerate(texts, 1)]
    return spark.createDataFrame(rows, SCHEMA)


def sentence(rng, language_name, n):
    return " ".join(rng.choice(WORDS[language_name]) for _ in range(n))


ODD = [None, "", " \t", "?!", "word", "word", "\n\n", "long " * 30_000]


def test_every_operator_takes_odd_rows_and_empty_tables(spark):
    benchmark = spark.createDataFrame([(1, "one two three"), (2, None), (None, "")], "item_id long, text string")
    labels = spark.createDataFrame([(5, 1), (6, 0), (1, None)], "doc_id long, toxic int")
    model = language.fit([], [])
    for docs, with_letters in ((table(spark, ODD), 3), (table(spark, []), 0)):
        results = [
            language.identify(docs, model), language.filter_identified(docs, model),
            simhash.near_duplicates(docs), toxicity.score_toxicity(docs, labels),
            contamination.find_passages(docs, benchmark), lines.drop_repeated_lines(docs),
            shards.deal_into_shards(docs, 1000), mixing.mix(docs),
        ]
        counts = [r.count() for r in results]
        assert counts == [docs.count(), with_letters] + [docs.count()] * 6
        assert contamination.drop_contaminated(docs, benchmark).columns == docs.columns
        for r in results:
            assert len({c.lower() for c in r.columns}) == len(r.columns)


def test_languages_of_held_out_texts_and_of_texts_without_letters(spark):
    rng = random.Random(3)
    known = [(sentence(rng, name, 40), name) for name in WORDS for _ in range(30)]
    model = language.fit(*zip(*known))
    mixed = sentence(rng, "de", 30) + " " + sentence(rng, "en", 8)
    texts = [sentence(rng, "en", 12), sentence(rng, "de", 12).upper(), mixed, None, "12 !?", "½ ² ⅷ ①"]
    got = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify(table(spark, texts), model).collect()}
    assert [got[i][0] for i in range(1, 7)] == ["en", "de", "de", "und", "und", "und"]
    assert got[4][1] == 0 and 0.6 < got[3][1] < 0.95 < got[1][1] <= 1


def test_documents_without_any_label_keep_their_place(spark):
    docs = table(spark, ["the house", None, "12 !?", "schön"]).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_languages(spark, docs, "")
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 4]


def test_fingerprints_are_bit_majorities_and_groups_are_reachable_sets(spark):
    rng = random.Random(1)
    base = [sentence(rng, "en", 60) for _ in range(30)]
    texts = base + [t.replace("walking", "Walking") for t in base] + [t + " end" for t in base] + [None, "", "two words"]
    rows = simhash.near_duplicates(table(spark, texts)).collect()

    def slow(text):
        words = text.lower().split()
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: slow(t or "") for i, t in enumerate(texts, 1)}
    assert {r["doc_id"]: r["simhash"] % (1 << 64) for r in rows} == prints
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 3) for i in prints}
    assert {r["doc_id"]: r["component_id"] for r in rows} == group
    kept = simhash.first_of_each_group(table(spark, texts))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(group.values()))


def test_one_row_stays_of_repeated_rows_and_of_copies_without_key(spark):
    rows = [(1, "the house")] * 5 + [(2, "the house")] + [(None, "with walking")] * 4 + [(3, "thing"), (None, "thing")]
    kept = simhash.first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(kept.collect(), key=str) == [(1, "the house"), (3, "thing"), (None, "with walking")]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 130)] + [(7, 7), (101, 100)]
    got = {r["node"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 130)}


def test_toxic_texts_are_found_by_words_and_unseen_forms(spark):
    rng = random.Random(2)
    # Made-up insult "grumbo" and forms of it; every fifth text has one.
    texts = [sentence(rng, "en", 20) + (f" grumbo{'abcdefg'[i % 7]}" if i % 5 == 0 else "") for i in range(300)]
    labels = spark.createDataFrame([(i + 1, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int")
    docs = table(spark, [*texts, "a new GRUMBOZ here", None])
    rows = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert all((rows[i + 1]["score"] >= 0.3) == (i % 5 == 0) for i in range(300))
    assert rows[301]["score"] >= 0.3 and rows[301]["evidence"][0]["toxic_share"] == 1
    assert rows[302]["score"] < 0.1 and not rows[302]["evidence"]


def test_a_rare_insult_counts_from_few_examples(spark):
    rng = random.Random(5)
    # Made-up insults: "grumbo" is common, "zwackel" stands in three labelled texts only.
    insults = {i: "zwackel" if i in (30, 90, 150, 210, 240) else "grumbo" for i in range(0, 300, 10)}
    texts = [f"{sentence(rng, 'en', 20)} {insults.get(i, '')}" for i in range(300)]
    labels = spark.createDataFrame([(i + 1, int(i in insults)) for i in range(200)], "doc_id long, toxic int")
    rows = {r["doc_id"]: r for r in toxicity.score_toxicity(table(spark, texts), labels).collect()}
    assert all((rows[i + 1]["score"] >= 0.3) == (i in insults) for i in range(200, 300))
    assert {e["key"] for e in rows[211]["evidence"]} == {31, 91, 151}


def test_passages_are_found_merged_and_located(spark):
    item = "zero one two three four five six seven eight nine ten eleven"
    benchmark = spark.createDataFrame([(1, item), (2, "Short item"), (3, item.upper())], "item_id long, text string")
    texts = [f"before, {item.title()}! after", item.rsplit(" ", 3)[0], "a SHORT-item; short item", item + " " + item]
    for block_bytes in (1 << 20, 20):
        found = contamination.find_passages(table(spark, texts), benchmark, block_bytes=block_bytes)
        got = {r["doc_id"]: (r["n_words"], [tuple(s) for s in r["spans"]], r["items"]) for r in found.collect()}
        assert got[1] == (14, [(1, 13, 8, 8 + len(item))], ["1", "3"])
        assert got[2] == (9, [], [])
        assert got[3] == (5, [(1, 5, 2, 24)], ["2"])
        assert got[4] == (24, [(0, 24, 0, 2 * len(item) + 1)], ["1", "3"])


def test_repeated_lines_stay_in_the_first_document_only(spark):
    texts = ["Shared line here\nown text of one", "x\n  shared LINE here\t\nx\nshared line here", "x\ny", None]
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in lines.drop_repeated_lines(table(spark, texts)).collect()}
    assert got == {1: (texts[0], 2, 0), 2: ("x\nx", 4, 2), 3: ("x\ny", 2, 0), 4: (None, 1, 0)}


def test_shards_fit_and_are_no_smaller_than_needed(spark):
    docs = table(spark, ["x" * (i % 50) for i in range(2000)] + ["y" * 5000])
    rows = shards.deal_into_shards(docs, 3000).collect()
    sizes = {}
    for r in rows:
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + len(r["text"])
    assert len(rows) == 2001 and all(sizes[r["shard"]] == r["shard_bytes"] for r in rows)
    assert {s: n for s, n in sizes.items() if n > 3000} == {s: 5000 for s, n in sizes.items() if n == 5000}
    names = sorted(sizes)
    assert not any(b.startswith(a) for a, b in zip(names, names[1:]))
    # Two halves of a bucket are apart only because together they are too large.
    assert all(sizes[a] + sizes[b] > 3000 for a, b in zip(names, names[1:]) if a[:-1] == b[:-1])


def test_equal_rows_are_parted_where_they_are_too_large_together(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "x" * 100)] * 5 + [(2, "y" * 500)] * 2 + [(3, "z")] * 3, "doc_id long, text string").withColumn("_x", F.lit(1))
    for most in (shards.CROWD_ROWS, 2):
        monkeypatch.setattr(shards, "CROWD_ROWS", most)
        rows = shards.deal_into_shards(docs, 200).collect()
        sizes = {}
        for r in rows:
            sizes.setdefault(r["shard"], []).append(len(r["text"]))
        assert len(rows) == 10 and all(sum(sizes[r["shard"]]) == r["shard_bytes"] for r in rows)
        assert all(sum(s) <= 200 or len(s) == 1 for s in sizes.values())


def test_sources_reach_their_targets_and_stop_at_three_repeats(spark):
    rows = [(i, "w " * (1 + i % 7), s) for s, a, n in (("a", 0, 100), ("b", 1000, 3000), (None, 9000, 2000)) for i in range(a, a + n)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs)
    got = {r["source"]: r for r in mixed.groupBy("source").agg(
        F.first("source_size").alias("size"), F.first("target").alias("target"),
        F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")).collect()}
    total = sum(r["size"] for r in got.values())
    assert got["a"]["target"] == 3 * got["a"]["size"]
    assert got["b"]["target"] == pytest.approx(2 * got[None]["target"])
    assert sum(r["target"] for r in got.values()) == pytest.approx(total)
    assert all(abs(r["taken"] - r["target"]) < 20 and r["most"] <= 3 for r in got.values())
    assert sorted(map(str, mixed.collect())) == sorted(map(str, mixing.mix(docs.repartition(5)).collect()))


def test_token_counts_equal_the_library(spark):
    # A small made-up tokenizer: all bytes, a few merges and one added token.
    letters = tokens._byte_letters()
    merges = [["t", "h"], ["th", "e"], ["Ġ", "the"], ["o", "o"]]
    vocabulary = [*letters.values(), *("".join(m) for m in merges), "<|end|>"]
    settings = json.dumps({
        "version": "1.0", "added_tokens": [{"id": len(vocabulary) - 1, "content": "<|end|>", "single_word": False, "lstrip": False, "rstrip": False, "normalized": False, "special": True}],
        "pre_tokenizer": {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True},
        "model": {"type": "BPE", "vocab": {v: i for i, v in enumerate(vocabulary)}, "merges": merges},
    })
    library = tokens.PieceCounter(settings).tokenizer
    texts = ["the thethe  book", "a<|end|>b", "été 12²\n\n x y", "日本語 the 😀", "\x1c \x85 '", "", None]
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in tokens.count_tokens(table(spark, texts), settings).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "").ids)) for i, t in enumerate(texts, 1)}


def test_kept_lines_keep_their_bytes(spark):
    text = "é\r\n\n  tail \n"
    row = lines.drop_repeated_lines(table(spark, [text])).select(F.sha2(F.col("text").cast("binary"), 256)).first()
    assert row[0] == hashlib.sha256(text.encode()).hexdigest()


def test_smallest_value_of_groups_larger_than_their_parts(spark):
    rows = [("big", i, i * 7919 % 1000) for i in range(1, 900)] + [("one", 5, 8), ("two", 6, None), ("two", 7, 3), (None, 8, 1)]
    got = with_smallest(spark.createDataFrame(rows, "g string, i long, v long"), "g", F.col("i"), F.col("v"), "least")
    least = {"big": min(v for g, _, v in rows if g == "big"), "one": 8, "two": 3}
    assert sorted(tuple(r) for r in got.select("g", "i", "least").collect()) == sorted((g, i, least[g]) for g, i, _ in rows if g)


def test_near_duplicate_search_gathers_no_fingerprints_in_the_driver(spark):
    docs = table(spark, ODD)
    prints = simhash.fingerprints(docs).select("simhash").distinct()
    for result in (simhash.close_pairs(prints), simhash.first_of_each_group(docs)):
        assert "Broadcast" not in result._jdf.queryExecution().executedPlan().toString()


def test_components_gather_no_links_in_the_driver(spark):
    links = spark.createDataFrame([(1, 2), (2, 3), (5, 6)], "a long, b long")
    assert "Broadcast" not in components(links)._jdf.queryExecution().executedPlan().toString()
