"""Finding benchmark passages in training documents.

Every benchmark item is cut into windows of consecutive words; a document word
inside any occurrence of a window is hit.  Each task indexes its documents shard
by shard with an FM-index and searches all windows in it.  Only runs of benchmark
words at least as long as the shortest window enter the index, since no window
can occur elsewhere.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardprofile.llm.batches import text_blocks, with_columns
from shardprofile.llm.fm_index import FMIndex

# ASCII letters and digits and all other characters make words.
WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

SPAN = pa.struct([("first_word", pa.int64()), ("end_word", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])
FOUND = {
    "n_words": "bigint",
    "spans": "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>",
    "items": "array<string>",
}


def words(text: str) -> list[bytes]:
    """The text's words with A-Z in lower case."""
    return text.encode().translate(_WORD_BYTES).split()


@dataclass
class Windows:
    """Distinct windows of benchmark items, by length, in numbers of a shared vocabulary."""

    vocabulary: dict[bytes, int] = field(default_factory=dict)
    phrases: dict[int, np.ndarray] = field(default_factory=dict)
    items: dict[int, list[list[str]]] = field(default_factory=dict)

    @classmethod
    def of(cls, items: Iterable[tuple[str, str]], size: int) -> Windows:
        out, found = cls(), {}
        for item, text in items:
            numbers = [out.vocabulary.setdefault(w, len(out.vocabulary) + 1) for w in words(text or "")]
            for start in range(max(1, len(numbers) - size + 1) if numbers else 0):
                found.setdefault(tuple(numbers[start : start + size]), set()).add(item)
        for length in sorted({len(w) for w in found}):
            same = [w for w in found if len(w) == length]
            out.phrases[length] = np.array(same, np.int64)
            out.items[length] = [sorted(i for i in found[w] if i is not None) for w in same]
        return out


@dataclass
class _Shard:
    """Documents gathered for one index: their runs of benchmark words and where these stand."""

    windows: Windows
    counts: list[int] = field(default_factory=list)
    numbers: list[np.ndarray] = field(default_factory=list)

    def add(self, text: str) -> int:
        found = words(text)
        get = self.windows.vocabulary.get
        self.counts.append(len(found))
        self.numbers.append(np.fromiter((get(w, 0) for w in found), np.int32, len(found)))
        return len(found)

    def search(self) -> Iterator[tuple[list[tuple[int, int]], list[str]]]:
        """Per document, its hit words as merged spans of word numbers, and the items found."""
        spans: list[list[tuple[int, int]]] = [[] for _ in self.counts]
        items: list[set[str]] = [set() for _ in self.counts]
        sizes = np.array(self.counts, np.int64) + 1
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        # All documents one after the other, a 0 after each.
        every = np.zeros(int(bounds[-1]), np.int64)
        for start, numbers in zip(bounds, self.numbers):
            every[start : start + len(numbers)] = numbers
        edges = np.flatnonzero(np.diff(np.concatenate([[0], every != 0, [0]]).astype(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        shortest = min(self.windows.phrases, default=0)
        long_enough = ends - starts >= shortest
        starts, ends = starts[long_enough], ends[long_enough]
        if shortest and len(starts):
            lengths = ends - starts + 1  # with the 0 that ends the run
            offsets = np.cumsum(lengths) - lengths
            place = np.repeat(starts - offsets, lengths) + np.arange(lengths.sum())
            text = every[place]
            text[offsets + lengths - 1] = 0
            index = FMIndex(text)
            change = np.zeros(len(text) + 1, np.int64)
            for length, phrases in self.windows.phrases.items():
                which, at = index.find(phrases)
                np.add.at(change, at, 1)
                np.add.at(change, at + length, -1)
                doc = np.searchsorted(bounds, place[at], side="right") - 1
                for d, w in np.unique(np.stack([doc, which], axis=1), axis=0):
                    items[d].update(self.windows.items[length][w])
            hit = np.cumsum(change[:-1]) > 0
            edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]]).astype(np.int8)))
            for first, end in zip(place[edges[::2]], place[edges[1::2] - 1] + 1):
                d = int(np.searchsorted(bounds, first, side="right")) - 1
                spans[d].append((int(first - bounds[d]), int(end - bounds[d])))
        return zip(spans, (sorted(i) for i in items))


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one, in order."""
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((first, end))
    return out


def _with_characters(text: str, spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    at = [m.span() for m in WORD.finditer(text)] if spans else []
    return [{"first_word": a, "end_word": b, "start": at[a][0], "end": at[b - 1][1]} for a, b in spans]


def find_passages(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
    window: int = 10, max_words: int = 1_000_000, block_bytes: int = 8 << 20,
) -> DataFrame:
    """``docs`` with ``n_words``, ``spans`` and ``items`` in place of the text.

    ``spans`` are the passages to remove, merged: the words ``first_word`` up to
    before ``end_word``, which are the characters ``start`` up to before ``end``.
    ``items`` are the ids, as strings in order, of the benchmark items of which a
    window occurs.  An item shorter than ``window`` words is one window; one
    without words has none, as has a null text.  Items of equal id are one item,
    and an item without id marks passages but is not listed.

    The benchmark is searched in blocks of about ``block_bytes`` of text, each
    small enough to send to every task.  ``max_words`` bounds the documents
    indexed together.  Columns already called by one of the new names are replaced.
    """
    spark = docs.sparkSession
    kept = [f"`{c}`" for c in docs.columns if c.lower() not in (text.lower(), *FOUND)]
    empty = [F.lit(None).cast(kind).alias(name) for name, kind in FOUND.items()]
    found = docs.select(*kept, F.col(text).alias("_text"), *empty)
    schema = found.schema
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(size / block_bytes))
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        windows = spark.sparkContext.broadcast(Windows.of(((r["item"], r["text"]) for r in part), window))
        found = found.mapInArrow(_search(windows, max_words), schema)
    return found.drop("_text")


def _search(windows, max_words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results, counts = [], []
            shard, held = _Shard(windows.value), 0
            for texts in text_blocks(batch, "_text"):
                for value in texts:
                    held += shard.add(value)
                if held >= max_words:
                    results.extend(shard.search())
                    counts += shard.counts
                    shard, held = _Shard(windows.value), 0
            results.extend(shard.search())
            counts += shard.counts
            spans, items = [], []
            texts, earlier = batch.column("_text"), batch.select(["spans", "items"])
            for row, (new_spans, new_items) in enumerate(results):
                if new_spans:
                    old = [(s["first_word"], s["end_word"]) for s in earlier.column(0)[row].as_py() or ()]
                    spans.append(_with_characters(texts[row].as_py(), merge_spans([*old, *new_spans])))
                    items.append(sorted({*(earlier.column(1)[row].as_py() or ()), *new_items}))
                else:
                    spans.append(earlier.column(0)[row].as_py() or [])
                    items.append(earlier.column(1)[row].as_py() or [])
            yield with_columns(
                batch, drop=("n_words", "spans", "items"), n_words=pa.array(counts, pa.int64()),
                spans=pa.array(spans, pa.list_(SPAN)), items=pa.array(items, pa.list_(pa.string())),
            )

    return run


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that hold no benchmark passage, columns unchanged.

    Whole documents go: around a cut passage they often discuss or answer it.
    """
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns))
    found = find_passages(docs.select(row.alias("row"), F.col(text).alias("_passage_text")), benchmark, "_passage_text")
    return found.where(F.size("spans") == 0).select("row.*")
