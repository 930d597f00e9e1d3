"""Language identification of whole texts, word by word.

Texts switch language in the middle, so every word gets its own language
from a linear-chain conditional random field.  A word is described by its
first and last letters, its letter trigrams and, when it is frequent in the
training sample, by itself (the lexicon); learned transition weights say how
readily one language follows another.  The forward-backward algorithm gives
each word a probability per language, and the language with the largest share
of the words' probability is the text's.
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardprofile.llm.batches import text_blocks, with_columns

UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")  # quick, but also takes numerals such as ½ and ² for letters
NUMERALS = "".join(map(chr, (i for i in range(sys.maxunicode + 1) if unicodedata.category(chr(i)) in ("Nl", "No"))))
LETTERS = re.compile(rf"[^\W\d_{NUMERALS}]+")


def words_of_letters(text: str) -> list[str]:
    """The runs of letters in ``text``, in lower case."""
    lower = text.lower()
    words = WORD.findall(lower)
    return words if "".join(words).isalpha() else LETTERS.findall(lower)


def word_features(word: str) -> list[str]:
    """Affixes, letter trigrams and the word itself, each marked with its kind."""
    edged = f"^{word}$"
    return [
        "w" + word,
        *("p" + word[:k] for k in (1, 2, 3)),
        *("s" + word[-k:] for k in (1, 2, 3)),
        *("g" + edged[i : i + 3] for i in range(len(edged) - 2)),
    ]


@dataclass(frozen=True)
class LanguageModel:
    """Weights of the field: one row per feature, one column per language."""

    languages: list[str]
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Exponentiated feature score of each word for each language."""
        get, none = self.features.get, len(self.features)
        ids, starts = [], []
        for word in words:
            starts.append(len(ids))
            ids.extend(get(f, none) for f in word_features(word))
        scores = np.add.reduceat(self.weights[ids], starts, axis=0)
        return np.exp(scores - scores.max(axis=1, keepdims=True)).astype(np.float32)


class _Rows(dict):
    """Numbers words in order of first lookup."""

    def __missing__(self, word: str) -> int:
        self[word] = row = len(self)
        return row


def forward_backward(scores: np.ndarray, rows: np.ndarray, lengths: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Each sequence's summed word probabilities per language.

    ``rows`` holds the word rows of ``scores`` of all sequences one after the
    other.  All sequences advance together, one word per step, the longest first
    in the working arrays so that ended ones drop off the end.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    lengths = lengths[order]
    longest = int(lengths[0]) if len(lengths) else 0
    active = np.searchsorted(-lengths, -np.arange(longest), side="left")
    alphas = np.empty((len(rows), scores.shape[1]), np.float32)
    alpha = None
    for t in range(longest):
        at = starts[: active[t]] + t
        alpha = scores[rows[at]] * (1 if t == 0 else alpha[: len(at)] @ step)
        alpha /= alpha.sum(axis=1, keepdims=True)
        alphas[at] = alpha
    totals = np.zeros((len(lengths), scores.shape[1]))
    beta = np.ones((len(lengths), scores.shape[1]), np.float32)
    for t in range(longest - 1, -1, -1):
        at = starts[: active[t]] + t
        both = alphas[at] * beta[: len(at)]
        totals[: len(at)] += both / both.sum(axis=1, keepdims=True)
        back = (scores[rows[at]] * beta[: len(at)]) @ step.T
        beta[: len(at)] = back / back.sum(axis=1, keepdims=True)
    out = np.empty_like(totals)
    out[order] = totals
    return out


def fit(
    texts: list[str], labels: list[str], rounds: int = 60, length: int = 48, seed: int = 7, max_sequences: int = 2000
) -> LanguageModel:
    """Fit the field to labelled texts by gradient ascent on its exact likelihood.

    At most ``max_sequences`` sequences of ``length`` words are learned from.
    Texts carry one language each, so code-switched training sequences are made
    by splicing runs of words from texts of different languages.
    """
    languages = sorted(set(labels))
    words_of = [[] for _ in languages]
    for text, label in sorted(zip(texts, labels)):
        words_of[languages.index(label)].extend(words_of_letters(text))
    rng = np.random.default_rng(seed)
    table, kinds = _Rows(), len(languages)
    streams = [np.array([table[w] for w in words], np.int64) for words in words_of]
    filled = [k for k in range(kinds) if len(streams[k])]
    if not filled:
        return LanguageModel([], {}, np.zeros((1, 0)), np.zeros((0, 0)))
    n = int(np.clip(sum(map(len, streams)) // length, 50, max_sequences))
    rows, gold = np.empty((n, length), np.int64), np.empty((n, length), np.int64)
    for i in range(n):
        t = 0
        while t < length:
            k = int(rng.choice(filled))
            run = min(length - t, int(rng.integers(4, length)))
            start = int(rng.integers(0, max(1, len(streams[k]) - run)))
            rows[i, t : t + run] = np.resize(streams[k][start : start + run], run)
            gold[i, t : t + run] = k
            t += run
    seen, rows = np.unique(rows, return_inverse=True)
    rows = rows.reshape(n, length)
    names = list(table)
    described = [word_features(names[i]) for i in seen]
    count = Counter(f for fs in described for f in fs)
    uses = np.bincount(rows.ravel(), minlength=len(seen))
    frequent = {"w" + names[i] for i, k in zip(seen, uses) if k >= 3}
    features = {f: i for i, f in enumerate(sorted(f for f, k in count.items() if (f in frequent if f[0] == "w" else k >= 2)))}
    ids = np.array([features.get(f, len(features)) for fs in described for f in fs])
    sizes = np.array([len(fs) for fs in described])
    owner, firsts = np.repeat(np.arange(len(seen)), sizes), np.cumsum(sizes) - sizes

    weights, transitions = np.zeros((len(features) + 1, kinds)), np.zeros((kinds, kinds))
    target_words = np.stack([np.bincount(rows[gold == k], minlength=len(seen)) for k in range(kinds)], axis=1)
    target_steps = np.zeros((kinds, kinds))
    np.add.at(target_steps, (gold[:, :-1].ravel(), gold[:, 1:].ravel()), 1)
    moments = [np.zeros_like(x) for x in (weights, weights, transitions, transitions)]
    for turn in range(1, rounds + 1):
        scores = np.add.reduceat(weights[ids], firsts, axis=0)
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        step = np.exp(transitions)
        alphas, expected, steps = [], np.zeros_like(scores), np.zeros_like(step)
        for t in range(length):
            alpha = scores[rows[:, t]] * (1 if t == 0 else alphas[-1] @ step)
            alphas.append(alpha / alpha.sum(axis=1, keepdims=True))
        beta = np.ones((n, kinds))
        for t in range(length - 1, -1, -1):
            both = alphas[t] * beta
            both /= both.sum(axis=1, keepdims=True)
            for k in range(kinds):
                expected[:, k] += np.bincount(rows[:, t], both[:, k], minlength=len(seen))
            ahead = scores[rows[:, t]] * beta
            if t:
                pairs = alphas[t - 1][:, :, None] * step * ahead[:, None, :]
                steps += (pairs / pairs.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
            beta = ahead @ step.T
            beta /= beta.sum(axis=1, keepdims=True)
        by_word = (target_words - expected)[owner]
        slope = np.stack([np.bincount(ids, by_word[:, k], minlength=len(weights)) for k in range(kinds)], axis=1)
        slopes = [slope - 0.5 * weights, target_steps - steps - 0.5 * transitions]
        for i, (x, g) in enumerate(zip((weights, transitions), slopes)):
            moments[2 * i] = 0.9 * moments[2 * i] + 0.1 * g
            moments[2 * i + 1] = 0.99 * moments[2 * i + 1] + 0.01 * g * g
            x += 0.1 * (moments[2 * i] / (1 - 0.9**turn)) / (np.sqrt(moments[2 * i + 1] / (1 - 0.99**turn)) + 1e-8)
        weights[-1] = 0  # features that were not learned
    return LanguageModel(languages, features, weights, transitions)


def train(
    labelled: DataFrame,
    text: str = "text",
    label: str = "lang",
    key: str = "doc_id",
    per_language: int = 300,
    excerpt: int = 2000,
) -> LanguageModel:
    """Fit a model to a bounded sample of labelled rows.

    About ``per_language`` texts of each label are read, chosen by a hash of
    ``key``, and up to ``excerpt`` characters of each.  The bounds hold for
    learning only.
    """
    rows = labelled.where(F.col(label).isNotNull() & F.col(text).isNotNull())
    counts = rows.groupBy(F.col(label).alias("language")).count().collect()  # one row per language
    if not counts:
        return fit([], [])
    draw = F.pmod(F.xxhash64(F.lit("language sample"), F.col(key)), F.lit(1 << 20)) / float(1 << 20)
    chance = F.create_map(*(F.lit(x) for r in counts for x in (r["language"], per_language / r["count"])))
    sample = (
        rows.where(draw < chance[F.col(label)])
        .select(F.substring(text, 1, excerpt).alias("text"), F.col(label).alias("language"))
        .collect()
    )
    return fit([r["text"] for r in sample], [r["language"] for r in sample])


def _classify(model: LanguageModel, max_words: int, max_types: int):
    step = np.exp(model.transitions - model.transitions.max()).astype(np.float32) if model.languages else None

    def predictions(batch: pa.RecordBatch, table: _Rows, scores: np.ndarray) -> Iterator[tuple]:
        """Predicted language, score and shares of each text, in row order."""
        rows, lengths, held = [], [], 0

        def flush():
            nonlocal scores, rows, lengths, held
            if len(table) > len(scores):
                new = list(table)[len(scores) :]
                scores = np.concatenate([scores, model.word_scores(new)])
            sizes = np.array(lengths, np.int64)
            some = sizes > 0
            shares = np.zeros((len(sizes), len(model.languages)))
            if some.any():
                shares[some] = forward_backward(scores, np.concatenate(rows), sizes[some], step)
                shares[some] /= sizes[some][:, None]
            if len(table) > max_types:
                table.clear()
                scores = scores[:0]
            rows, lengths, held = [], [], 0
            return [
                (model.languages[int(s.argmax())], min(1.0, float(s.max()))) if n else (UNDETERMINED, 0.0)
                for s, n in zip(shares, sizes)
            ]

        for texts in text_blocks(batch, "_text"):
            for value in texts:
                words = words_of_letters(value) if model.languages else []
                rows.append(np.fromiter(map(table.__getitem__, words), np.int32, len(words)))
                lengths.append(len(words))
                held += len(words)
                if held >= max_words:
                    yield from flush()
        yield from flush()
        table.scores = scores

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _Rows()
        table.scores = np.empty((0, len(model.languages)), np.float32)
        for batch in batches:
            found = list(predictions(batch, table, table.scores))
            yield with_columns(
                batch, drop=("_text",),
                lang_pred=pa.array([x for x, _ in found], pa.string()),
                score=pa.array([s for _, s in found], pa.float64()),
            )

    return run


def identify(
    docs: DataFrame, model: LanguageModel, text: str = "text", max_words: int = 2_000_000, max_types: int = 200_000
) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` in place of the text.

    The score is the mean probability of the predicted language over all words
    of the text.  A text that is null or has no letter gets ``und`` and score 0,
    as does every text when the model knows no language.  Equal texts get equal
    languages.  Columns already called ``lang_pred`` or ``score`` are replaced.
    ``max_words`` and ``max_types`` bound a task's working memory, not what it
    reads.
    """
    kept = [f"`{c}`" for c in docs.columns if c.lower() not in (text.lower(), "lang_pred", "score")]
    schema = docs.select(*kept, F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    renamed = docs.select(*kept, F.col(text).alias("_text"))
    return renamed.mapInArrow(_classify(model, max_words, max_types), schema)


def is_held_out(key: Column) -> Column:
    """True for the quarter of rows that no model learns from."""
    return F.crc32(key.cast("string")) % 4 == 2


def filter_identified(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text has a language, columns unchanged.

    Only texts that are null or have no letter are left out, also when the model
    knows no language.
    """
    if not model.languages:
        model = LanguageModel(["any"], {}, np.zeros((1, 1)), np.zeros((1, 1)))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    inner = docs.select(F.struct(*columns).alias("row"), F.col(text).alias("_text"))
    return identify(inner, model, "_text").where(F.col("lang_pred") != UNDETERMINED).select("row.*")
