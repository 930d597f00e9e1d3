"""Fill-in-the-middle examples: texts cut at word ends and put in another order.

A text is cut into a prefix, a middle and a suffix, and the middle is moved to
the end so that a model learns to fill gaps.  Units are words with the white
space before them; white space at a text's end is a unit of its own.

Cuts are found without splitting texts.  Every character has a class that says
whether it begins a unit, and a wavelet matrix over the classes of many texts
counts units before any place.  The place of a cut, given as a number of units,
is found by bisection on these counts for all texts at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardprofile.llm.batches import text_blocks, with_columns
from shardprofile.llm.wavelet import WaveletMatrix

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
# Character classes: inside a word or white space, and the two that begin a unit.
INSIDE_WORD, INSIDE_BLANK, OPENING_WORD, FIRST_BLANK = range(4)
BLANKS = np.array([0x20, *range(0x09, 0x0E)], np.uint32)


def character_classes(points: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The class of each code point of texts that begin at ``starts``."""
    blank = np.isin(points, BLANKS)
    opens = np.zeros(len(points), bool)
    opens[starts] = True
    first_blank = blank & (opens | ~np.concatenate([[False], blank[:-1]]))
    return np.select([first_blank, blank, opens], [FIRST_BLANK, INSIDE_BLANK, OPENING_WORD], INSIDE_WORD).astype(np.uint8)


class UnitCuts:
    """Counts units and finds the ends of the first ``k`` units in each of many texts."""

    def __init__(self, texts: list[str]):
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = np.cumsum(self.lengths) - self.lengths
        points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
        self.index = WaveletMatrix(character_classes(points, self.starts[self.lengths > 0]), 2)
        self.ahead = self._begun(self.starts)
        self.units = self._begun(self.starts + self.lengths) - self.ahead

    def _begun(self, places: np.ndarray) -> np.ndarray:
        """Units that begin before each place, over all texts."""
        return self.index.rank(OPENING_WORD, places) + self.index.rank(FIRST_BLANK, places)

    def ends(self, units: np.ndarray) -> np.ndarray:
        """Characters in the first ``units`` units of each text: the last place before which no more begin."""
        low, high = self.starts.copy(), self.starts + self.lengths
        wanted = self.ahead + units
        while (open_ := low < high).any():
            middle = (low + high + 1) // 2
            fits = self._begun(middle) <= wanted
            low = np.where(open_ & fits, middle, low)
            high = np.where(open_ & ~fits, middle - 1, high)
        return low - self.starts


def _rearranged(text: str, form: str, first: int, second: int) -> str:
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if form == PSM:
        return f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
    return f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"


def _cut(fim_percent: int, spm_percent: int, most_characters: int):
    def examples(texts: list[str], draws: np.ndarray) -> Iterator[tuple]:
        cuts = UnitCuts(texts)
        a, b = draws[:, 0] % (cuts.units + 1), draws[:, 1] % (cuts.units + 1)
        firsts, seconds = cuts.ends(np.minimum(a, b)), cuts.ends(np.maximum(a, b))
        for text, units, draw, first, second in zip(texts, cuts.units, draws, firsts.tolist(), seconds.tolist()):
            if not text or draw[2] % 100 >= fim_percent or any(m in text for m in (PREFIX, SUFFIX, MIDDLE)):
                yield int(units), PLAIN, text, None, None
            else:
                form = SPM if draw[3] % 100 < spm_percent else PSM
                yield int(units), form, _rearranged(text, form, first, second), first, second - first

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index("_draws"))
            draws = column.values.to_numpy().reshape(-1, 4)
            done, held, size = 0, [], 0

            def flush() -> pa.RecordBatch:
                nonlocal done, held, size
                rows = list(zip(*examples(held, draws[done : done + len(held)])))
                n_units, form, text, prefix_chars, middle_chars = rows
                result = with_columns(
                    batch.slice(done, len(held)), drop=("_text", "_draws"),
                    fim_text=pa.array(text, pa.string()), form=pa.array(form, pa.string()), n_units=pa.array(n_units, pa.int64()),
                    prefix_chars=pa.array(prefix_chars, pa.int64()), middle_chars=pa.array(middle_chars, pa.int64()),
                )
                done, held, size = done + len(held), [], 0
                return result

            for texts in text_blocks(batch, "_text"):
                for text in texts:
                    if held and size + len(text) > most_characters:
                        yield flush()
                    held.append(text)
                    size += len(text)
            if held:
                yield flush()

    return run


def fill_in_middle(
    docs: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 42,
    fim_percent: int = 50, spm_percent: int = 80, most_characters: int = 4_000_000,
) -> DataFrame:
    """``docs`` with ``fim_text``, ``form``, ``n_units``, ``prefix_chars`` and ``middle_chars`` in place of the text.

    Both cuts, and whether and how a text is rearranged, follow from a hash of
    ``seed`` and ``key``, so repeated rows and reruns agree.  ``form`` is ``psm``
    for <P>prefix<S>suffix<M>middle, ``spm`` for <S>suffix<P>prefix<M>middle, and
    ``plain`` for texts left as they are: about ``100 - fim_percent`` percent of
    them, empty ones and those that hold a marker.  Their two lengths are null.
    Texts are indexed together up to ``most_characters``, a longer one by itself.
    A null text is empty and a null key is a key of its own.  Columns already
    called by one of the new names are replaced.
    """
    new = ("fim_text", "form", "n_units", "prefix_chars", "middle_chars")
    kept = [f"`{c}`" for c in docs.columns if c.lower() not in (text.lower(), *new)]
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(key).cast("string"), F.lit(""))).cast("binary"), 256)
    draws = F.array(*(F.conv(F.substring(digest, i, 8), 16, 10).cast("bigint") for i in (1, 9, 17, 25)))
    inputs = docs.select(*kept, F.coalesce(F.col(text), F.lit("")).alias("_text"), draws.alias("_draws"))
    types = {"fim_text": "string", "form": "string", "n_units": "bigint", "prefix_chars": "bigint", "middle_chars": "bigint"}
    schema = docs.select(*kept, *(F.lit(None).cast(t).alias(n) for n, t in types.items())).schema
    return inputs.mapInArrow(_cut(fim_percent, spm_percent, most_characters), schema)


def restore(fim_text: Column, form: Column) -> Column:
    """The text that an example was made from."""
    middle = F.substring_index(fim_text, MIDDLE, -1)
    ahead = F.substring_index(fim_text, MIDDLE, 1)

    def between(opening: str, closing: str) -> tuple[Column, Column]:
        first = F.substring_index(ahead, closing, 1)
        return F.substring(first, F.lit(len(opening) + 1), F.char_length(first)), F.substring_index(ahead, closing, -1)

    prefix, suffix = between(PREFIX, SUFFIX)
    late_suffix, late_prefix = between(SUFFIX, PREFIX)
    return (
        F.when(form == PSM, F.concat(prefix, middle, suffix))
        .when(form == SPM, F.concat(late_prefix, middle, late_suffix))
        .otherwise(fim_text)
    )
