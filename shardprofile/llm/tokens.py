"""Token counts of whole texts for a byte-level BPE tokenizer.

Such a tokenizer first cuts a text into pre-tokens (a word with its leading
space, a number, a run of punctuation) and then each pre-token into pieces.
Natural text repeats its pre-tokens, so the pieces of each distinct one are
counted once, and a text's count is the sum over its pre-tokens.  No token ids
are kept, and nothing is shuffled: each task keeps the counts it has met.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shardprofile.llm.batches import text_blocks, with_columns


def _characters(kind: str) -> str:
    """Latin, Greek and Cyrillic characters whose Unicode category starts with ``kind``."""
    return "".join(re.escape(chr(c)) for c in range(0x530) if unicodedata.category(chr(c)).startswith(kind))


LETTER, NUMBER = _characters("L"), _characters("N")
SPACE = r"\t-\r \x85\xa0" + "".join(map(chr, [*range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F]))
# The pre-tokens of byte-level BPE, for texts in the alphabets above.
PRE_TOKEN = re.compile(
    f"'s|'t|'re|'ve|'m|'ll|'d| ?[{LETTER}]+| ?[{NUMBER}]+| ?[^{SPACE}{LETTER}{NUMBER}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
)
# Other characters may change class with the Unicode version, so the library splits texts that hold them.
OTHER_ALPHABET = re.compile(f"[^{chr(0)}-{chr(0x52F)}{chr(0x2000)}-{chr(0x2063)}]")


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level BPE writes for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class PieceCounter(dict):
    """Number of pieces of each pre-token met so far."""

    def __init__(self, tokenizer_json: str):
        super().__init__()
        settings = json.loads(tokenizer_json)
        splitter = settings.get("pre_tokenizer") or {}
        if splitter.get("type") != "ByteLevel" or splitter.get("add_prefix_space") or settings.get("normalizer"):
            raise ValueError("token counts need a byte-level BPE tokenizer without normalizer or added space")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [token["content"] for token in settings.get("added_tokens", ())]
        self.letters = _byte_letters()

    def __missing__(self, pre_token: str) -> int:
        written = pre_token.encode().decode("latin-1").translate(self.letters)
        self[pre_token] = pieces = len(self.tokenizer.model.tokenize(written))
        return pieces

    def count(self, text: str) -> int:
        """Tokens of ``text`` as the library counts them, without tokens added around it."""
        if any(token in text for token in self.added):
            return len(self.tokenizer.encode(text, add_special_tokens=False).ids)
        if OTHER_ALPHABET.search(text):
            spans = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
            return sum(self[text[start:end]] for _, (start, end) in spans)
        return sum(map(self.__getitem__, PRE_TOKEN.findall(text)))


def count_tokens(docs: DataFrame, tokenizer_json: str, text: str = "text", max_kept: int = 500_000) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` in place of the text; null counts as empty.

    ``tokenizer_json`` is the content of a tokenizer file, read by the caller so
    that executors need no copy of it.  Strings of added tokens inside a text
    count as the library's default has it, one token each.  ``max_kept`` bounds
    the pre-tokens a task remembers.  Columns already called ``n_bytes`` or
    ``n_tokens`` are replaced.
    """
    kept = [f"`{c}`" for c in docs.columns if c.lower() not in (text.lower(), "n_bytes", "n_tokens")]
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes")
    inputs = docs.select(*kept, size, F.col(text).alias("_text"))
    schema = docs.select(*kept, size, F.lit(0).cast("long").alias("n_tokens")).schema

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = PieceCounter(tokenizer_json)
        for batch in batches:
            counts = []
            for texts in text_blocks(batch, "_text"):
                counts.extend(map(pieces.count, texts))
                if len(pieces) > max_kept:
                    pieces.clear()
            yield with_columns(batch, drop=("_text",), n_tokens=pa.array(counts, pa.int64()))

    return inputs.mapInArrow(run, schema)
