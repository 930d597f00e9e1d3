"""Walking the Arrow batches of a map step in blocks of bounded text size."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

ROWS = 64  # rows turned into Python strings at a time


def text_blocks(batch: pa.RecordBatch, column: str = "text") -> Iterator[list[str]]:
    """The texts of ``batch`` in row order, a few rows at a time; null reads as empty."""
    values = batch.column(batch.schema.get_field_index(column))
    for start in range(0, len(values), ROWS):
        yield [text or "" for text in values.slice(start, ROWS).to_pylist()]


def with_columns(batch: pa.RecordBatch, drop: tuple[str, ...] = (), **columns: pa.Array) -> pa.RecordBatch:
    """``batch`` without the columns of ``drop`` and with ``columns`` appended."""
    kept = [i for i, name in enumerate(batch.schema.names) if name not in drop]
    fields = [batch.schema.field(i) for i in kept] + [pa.field(name, a.type) for name, a in columns.items()]
    return pa.RecordBatch.from_arrays([batch.column(i) for i in kept] + list(columns.values()), schema=pa.schema(fields))
