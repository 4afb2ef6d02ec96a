"""Intermediate results on shared storage, and reading text columns inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lineforge.session import ensure_checkpoint_dir, stage

__all__ = ["cut_lineage", "row_chunks", "stage", "utf8_values"]


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint a small intermediate table of an iterative job."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def utf8_values(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if pa.types.is_null(column.type):
        return [b""] * len(column)
    binary = column.cast(pa.binary() if not pa.types.is_large_string(column.type) else pa.large_binary())
    return pc.fill_null(binary, b"").to_pylist()


def row_chunks(batches: Iterator[pa.RecordBatch], text: str, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about ``chunk_bytes`` of text, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_pylist()
        start, total = 0, 0
        for i, size in enumerate(sizes):
            if total and total + size > chunk_bytes:
                yield batch.slice(start, i - start)
                start, total = i, 0
            total += size
        if start < batch.num_rows:
            yield batch.slice(start)
