"""Intermediate tables and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import scratch_folder

#: Rows of a few dozen bytes that may be sent to every executor.
BROADCAST_ROWS = 200_000


def written(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows read back from a table in the shared folder.

    Cuts lineage: whatever is lost later is read again, not computed again.
    """
    folder = scratch_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def parts(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The batches in short parts, so that few texts are Python objects at a time; memory no longer used goes back."""
    for batch in batches:
        yield from (batch.slice(at, rows) for at in range(0, len(batch), rows))
        pa.default_memory_pool().release_unused()


def small_side(df: DataFrame, rows: int | None = None) -> DataFrame:
    """Mark a written table of small rows for broadcast if it is short enough; else leave the join to shuffle."""
    return F.broadcast(df) if (df.count() if rows is None else rows) <= BROADCAST_ROWS else df


def free_name(df: DataFrame, name: str) -> str:
    """The name, with as many underscores before it as it takes to differ from all columns, whatever their case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
