"""Reusing one computed table across several queries."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


@contextmanager
def cached(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Hold ``df`` in the executors' memory (spilling to disk) for the queries in the block.

    The cache is filled once on entry, so every query in the block reads it
    instead of the source, and released on exit.  Results that must outlive
    the block have to be materialized inside it (for example with
    ``checkpoint``).  Lost cached blocks are recomputed from the source.
    """
    held = df.persist(level)
    try:
        held.count()
        yield held
    finally:
        held.unpersist()
