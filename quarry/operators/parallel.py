"""Keeping the input of a multi-pass operator at hand while it runs."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


@contextmanager
def pinned(df: DataFrame):
    """``df`` persisted while the block runs; unpersisted when it ends."""
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield held
    finally:
        held.unpersist()
