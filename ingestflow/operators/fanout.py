"""Sharing one intermediate result between several branches.

Spark does not reuse work across actions: two branches that each end in a
write evaluate their common input twice unless it is persisted.  ``shared``
persists the input at a chosen storage level for the branches' lifetime and
releases it afterwards; with caching off the input is recomputed per branch.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

STORAGE_LEVELS = {
    "MEMORY_ONLY": StorageLevel.MEMORY_ONLY,
    "MEMORY_AND_DISK": StorageLevel.MEMORY_AND_DISK,
    "MEMORY_AND_DISK_SER": StorageLevel.MEMORY_AND_DISK,
    "DISK_ONLY": StorageLevel.DISK_ONLY,
    "MEMORY_AND_DISK_2": StorageLevel.MEMORY_AND_DISK_2,
}


def storage_level(name: str | StorageLevel) -> StorageLevel:
    """A storage level by name; PySpark's MEMORY_AND_DISK is already serialized."""
    if isinstance(name, StorageLevel):
        return name
    try:
        return STORAGE_LEVELS[name.upper()]
    except KeyError:
        raise ValueError(f"unknown storage level {name}") from None


@contextmanager
def shared(df: DataFrame, level: str | StorageLevel = "MEMORY_AND_DISK", cache: bool = True) -> Iterator[DataFrame]:
    """Persist ``df`` while the ``with`` block runs its branches, then release it."""
    if not cache:
        yield df
        return
    df.persist(storage_level(level))
    try:
        yield df
    finally:
        df.unpersist()


def count_evaluations(df: DataFrame, accumulator) -> DataFrame:
    """Return ``df`` unchanged, adding the number of rows computed to ``accumulator``.

    It counts each evaluation, so it shows whether a branch recomputed the
    input; task retries count again.  Rows pass as Arrow batches.
    """
    acc = accumulator

    def passthrough(batches):
        for batch in batches:
            acc.add(batch.num_rows)
            yield batch

    return df.mapInArrow(passthrough, df.schema)
