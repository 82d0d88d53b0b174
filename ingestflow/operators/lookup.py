"""Lookups from a small key/value table (the side input of a job).

The lookup must hold one value per key; a repeated key is an error, because a
join would silently multiply rows.  The lookup side is broadcast only after
its size is checked; beyond the limit the join falls back to a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is broadcast to every task.
BROADCAST_MAX_ROWS = 1_000_000


def unique_lookup(dim: DataFrame, key: str, value: str) -> DataFrame:
    """``(key, value)`` with exactly one row per key; a repeated key raises an error.

    The check is part of the plan: the value column fails with an error naming
    the key when the key occurs more than once.
    """
    grouped = dim.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"), F.first(value).alias("_value"))
    message = F.concat(F.lit(f"lookup key {key}="), F.coalesce(F.col(key).cast("string"), F.lit("null")), F.lit(" occurs more than once"))
    return grouped.select(
        F.col(key),
        F.when(F.col("_rows") == 1, F.col("_value")).otherwise(F.raise_error(message)).alias(value),
    )


def check_unique_keys(dim: DataFrame, key: str) -> None:
    """Fail now, before a job starts, if any key occurs more than once."""
    dup = dim.groupBy(key).count().where(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"lookup key {key}={dup[0][key]} occurs more than once")


def fits_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``dim`` has at most ``max_rows`` rows, counting no further than that."""
    return dim.limit(max_rows + 1).count() <= max_rows


def enrich(
    df: DataFrame,
    dim: DataFrame,
    key_expr: Column,
    dim_key: str,
    *,
    key_name: str = "lookup_key",
    max_broadcast_rows: int = BROADCAST_MAX_ROWS,
    dim_rows: int | None = None,
) -> DataFrame:
    """Left-join each row of ``df`` to ``dim`` on ``key_expr == dim[dim_key]``.

    A miss keeps the row with NULL lookup columns, so the row count is kept
    when ``dim`` has unique keys.  The computed key is added as ``key_name``.
    A lookup within ``max_broadcast_rows`` is broadcast and the large side is
    not shuffled; a larger one is joined by shuffle.  Its rows are counted
    unless ``dim_rows`` gives an upper bound.
    """
    keyed = df.withColumn(key_name, key_expr)
    right = dim.withColumnRenamed(dim_key, "_lookup_key")
    if dim_rows <= max_broadcast_rows if dim_rows is not None else fits_broadcast(dim, max_broadcast_rows):
        right = F.broadcast(right)
    joined = keyed.join(right, keyed[key_name] == right["_lookup_key"], "left")
    return joined.drop("_lookup_key")
