"""Joins in which one key may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot from a thousandth of all rows on, so there are at most a thousand.
HOT_SHARE = 1000


def join_unique(rows: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``lookup``, which has one row per ``key``.

    Rows of hot keys meet their lookup row in a broadcast of at most a thousand
    rows, wherever they lie; only the others are shuffled.  Rows whose key is NULL or
    not in ``lookup`` are left out.
    """
    hot = rows.groupBy(key).count().where(F.col("count") * HOT_SHARE >= rows.count()).select(key)
    few = lookup.join(F.broadcast(hot), key, "left_semi").checkpoint()
    others = rows.join(F.broadcast(few.select(key)), key, "left_anti")
    return rows.join(F.broadcast(few), key).unionByName(others.join(lookup, key))
