"""Functions that emit zero or more rows per input row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Runs of characters that are not Unicode white space (Java's \s with
# UNICODE_CHARACTER_CLASS covers spaces, tabs, line breaks and Unicode spaces).
WORD_PATTERN = r"(?U)[^\s]+"


def flat_map(df: DataFrame, fn: Callable[[DataFrame], Column], name: str, keep: list[str] | None = None, position: str | None = None) -> DataFrame:
    """Emit one row per element of the array ``fn(df)``; an empty array emits none.

    ``position`` adds the 1-based position of the element within its row.
    """
    keep = keep or []
    arr = fn(df)
    if position:
        out = df.select(*keep, F.posexplode(arr).alias("_pos", name))
        return out.select(*keep, (F.col("_pos") + 1).cast("int").alias(position), name)
    return df.select(*keep, F.explode(arr).alias(name))


def words(text: str | Column) -> Column:
    """The words of a text: maximal runs of non-white-space characters, in order."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(c, F.lit(WORD_PATTERN), 0)

