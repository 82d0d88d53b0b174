"""Scalar column helpers.

Each helper returns a ``Column`` built from Spark's own functions, so it stays
inside whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def signed_remainder(value: ColumnOrName, divisor: int | Column) -> Column:
    """``value % divisor`` with the sign of the dividend, so ``-1 % 2 = -1``.

    Spark's ``%`` already takes the dividend's sign (``pmod`` does not), and
    an int remainder stays an int.
    """
    d = divisor if isinstance(divisor, Column) else F.lit(divisor)
    return _col(value) % d


def int_to_string(value: ColumnOrName) -> Column:
    """Plain decimal text: a leading ``-`` for negatives, no sign, padding or grouping."""
    return _col(value).cast("string")


def null_text(value: ColumnOrName) -> Column:
    """The value as text, or the four letters ``null`` when it is NULL."""
    return F.coalesce(_col(value).cast("string"), F.lit("null"))


def concat_null_literal(*parts: ColumnOrName) -> Column:
    """Concatenate parts, printing each NULL operand as ``null``.

    This is string concatenation as a JVM language does it; Spark's plain
    ``concat`` would return NULL instead.
    """
    return F.concat(*[null_text(p) for p in parts])


def utf8_lossy(body: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, replacing each malformed sequence with U+FFFD."""
    return F.make_valid_utf8(_col(body).cast("string"))


def utf8_safe(body: ColumnOrName) -> Column:
    """Decode bytes as UTF-8, or NULL when the whole byte string is not valid UTF-8."""
    return F.try_validate_utf8(_col(body).cast("string"))


def latin1_text(body: ColumnOrName) -> Column:
    """One code point U+0000-U+00FF per byte, the byte form of Avro's JSON encoding."""
    return F.decode(_col(body), "ISO-8859-1")


def trace_message(label: str | Column, value: ColumnOrName) -> Column:
    """``[label] processing <value>``, printing a NULL value as ``null``."""
    lab = label if isinstance(label, Column) else F.lit(label)
    return F.concat(F.lit("["), lab, F.lit("] processing "), null_text(value))


def utc_day(ts: ColumnOrName) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_hour_start(ts: ColumnOrName) -> Column:
    """The start of the UTC hour holding a timestamp."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(_col(ts)) / 3600) * 3600)
