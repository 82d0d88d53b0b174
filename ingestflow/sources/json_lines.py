"""JSON-lines export: one JSON object per row, one row per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Timestamps as ISO-8601 in UTC with microseconds, dates as YYYY-MM-DD.
JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "timeZone": "UTC",
}


def json_object(df: DataFrame, columns: list[str | Column] | None = None) -> Column:
    """A one-line JSON object of the given columns, keys in column order.

    Binary becomes base64, NaN the string ``NaN``, decimals keep every digit
    and NULL fields are left out.  Newlines inside strings are escaped.
    """
    cols = columns if columns is not None else [F.col(c) for c in df.columns]
    return F.to_json(F.struct(*cols), JSON_OPTIONS)


def write_json_lines(df: DataFrame, path: str, column: str = "json") -> None:
    """Write a column of JSON text as text files, one object per line."""
    df.select(F.col(column).alias("value")).write.text(path)


def read_json_lines(spark: SparkSession, path: str, column: str = "json") -> DataFrame:
    """Read back JSON-lines text files as one ``column`` of text per line."""
    return spark.read.text(path).select(F.col("value").alias(column))
