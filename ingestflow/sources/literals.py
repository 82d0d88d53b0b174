"""Small DataFrames from literal values, for configuration and tests."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def from_values(spark: SparkSession, values: Iterable[Any], value_type: str = "int", name: str = "value") -> DataFrame:
    """One row per value, in one column ``name`` of type ``value_type``."""
    return spark.createDataFrame([(v,) for v in values], f"`{name}` {value_type}")


def from_mapping(
    spark: SparkSession, mapping: Mapping[Any, Any], key_type: str = "int", value_type: str = "string",
    key: str = "key", value: str = "value",
) -> DataFrame:
    """One ``(key, value)`` row per entry of a mapping."""
    return spark.createDataFrame(list(mapping.items()), f"`{key}` {key_type}, `{value}` {value_type}")
