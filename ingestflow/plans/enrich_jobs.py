"""Enriching elements from the label lookup map."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.functions import concat_null_literal, null_text, signed_remainder
from ingestflow.operators.lookup import check_unique_keys, enrich
from ingestflow.operators.trace import trace
from ingestflow.session import work_path
from ingestflow.tables import read_table


def label_lookup(spark: SparkSession, root: str) -> DataFrame:
    """``label_map`` as a lookup with one label per key; a repeated key fails the job."""
    labels = read_table(spark, root, "label_map").select("map_key", "label")
    check_unique_keys(labels, "map_key")
    return labels


def enrich_mod(elements: DataFrame, lookup: DataFrame, k: int = 2) -> DataFrame:
    """Each element with ``lookup_key = value % k`` (sign of the dividend) and its label, misses kept.

    ``lookup`` has one row per key.  Only keys that a remainder can take are read, so its size is bounded by k.
    """
    if k == 0:
        raise ValueError("k must be non-zero")
    largest = abs(k) - 1
    reachable = lookup.where(F.col("map_key").between(-largest, largest))
    return enrich(elements, reachable, signed_remainder("value", k), "map_key", dim_rows=2 * largest + 1)


def enriched_text(value: str = "value", label: str = "label") -> F.Column:
    """Decimal value followed directly by the label, each printed as ``null`` when missing."""
    return concat_null_literal(value, label)


def _enriched_values(spark: SparkSession, root: str, lookup: DataFrame) -> DataFrame:
    elements = read_table(spark, root, "elements").select("value")
    return enrich_mod(elements, lookup).select("value", enriched_text().alias("enriched"))


def enrich_trace(spark: SparkSession, root: str) -> DataFrame:
    """The traces of the enrichment job: each lookup row, then each enriched value."""
    lookup = label_lookup(spark, root)
    view = trace(lookup.select(F.concat(null_text("map_key"), F.lit("="), null_text("label")).alias("kv")), "LogViewLabel", "kv")
    values = trace(_enriched_values(spark, root, lookup), "LogEnrichedLabel", "enriched")
    return view.unionByName(values)


def enrich_with_label_job(spark: SparkSession, root: str) -> DataFrame:
    """value and ``enriched`` = value followed by the label of value % 2.

    The traces of the lookup rows and of every enriched value are stored in the job's ``enrich-trace`` folder.
    """
    enrich_trace(spark, root).write.parquet(work_path(spark, "enrich-trace"))
    return _enriched_values(spark, root, label_lookup(spark, root))


def side_map_view_job(spark: SparkSession, root: str) -> DataFrame:
    """label_map as a lookup with exactly one label per key."""
    return label_lookup(spark, root)


def side_input_lookup_job(spark: SparkSession, root: str) -> DataFrame:
    """Each element with its key value % 2 and the label found for it (NULL on a miss)."""
    elements = read_table(spark, root, "elements").select("element_id", "value")
    return enrich_mod(elements, label_lookup(spark, root)).select("element_id", "value", "lookup_key", "label")


def concat_null_literal_job(spark: SparkSession, root: str) -> DataFrame:
    """element_id and value followed by its label, each missing operand printed as null."""
    elements = read_table(spark, root, "elements").select("element_id", "value")
    joined = enrich_mod(elements, label_lookup(spark, root))
    return joined.select("element_id", enriched_text().alias("joined"))


def enrich_mod_k_job(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Enrichment by value % k, generalising the parity lookup."""
    elements = read_table(spark, root, "elements").select("element_id", "value")
    joined = enrich_mod(elements, label_lookup(spark, root), k)
    return joined.select("element_id", "value", F.col("lookup_key").cast("int").alias("lookup_key"), enriched_text().alias("enriched"))


# Reference SQL (DuckDB) for the enrichment jobs.
ENRICH_WITH_LABEL_SQL = """
SELECT e.value, coalesce(CAST(e.value AS VARCHAR), 'null') || coalesce(l.label, 'null') AS enriched
FROM elements e LEFT JOIN label_map l ON l.map_key = e.value % 2
"""

SIDE_MAP_VIEW_SQL = "SELECT map_key, label FROM label_map"

SIDE_INPUT_LOOKUP_SQL = """
SELECT e.element_id, e.value, e.value % 2 AS lookup_key, l.label
FROM elements e LEFT JOIN label_map l ON l.map_key = e.value % 2
"""

CONCAT_NULL_LITERAL_SQL = """
SELECT e.element_id, coalesce(CAST(e.value AS VARCHAR), 'null') || coalesce(l.label, 'null') AS joined
FROM elements e LEFT JOIN label_map l ON l.map_key = e.value % 2
"""

ENRICH_MOD_10_SQL = """
SELECT e.element_id, e.value, CAST(e.value % 10 AS INTEGER) AS lookup_key,
       coalesce(CAST(e.value AS VARCHAR), 'null') || coalesce(l.label, 'null') AS enriched
FROM elements e LEFT JOIN label_map l ON l.map_key = e.value % 10
"""
