"""Exports and record-level projections: JSON lines, Avro files, decodings, previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.functions import concat_null_literal, latin1_text, utf8_lossy, utf8_safe
from ingestflow.operators.conform import conform, violations
from ingestflow.plans.loads import expected_schema
from ingestflow.session import work_path
from ingestflow.sources.avro import avro_schema_for, read_avro, write_avro
from ingestflow.sources.json_lines import json_object, read_json_lines, write_json_lines
from ingestflow.sources.tables import preview
from ingestflow.tables import read_table

PROFILE_SCALARS = ["profile_id", "full_name", "birth_date", "signup_ts", "balance", "score", "active", "avatar"]


def export_json(df: DataFrame, path: str, columns: list[str] | None = None) -> DataFrame:
    """Write rows as JSON lines under ``path`` and return the lines read back."""
    spark = df.sparkSession
    write_json_lines(df.select(json_object(df, columns).alias("json")), path)
    return read_json_lines(spark, path)


def avro_roundtrip(df: DataFrame, path: str, name: str) -> DataFrame:
    """Write rows as Snappy Avro under a schema derived from them, and read them back.

    Columns, array elements and nested fields that hold NULLs become unions
    with null first; decimals stay ``bytes``+``decimal`` and timestamps
    ``timestamp-micros``.
    """
    schema = avro_schema_for(df, name)
    write_avro(df, path, schema)
    back = read_avro(df.sparkSession, path, schema)
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in df.schema.fields])


def avro_json_lines(spark: SparkSession, location: str, reader_schema: str, out: str) -> DataFrame:
    """Export the Avro records at ``location`` as JSON lines under ``out``: ``{name, body-as-base64}``."""
    records = read_avro(spark, location, reader_schema)
    return export_json(records, out, ["name", "body"])


def avro_codepoint_json(spark: SparkSession, location: str, reader_schema: str, out: str) -> DataFrame:
    """Export Avro records as JSON with bytes as one code point per byte; return name and the decoded text."""
    records = read_avro(spark, location, reader_schema)
    lines = export_json(records.select("name", latin1_text("body").alias("body")), out)
    parsed = lines.select(F.from_json("json", "name string, body string").alias("r"))
    return parsed.select(F.col("r.name").alias("name"), F.col("r.body").alias("body_text"))


def profile_to_json_job(spark: SparkSession, root: str) -> DataFrame:
    """Every profile record as a one-line JSON object of all its columns."""
    records = read_table(spark, root, "profile_records")
    return export_json(records, work_path(spark, "profile-json"))


def avro_sink_job(spark: SparkSession, root: str) -> DataFrame:
    """Profile scalar columns written as Snappy Avro with logical types and read back."""
    rows = read_table(spark, root, "profile_records").select(*PROFILE_SCALARS)
    return avro_roundtrip(rows, work_path(spark, "profile-scalars-avro"), "profile_scalars")


def avro_roundtrip_profile_job(spark: SparkSession, root: str) -> DataFrame:
    """Every profile column through Snappy Avro and back, nesting and NULLs kept."""
    rows = read_table(spark, root, "profile_records")
    return avro_roundtrip(rows, work_path(spark, "profile-avro"), "profile")


def record_project_job(spark: SparkSession, root: str) -> DataFrame:
    """name, body and the log form ``name,body-text`` of each person record."""
    rows = read_table(spark, root, "person_records").select("name", "body")
    log_line = concat_null_literal(F.col("name"), F.lit(","), utf8_lossy("body"))
    return rows.select("name", "body", log_line.alias("log_line"))


def bytes_to_string_lossy_job(spark: SparkSession, root: str) -> DataFrame:
    """Each person record's body decoded as UTF-8, malformed sequences replaced by U+FFFD."""
    rows = read_table(spark, root, "person_records")
    return rows.select("file_id", "record_index", utf8_lossy("body").alias("text"))


def bytes_to_string_safe_job(spark: SparkSession, root: str) -> DataFrame:
    """Each person record's body decoded as UTF-8, or NULL when the bytes are not valid UTF-8."""
    rows = read_table(spark, root, "person_records")
    return rows.select("file_id", "record_index", utf8_safe("body").alias("text"))


def table_preview_job(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The first n person records by (file_id, record_index)."""
    rows = read_table(spark, root, "person_records").select("file_id", "record_index", "name", "body")
    return preview(rows, n, ["file_id", "record_index"])


def profile_schema(spark: SparkSession, root: str) -> str:
    """The Avro schema most profile files carry, from the landed files."""
    return expected_schema(read_table(spark, root, "landed_files"), "profile")


CONFORM_TYPE_COLUMNS = [
    "profile_id", "full_name", "birth_date", "signup_ts", "local_signup_us", "wake_time_us",
    "wake_time_ms", "score", "balance", "active", "avatar",
]


def conform_types_job(spark: SparkSession, root: str) -> DataFrame:
    """Profile scalar columns cast to their table types, NULLs kept."""
    rows = read_table(spark, root, "profile_records")
    converted = conform(rows, profile_schema(spark, root), keep=["file_id", "record_index"])
    return converted.select("file_id", "record_index", *CONFORM_TYPE_COLUMNS)


def conform_modes_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per (profile record, mode or union violation)."""
    rows = read_table(spark, root, "profile_records")
    return violations(rows, profile_schema(spark, root), ["file_id", "record_index"])


def conform_nested_job(spark: SparkSession, root: str) -> DataFrame:
    """Nested profile columns conformed; rows whose tags hold a NULL element are left out."""
    rows = read_table(spark, root, "profile_records")
    rows = rows.where(~F.coalesce(F.exists("tags", lambda x: x.isNull()), F.lit(False)))
    converted = conform(rows, profile_schema(spark, root), keep=["file_id", "record_index"])
    return converted.select("file_id", "record_index", "visits", "tags", "address", "phones")


# Reference SQL (DuckDB) for the record-level jobs.
SAFE_DECODE_SQL = "SELECT file_id, record_index, try(decode(body)) AS text FROM person_records"

TABLE_PREVIEW_SQL = """
SELECT file_id, record_index, name, body FROM person_records ORDER BY file_id, record_index LIMIT 10
"""

PROFILE_SCALARS_SQL = """
SELECT profile_id, full_name, birth_date, signup_ts, balance, score, active, avatar FROM profile_records
"""

PROFILE_ROWS_SQL = "SELECT * FROM profile_records"

CONFORMED_TYPES_SQL = """
SELECT file_id, record_index, profile_id, full_name, birth_date, signup_ts, local_signup_us, wake_time_us,
  CAST(wake_time_ms AS BIGINT) AS wake_time_ms, CAST(score AS DOUBLE) AS score, balance, active, avatar
FROM profile_records
"""

MODE_VIOLATIONS_SQL = """
SELECT file_id, record_index, 'profile_id' AS field, 'null in required' AS problem FROM profile_records WHERE profile_id IS NULL
UNION ALL SELECT file_id, record_index, 'full_name', 'null in required' FROM profile_records WHERE full_name IS NULL
UNION ALL SELECT file_id, record_index, 'birth_date', 'null in required' FROM profile_records WHERE birth_date IS NULL
UNION ALL SELECT file_id, record_index, 'signup_ts', 'null in required' FROM profile_records WHERE signup_ts IS NULL
UNION ALL SELECT file_id, record_index, 'score', 'null in required' FROM profile_records WHERE score IS NULL
UNION ALL SELECT file_id, record_index, 'balance', 'null in required' FROM profile_records WHERE balance IS NULL
UNION ALL SELECT file_id, record_index, 'active', 'null in required' FROM profile_records WHERE active IS NULL
UNION ALL SELECT file_id, record_index, 'avatar', 'null in required' FROM profile_records WHERE avatar IS NULL
UNION ALL SELECT file_id, record_index, 'tags', 'null element' FROM profile_records
  WHERE len(list_filter(tags, lambda x: x IS NULL)) > 0
UNION ALL SELECT file_id, record_index, 'extra', 'ignored union branch' FROM profile_records WHERE extra.member1 IS NOT NULL
"""

CONFORMED_NESTED_SQL = """
SELECT file_id, record_index,
  CAST(flatten(list_transform(visits, lambda v: coalesce(v, []))) AS BIGINT[]) AS visits,
  coalesce(tags, []) AS tags, address, phones
FROM profile_records
WHERE coalesce(len(list_filter(tags, lambda x: x IS NULL)), 0) = 0
"""
