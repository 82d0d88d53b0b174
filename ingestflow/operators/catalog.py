"""Schema jobs over tables of Avro schemas.

Each job runs the converter of :mod:`ingestflow.operators.avro_schema` inside
the tasks, one Arrow batch of schema rows at a time, so a table of millions
of schemas converts in parallel; the driver only plans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestflow.operators.avro_schema import convert

CATALOG_SCHEMA = (
    "schema_id bigint, path string, ordinal int, type string, mode string, "
    "description string, error string, reason string"
)
FIELDS_JSON_SCHEMA = "schema_id bigint, fields_json string, reason string"
REACHED_SCHEMA = "schema_id bigint, type_name string, reached_name string, cyclic boolean"


def _over_schemas(
    registry: DataFrame, rows_of: Callable[..., list[tuple]], schema: str, inputs: tuple[str, ...] = ("schema_id", "schema_json")
) -> DataFrame:
    """Run ``rows_of(*row)`` over the ``inputs`` columns of each registry row inside the tasks."""
    out_type = _spark_to_arrow(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cols = [batch.column(i).to_pylist() for i in range(batch.num_columns)]
            out: list[tuple] = []
            for values in zip(*cols):
                out.extend(rows_of(*values))
            yield pa.RecordBatch.from_pylist([dict(zip(out_type.names, r)) for r in out], schema=out_type)

    return registry.select(*inputs).mapInArrow(run, schema)


def _spark_to_arrow(schema: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(schema))


def _catalog_rows(sid: int, text: str | None) -> list[tuple]:
    conv = convert(text)
    if conv.reason is not None:
        return [(sid, None, None, None, None, None, conv.error, conv.reason)]
    return [(sid, c.path, c.ordinal, c.type, c.mode, c.description, None, None) for c in conv.flat()]


def schema_catalog(registry: DataFrame) -> DataFrame:
    """One row per table column of each schema, or one error row per bad schema.

    Columns: schema_id, path (dotted), ordinal (1-based among siblings), type,
    mode, description (the field doc) and error; ``reason`` holds the error's
    category.
    """
    return _over_schemas(registry, _catalog_rows, CATALOG_SCHEMA)


def _fields_rows(sid: int, text: str | None) -> list[tuple]:
    conv = convert(text)
    return [(sid, conv.fields_json(), conv.reason)]


def schema_fields_json(registry: DataFrame) -> DataFrame:
    """Each schema's table schema as one JSON field array, NULL for a bad schema."""
    return _over_schemas(registry, _fields_rows, FIELDS_JSON_SCHEMA)


def _error_rows(sid: int, text: str | None, subject: str | None) -> list[tuple]:
    conv = convert(text)
    return [(sid, subject, conv.reason)] if conv.reason is not None else []


def schema_errors(registry: DataFrame) -> DataFrame:
    """``(schema_id, subject, reason)`` for every schema that cannot become a table schema."""
    return _over_schemas(registry, _error_rows, "schema_id bigint, subject string, reason string", ("schema_id", "schema_json", "subject"))


TOP_COLUMNS_SCHEMA = "schema_id bigint, reason string, columns array<struct<path: string, type: string, mode: string>>"


def _top_rows(sid: int, text: str | None) -> list[tuple]:
    conv = convert(text)
    if conv.reason is not None:
        return [(sid, conv.reason, None)]
    return [(sid, None, [{"path": c.path, "type": c.type, "mode": c.mode} for c in conv.columns])]


def schema_top_columns(registry: DataFrame) -> DataFrame:
    """Per schema, its top-level table columns ``(path, type, mode)`` in order, or the failure reason."""
    return _over_schemas(registry, _top_rows, TOP_COLUMNS_SCHEMA)


def reachable(edges: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """Every (start, reached) pair that one or more of the directed ``edges`` of one schema connect."""
    after: dict[str, set[str]] = {}
    for a, b in edges:
        after.setdefault(a, set()).add(b)
    pairs = []
    for start in after:
        found: set[str] = set()
        waiting = [start]
        while waiting:
            new = after.get(waiting.pop(), set()) - found
            found |= new
            waiting.extend(new)
        pairs.extend((start, end) for end in sorted(found))
    return pairs


def _reached_rows(sid: int, text: str | None) -> list[tuple]:
    return [(sid, a, b, a == b) for a, b in reachable(convert(text).edges)]


def type_closure(registry: DataFrame) -> DataFrame:
    """Record types each record type reaches, directly or not, with ``cyclic`` when it reaches itself.

    References never leave a schema, so each schema's pairs are found in its own task.
    """
    return _over_schemas(registry, _reached_rows, REACHED_SCHEMA).distinct()


def schema_files(spark, location: str) -> DataFrame:
    """Avro schema files (one schema per file, e.g. ``*.avsc``) as ``(schema_id, file_path, schema_json)``.

    Each file is read whole, so a schema spread over many lines stays one
    row; ``schema_id`` is a 64-bit hash of the file path.
    """
    from ingestflow.sources.avro import split_glob

    base, pattern = split_glob(location)
    reader = spark.read
    if pattern is not None:
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)
    texts = reader.text(base, wholetext=True).select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("schema_json"))
    return texts.select(F.xxhash64("file_path").alias("schema_id"), "file_path", "schema_json")


def file_schema_catalog(spark, location: str) -> DataFrame:
    """The catalog rows of every schema file under ``location``, with the file each came from."""
    files = schema_files(spark, location)
    return schema_catalog(files).join(files.select("schema_id", "file_path"), "schema_id")
