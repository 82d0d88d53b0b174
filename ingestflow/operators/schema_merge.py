"""One record schema for Avro files that were written under several.

Fields are matched by name.  The merged schema reads every file: a field that is
optional in one schema, or missing from one, becomes a union with null, and
numbers take the wider type.  Any other difference of types is a conflict that
names the field.  The result does not depend on the order of schemas or fields.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.operators.avro_schema import SchemaError, _Names, _Walker, convert
from ingestflow.sources.avro import split_glob

# Numeric types that read values of the type before them without loss.
WIDER = {"int": "long", "float": "double"}
# Attributes that change how a value is read.
_READING = ("logicalType", "precision", "scale")
HEADER_BYTES = 1 << 20


class SchemaConflict(ValueError):
    """A field whose type differs between schemas: ``field`` is its dotted path."""

    def __init__(self, field: str, types: Iterable[str]):
        super().__init__(f"field {field} has different types: {' and '.join(sorted(types))}")
        self.field = field


def _number(data: bytes, at: int) -> tuple[int, int]:
    """A zigzag-coded whole number at ``at`` and the place after it."""
    value = shift = 0
    while True:
        byte = data[at]
        value |= (byte & 0x7F) << shift
        at, shift = at + 1, shift + 7
        if byte < 0x80:
            return value >> 1 ^ -(value & 1), at


def schema_in_header(data: bytes) -> str:
    """The schema text in the first bytes of an Avro container file."""
    if data[:4] != b"Obj\x01":
        raise ValueError("not an Avro container file")
    at = 4
    while True:
        entries, at = _number(data, at)
        if not entries:
            raise ValueError("the Avro file names no schema")
        if entries < 0:
            entries, (_, at) = -entries, _number(data, at)
        for _ in range(entries):
            size, at = _number(data, at)
            key, at = data[at : at + size], at + size
            size, at = _number(data, at)
            if at + size > len(data):
                raise ValueError(f"the Avro header is longer than {len(data)} bytes")
            if key == b"avro.schema":
                return data[at : at + size].decode()
            at += size


def file_schemas(spark: SparkSession, location: str) -> DataFrame:
    """``schema_json``: each distinct schema text inside the Avro files at a path or glob."""
    base, pattern = split_glob(location)
    reader = spark.read.format("binaryFile")
    if pattern is not None:
        reader = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", pattern)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [schema_in_header(data) for data in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], names=["schema_json"])

    heads = reader.load(base).select(F.substring("content", 1, HEADER_BYTES).alias("head"))
    return heads.mapInArrow(read, "schema_json string").distinct()


def _plain(node: Any, ns: str | None, walker: _Walker) -> Any:
    """A type without names, texts and references: only what decides how its values are read."""
    node, ns = walker.deref(node, ns)
    kind = walker.kind(node)
    if kind == "union":
        return [_plain(branch, ns, walker) for branch in node]
    if kind in ("record", "error"):
        fields = {f["name"]: {"type": _plain(f["type"], ns, walker), "doc": f.get("doc")} for f in node["fields"]}
        return {"type": "record", "fields": fields}
    if kind == "array":
        return {"type": "array", "items": _plain(node["items"], ns, walker)}
    reading = {k: node[k] for k in _READING if k in node} if isinstance(node, dict) else {}
    return {"type": kind, **reading} if reading else kind


def plain_record(text: str) -> dict[str, Any]:
    """A schema text as ``{"type": "record", "fields": {name: {"type", "doc"}}}``; one that gives no table raises."""
    found = convert(text)
    if found.reason is not None:
        raise SchemaError(found.reason, found.error or "")
    doc, names = json.loads(text), _Names()
    names.collect(doc, None)
    return _plain(doc, None, _Walker(names))


def _optional(node: Any) -> tuple[bool, Any]:
    """Whether a type allows null, and the type without it."""
    if not isinstance(node, list) or "null" not in node:
        return False, node
    rest = [branch for branch in node if branch != "null"]
    return True, rest[0] if len(rest) == 1 else rest


def _or_null(node: Any) -> Any:
    rest = _optional(node)[1]
    return ["null", *rest] if isinstance(rest, list) else ["null", rest]


def merge_types(a: Any, b: Any, path: str) -> Any:
    """The type that reads values written as ``a`` or as ``b``."""
    (a_null, a), (b_null, b) = _optional(a), _optional(b)
    kinds = [x.get("type") if isinstance(x, dict) else None for x in (a, b)]
    if a == b:
        merged = a
    elif isinstance(a, str) and isinstance(b, str) and (WIDER.get(a) == b or WIDER.get(b) == a):
        merged = b if WIDER.get(a) == b else a
    elif kinds == ["record", "record"]:
        merged = merge_records(a, b, f"{path}.")
    elif kinds == ["array", "array"]:
        merged = {"type": "array", "items": merge_types(a["items"], b["items"], path)}
    else:
        raise SchemaConflict(path, (json.dumps(a), json.dumps(b)))
    return _or_null(merged) if a_null or b_null else merged


def merge_records(a: dict[str, Any], b: dict[str, Any], prefix: str = "") -> dict[str, Any]:
    """The record that reads both; of two descriptions of a field the first in code point order stays."""
    fields = {}
    for name in sorted(a["fields"].keys() | b["fields"].keys()):
        pair = [r["fields"][name] for r in (a, b) if name in r["fields"]]
        kind = merge_types(pair[0]["type"], pair[1]["type"], prefix + name) if len(pair) == 2 else _or_null(pair[0]["type"])
        fields[name] = {"type": kind, "doc": min((f["doc"] for f in pair if f["doc"] is not None), default=None)}
    return {"type": "record", "fields": fields}


def _named(node: Any, name: str) -> Any:
    """A plain type as Avro schema JSON, its records named after their place."""
    if isinstance(node, list):
        return [_named(branch, name) for branch in node]
    if not isinstance(node, dict):
        return node
    if node["type"] == "array":
        return {"type": "array", "items": _named(node["items"], name)}
    if node["type"] != "record":
        return node
    fields = []
    for n, f in node["fields"].items():
        # Files without the field read as its default.
        default = {"default": None} if isinstance(f["type"], list) and f["type"][0] == "null" else {}
        doc = {} if f["doc"] is None else {"doc": f["doc"]}
        fields.append({"name": n, "type": _named(f["type"], f"{name}_{n}"), **default, **doc})
    return {"type": "record", "name": name, "fields": fields}


def merged_schema(texts: Iterable[str], name: str = "row") -> dict[str, Any]:
    """One record schema that reads files written under any of ``texts``."""
    merged = None
    for text in sorted(set(texts)):
        record = plain_record(text)
        merged = merge_records(record, record if merged is None else merged)
    if merged is None:
        raise ValueError("no schema to merge")
    return _named(merged, name)
