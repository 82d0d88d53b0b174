"""Merging the schemas inside Avro files, and loading such files.  All schemas and records are made up for the tests."""

from __future__ import annotations

import itertools
import json

import pytest

from ingestflow.operators.schema_merge import SchemaConflict, merged_schema
from ingestflow.plans.loads import load_avro_files
from ingestflow.session import unique_name


def record(**fields) -> str:
    """A record schema; a field is a type or a pair of type and description."""
    made = [{"name": n, "type": t[0], "doc": t[1]} if isinstance(t, tuple) else {"name": n, "type": t} for n, t in fields.items()]
    return json.dumps({"type": "record", "name": "r", "fields": made})


def types(*texts) -> dict:
    return {f["name"]: f["type"] for f in merged_schema(texts)["fields"]}


def test_merged_types():
    inner = {"type": "record", "name": "inner", "fields": [{"name": "a", "type": "int"}]}
    wider = {"type": "record", "name": "other", "fields": [{"name": "a", "type": "long"}, {"name": "b", "type": "string"}]}
    one = record(n="int", only="string", opt=["null", "string"], same="bytes", nested=inner, list={"type": "array", "items": "float"})
    two = record(same="bytes", opt="string", n="long", nested=wider, list={"type": "array", "items": "double"})
    found = types(one, two)
    assert found == types(two, one) and list(found) == sorted(found)
    assert (found["n"], found["only"], found["opt"], found["same"]) == ("long", ["null", "string"], ["null", "string"], "bytes")
    assert found["list"]["items"] == "double"
    assert [(f["name"], f["type"]) for f in found["nested"]["fields"]] == [("a", "long"), ("b", ["null", "string"])]


def test_order_of_schemas_does_not_matter():
    texts = [record(a=("int", "z"), b="string"), record(b=["null", "string"]), record(a=("long", "y"), c="float"), record(c=["double", "null"])]
    assert len({json.dumps(merged_schema(p)) for p in itertools.permutations(texts)}) == 1
    assert {f["name"]: f.get("doc") for f in merged_schema(texts)["fields"]} == {"a": "y", "b": None, "c": None}


@pytest.mark.parametrize(
    "a, b",
    [
        ("int", "string"),
        ("string", "bytes"),
        ("long", {"type": "long", "logicalType": "timestamp-micros"}),
        ({"type": "long", "logicalType": "timestamp-millis"}, {"type": "long", "logicalType": "timestamp-micros"}),
        (["null", "int"], {"type": "array", "items": "int"}),
    ],
)
def test_conflicts_name_the_field(a, b):
    with pytest.raises(SchemaConflict, match="field x "):
        merged_schema([record(x=a), record(x=b)])


def test_shared_record_types_are_written_out():
    point = {"type": "record", "name": "point", "fields": [{"name": "x", "type": "int"}]}
    found = types(record(a=point, b=["null", "point"]))
    assert found["a"]["name"] != found["b"][1]["name"] and found["a"]["fields"] == found["b"][1]["fields"]


def test_no_file_to_load(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    with pytest.raises(FileNotFoundError):
        load_avro_files(spark, f"{tmp_path}/empty/**/*.avro", unique_name("none"))
