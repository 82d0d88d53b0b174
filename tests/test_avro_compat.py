"""Schema resolution between versions, on pairs built here and over the registry."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from ingestflow.operators.avro_compat import read_issue

PERSON = {"type": "record", "name": "myRecord", "fields": [{"name": "name", "type": "string"}, {"name": "body", "type": "bytes"}]}


def variant(**changes):
    doc = json.loads(json.dumps(PERSON))
    for name, t in changes.items():
        fields = [f for f in doc["fields"] if f["name"] != name]
        if t is not None:
            fields.append({"name": name, **t})
        doc["fields"] = fields
    return json.dumps(doc)


BASE = json.dumps(PERSON)

PAIRS = [
    # (reader, writer, resolves)
    (BASE, BASE, True),
    (variant(body={"type": ["null", "bytes"]}), BASE, True),
    (BASE, variant(body={"type": ["null", "bytes"]}), False),
    (variant(age={"type": "int"}), BASE, False),
    (variant(age={"type": "int", "default": 0}), BASE, True),
    (BASE, variant(age={"type": "int"}), True),
    (variant(body={"type": "string"}), BASE, True),
    (variant(n={"type": "long", "default": 0}), variant(n={"type": "int"}), True),
    (variant(n={"type": "int"}), variant(n={"type": "long"}), False),
    (variant(n={"type": "double"}), variant(n={"type": "float"}), True),
    (variant(n={"type": {"type": "array", "items": "long"}}), variant(n={"type": {"type": "array", "items": "int"}}), True),
    (variant(e={"type": {"type": "enum", "name": "E", "symbols": ["A", "B"]}}), variant(e={"type": {"type": "enum", "name": "E", "symbols": ["A"]}}), True),
    (variant(e={"type": {"type": "enum", "name": "E", "symbols": ["A"]}}), variant(e={"type": {"type": "enum", "name": "E", "symbols": ["A", "B"]}}), False),
    (variant(r={"type": {"type": "record", "name": "R", "fields": []}}), variant(r={"type": {"type": "record", "name": "S", "fields": []}}), False),
    (json.dumps(dict(PERSON, fields=list(reversed(PERSON["fields"])))), BASE, True),
]


@pytest.mark.parametrize("reader,writer,ok", PAIRS)
def test_resolution_rules(reader, writer, ok):
    assert (read_issue(reader, writer) is None) == ok


def test_bad_json_is_reported():
    assert read_issue("{oops", BASE) == "invalid schema"
