"""Telling JSON objects from other bodies, and the tables they go to.  All bodies are made up for the tests."""

from __future__ import annotations

from collections import Counter

import pytest

from ingestflow.plans.body_formats import TAGS, is_deep_object, is_json_object, load_by_format
from ingestflow.session import unique_name

OBJECTS = [
    "{}", ' \t\r\n{"a":1}\n ', '{"a":1,"a":2}', '{"a":[1,-0,2.5e+3,1E9,true,false,null,"",{}],"b":{"c":[]}}', '{"\\ud800":"\\u00e9\\/\\n"}',
    '{"n":' + "9" * 5000 + "}", '{"a":1e999999}', '{"é🙂":"\x7f"}',
]
OTHERS = [
    "", " ", "[]", "1", '"a"', "null", "{", "}", "{]", "[}", '{"a"}', '{"a":}', '{"a":1,}', "{,}", '{"a" 1}', "{'a':1}", "{a:1}", '{"a":01}', '{"a":1.}',
    '{"a":.5}', '{"a":+1}', '{"a":NaN}', '{"a":-Infinity}', '{"a":"\t"}', '{"a":"\\x"}', '{"a":"\\u12g4"}', '{"a":1}{}', '{"a":1} x', '﻿{"a":1}',
    '{"a":tru}', '{"a":[1,]}', '{"a":[1 2]}', '{"a":1]', '{"a":"b', '\xa0{}', '{}\x0c', '{"a":{"b":1}', '{"a":[}]}', '{1:2}', '{"a":٣}', '{"a"::1}', '{"a":1,,"b":2}',
]


@pytest.mark.parametrize("text", OBJECTS)
def test_objects(text):
    assert is_json_object(text) and is_deep_object(text)


@pytest.mark.parametrize("text", OTHERS)
def test_other_texts(text):
    assert not is_json_object(text)
    assert not text.startswith("{") or not is_deep_object(text)


def test_deep_nesting():
    deep = 200_000
    assert is_json_object('{"a":' + "[" * deep + "]" * deep + "}")
    assert not is_json_object('{"a":' + "[" * deep + "]" * (deep - 1) + "}")
    assert is_json_object('{"a":' * deep + "1" + "}" * deep)


def test_every_record_goes_to_one_table(spark):
    bodies = [t.encode() for t in OBJECTS] + [t.encode() for t in OTHERS] + [b"\xff", b'{"a":"\xff"}', b'{"a":1}\xc3', None]
    rows = [(i, 0, None if i == 0 else "n", None if b is None else bytearray(b)) for i, b in enumerate(bodies)]
    rows += rows[1:3]
    records = spark.createDataFrame(rows, "file_id long, record_index int, name string, body binary")
    tables = {tag: unique_name(tag) for tag in TAGS}
    run = load_by_format(spark, records, tables)
    assert run.counters == {"refused_count": 2, "json_count": len(OBJECTS) + 1, "text_count": len(OTHERS), "bytes_count": 3}
    tag_of = {r.file_id: r.tag for r in run.rows.collect()}
    assert all(tag_of[i] == ("refused" if i == 0 else "json") for i in range(len(OBJECTS)))
    held = Counter((r.file_id, r.record_index, r.name, None if r.body is None else bytes(r.body)) for r in run.rows.collect())
    assert held == Counter((*r[:3], None if r[3] is None else bytes(r[3])) for r in rows)
    load_by_format(spark, records.limit(0), tables)
    assert sum(spark.table(t).count() for t in tables.values()) == len(rows)
