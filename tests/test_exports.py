"""Exports and decodings: exact round trips against the source tables."""

from __future__ import annotations

import base64
import json
import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from ingestflow.plans import exports


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def persons(folder):
    return pq.read_table(f"{folder}/person_records.parquet").to_pylist()


def test_lossy_decode_and_log_line(spark, folder):
    want = Counter((r["file_id"], r["record_index"], None if r["body"] is None else r["body"].decode("utf-8", "replace")) for r in persons(folder))
    assert Counter(tuple(r) for r in exports.bytes_to_string_lossy_job(spark, folder).collect()) == want

    def log_line(r):
        name = "null" if r["name"] is None else r["name"]
        body = "null" if r["body"] is None else r["body"].decode("utf-8", "replace")
        return f"{name},{body}"

    got = Counter(r.log_line for r in exports.record_project_job(spark, folder).collect())
    assert got == Counter(log_line(r) for r in persons(folder))


def test_profile_json_parses_back_to_the_row(spark, folder):
    src = spark.read.parquet(f"{folder}/profile_records.parquet")
    lines = exports.profile_to_json_job(spark, folder)
    assert lines.count() == src.count()
    parsed = spark.read.schema(src.schema).option("timeZone", "UTC").json(lines.rdd.map(lambda r: r.json))
    from tests.compare import norm

    assert Counter(tuple(norm(x) for x in r) for r in parsed.collect()) == Counter(tuple(norm(x) for x in r) for r in src.collect())
    sample = json.loads(lines.first().json)
    assert isinstance(sample["balance"], (int, float)) and "T" in sample["signup_ts"]


def test_avro_round_trip_keeps_nan(spark, folder):
    back = exports.avro_roundtrip_profile_job(spark, folder)
    src = spark.read.parquet(f"{folder}/profile_records.parquet")
    assert back.schema.simpleString() == src.schema.simpleString()
    nans = sum(1 for r in back.select("score").collect() if r.score is not None and math.isnan(r.score))
    assert nans == sum(1 for r in src.select("score").collect() if r.score is not None and math.isnan(r.score))


def embedded_schema(path):
    """The writer schema stored in an Avro container file's header."""
    raw = path.read_bytes()
    start = raw.index(b"avro.schema") + len(b"avro.schema")
    # The header map stores the schema as a length-prefixed JSON string after its key.
    brace = raw.index(b"{", start)
    depth, end = 0, brace
    for i in range(brace, len(raw)):
        depth += {ord("{"): 1, ord("}"): -1}.get(raw[i], 0)
        if depth == 0:
            end = i + 1
            break
    return json.loads(raw[brace:end])
