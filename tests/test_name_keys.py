"""Permanent numbers for names, over several loads.  All records are made up for the tests."""

from __future__ import annotations

from datetime import datetime

from ingestflow.plans.name_keys import load_with_name_keys, number_new_names, read_named
from ingestflow.session import unique_name

SCHEMA = "landed_at timestamp, file_id long, record_index int, name string, body binary"


def _records(spark, rows):
    return spark.createDataFrame([(datetime(2026, 9, day), file, i, name, None if body is None else bytearray(body)) for day, file, i, name, body in rows], SCHEMA)


FILES = [
    [(1, 9, 0, "b", b"1"), (1, 9, 1, "", b"2"), (1, 9, 1, "", b"2"), (1, 9, 2, None, b"3"), (1, 9, 3, "unseen", None)],
    [(2, 3, 0, "B", b"1"), (2, 3, 1, "b", b""), (2, 3, 2, "b ", b"4")],
    [(2, 4, 0, "é", b"1"), (2, 4, 1, "é", b"5"), (2, 4, 2, "B", b"6")],
]


def test_file_by_file_equals_all_at_once(spark):
    one, many = ([unique_name("names"), unique_name("keyed")] for _ in range(2))
    load_with_name_keys(spark, _records(spark, [r for f in reversed(FILES) for r in f]), *one)
    for rows in FILES:
        load_with_name_keys(spark, _records(spark, rows), *many)
    keys = {r.name: r.name_key for r in spark.table(one[0]).collect()}
    assert keys == {"b": 1, "": 2, "B": 3, "b ": 4, "é": 5, "é": 6}
    for a, b in zip(one, many, strict=True):
        assert sorted(map(str, spark.table(a).collect())) == sorted(map(str, spark.table(b).collect()))
    rows = sorted((r.file_id, r.record_index, r.name, bytes(r.body)) for r in read_named(spark, *many).collect())
    assert rows == sorted((r[1], r[2], r[3], r[4]) for f in FILES for r in f if None not in r)


def test_repeated_numbering_and_empty_loads_change_nothing(spark):
    names, target = unique_name("names"), unique_name("keyed")
    load_with_name_keys(spark, _records(spark, []), names, target)
    assert read_named(spark, names, target).count() == 0
    for _ in range(2):
        number_new_names(spark, _records(spark, FILES[1]), names)
    assert sorted(r.name_key for r in spark.table(names).collect()) == [1, 2, 3]
