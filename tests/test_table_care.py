"""Histories, repairs and compaction: what they promise about stored rows.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from pathlib import Path

import pytest

from ingestflow.plans.compaction import compact
from ingestflow.plans.history import update_history
from ingestflow.session import unique_name

PROFILES = "profile_id long, valid_from timestamp, file_id long, record_index int, score float, tags array<string>"


def at(hour: int) -> dt.datetime:
    return dt.datetime(2026, 9, 1) + dt.timedelta(hours=hour)


def periods(df):
    return sorted(((r.profile_id, r.valid_from, r.valid_to, r.file_id) for r in df.collect()), key=str)


def test_late_record_splits_a_period(spark):
    first = [(1, at(0), 10, 0, 1.0, None), (1, at(4), 12, 0, 1.0, None), (2, at(1), 11, 0, float("nan"), [None]), (2, at(2), 13, 0, float("nan"), [None])]
    table = unique_name("history")
    found = update_history(spark, table, spark.createDataFrame(first, PROFILES))
    assert periods(found) == [(1, at(0), None, 10), (2, at(1), None, 11)]
    late = spark.createDataFrame([(1, at(2), 9, 0, 2.0, None)], PROFILES)
    split = [(1, at(0), at(2), 10), (1, at(2), at(4), 9), (1, at(4), None, 12), (2, at(1), None, 11)]
    for _ in range(2):
        assert periods(update_history(spark, table, late)) == split


def test_order_of_files_does_not_change_the_history(spark):
    pick = random.Random(6)
    rows = [(pick.randrange(4), at(pick.randrange(12)), f, i, float(pick.randrange(2)), ["x"] * pick.randrange(2)) for f in range(9) for i in range(5)]
    rows += rows[:6]
    last = {}
    for r in sorted(rows, key=lambda r: r[1:4]):
        last[r[0], r[1]] = r
    expected = defaultdict(list)
    for (profile, _), r in sorted(last.items()):
        if not expected[profile] or expected[profile][-1][4:] != r[4:]:
            expected[profile].append(r)
    told = [(p, r[1], n[1] if n else None, r[2]) for p, v in expected.items() for r, n in zip(v, [*v[1:], None], strict=True)]
    for order in (range(9), [5, 0, 8, 2, 7, 1, 3, 6, 4]):
        table = unique_name("history")
        for files in (order[:3], order[3:5], order[5:]):
            found = update_history(spark, table, spark.createDataFrame([r for r in rows if r[2] in files], PROFILES))
        assert periods(found) == sorted(told, key=str)


LOADED = "file_id long, record_index int, name string, entry_id long, file_group long"


def test_compaction_bounds_files_and_keeps_records(spark, tmp_path):
    sizes = {"2026-09-01": 1000, "2026-09-02": 7, "2026-09-03": 101}
    rows = [(i % 50, None if i % 9 == 0 else "n", bytearray(b"x"), dt.date.fromisoformat(d)) for d, n in sizes.items() for i in range(n)]
    records = spark.createDataFrame(rows, "file_id long, name string, body binary, batch_date date").repartition(20)
    want = Counter((r.file_id, r.name, bytes(r.body), r.batch_date) for r in records.collect())
    for step in ("once", "again"):
        out = tmp_path / step
        records = compact(records, str(out), max_records=100)
        assert Counter((r.file_id, r.name, bytes(r.body), r.batch_date) for r in records.collect()) == want
        for date, n in sizes.items():
            files = list(Path(out, f"batch_date={date}").glob("*.avro"))
            assert -(-n // 100) <= len(files) <= 2 * -(-n // 100)
            assert max(spark.read.format("org.apache.spark.sql.avro.AvroFileFormat").load(str(f)).count() for f in files[:4]) <= 100


def test_compaction_of_nothing(spark, tmp_path):
    assert compact(spark.createDataFrame([], "name string, batch_date date"), str(tmp_path / "out")).count() == 0
