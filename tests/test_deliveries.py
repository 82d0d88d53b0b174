"""Near spellings, overlapping loads, equal files and alarms against brute force.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from ingestflow.plans.load_overlap import load_overlap
from ingestflow.plans.name_typos import name_counts, names_one_error_apart
from ingestflow.plans.same_content import same_content_files
from ingestflow.streaming.alarms import missing_delivery_alarms
from ingestflow.streaming.jobs import folder_stream


def one_error(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) == 1:
        short, long = sorted((a, b), key=len)
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))
    apart = [i for i in range(len(a)) if a[i] != b[i]] if len(a) == len(b) else []
    return len(apart) == 1 or (len(apart) == 2 and apart[1] == apart[0] + 1 and a[apart[0]] == b[apart[1]] and a[apart[1]] == b[apart[0]])


def test_names_one_error_apart(spark):
    pick = random.Random(8)
    names = {"".join(pick.choices("aab ", k=pick.randrange(0, 5))) for _ in range(150)}
    names |= {"Ável", "Avel", "Avle", "🙂a", "a🙂", "a", "", "x" * 300, "x" * 299, "x" * 150 + "y" + "x" * 149}
    rows = [(n, i, k) for i, n in enumerate(sorted(names)) for k in range(1 + i % 3)] + [(None, 1, 1)]
    counts = name_counts(spark.createDataFrame([*rows, *rows[:9]], "name string, file_id int, record_index int"))
    times = {n: 1 + i % 3 for i, n in enumerate(sorted(names))}
    found = sorted(tuple(r) for r in names_one_error_apart(counts).collect())
    assert found == [(a, b, times[a], times[b]) for a, b in itertools.combinations(sorted(names), 2) if one_error(a, b)]


def at(seconds: float) -> dt.datetime:
    return dt.datetime(2026, 9, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=seconds)


def test_loads_that_meet_do_not_overlap(spark):
    rows = [(0, 3600), (3600, 7200), (3600, 3600), (20, 10), (1800, 3599), (10_000, 30_000), (50_000, None), (10_001, None)]
    log = spark.createDataFrame([(at(s), None if e is None else at(e)) for s, e in rows], "started_at timestamp, finished_at timestamp")
    found = {(r.hour.timestamp() - at(0).timestamp()) / 3600: (r.most_running, r.reached_at and r.reached_at.timestamp() - at(0).timestamp(), r.unfinished) for r in load_overlap(log).collect()}
    assert found == {0: (2, 1800, 0), 1: (1, 3600, 0), 2: (1, 10_000, 1), **{h: (1, 3600 * h, 0) for h in range(3, 9)}, 13: (0, None, 1)}


def test_no_loads(spark):
    assert load_overlap(spark.createDataFrame([], "started_at timestamp, finished_at timestamp")).count() == 0


def test_files_with_equal_records(spark):
    contents = {1: ["a", "b"], 2: ["b", "a"], 3: ["a", "b", "b"], 4: ["a", None], 5: ["a", ""], 6: [None, "a"], 7: [], 8: ["a", "b"]}
    landed = spark.createDataFrame([(f, "p" if f in (1, 2) else f"p{f}", "other" if f == 8 else "person") for f in contents], "file_id long, path string, subject string")
    rows = [(f, i, v, float("nan")) for f, values in contents.items() for i, v in enumerate(values)]
    people = spark.createDataFrame([*rows, *rows[:3]], "file_id long, record_index int, name string, score double")
    found = sorted(map(tuple, same_content_files(landed, {"person": people, "other": people}).collect()))
    assert found == [(1, "p", 1, 2, 2, 1), (2, "p", 1, 2, 2, 1), (4, "p4", 4, 2, 2, 2), (6, "p6", 4, 2, 2, 2)]


def test_alarms_are_raised_once_across_restarts(spark, tmp_path):
    hour = 3600
    files = [("a", 0), ("b", 0), ("b", 20), ("b", 44), ("a", 44 + 1 / hour), ("b", 60), ("b", 90), ("b", 100), ("a", 101), ("b", 101), ("b", 140)]
    folder, results = tmp_path / "landed", []
    for start in range(0, len(files), 3):
        rows = [(s, at(h * hour)) for s, h in files[start : start + 3]]
        spark.createDataFrame(rows, "subject string, landed_at timestamp").coalesce(1).write.mode("append").parquet(str(folder))
        stream = folder_stream(spark, str(folder), "subject string, landed_at timestamp")
        found = missing_delivery_alarms(spark, stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
        results.append(sorted((r.subject, round((r.last_landed_at.timestamp() - at(0).timestamp()) / hour, 3), (r.alarm_at - r.last_landed_at).days) for r in found.collect()))
    assert results[1] == [("a", 0.0, 1)]
    assert results[-1] == [("a", 0.0, 1), ("a", 44.0, 1), ("a", 101.0, 1), ("b", 60.0, 1), ("b", 101.0, 1)]
