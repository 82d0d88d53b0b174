"""Monitoring jobs without reference SQL: brute force in Python, and sketch error bounds."""

from __future__ import annotations

import unicodedata
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from ingestflow.plans import monitoring


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def test_name_variants(spark, folder):
    groups = defaultdict(lambda: [set(), 0])
    for r in table(folder, "person_records"):
        if r["name"] is None:
            continue
        key = unicodedata.normalize("NFC", r["name"].strip()).casefold()
        if key:
            groups[key][0].add(r["name"])
            groups[key][1] += 1
    want = {(k, len(v[0]), v[1]) for k, v in groups.items() if len(v[0]) >= 2}
    assert {tuple(r) for r in monitoring.name_variants_job(spark, folder).collect()} == want


def exact_by_date(folder):
    dates = {f["file_id"]: f["batch_date"] for f in table(folder, "landed_files")}
    names, sizes = defaultdict(set), defaultdict(list)
    for r in table(folder, "person_records"):
        d = dates.get(r["file_id"])
        if d is None:
            continue
        if r["name"] is not None:
            names[d].add(r["name"])
        if r["body"] is not None:
            sizes[d].append(len(r["body"]))
    return names, sizes


def test_approx_distinct_names_within_bounds(spark, folder):
    names, _ = exact_by_date(folder)
    got = {r.batch_date: r.distinct_names for r in monitoring.approx_distinct_names_job(spark, folder).collect()}
    assert set(got) == set(names)
    for d, est in got.items():
        assert abs(est - len(names[d])) <= 0.06 * len(names[d])


def test_approx_quantiles_rank_error(spark, folder):
    _, sizes = exact_by_date(folder)
    got = {r.batch_date: (r.p50_bytes, r.p99_bytes) for r in monitoring.approx_body_quantiles_job(spark, folder).collect()}
    assert set(got) == set(sizes)
    for d, (p50, p99) in got.items():
        s = sorted(sizes[d])
        n = len(s)
        for q, v in ((0.5, p50), (0.99, p99)):
            lo = sum(1 for x in s if x < v)
            hi = sum(1 for x in s if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_names_ranks_with_ties(spark):
    # Made-up records for the test: counts 3, 2, 2, 1 give ranks 1, 2, 2, 4.
    rows = [(1, i, n) for i, n in enumerate(["a", "a", "a", "b", "b", "c", "c", "d"])] + [(1, 0, "a")]
    df = spark.createDataFrame(rows, "file_id bigint, record_index int, name string")
    assert {tuple(r) for r in monitoring.top_names(df, 2).collect()} == {("a", 3, 1), ("b", 2, 2), ("c", 2, 2)}
    assert {tuple(r) for r in monitoring.top_names(df, 4).collect()} == {("a", 3, 1), ("b", 2, 2), ("c", 2, 2), ("d", 1, 4)}


def test_load_latency(spark, folder):
    ok = {}
    for e in table(folder, "load_log"):
        if e["status"] == "succeeded" and e["finished_at"] is not None:
            ok[e["file_id"]] = min(ok.get(e["file_id"], e["finished_at"]), e["finished_at"])
    per_date = defaultdict(list)
    for f in table(folder, "landed_files"):
        done = ok.get(f["file_id"])
        per_date[f["batch_date"]].append(None if done is None else (done - f["landed_at"]).total_seconds() / 3600)
    got = {r.batch_date: r for r in monitoring.load_latency_job(spark, folder).collect()}
    assert set(got) == set(per_date)
    for d, hours in per_date.items():
        r = got[d]
        loaded = sorted(h for h in hours if h is not None)
        assert (r.files, r.loaded, r.unloaded) == (len(hours), len(loaded), len(hours) - len(loaded))
        if not loaded:
            assert r.p50_hours is None and r.max_hours is None
            continue
        assert abs(r.max_hours - loaded[-1]) < 1e-6
        assert any(abs(r.p50_hours - h) < 1e-6 for h in loaded)
        rank = sum(1 for h in loaded if h < r.p50_hours + 1e-9)
        assert abs(rank - 0.5 * len(loaded)) <= 1 + 0.0001 * len(loaded)
