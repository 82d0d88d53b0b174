"""Predecessors in a sort order, including a group that holds most of the rows."""

from __future__ import annotations

from ingestflow.operators.sequence import with_positions, with_previous


def test_positions_are_consecutive(spark):
    df = spark.range(0, 500).selectExpr("id % 7 AS g", "id").repartition(9)
    got = sorted((r._position, r.g, r.id) for r in with_positions(df, ["g", "id"]).collect())
    want = sorted(((g, i) for g, i in ((i % 7, i) for i in range(500))))
    assert [p for p, _, _ in got] == list(range(500))
    assert [(g, i) for _, g, i in got] == want


def test_previous_within_group_with_a_hot_group(spark):
    # Made-up rows for the test: group "hot" holds most of them.
    rows = [("hot", i) for i in range(300)] + [("a", 1), ("a", 5), ("b", 2)]
    df = spark.createDataFrame(rows, "g string, n int").repartition(6)
    out = {(r.g, r.n): r.previous_n for r in with_previous(df, "g", ["g", "n"], ["n"]).collect()}
    assert out[("hot", 0)] is None and all(out[("hot", i)] == i - 1 for i in range(1, 300))
    assert out[("a", 1)] is None and out[("a", 5)] == 1 and out[("b", 2)] is None
    assert len(out) == len(rows)
