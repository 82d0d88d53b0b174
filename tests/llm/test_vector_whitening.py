"""Whitening against numpy on the same rows.  All vectors are made up for the tests."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from ingestflow.llm import vector_whitening
from ingestflow.llm.vector_whitening import grid_vectors, whitened_components

SCHEMA = "vec_id long, embedding array<float>, n int, x string"


def components(spark, vectors):
    rows = spark.createDataFrame([(i, v, 1, "x") for i, v in enumerate(vectors)], SCHEMA)
    return whitened_components(grid_vectors(rows, "vec_id", "embedding"), 5).collect()


@pytest.mark.parametrize("block", [4096, 16])
def test_whitened_rows_match_numpy(spark, block, monkeypatch):
    monkeypatch.setattr(vector_whitening, "BLOCK_ROWS", block)
    pick = np.random.default_rng(1)
    made = (pick.normal(size=(300, 8)) * np.arange(1, 9)).astype("f4")
    made[:, 2] = 0.5
    odd = [None, [], [None] * 8, [math.nan] + [0.0] * 7, [math.inf] + [0.0] * 7, [1.0, 2.0]]
    found = components(spark, [*made.tolist(), *odd, made[0].tolist()])
    x = np.floor(np.vstack([made, made[:1]]).astype("f8") * 64).astype(int) + 1_000_000
    n, total = len(x), x.sum(axis=0)
    centred = (n * x - total) / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    expected = centred @ directions / np.sqrt(np.maximum(values, 1e-9))
    ids = [*range(300), 306]
    by_component = defaultdict(dict)
    for r in found:
        assert r["n"] == n and r["deviation"] == ((n * x[ids.index(r["vec_id"])] - total) ** 2).sum()
        assert r["identity_error"] < 1e-9 and abs(r["explained"] - values[r["component"] - 1] / values.sum()) < 1e-12
        by_component[r["component"]][r["vec_id"]] = r["whitened"]
    assert sorted(by_component) == [1, 2, 3, 4, 5]
    for k, column in by_component.items():
        got = np.array([column[i] for i in ids])
        assert min(np.abs(got - sign * expected[:, k - 1]).max() for sign in (1, -1)) < 1e-9


def test_nothing_to_whiten(spark):
    assert components(spark, []) == [] and components(spark, [None]) == [] and components(spark, [[1.0, 2.0]] * 3) == []
