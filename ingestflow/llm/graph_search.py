"""Nearest neighbours through robust-pruned directed graphs, one per shard.

Vectors are dealt into shards of bounded size.  In each, a graph grows in
batches: a greedy search over the graph so far proposes neighbours for the new
vectors, and relaxed distance pruning keeps those that lead in different
directions.  Queries walk every shard's graph with a beam, and the best of all
shards are merged.  One more coordinate makes all vectors of a shard equally
long, so that the nearest by distance have the largest inner product.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestflow.llm.vector_duplicates import matrix, usable
from ingestflow.tables import read_table

SHARD_ROWS = 8192
# From so many vectors on, shards grow with the square root of their number, as every query visits every shard.
GROWING_FROM = 1_000_000
QUERY_ROWS = 50_000
DEGREE = 32
BUILD_BEAM = 64
SEARCH_BEAM = 192
RELAXED = 1.2
_EXPANDED = 4


def beam_search(
    points: np.ndarray, graph: np.ndarray, start: int, queries: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray]:
    """Indices and squared distances of the ``beam`` nearest points found per query, nearest first (-1: none).

    All queries walk the graph together; each step opens the nearest unopened points of every beam.
    """
    n, b = len(points), len(queries)
    norms = np.einsum("ij,ij->i", points, points)
    own = np.einsum("ij,ij->i", queries, queries)
    rows = np.arange(b)[:, None]
    seen = np.zeros((b, n + 1), dtype=bool)
    seen[:, start] = seen[:, n] = True
    ids = np.full((b, beam), n)
    far = np.full((b, beam), np.inf, dtype=np.float32)
    opened = np.ones((b, beam), dtype=bool)
    ids[:, 0], opened[:, 0] = start, False
    far[:, 0] = own + norms[start] - 2 * (queries @ points[start])
    while True:
        pick = np.argsort(opened, axis=1, kind="stable")[:, :_EXPANDED]
        fresh = ~opened[rows, pick]
        live = np.flatnonzero(fresh.any(axis=1))
        if not len(live):
            return np.where(np.isfinite(far), ids, -1), far
        at = live[:, None]
        opened[at, pick[live]] = True
        near = np.where(fresh[live, :, None], graph[np.where(fresh[live], ids[at, pick[live]], 0)], n).reshape(len(live), -1)
        near = np.sort(near, axis=1)
        near[:, 1:][near[:, 1:] == near[:, :-1]] = n
        near = np.where(seen[at, near], n, near)
        seen[at, near] = True
        real = near < n
        safe = np.where(real, near, 0)
        d = own[live, None] + norms[safe] - 2 * np.matmul(points[safe], queries[live, :, None])[:, :, 0]
        all_ids = np.concatenate((ids[live], near), axis=1)
        all_far = np.concatenate((far[live], np.where(real, d, np.inf)), axis=1)
        all_opened = np.concatenate((opened[live], ~real), axis=1)
        best = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        here = np.arange(len(live))[:, None]
        ids[live], far[live], opened[live] = all_ids[here, best], all_far[here, best], all_opened[here, best]


def prune(points: np.ndarray, near: np.ndarray, far: np.ndarray, degree: int) -> np.ndarray:
    """Up to ``degree`` diverse neighbours per row of candidates (-1: none), with squared distances ``far``.

    The nearest candidate is kept in turn, and those that it is nearer to, by the relaxed measure, go.
    """
    alive = np.where(near >= 0, far, np.inf)
    rows = np.arange(len(near))
    candidates = points[np.maximum(near, 0)]
    norms = np.einsum("bcd,bcd->bc", candidates, candidates)
    out = np.full((len(near), degree), -1)
    for k in range(degree):
        best = alive.argmin(axis=1)
        some = np.isfinite(alive[rows, best])
        if not some.any():
            break
        out[some, k] = near[some, best[some]]
        chosen = candidates[rows, best]
        between = norms + norms[rows, best][:, None] - 2 * np.matmul(candidates, chosen[:, :, None])[:, :, 0]
        alive[(RELAXED**2 * between <= far) & some[:, None]] = np.inf
        alive[rows, best] = np.inf
    return out


def build_graph(points: np.ndarray, degree: int = DEGREE, beam: int = BUILD_BEAM) -> np.ndarray:
    """Neighbours of every point (``len(points)``: none); point 0 is where searches start."""
    n = len(points)
    graph = np.full((n, degree), n)
    done = 1
    while done < n:
        batch = np.arange(done, min(n, done + min(max(16, done // 2), 512)))
        near, far = beam_search(points, graph, 0, points[batch], beam)
        chosen = prune(points, near, far, degree)
        graph[batch] = np.where(chosen < 0, n, chosen)
        # The way back: each chosen neighbour gains the new point, and is pruned again if it has too many.
        target, source = chosen[chosen >= 0], np.repeat(batch, (chosen >= 0).sum(axis=1))
        order = np.argsort(target, kind="stable")
        target, source = target[order], source[order]
        nodes, first, count = np.unique(target, return_index=True, return_counts=True)
        wide = np.full((len(nodes), degree + count.max(initial=0)), -1)
        wide[:, :degree] = np.where(graph[nodes] == n, -1, graph[nodes])
        group = np.repeat(np.arange(len(nodes)), count)
        wide[group, degree + np.arange(len(target)) - first[group]] = source
        for part in range(0, len(nodes), 512):
            own, some = nodes[part : part + 512], wide[part : part + 512]
            used = np.argsort(some < 0, axis=1, kind="stable")[:, : (some >= 0).sum(axis=1).max()]
            some = np.take_along_axis(some, used, axis=1)
            d = ((points[np.maximum(some, 0)] - points[own][:, None]) ** 2).sum(axis=2)
            full = (some >= 0).sum(axis=1) > degree
            kept = np.full((len(own), degree), -1)
            kept[:, : min(degree, some.shape[1])] = some[:, :degree]
            if full.any():
                kept[full] = prune(points, some[full], d[full], degree)
            graph[own] = np.where(kept < 0, n, kept)
        done = int(batch[-1]) + 1
    return graph


def _levelled(x: np.ndarray) -> np.ndarray:
    """Vectors as float32 with one more coordinate that makes all equally long."""
    squares = np.einsum("ij,ij->i", x, x)
    return np.concatenate((x, np.sqrt(np.maximum(0, squares.max() - squares))[:, None]), axis=1).astype(np.float32)


def _index(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("node")
    x = np.frombuffer(b"".join(pdf["vector"]), np.float64).reshape(len(pdf), -1)
    graph = build_graph(_levelled(x / max(np.abs(x).max(), 1e-300))).astype(np.int32)
    return pd.DataFrame(
        {"shard": pdf["shard"].iloc[:1], "nodes": [pdf["node"].to_numpy().tobytes()], "vectors": [x.tobytes()], "graph": [graph.tobytes()]}
    )


def _search(k: int):
    def search(index: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query_id": np.zeros(0, np.int64), "node": np.zeros(0, np.int64), "score": np.zeros(0)})
        if index.empty or queries.empty:
            return empty
        nodes = np.frombuffer(index["nodes"].iloc[0], np.int64)
        x = np.frombuffer(index["vectors"].iloc[0], np.float64).reshape(len(nodes), -1)
        graph = np.frombuffer(index["graph"].iloc[0], np.int32).reshape(len(nodes), -1)
        points = _levelled(x / max(np.abs(x).max(), 1e-300))
        found = [empty]
        for start in range(0, len(queries), 512):
            part = queries.iloc[start : start + 512]
            q = np.frombuffer(b"".join(part["vector"]), np.float64).reshape(len(part), -1)
            flat = np.concatenate((q / np.linalg.norm(q, axis=1, keepdims=True), np.zeros((len(q), 1))), axis=1)
            near, _ = beam_search(points, graph, 0, flat.astype(np.float32), max(SEARCH_BEAM, 2 * k))
            row, column = np.nonzero(near >= 0)
            at = near[row, column]
            score = np.einsum("ij,ij->i", q[row], x[at])
            order = np.lexsort((nodes[at], -score, row))
            row, at, score = row[order], at[order], score[order]
            rank = np.arange(len(row)) - np.searchsorted(row, row)
            top = rank < k
            found.append(pd.DataFrame({"query_id": part["query_id"].to_numpy()[row[top]], "node": nodes[at[top]], "score": score[top]}))
        return pd.concat(found)

    return search


def _packed(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [v.tobytes() for v in matrix(batch.column(1), dims)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["id", "vector"])


def shard_count(vectors: int) -> int:
    """Into how many shards to deal ``vectors`` points."""
    rows = SHARD_ROWS * max(1.0, (vectors / GROWING_FROM) ** 0.5)
    return max(1, math.ceil(vectors / rows))


def nearest_neighbours(
    df: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """query_id, rank, ``id_col`` and score: the ``k`` rows of largest inner product found per query row.

    Queries are the rows of ``df`` where ``is_query`` holds, searched against
    all rows but themselves; ties go to the smaller id, and a query with fewer candidates
    gets all that are found.  Scores are inner products in double precision.  Vectors that are NULL,
    empty, zero or hold NULL or non-finite components take no part; shorter
    ones count as padded with zeros.  Equal vectors are one point of the graph.
    A repeated id is one row per distinct vector.  Other columns are not read.
    """
    good = df.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), is_query.alias("asks")
    )
    rows = good.withColumn("digest", F.sha2(F.to_json(F.struct("vector")), 256))
    # A query needs no more than the k smallest other ids of equal vectors.
    copies = (
        rows.select("id", "digest")
        .withColumn("turn", F.row_number().over(Window.partitionBy("digest").orderBy("id")))
        .where(F.col("turn") <= k + 1)
        .groupBy("digest")
        .agg(F.min("id").alias("node"), F.collect_set("id").alias("ids"))
    )
    size = rows.agg(F.max(F.size("vector")), F.approx_count_distinct("digest"), F.count(F.when(F.col("asks"), 1))).first()
    dims, shards, parts = size[0] or 1, shard_count(size[1]), max(1, -(-size[2] // QUERY_ROWS))
    points = rows.groupBy("digest").agg(F.min("id").alias("id"), F.first("vector").alias("vector")).select("id", "vector")

    def packed(some: DataFrame) -> DataFrame:
        return some.mapInArrow(lambda batches: _packed(batches, dims), "id long, vector binary")

    def every(n: int, name: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))).alias(name)

    indexes = (
        packed(points)
        .select(F.col("id").alias("node"), "vector", F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"))
        .groupBy("shard")
        .applyInPandas(_index, "shard long, nodes binary, vectors binary, graph binary")
        .checkpoint()
    )
    queries = packed(rows.where("asks").select("id", "vector")).select(F.col("id").alias("query_id"), "vector")
    asked = queries.select("*", F.pmod(F.xxhash64("query_id"), F.lit(parts)).alias("part"), every(shards, "shard"))
    found = (
        indexes.select("*", every(parts, "part"))
        .groupBy("shard", "part")
        .cogroup(asked.groupBy("shard", "part"))
        .applyInPandas(_search(k + 1), "query_id long, node long, score double")
    )
    ranked = found.join(copies.select("node", F.explode("ids").alias("id")), "node").where("id <> query_id")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return (
        ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")
    )


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest neighbours of every embedding whose id is divisible by 20."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)
