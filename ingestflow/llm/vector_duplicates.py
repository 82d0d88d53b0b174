"""Near-duplicate embeddings through binary codes of randomly rotated vectors.

Each distinct vector is rotated at random and stored as the signs of its
coordinates with a correction factor, the inner product of the signs and the
vector.  Code and factor give an unbiased estimate of the cosine to any other
vector, and a bound on its error; only pairs that may reach the threshold by
that bound are computed exactly.  Vectors meet in buckets keyed by some of the
sign bits, in enough tables that a pair at the threshold misses all of them
once in ten thousand.  Large buckets are compared in blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.llm.blocks import block_pairs, blocked, forest
from ingestflow.llm.components import connected_components
from ingestflow.tables import read_table

BUCKET_ROWS = 1024
BLOCK_ROWS = 2048
MISSED = 1e-4
# Standard deviations between an estimate and the end of its confidence interval.
CONFIDENCE = 4.5


def usable(vector: Column) -> Column:
    """True for vectors without NULL or non-finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    """The vectors as rows of a float64 matrix; shorter ones are padded with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == dims).all():
        return values.reshape(len(vectors), dims)
    out = np.zeros((len(vectors), dims))
    out[np.arange(dims) < lengths[:, None]] = values
    return out


def rotations(dims: int, n: int, seed: int) -> np.ndarray:
    """``n`` random orthogonal matrices."""
    random = np.random.RandomState(seed)
    return np.stack([np.linalg.qr(random.normal(size=(dims, dims)))[0] for _ in range(n)])


def _coded(batches: Iterator[pa.RecordBatch], dims: int, bits: int, tables: int, seed: int) -> Iterator[pa.RecordBatch]:
    turn = rotations(dims, -(-bits * tables // dims), seed)
    weights = 1 << np.arange(bits, dtype=np.int64)
    for batch in batches:
        x = matrix(batch.column(2), dims)
        # Scaled by the largest component first, so that no square overflows or vanishes.
        x /= np.abs(x).max(axis=1, keepdims=True, initial=0)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        signs = np.concatenate([x @ r > 0 for r in turn], axis=1)
        factor = np.abs(x @ turn[0]).sum(axis=1) / math.sqrt(dims)
        keys = signs[:, : bits * tables].reshape(len(x), tables, bits) @ weights
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                batch.column(1),
                pa.array([v.tobytes() for v in x], pa.binary()),
                pa.array([c.tobytes() for c in np.packbits(signs[:, :dims], axis=1)], pa.binary()),
                pa.array(factor),
                pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, tables), pa.int32()), pa.array(keys.reshape(-1))),
            ],
            names=["node", "copies", "unit", "code", "factor", "keys"],
        )


def _compare(dims: int, threshold: float, seed: int):
    def links(pdf: pd.DataFrame) -> pd.DataFrame:
        turn = rotations(dims, 1, seed)[0]
        table = int(pdf["table"].iloc[0])
        left = int(pdf["left"].iloc[0])
        x = np.frombuffer(b"".join(pdf["unit"]), dtype=np.float64).reshape(len(pdf), dims)
        code = np.frombuffer(b"".join(pdf["code"]), dtype=np.uint8).reshape(len(pdf), -1)
        signs = (np.unpackbits(code, axis=1)[:, :dims].astype(np.float32) * 2 - 1) / np.float32(math.sqrt(dims))
        factor = pdf["factor"].to_numpy()
        slack = CONFIDENCE * np.sqrt(np.maximum(0, 1 - factor**2)) / factor / math.sqrt(max(1, dims - 1))
        estimate = (signs @ (x @ turn).astype(np.float32).T) / factor[:, None].astype(np.float32)
        a, b = np.nonzero(estimate >= (threshold - slack)[:, None])
        block = pdf["block"].to_numpy()
        # Pairs inside one block belong to the task of that block alone.
        fresh = (a != b) & ((block[a] != block[b]) | (left == int(pdf["right"].iloc[0])))
        keys = np.stack(pdf["keys"].to_numpy())
        a, b = a[fresh], b[fresh]
        near = np.zeros((len(pdf), len(pdf)), dtype=bool)
        for start in range(0, len(a), 1 << 17):
            p, q = a[start : start + (1 << 17)], b[start : start + (1 << 17)]
            close = np.einsum("ij,ij->i", x[p], x[q]) >= threshold
            p, q = p[close], q[close]
            # A pair counts in the first table where it meets.
            first = ~(keys[p, :table] == keys[q, :table]).any(axis=1)
            near[p[first], q[first]] = near[q[first], p[first]] = True
        node = pdf["node"].to_numpy()
        tied = near.any(axis=1)
        degree = near @ pdf["copies"].to_numpy().astype(np.float64)
        root = dict(zip(*forest(node[tied], near[np.ix_(tied, tied)]), strict=True))
        return pd.DataFrame(
            {"node": node[tied], "links": degree[tied].astype(np.int64), "root": [root.get(n, n) for n in node[tied]]}
        )

    return links


def near_duplicate_vectors(
    df: DataFrame, threshold: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 7
) -> DataFrame:
    """``id_col``, n_links, component_id and kept for every row of ``df``.

    Rows are linked if their cosine in double precision is ``threshold`` or
    more.  n_links counts the other rows linked directly, copies included;
    component_id is the smallest id reachable.  Vectors that are NULL, empty, zero or hold NULL or non-finite components
    have no links; shorter vectors count as padded with zeros.  Repeated rows
    are copies of each other.  Other columns of ``df`` are not read.
    """
    rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).withColumn("ok", usable(F.col("vector")))
    digest = F.when(F.col("ok"), F.sha2(F.to_json(F.struct("vector")), 256))
    rows = rows.withColumn("digest", digest)
    nodes = rows.where("ok and id is not null").groupBy("digest").agg(
        F.min("id").alias("node"), F.count("*").alias("copies"), F.first("vector").alias("vector")
    )
    size = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
    count, dims = size[0], size[1] or 1
    agree = 1 - math.acos(threshold) / math.pi
    bits = max(1, math.ceil(math.log2(max(1, count) / BUCKET_ROWS)))
    tables = math.ceil(math.log(MISSED) / math.log(1 - agree**bits))
    coded = nodes.select("node", "copies", "vector").mapInArrow(
        lambda batches: _coded(batches, dims, bits, tables, seed),
        "node long, copies long, unit binary, code binary, factor double, keys array<long>",
    ).checkpoint()
    met = blocked(coded.select("node", F.posexplode("keys").alias("table", "key")), ["table", "key"], "node", BLOCK_ROWS)
    found = (
        block_pairs(met)
        .join(coded, "node")
        .groupBy("table", "key", "left", "right")
        .applyInPandas(_compare(dims, threshold, seed), "node long, links long, root long")
        .checkpoint()
    )
    degrees = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    named = (
        nodes.select("digest", "node", "copies")
        .join(degrees, "node", "left")
        .join(groups, "node", "left")
        .select(
            "digest",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component"),
        )
    )
    component = F.coalesce("component", "id")
    return rows.select("id", "digest").join(named, "digest", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def embedding_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of all embeddings whose cosine is 0.95 or more."""
    return near_duplicate_vectors(read_table(spark, root, "embeddings").select("vec_id", "embedding"))
