"""Whitening of embeddings with distributed block matrices.

Entries become whole numbers on a fine grid, so their sums are exact in any
order of adding.  Centred rows form a block matrix; its transpose times itself
is the scatter matrix, which is decomposed on the driver, as its size is that of
one vector squared.  A product with the whitening matrix projects all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.operators.sequence import with_positions
from ingestflow.tables import read_table

SCALE = 64
OFFSET = 1_000_000
BLOCK_ROWS = 4096
BLOCKS_PER_TASK = 16
# Directions with less than this share of the largest variance are constant but for rounding.
LEAST_VARIANCE = 1e-10


@dataclass
class Whitening:
    """Whitened rows (id, x, whitened) and the figures of the fit, which all rows share."""

    rows: DataFrame
    n: int
    sums: list[int]
    explained: list[float]
    identity_error: float


def grid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """id and x, the entries as ``floor(64 * entry) + 1000000``, of all usable vectors.

    Vectors that are NULL or empty, hold a NULL, NaN or infinite entry, or have
    another length than most take no part.
    """
    usable = F.size(vector_col) > 0
    finite = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = df.where(F.col(vector_col).isNotNull() & usable & F.coalesce(finite, F.lit(False)))
    lengths = rows.groupBy(F.size(vector_col).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).limit(1)
    length = lengths.first()
    x = F.transform(vector_col, lambda c: F.floor(c.cast("double") * SCALE).cast("long") + OFFSET)
    return rows.where(F.size(vector_col) == (length["length"] if length else 0)).select(F.col(id_col).alias("id"), x.alias("x"))


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of ``matrix`` times itself; its blocks are dealt to many tasks, each adding up its own part."""
    splits = -(-matrix.numRowBlocks // BLOCKS_PER_TASK)
    turned = matrix.transpose()._java_matrix_wrapper
    product = turned.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """Rows of (id, x) projected on their first principal components, each scaled to variance 1.

    Components come by falling variance; those without any are left out, so
    constant dimensions do no harm.  None if there are no rows or all are equal.
    Rows with equal or NULL ids stay rows of their own.
    """
    spark = vectors.sparkSession
    rows = with_positions(vectors, ["id"])
    n = rows.count()
    if not n:
        return None
    totals = rows.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("sum")).collect()
    sums = [r["sum"] for r in sorted(totals)]
    # n * x - sum is a whole number, so centring loses nothing before the one division.
    exact = F.zip_with("x", F.lit(sums), lambda x, s: (x * n - s).cast("double") / n)
    centred = rows.select(F.col("_position").alias("index"), array_to_vector(exact).alias("vector"))
    indexed = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, len(sums))
    matrix = indexed.toBlockMatrix(BLOCK_ROWS, len(sums))
    variances, directions = np.linalg.eigh(_scatter(matrix) / n)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > LEAST_VARIANCE * max(variances[-1], 0)]
    if not len(order):
        return None
    scaled = directions[:, order] / np.sqrt(variances[order])
    block = ((0, 0), Matrices.dense(*scaled.shape, scaled.ravel(order="F")))
    whitened = matrix.multiply(BlockMatrix(spark.sparkContext.parallelize([block], 1), *scaled.shape))
    # The centred rows add up to zero, and so do their projections.
    error = np.abs(_scatter(whitened) / n - np.eye(len(order))).max()
    projected = callMLlibFunc("getIndexedRows", whitened.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    found = projected.toDF("_position", "vector").select("_position", vector_to_array("vector").alias("whitened"))
    return Whitening(
        rows.join(found, "_position").select("id", "x", "whitened"),
        n,
        sums,
        (variances[order] / variances.sum()).tolist(),
        float(error),
    )


def whitened_components(vectors: DataFrame, components: int = 32) -> DataFrame:
    """One row per vector and component: vec_id, component, n, deviation, whitened, explained and identity_error.

    ``deviation`` is the exact sum of ``(n * x - sum)`` squared over all dimensions; one
    too large for a long fails the job in Spark's ANSI mode.
    """
    fit = whiten(vectors, components)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if fit is None:
        return vectors.sparkSession.createDataFrame([], schema)
    apart = F.zip_with("x", F.lit(fit.sums), lambda x, s: x * fit.n - s)
    deviation = F.aggregate(apart, F.lit(0).cast("long"), lambda total, d: total + d * d)
    rows = fit.rows.select(F.col("id").alias("vec_id"), deviation.alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fit.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(F.lit(fit.explained), F.col("at")).alias("explained"),
        F.lit(fit.identity_error).alias("identity_error"),
    )


def embedding_components(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their first 32 principal components, whitened."""
    return whitened_components(grid_vectors(read_table(spark, root, "embeddings"), "vec_id", "embedding"))
