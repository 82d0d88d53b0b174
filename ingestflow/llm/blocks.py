"""Comparing all members of a group in blocks of bounded size, and the links found in one block."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def blocked(df: DataFrame, keys: list[str], member: str, rows: int) -> DataFrame:
    """``df`` with the number of ``blocks`` of its group (``keys``) and its own ``block``, about ``rows`` members each."""
    counts = df.groupBy(*keys).agg(F.ceil(F.count("*") / rows).cast("int").alias("blocks"))
    return df.join(counts, keys).withColumn("block", F.pmod(F.xxhash64(member), F.col("blocks")).cast("int"))


def block_pairs(df: DataFrame) -> DataFrame:
    """Each row once for every pair of blocks (``left`` <= ``right``) that holds its block."""
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("_other")
    return df.select("*", other).select(
        "*", F.least("block", "_other").alias("left"), F.greatest("block", "_other").alias("right")
    ).drop("blocks", "_other")


def forest(nodes: np.ndarray, linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, smallest node linked to it directly or through others) for every node that has links."""
    label = np.arange(len(nodes))
    order = np.argsort(nodes, kind="stable")
    nodes, linked = nodes[order], linked[np.ix_(order, order)]
    while True:
        now = np.where(linked, label[None, :], len(nodes)).min(axis=1, initial=len(nodes))
        now = np.minimum(label, now)
        now = np.minimum(now, now[now])
        if (now == label).all():
            break
        label = now
    tied = label != np.arange(len(nodes))
    return nodes[tied], nodes[label[tied]]
