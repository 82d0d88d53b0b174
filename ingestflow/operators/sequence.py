"""Each row's predecessor in a sort order, without a window over a hot group.

A window ``lag`` partitioned by a key sorts each key's rows in one task, so a
key holding a large share of the rows lands on one executor.  Here the rows
are range-partitioned and sorted globally, which spreads a large key over
many tasks; each row gets its consecutive position from per-partition row
counts (one small row per partition); and the predecessor is found with an
equi-join on position, a unique and evenly spread key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# monotonically_increasing_id keeps the partition index above bit 33.
_POSITION_BITS = 33


def with_positions(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` sorted by ``order`` with ``_position``, consecutive from 0 in that order."""
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), _POSITION_BITS)).alias("_in_part"),
    )
    counts = sorted((r["_part"], r["count"]) for r in tagged.groupBy("_part").count().collect())
    offsets, total = [], 0
    for part, n in counts:
        offsets += [F.lit(part), F.lit(total)]
        total += n
    start = F.create_map(*offsets)[F.col("_part")] if offsets else F.lit(0)
    return tagged.withColumn("_position", start + F.col("_in_part")).drop("_part", "_in_part")


def with_previous(df: DataFrame, group: str, order: list[str], carry: list[str], prefix: str = "previous_") -> DataFrame:
    """Each row with the ``carry`` columns of the row before it in ``order`` within the same ``group``.

    The first row of a group keeps NULLs.  ``order`` must start with ``group``
    and make the order total.
    """
    if order[0] != group:
        raise ValueError("the order must start with the group column")
    positioned = with_positions(df, order)
    before = positioned.select(
        (F.col("_position") + 1).alias("_next"), F.col(group).alias("_group"), *[F.col(c).alias(prefix + c) for c in carry]
    )
    joined = positioned.join(before, (F.col("_position") == F.col("_next")) & (F.col(group) == F.col("_group")), "left")
    return joined.drop("_position", "_next", "_group")
