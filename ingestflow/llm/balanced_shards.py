"""Shards of nearly equal bytes that never split a group of equal texts.

Karmarkar-Karp differencing works on a bounded list of items: every group
larger than a small share of a shard is an item of its own, and all smaller
groups are dealt by hash into bundles, a fixed number per shard.  The partial
partitions with the largest spread are combined first, oppositely ordered, so
their differences cancel.
"""

from __future__ import annotations

import heapq
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestflow.tables import read_table

BUNDLES_PER_SHARD = 128
FINE_PER_COARSE = 16
ROWS_PER_RUN = 1_000_000


def difference_partition(sizes: dict[int, int], parts: int) -> dict[int, int]:
    """Deal the items of ``sizes`` (item -> size) into ``parts`` of nearly equal sums; item -> part.

    Each partial partition is a list of (sum, members), largest first, less its
    smallest sum.  Members are nested pairs, unpacked once at the end.
    """
    order = count()
    heap = []
    for item, size in sorted(sizes.items()):
        slots = [(size, item)] + [(0, None)] * (parts - 1)
        heap.append((-size, next(order), slots))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        joined = sorted(
            ((x + y, m if n is None else n if m is None else (m, n)) for (x, m), (y, n) in zip(a, reversed(b), strict=True)),
            key=lambda slot: -slot[0],
        )
        least = joined[-1][0]
        heapq.heappush(heap, (least - joined[0][0], next(order), [(s - least, m) for s, m in joined]))
    placed: dict[int, int] = {}
    for part, (_, members) in enumerate(heap[0][2] if heap else []):
        stack = [] if members is None else [members]
        while stack:
            top = stack.pop()
            if isinstance(top, tuple):
                stack.extend(top)
            else:
                placed[top] = part
    return placed


def _bundle(first: Column, second: Column, parts: int) -> Column:
    """A bundle number from two hashes: coarse bundles, and as many that are a sixteenth of their size."""
    bundles = parts * BUNDLES_PER_SHARD
    place = F.pmod(first, F.lit(bundles * (FINE_PER_COARSE + 1)))
    coarse = F.floor(place / FINE_PER_COARSE)
    return F.when(place < bundles * FINE_PER_COARSE, coarse).otherwise(place - bundles * (FINE_PER_COARSE - 1)).cast("long")


def shard_by_bytes(df: DataFrame, parts: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, size, text_crc32, shard and slot for every row of ``df``.

    A row's size is the UTF-8 bytes of its text plus 16.  A NULL text counts as
    the empty text, and rows with equal texts share a shard, so a group larger
    than a shard's share makes that shard larger.  Slots run from 0 without gaps
    in each shard.  Repeated rows and NULL ids keep a slot each; an empty table
    gives an empty result.  Other columns of ``df`` are not read.
    """
    spark = df.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = df.select(
        F.col(id_col).alias("id"),
        (F.octet_length(text).cast("long") + 16).alias("size"),
        F.crc32(text.cast("binary")).alias("crc"),
        F.xxhash64(text).alias("h1"),
        F.xxhash64(F.lit("second"), text).alias("h2"),
    ).checkpoint()
    groups = rows.groupBy("h1", "h2").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    total = rows.agg(F.sum("size")).first()[0] or 0
    large = total / (parts * BUNDLES_PER_SHARD)
    # Groups above the limit are fewer than parts * BUNDLES_PER_SHARD, as their sizes add up to the total.
    big = groups.where(F.col("bytes") > large).select("h1", "h2", "bytes", "rows").collect()
    offset = 2 * parts * BUNDLES_PER_SHARD
    big_items = spark.createDataFrame(
        [(r["h1"], r["h2"], offset + i) for i, r in enumerate(sorted(big))], "h1 long, h2 long, big long"
    )
    itemised = rows.join(F.broadcast(big_items), ["h1", "h2"], "left").select(
        "id", "size", "crc", F.coalesce("big", _bundle(F.col("h1"), F.col("h2"), parts)).alias("item")
    )
    items = itemised.groupBy("item").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()
    placed = difference_partition({r["item"]: r["bytes"] for r in items}, parts)
    runs, next_slot = [], [0] * parts
    for r in sorted(items):
        runs.append((r["item"], placed[r["item"]], -(-r["rows"] // ROWS_PER_RUN)))
    shards = F.broadcast(spark.createDataFrame(runs, "item long, shard int, runs long"))
    dealt = itemised.join(shards, "item").withColumn("run", F.pmod(F.xxhash64("id", "crc"), F.col("runs")))
    lengths = dealt.groupBy("shard", "item", "run").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("item", "run").rowsBetween(Window.unboundedPreceding, -1)
    starts = lengths.select("item", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("item", "run").orderBy("id", "crc")
    return (
        dealt.withColumn("place", F.row_number().over(within) - 1)
        .join(starts, ["item", "run"])
        .select(
            F.col("id").alias(id_col),
            "size",
            F.col("crc").alias("text_crc32"),
            "shard",
            (F.col("start") + F.col("place")).cast("long").alias("slot"),
        )
    )


def document_shards(spark: SparkSession, root: str, parts: int = 40) -> DataFrame:
    """Every document's shard among ``parts`` and its slot there; shard sizes in bytes are nearly equal."""
    return shard_by_bytes(read_table(spark, root, "documents"), parts).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
