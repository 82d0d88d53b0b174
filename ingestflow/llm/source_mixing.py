"""Mixing sources to target weights, with exact word counts per source.

Every source is cut into blocks of documents by hash.  Its target number of
words fixes how many times all its blocks are drawn, and a permuted order of
the blocks fixes which are drawn once more; the last of them is cut to the
word.  A binary splitting tree then deals the drawn blocks to output shards:
each node sends a uniformly random half of its blocks left, so the number of
blocks per source in every subtree follows the multivariate hypergeometric
law.  Rows are shuffled within their shard by a hash order.

Everything is DataFrame operations; no source and no shard passes through one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestflow.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
LEAST_BLOCKS = 64
ROWS_PER_BLOCK = 100_000
BROADCAST_SOURCES = 100_000
# Texts of a shard are dealt to so many parts, which Spark spreads over as many tasks as a shuffle has.
PARTS_PER_SHARD = 4096


def source_targets(sizes: DataFrame, weights: list[int], share: float, least: float, most: float) -> DataFrame:
    """source, source_size, n_rows and target from rows of (source, size).

    Sources take the weights in turn, in code point order with NULL last.  Each
    gets ``least`` times its size; what is left of ``share`` times all sizes
    goes by weight, no source above ``most`` times its size, the excess
    reshared by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.pmod(turn, F.lit(len(weights))) + 1).cast("int"))
    ).withColumn("room", (most - least) * F.col("source_size"))
    # A source is full if pouring by weight up to its own level does not use up what there is to share.
    level = F.col("room") / F.col("weight")
    below = Window.orderBy(level, F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    above = Window.orderBy(level, F.col("source").asc_nulls_last()).rowsBetween(0, Window.unboundedFollowing)
    every = Window.partitionBy(F.lit(0))
    pour = F.sum((share - least) * F.col("source_size")).over(every)
    full = weighed.select(
        "*",
        pour.alias("pour"),
        (F.coalesce(F.sum("room").over(below), F.lit(0.0)) + level * F.sum("weight").over(above) <= pour).alias("is_full"),
    )
    rest = F.col("pour") - F.sum(F.when(F.col("is_full"), F.col("room")).otherwise(0.0)).over(every)
    open_weight = F.sum(F.when(F.col("is_full"), 0.0).otherwise(F.col("weight"))).over(every)
    extra = F.when(F.col("is_full"), F.col("room")).otherwise(F.col("weight") * rest / open_weight)
    return full.select("source", "source_size", "n_rows", (least * F.col("source_size") + extra).alias("target"))


def _split(draws: DataFrame, levels: int, seed: int) -> DataFrame:
    """``draws`` with ``shard``: ``levels`` times, a random half of each node's rows goes left."""
    dealt = draws.withColumn("shard", F.lit(0))
    for depth in range(levels):
        key = F.xxhash64(F.lit(seed + depth), "source", "block", "copy")
        node = Window.partitionBy("shard")
        place = F.row_number().over(node.orderBy(key, F.col("source").asc_nulls_last(), "block", "copy"))
        right = (2 * place > F.count("*").over(node) + F.pmod(F.col("shard"), F.lit(2))).cast("int")
        dealt = dealt.withColumn("shard", 2 * F.col("shard") + right)
    return dealt


def mix_sources(
    df: DataFrame,
    weights: list[int],
    share: float = 1.5,
    least: float = 0.0,
    most: float = 2.0,
    levels: int = 4,
    seed: int = 17,
) -> DataFrame:
    """``df`` (doc_id, source, size in words, more) with source_size, target, taken and copies.

    ``taken`` is the number of words the mix takes of the row, repeats counted;
    ``copies`` lists each draw as (shard, words, order), the words counted from
    the start of the text and ``order`` sorting a shard into its shuffled order.
    A row outside the mix has no copies.  The taken words of a source add up to
    its target, rounded down.  Reruns give the same mix.  A NULL source is a
    source of its own; repeated rows share one fate; an empty table gives an
    empty result; columns of ``df`` named like the four new ones are replaced.
    No row is drawn for more than ``most`` times its size, if ``most`` is a whole number.
    """
    added = ("source_size", "target", "taken", "copies")
    kept = [c for c in df.columns if c not in added]
    narrow = df.select("doc_id", "source", F.col("size").cast("long").alias("size"))
    targets = source_targets(narrow, weights, share, least, most).withColumn(
        "n_blocks", F.greatest(F.lit(LEAST_BLOCKS), F.ceil(F.col("n_rows") / ROWS_PER_BLOCK)).cast("long")
    ).checkpoint()
    known = F.broadcast(targets) if targets.count() <= BROADCAST_SOURCES else targets

    def in_blocks(rows: DataFrame) -> DataFrame:
        return rows.alias("r").join(known.alias("t"), F.expr("r.source <=> t.source")).select(
            "r.*", "t.source_size", "t.target", F.pmod(F.xxhash64(F.lit(seed), "r.doc_id"), "t.n_blocks").alias("block")
        )

    blocks = in_blocks(narrow).groupBy("source", "block", "source_size", "target").agg(F.sum("size").alias("block_size"))
    # How often the whole source is drawn, and the words still missing then.  One without words is drawn once if all others are.
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(int(least >= 1))
    order = Window.partitionBy("source").orderBy(F.xxhash64(F.lit(seed), "source", "block"), "block")
    before = F.coalesce(F.sum("block_size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    drawn = (
        blocks.withColumn("rounds", rounds.cast("long"))
        .withColumn("more", F.greatest(F.lit(0), F.floor(F.col("target") - F.col("rounds") * F.col("source_size")) - before))
        .select("source", "block", "rounds", F.least("more", "block_size").alias("more"), F.col("block_size"))
    )
    draws = drawn.select(
        "source", "block", "rounds", "more", F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.col("rounds") + 1))).alias("copy")
    ).where((F.col("copy") <= F.col("rounds")) | (F.col("more") > 0))
    places = (
        _split(draws, levels, seed)
        .groupBy("source", "block", "rounds", "more")
        .agg(F.array_sort(F.collect_list(F.struct("copy", "shard"))).alias("places"))
    )
    rows = in_blocks(df.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), "doc_id", "source", F.col("size").cast("long").alias("size")))
    placed = rows.alias("r").join(
        places.alias("p"), F.expr("r.source <=> p.source and r.block = p.block"), "left"
    ).select("r.*", F.coalesce("p.rounds", F.lit(0)).alias("rounds"), F.coalesce("p.more", F.lit(0)).alias("more"), "p.places")
    inside = Window.partitionBy("source", "block").orderBy(F.xxhash64(F.lit(seed + 1), "doc_id"), "doc_id", "size")
    earlier = F.coalesce(F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    part = F.greatest(F.lit(0), F.least(F.col("size"), F.col("more") - earlier))
    copies = F.transform(
        F.coalesce("places", F.array().cast("array<struct<copy:bigint,shard:int>>")),
        lambda p: F.struct(
            p["shard"].alias("shard"),
            F.when(p["copy"] <= F.col("rounds"), F.col("size")).otherwise(F.col("part")).alias("words"),
            F.xxhash64(F.lit(seed + 2), F.col("doc_id"), p["copy"]).alias("order"),
        ),
    )
    return placed.withColumn("part", part).select(
        "row.*",
        "source_size",
        "target",
        (F.col("rounds") * F.col("size") + F.col("part")).alias("taken"),
        F.filter(copies, lambda c: (c["words"] > 0) | (F.col("size") == 0)).alias("copies"),
    )


def word_count(text: str) -> F.Column:
    """Number of words (runs without ASCII white space) in a text column; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def draw_texts(mixed: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per copy in the mix, its text cut to the words taken, in shuffled order within each shard.

    Takes the result of :func:`mix_sources`; returns its columns with ``shard``
    in place of size, source_size, target, taken and copies.
    """
    rest = [c for c in mixed.columns if c not in ("size", "source_size", "target", "taken", "copies", text_col, "shard")]
    row = F.struct(*[F.col(f"`{c}`") for c in rest])
    copies = mixed.select(row.alias("row"), F.col(text_col).alias("text"), "size", F.explode("copies").alias("copy"))
    # Words keep the white space that follows them, so the cut text is a true prefix.
    pieces = F.split("text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    lead = F.when(F.col("text").rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    cut = F.array_join(F.slice(pieces, F.lit(1), (F.col("copy.words") + lead).cast("int")), "")
    text = F.when(F.col("copy.words") == F.col("size"), F.col("text")).otherwise(cut)
    return (
        copies.select("row", text.alias("text"), F.col("copy.shard").alias("shard"), F.col("copy.order").alias("order"))
        .repartition("shard", F.pmod("order", F.lit(PARTS_PER_SHARD)))
        .sortWithinPartitions("shard", "order")
        .select("row.*", F.col("text").alias(text_col), "shard")
    )


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes of every document, and the shard of each copy: weights 5, 2, 1 in turn, 150% of all words, each at most twice."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", word_count("text").alias("size")).checkpoint()
    return mix_sources(docs, [5, 2, 1]).select("doc_id", "size", "source_size", "target", "taken", "copies")
