"""Removal of lines that many sites share.

A HyperLogLog sketch per line hash estimates on how many distinct sites the
line stands.  Sketches merge by aggregation, so a line of every site needs no
large group.  Lines whose estimate is near the threshold are counted exactly.
A spread line stays where it occurs first and goes everywhere else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.tables import read_table

SKETCH_BITS = 10
NEAR = 2.0
LONG_WORDS = 50
# A line is common if it makes up a thousandth of all lines or more, so there are at most a thousand.
COMMON = 1000


def spread_lines(lines: DataFrame) -> DataFrame:
    """The lines (h1, h2) that stand on ``min_sites`` distinct sites or more, with their sites, copies and first place.

    ``lines`` has h1, h2 (hashes of the line), site, place and min_sites, which is the same wherever a line stands.
    """
    sketched = lines.groupBy("h1", "h2").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("sites"),
        F.min("place").alias("first"),
        F.count("*").alias("copies"),
        F.min("min_sites").alias("min_sites"),
    ).where(F.col("sites") * NEAR > F.col("min_sites")).checkpoint()
    near = sketched.where(F.col("sites") < F.col("min_sites") * NEAR)
    exact = (
        lines.join(near.select("h1", "h2"), ["h1", "h2"], "left_semi")
        .select("h1", "h2", "site")
        .distinct()
        .groupBy("h1", "h2")
        .agg(F.count("*").alias("sites"))
    )
    return (
        sketched.where(F.col("sites") >= F.col("min_sites") * NEAR)
        .select("h1", "h2", "first", "sites", "copies")
        .unionByName(near.drop("sites").join(exact, ["h1", "h2"]).where("sites >= min_sites").select("h1", "h2", "first", "sites", "copies"))
    )


def with_spread(lines: DataFrame, spread: DataFrame) -> DataFrame:
    """``lines`` with first and sites of those in ``spread``, else NULL.

    Common lines are looked up in a broadcast and then go through the join of the
    others under keys of their own, so they gather in no task.
    """
    spread = spread.checkpoint()
    common = F.col("copies") * COMMON >= lines.count()
    few = spread.where(common).select("h1", "h2", F.struct("first", "sites").alias("common"))
    known = lines.join(F.broadcast(few), ["h1", "h2"], "left")
    found = F.col("common").isNotNull()
    spaced = known.withColumn("h1", F.when(found, F.xxhash64("id", "at")).otherwise(F.col("h1"))).withColumn("h2", F.when(~found, F.col("h2")))
    joined = spaced.join(spread.where(~common).select("h1", "h2", F.struct("first", "sites").alias("rare")), ["h1", "h2"], "left")
    return joined.withColumn("spread", F.coalesce("common", "rare")).select("id", "key", "at", "length", "place", "blank", "spread.*")


def drop_spread_lines(
    df: DataFrame,
    min_sites: int = 3,
    min_sites_long: int = 2,
    least_own: float = 0.05,
    id_col: str = "doc_id",
    text_col: str = "text",
    site_col: str = "source",
) -> DataFrame:
    """``df`` without lines that stand on ``min_sites`` sites or more, with n_lines and n_removed.

    A line of more than 50 words is no chance match, and goes from ``min_sites_long`` sites on.
    The first occurrence (smallest id, then position) of each line stays.  A
    text that would keep less than ``least_own`` of its characters is itself a
    copy rather than a page with boilerplate: it keeps its long lines of fewer
    than ``min_sites`` sites, and if that is not enough, it stays whole.  All
    others lose their spread lines, however many those are; with a ``least_own``
    of 0, copies do too.  Lines end at
    a newline; blank lines always stay.  NULL texts stay NULL with 0 lines; a
    NULL site counts as one site; a NULL id sorts last.  Every row gives one
    row; columns named like the two new ones are replaced.
    """
    kept = [c for c in df.columns if c not in ("n_lines", "n_removed")]
    key = F.xxhash64(F.col(text_col), F.lit("whole text"))
    broken = df.select(
        F.col(id_col).alias("id"), key.alias("key"), F.xxhash64(site_col).alias("site"), F.posexplode(F.split(text_col, "\n")).alias("at", "line")
    )
    # Counting words is costly, and only lines of more than twice as many characters can have so many.
    long = (F.char_length("line") > 2 * LONG_WORDS) & (F.size(F.split("line", " +")) > LONG_WORDS)
    lines = broken.select(
        "id",
        "key",
        "at",
        "site",
        F.char_length("line").alias("length"),
        F.xxhash64("line").alias("h1"),
        F.hash("line").alias("h2"),
        F.struct(F.col("id").isNull().alias("no_id"), "id", "at").alias("place"),
        (F.trim("line") == "").alias("blank"),
        F.when(long, min_sites_long).otherwise(min_sites).alias("min_sites"),
    ).checkpoint()
    gone = F.col("first").isNotNull() & (F.col("place") != F.col("first"))
    wide = gone & (F.col("sites") >= min_sites)

    def removal(which: Column) -> Column:
        """Positions of the lines, or NULL if next to nothing else is in the text."""
        length = F.when(F.col("blank"), 0).otherwise(F.col("length"))
        own = F.sum(F.when(which, 0).otherwise(length))
        return F.when(own >= least_own * F.sum(length), F.array_sort(F.collect_set(F.when(which, F.col("at")))))

    counted = (
        with_spread(lines, spread_lines(lines.where("not blank")))
        .groupBy("id", "key")
        .agg(F.coalesce(removal(gone), removal(wide)).alias("gone"))
        .where(F.size("gone") > 0)
    )
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(id_col).alias("id"), key.alias("key"))
    joined = rows.alias("r").join(counted.alias("c"), F.expr("r.id <=> c.id and r.key = c.key"), "left").select(
        "row", F.coalesce("gone", F.array().cast("array<int>")).alias("gone"), F.split(f"row.{text_col}", "\n").alias("lines")
    )
    # The runs of lines between removed ones, joined again: linear in the length of the text.
    n_gone = F.size("gone")
    runs = F.transform(
        F.sequence(F.lit(0), n_gone),
        lambda i: F.slice(
            F.col("lines"),
            F.when(i == 0, 1).otherwise(F.get("gone", i - 1) + 2),
            F.coalesce(F.get("gone", i), F.size("lines")) - F.when(i == 0, 0).otherwise(F.get("gone", i - 1) + 1),
        ),
    )
    text = F.when(n_gone == 0, F.col(f"row.{text_col}")).otherwise(F.array_join(F.flatten(runs), "\n"))
    return joined.select(
        *[text.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in kept],
        F.greatest(F.size("lines"), F.lit(0)).alias("n_lines"),
        n_gone.alias("n_removed"),
    )


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every document, copies included, without the lines that three sources share, or two if they are long, beyond their first place."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "source")
    return drop_spread_lines(docs, least_own=0.0).select("doc_id", "n_lines", "n_removed", "text")
