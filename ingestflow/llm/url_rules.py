"""Allow and block rules for URLs, matched through hash prefixes.

A URL is expanded into every host suffix and path prefix that a rule could
name.  Expressions and rules meet in an equi-join on four bytes of their
SHA-256 digests; full digests then confirm each meeting, and the longest rule
that fits decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.tables import read_table

PREFIX_CHARS = 8

DEFAULT_RULES = [
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
]


def url_host(url: Column) -> Column:
    """The text between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(df: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """``df`` with host, path, rule and verdict.

    ``rules`` has ``rule`` (host and path in one, as ``example.net/en/``) and
    ``verdict``.  A rule fits its host and all subdomains when the URL's path
    starts with the rule's path.  The longest rule wins; of equally long ones
    the longer host, then the later verdict in the alphabet (block over
    allow).  URLs that no rule fits have a NULL rule and the ``default``
    verdict; NULL URLs and those without ``://`` have an empty host and path.
    Columns of ``df`` named like the four new ones are replaced; every row,
    repeated ones too, gives one row.
    """
    parsed = rules.where("rule is not null").select(
        "rule",
        "verdict",
        F.substring_index("rule", "/", 1).alias("rule_host"),
        F.sha2("rule", 256).alias("digest"),
    )
    shape = parsed.select(
        F.size(F.split("rule_host", r"\.")).alias("labels"),
        (F.char_length("rule") - F.char_length("rule_host")).alias("length"),
    ).agg(F.max("labels").alias("labels"), F.collect_set("length").alias("lengths")).first()
    labels = F.split("_host", r"\.")
    count = F.size(labels)
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(count, F.lit(shape["labels"] or 1))),
        lambda n: F.array_join(F.slice(labels, count - n + 1, n), "."),
    )
    lengths = F.filter(
        F.array(*[F.lit(n) for n in sorted(shape["lengths"])]).cast("array<int>"), lambda n: n <= F.char_length("_path")
    )
    expressions = F.flatten(
        F.transform(suffixes, lambda host: F.transform(lengths, lambda n: F.concat(host, F.substring(F.col("_path"), F.lit(1), n))))
    )
    kept = [c for c in df.columns if c not in ("host", "path", "rule", "verdict")]
    urls = df.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("_row"),
        url_host(F.col(url_col)).alias("_host"),
        url_path(F.col(url_col)).alias("_path"),
        F.monotonically_increasing_id().alias("_at"),
    ).checkpoint()  # Both uses below must see the same numbers, also after a lost executor.
    digests = urls.select("_at", F.explode(F.transform(expressions, lambda e: F.sha2(e, 256))).alias("_digest"))
    found = (
        digests.withColumn("_short", F.substring("_digest", 1, PREFIX_CHARS))
        .join(parsed.withColumn("_short", F.substring("digest", 1, PREFIX_CHARS)), "_short")
        .where(F.col("_digest") == F.col("digest"))
        .groupBy("_at")
        .agg(F.max(F.struct(F.char_length("rule"), F.char_length("rule_host"), "verdict", "rule")).alias("best"))
    )
    return urls.join(found, "_at", "left").select(
        "_row.*",
        F.col("_host").alias("host"),
        F.col("_path").alias("path"),
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The deciding rule and verdict for the URL of every page."""
    rules = spark.createDataFrame(DEFAULT_RULES, "rule string, verdict string")
    pages = read_table(spark, root, "pages").select("page_id", "url")
    return judge_urls(pages, rules).select("page_id", "host", "path", "rule", "verdict")
