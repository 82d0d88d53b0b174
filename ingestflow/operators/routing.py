"""Routing rows to named outputs, and counting each route.

A route is a name and a boolean condition.  Routes are independent: a row goes
to every route whose condition holds, so it may reach none, one or several,
and no route is a fallback.  Routing is a projection plus ``explode``; it
needs no shuffle and stays in whole-stage code generation.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ingestflow.functions import signed_remainder

# The routes of the parity job: even when value % 2 = 0, odd when value % 2 = 1.
EVEN, ODD, UNROUTED = "even", "odd", "unrouted"
PARITY_COUNTERS = {EVEN: "even_numbers_count", ODD: "odd_numbers_count"}


def parity_routes(value: str = "value") -> dict[str, Column]:
    """``even`` and ``odd`` by the signed remainder; negative odd values match neither."""
    rem = signed_remainder(value, 2)
    return {EVEN: rem == 0, ODD: rem == 1}


def matched_tags(routes: Mapping[str, Column] | Column) -> Column:
    """The array of route names whose condition holds (NULL conditions do not); such an array is returned as it is."""
    if isinstance(routes, Column):
        return routes
    return F.array_compact(F.array(*[F.when(cond, F.lit(tag)) for tag, cond in routes.items()]))


def route(df: DataFrame, routes: Mapping[str, Column] | Column, tag: str = "tag") -> DataFrame:
    """One row per (input row, matching route), with the route name in ``tag``."""
    return df.select(F.explode(matched_tags(routes)).alias(tag), *[F.col(c) for c in df.columns])


def branch(routed: DataFrame, name: str, tag: str = "tag") -> DataFrame:
    """The rows of one named output of :func:`route`."""
    return routed.where(F.col(tag) == name).drop(tag)


def unrouted(df: DataFrame, routes: Mapping[str, Column] | Column) -> DataFrame:
    """Rows that reach no route."""
    return df.where(F.size(matched_tags(routes)) == 0)


def rule_routes(rules: DataFrame, value: str = "value") -> Column:
    """The tags of all enabled rules with ``value % divisor == remainder``, as an array for :func:`route`.

    A tag stands in it once for each of its rules that match.  The rules table
    is configuration: it becomes one literal, grouped by divisor, so routing
    needs no join and the expression does not grow with the number of rules.
    """
    rows = rules.where("enabled and tag is not null and remainder is not null").select("tag", "divisor", "remainder").collect()
    by_divisor: dict[int, dict[int, list[str]]] = {}
    for r in rows:
        if r["divisor"] == 0:
            raise ValueError(f"route {r['tag']} has divisor 0")
        if r["divisor"] is not None:
            by_divisor.setdefault(r["divisor"], {}).setdefault(r["remainder"], []).append(r["tag"])
    text = json.dumps([{"divisor": d, "tags": tags} for d, tags in by_divisor.items()])
    groups = F.from_json(F.lit(text), "array<struct<divisor: bigint, tags: map<string, array<string>>>>")
    none = F.array().cast("array<string>")
    return F.flatten(
        F.transform(groups, lambda g: F.coalesce(g["tags"][signed_remainder(value, g["divisor"]).cast("string")], none))
    )


def counter_columns(routes: Mapping[str, Column], names: Mapping[str, str] | None = None) -> dict[str, Column]:
    """One count per route, plus ``unrouted`` for rows that reach no route."""
    names = names or {}
    cols = {names.get(tag, tag): F.count_if(F.coalesce(cond, F.lit(False))) for tag, cond in routes.items()}
    cols[UNROUTED] = F.count_if(F.size(matched_tags(routes)) == 0)
    return cols


def observe_counters(
    df: DataFrame, routes: Mapping[str, Column], names: Mapping[str, str] | None = None
) -> tuple[DataFrame, Observation]:
    """Count every route while the rows pass, without an extra job.

    Read the counts with ``observation.get`` after an action on the returned
    DataFrame.  Place this before anything that drops rows so unrouted rows
    are counted too.
    """
    obs = Observation("route_counters")
    cols = counter_columns(routes, names)
    return df.observe(obs, *[c.alias(n) for n, c in cols.items()]), obs


def counters_table(df: DataFrame, routes: Mapping[str, Column], names: Mapping[str, str] | None = None) -> DataFrame:
    """The route counts as rows ``(name, value, report)`` with ``report = name=value``.

    Every counter is present, zero included.  It is one global aggregation:
    each task counts its rows and only the partial counts are shuffled.
    """
    cols = counter_columns(routes, names)
    wide = df.agg(*[c.alias(f"c{i}") for i, c in enumerate(cols.values())])
    pairs = F.array(*[F.struct(F.lit(n).alias("name"), F.col(f"c{i}").cast("bigint").alias("value")) for i, n in enumerate(cols)])
    out = wide.select(F.inline(pairs))
    return out.withColumn("report", F.concat(F.col("name"), F.lit("="), F.col("value").cast("string")))


def report_lines(counts: Mapping[str, int]) -> list[str]:
    """Counters as ``name=value`` lines."""
    return [f"{k}={v}" for k, v in counts.items()]


def report_counters(spark: SparkSession, counts: Mapping[str, int], path: str) -> None:
    """Keep a job's counters as rows ``(name, value)`` at ``path`` and log them as ``name=value``."""
    spark.createDataFrame(list(counts.items()), "name string, value bigint").coalesce(1).write.parquet(path)
    for line in report_lines(counts):
        logging.getLogger("ingestflow").info(line)
