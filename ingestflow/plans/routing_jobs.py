"""Routing, counting and tracing jobs over integer elements."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.functions import int_to_string, signed_remainder, utc_day
from ingestflow.operators.fanout import count_evaluations, shared
from ingestflow.operators.flatmap import flat_map, words
from ingestflow.operators.routing import (
    EVEN,
    ODD,
    PARITY_COUNTERS,
    UNROUTED,
    counters_table,
    matched_tags,
    observe_counters,
    parity_routes,
    report_counters,
    route,
    rule_routes,
)
from ingestflow.operators.trace import ALL_LABEL, EVEN_LABEL, ODD_LABEL, trace, trace_taps
from ingestflow.session import work_path
from ingestflow.sources.text import read_branches, read_lines_by_tag, write_branches, write_lines_by_tag
from ingestflow.tables import read_table


@dataclass
class RouteRun:
    """Lines read back from the text outputs, and the route counters of the pass."""

    lines: DataFrame
    counters: dict[str, int]


def parity_lines(elements: DataFrame) -> DataFrame:
    """``(tag, line)``: each element routed by parity, as plain decimal text."""
    return route(elements.select("value"), parity_routes("value")).select("tag", int_to_string("value").alias("line"))


def route_to_text(
    spark: SparkSession, elements: DataFrame, root: str | None = None, *, destinations: dict[str, str] | None = None
) -> RouteRun:
    """Split elements into even and odd text outputs and count each route.

    By default both outputs are written in one pass, one folder per tag under
    ``root``.  With ``destinations`` (tag to path) each tag goes to its own
    location; the routed input is then persisted so it is computed once for
    all the writes.  The counters are observed during the pass, so the input
    is read once; ``unrouted`` counts negative odd values and NULLs, which
    reach no output.
    """
    observed, obs = observe_counters(elements.select("value"), parity_routes("value"), PARITY_COUNTERS)
    lines = parity_lines(observed)
    if destinations:
        with shared(lines) as tagged:
            for tag, path in destinations.items():
                tagged.where(F.col("tag") == tag).select(F.col("line").alias("value")).write.text(path)
        back = read_branches(spark, destinations)
    else:
        root = root or work_path(spark, "route-text")
        write_lines_by_tag(lines, root)
        back = read_lines_by_tag(spark, root)
    counts = {k: int(v) for k, v in obs.get.items()}
    return RouteRun(back, counts)


def route_to_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Even and odd text outputs of the elements, read back as (tag, line); the route counters are stored beside them."""
    out = work_path(spark, "route-text")
    run = route_to_text(spark, read_table(spark, root, "elements"), out)
    report_counters(spark, run.counters, f"{out}-counters")
    return run.lines


def text_sink_job(spark: SparkSession, root: str) -> DataFrame:
    """Write each parity branch to its own destination from one shared input, and read the lines back."""
    lines = parity_lines(read_table(spark, root, "elements"))
    out = work_path(spark, "text-branches")
    with shared(lines) as tagged:
        paths = write_branches({tag: tagged.where(F.col("tag") == tag) for tag in (EVEN, ODD)}, out)
    return read_branches(spark, paths)


def route_to_folders_job(spark: SparkSession, root: str) -> DataFrame:
    """Route elements by the enabled rules into one folder per tag in one pass; read back."""
    elements = read_table(spark, root, "elements").select("value")
    routes = rule_routes(read_table(spark, root, "route_rules"))
    out = work_path(spark, "route-folders")
    write_lines_by_tag(route(elements, routes).select("tag", int_to_string("value").alias("line")), out)
    return read_lines_by_tag(spark, out)


def multi_output_route_job(spark: SparkSession, root: str) -> DataFrame:
    """One row per (element, enabled route it matches): tag, element_id, value."""
    elements = read_table(spark, root, "elements").select("element_id", "value")
    routes = rule_routes(read_table(spark, root, "route_rules"))
    return route(elements, routes).select("tag", "element_id", "value")


def route_counters_job(spark: SparkSession, root: str) -> DataFrame:
    """even_numbers_count, odd_numbers_count and unrouted as (name, value, report) rows."""
    return counters_table(read_table(spark, root, "elements").select("value"), parity_routes("value"), PARITY_COUNTERS)


def route_counts_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Matches per (UTC emission day, route tag), with ``unrouted`` for rows matching no route."""
    elements = read_table(spark, root, "elements").select("value", "emitted_at")
    routes = rule_routes(read_table(spark, root, "route_rules"))
    tags = matched_tags(routes)
    tagged = elements.select(
        utc_day("emitted_at").alias("day"),
        F.explode(F.when(F.size(tags) == 0, F.array(F.lit(UNROUTED))).otherwise(tags)).alias("tag"),
    )
    return tagged.groupBy("day", "tag").agg(F.count(F.lit(1)).alias("n"))


def unrouted_elements_job(spark: SparkSession, root: str) -> DataFrame:
    """Elements the parity routing loses: negative odd values and NULLs, with the reason."""
    e = read_table(spark, root, "elements").select("element_id", "value")
    rem = signed_remainder("value", 2)
    reason = F.when(F.col("value").isNull(), F.lit("null value")).when(~rem.isin(0, 1), F.lit("negative odd"))
    return e.select("element_id", "value", reason.alias("reason")).where(F.col("reason").isNotNull())


def signed_remainder_job(spark: SparkSession, root: str) -> DataFrame:
    """value % 2 with the dividend's sign, and the even and odd tests."""
    e = read_table(spark, root, "elements").select("element_id", "value")
    rem = signed_remainder("value", 2)
    return e.select("element_id", "value", rem.alias("rem"), (rem == 0).alias("is_even"), (rem == 1).alias("is_odd"))


def int_to_string_job(spark: SparkSession, root: str) -> DataFrame:
    """Each non-NULL value with its plain decimal text."""
    e = read_table(spark, root, "elements").select("value").where(F.col("value").isNotNull())
    return e.select("value", int_to_string("value").alias("text"))


def map_elements_job(spark: SparkSession, root: str) -> DataFrame:
    """A one-to-one typed function over every element: integer to decimal text."""
    e = read_table(spark, root, "elements").select("element_id", "value")
    return e.select("element_id", "value", int_to_string("value").alias("text"))


def filter_by_job(spark: SparkSession, root: str) -> DataFrame:
    """Elements with value % 2 = 1 (sign of the dividend): positive odd values only."""
    e = read_table(spark, root, "elements")
    return e.where(signed_remainder("value", 2) == 1).select("element_id", "value", "source", "emitted_at", "arrived_at")


def log_tap_job(spark: SparkSession, root: str, label: str = ALL_LABEL) -> DataFrame:
    """The trace of a pass-through tap over every element."""
    return trace(read_table(spark, root, "elements").select("value"), label, "value")


def parity_taps() -> dict[str, F.Column | None]:
    """The three taps of the routed job: every element, even values and odd values."""
    rem = signed_remainder("value", 2)
    return {ALL_LABEL: None, EVEN_LABEL: rem == 0, ODD_LABEL: rem == 1}


@dataclass
class TraceRun:
    """Trace rows read back, and the branch counters of the pass."""

    trace: DataFrame
    counters: dict[str, int]


def route_traced(
    spark: SparkSession, elements: DataFrame, out: str | None = None, *, level: str | None = None
) -> TraceRun:
    """Trace every element, route by parity, trace each branch and count the branches.

    By default all three taps come from one pass over the input: each row
    emits one message per tap that sees it, so the shared input is computed
    once without a cache.  With a storage ``level`` the routed input is
    persisted at that level and each tap is written by its own job, as
    separate branches would be.
    """
    out = out or work_path(spark, "route-trace")
    observed, obs = observe_counters(elements.select("value"), parity_routes("value"), PARITY_COUNTERS)
    if level is None:
        trace_taps(observed, parity_taps()).write.parquet(out)
        paths = [out]
    else:
        rem = signed_remainder("value", 2)
        with shared(observed, level) as rows:
            trace(rows, ALL_LABEL).write.parquet(f"{out}/all")
            trace(rows.where(rem == 0), EVEN_LABEL).write.parquet(f"{out}/even")
            trace(rows.where(rem == 1), ODD_LABEL).write.parquet(f"{out}/odd")
        paths = [f"{out}/all", f"{out}/even", f"{out}/odd"]
    counts = {k: int(v) for k, v in obs.get.items() if k != UNROUTED}
    return TraceRun(spark.read.parquet(*paths), counts)


def route_traced_job(spark: SparkSession, root: str) -> DataFrame:
    """(label, message) trace rows of the routed job's three taps; the branch counters are stored beside them."""
    out = work_path(spark, "route-trace")
    run = route_traced(spark, read_table(spark, root, "elements"), out)
    report_counters(spark, run.counters, f"{out}-counters")
    return run.trace


def shared_filters_traced(
    spark: SparkSession, elements: DataFrame, *, cache: bool = True, level: str = "MEMORY_AND_DISK", out: str | None = None
) -> DataFrame:
    """Trace all elements, then trace what each of two filters keeps, from one shared result.

    The traced input is persisted (or recomputed, with ``cache=False``) and
    feeds three writes: the all-rows trace and the two filtered traces.
    """
    out = out or work_path(spark, "shared-trace")
    base = elements.select("value")
    rem = signed_remainder("value", 2)
    with shared(base, level, cache) as all_rows:
        trace(all_rows, ALL_LABEL).write.parquet(f"{out}/all")
        trace(all_rows.where(rem == 0), EVEN_LABEL).write.parquet(f"{out}/even")
        trace(all_rows.where(rem == 1), ODD_LABEL).write.parquet(f"{out}/odd")
    return spark.read.parquet(f"{out}/all", f"{out}/even", f"{out}/odd")


def shared_filters_traced_job(spark: SparkSession, root: str) -> DataFrame:
    """The three traces of the shared-filters job over every element."""
    return shared_filters_traced(spark, read_table(spark, root, "elements"))


@dataclass
class FanoutRun:
    """Branch rows read back, and how many shared rows were computed (None when not measured)."""

    rows: DataFrame
    shared_evaluations: int | None


def shared_fanout(
    spark: SparkSession,
    elements: DataFrame,
    *,
    cache: bool = True,
    level: str = "MEMORY_AND_DISK",
    out: str | None = None,
    measure: bool = True,
) -> FanoutRun:
    """Two branches (even, odd) fed from one shared result of the non-NULL elements.

    ``shared_evaluations`` counts rows of the shared result as they are
    computed: with the cache on it equals the shared row count, with it off
    it is twice that.  Counting passes the shared rows through Python once
    per evaluation; ``measure=False`` keeps the job in the JVM.  The shared
    result is released when both branches end.
    """
    out = out or work_path(spark, "fanout")
    acc = spark.sparkContext.accumulator(0)
    base = elements.select("element_id", "value").where(F.col("value").isNotNull())
    if measure:
        base = count_evaluations(base, acc)
    rem = signed_remainder("value", 2)
    with shared(base, level, cache) as rows:
        rows.where(rem == 0).select(F.lit(EVEN).alias("branch"), "element_id", "value").write.parquet(f"{out}/even")
        rows.where(rem == 1).select(F.lit(ODD).alias("branch"), "element_id", "value").write.parquet(f"{out}/odd")
    return FanoutRun(spark.read.parquet(f"{out}/even", f"{out}/odd"), int(acc.value) if measure else None)


def shared_fanout_job(spark: SparkSession, root: str) -> DataFrame:
    """Branch rows of the even/odd fan-out over the non-NULL elements; the number of shared rows computed is stored beside them."""
    out = work_path(spark, "fanout")
    run = shared_fanout(spark, read_table(spark, root, "elements"), out=out)
    report_counters(spark, {"shared_evaluations": run.shared_evaluations}, f"{out}-counters")
    return run.rows


def log_words_job(spark: SparkSession, root: str) -> DataFrame:
    """Trace each non-NULL line as one word; the job writes nothing else.

    The trace ends in Spark's ``noop`` sink, which evaluates every row and
    stores nothing; the returned DataFrame is the trace itself.
    """
    lines = read_table(spark, root, "text_lines").where(F.col("line").isNotNull())
    traced = lines.select(F.col("line").alias("word"), F.concat(F.lit("processing "), F.col("line")).alias("message"))
    traced.write.format("noop").mode("overwrite").save()
    return traced


def flat_map_fn_job(spark: SparkSession, root: str) -> DataFrame:
    """Every word occurrence of every line: line_id, 1-based position, word."""
    lines = read_table(spark, root, "text_lines").select("line_id", "line")
    return flat_map(lines, lambda d: words("line"), "word", keep=["line_id"], position="position")


def counting_job(spark: SparkSession, root: str) -> DataFrame:
    """Count word occurrences over all text lines: (word, count), words as written.

    Each task counts its words before the shuffle, so a very common word does
    not send all its occurrences to one task.
    """
    w = flat_map_fn_job(spark, root)
    return w.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


# Reference SQL (DuckDB, over views named like the tables) for the routing jobs.
PARITY_LINES_SQL = """
SELECT CASE WHEN value % 2 = 0 THEN 'even' ELSE 'odd' END AS tag, CAST(value AS VARCHAR) AS line
FROM elements WHERE value % 2 IN (0, 1)
"""

RULE_LINES_SQL = """
SELECT r.tag, CAST(e.value AS VARCHAR) AS line
FROM elements e JOIN route_rules r ON r.enabled AND e.value % r.divisor = r.remainder
"""

RULE_ROUTES_SQL = """
SELECT r.tag, e.element_id, e.value
FROM elements e JOIN route_rules r ON r.enabled AND e.value % r.divisor = r.remainder
"""

ROUTE_COUNTERS_SQL = """
SELECT name, value, name || '=' || CAST(value AS VARCHAR) AS report FROM (
  SELECT 'even_numbers_count' AS name, CAST(count(*) FILTER (WHERE value % 2 = 0) AS BIGINT) AS value FROM elements
  UNION ALL
  SELECT 'odd_numbers_count', CAST(count(*) FILTER (WHERE value % 2 = 1) AS BIGINT) FROM elements
  UNION ALL
  SELECT 'unrouted', CAST(count(*) FILTER (WHERE value IS NULL OR value % 2 NOT IN (0, 1)) AS BIGINT) FROM elements
)
"""

ROUTE_COUNTS_BY_DAY_SQL = """
WITH days AS (SELECT *, CAST(emitted_at AT TIME ZONE 'UTC' AS DATE) AS day FROM elements),
matched AS (
  SELECT d.day, r.tag FROM days d JOIN route_rules r ON r.enabled AND d.value % r.divisor = r.remainder
),
lost AS (
  SELECT d.day, 'unrouted' AS tag FROM days d
  WHERE NOT EXISTS (SELECT 1 FROM route_rules r WHERE r.enabled AND d.value % r.divisor = r.remainder)
)
SELECT day, tag, CAST(count(*) AS BIGINT) AS n FROM (SELECT * FROM matched UNION ALL SELECT * FROM lost) GROUP BY day, tag
"""

UNROUTED_ELEMENTS_SQL = """
SELECT element_id, value, CASE WHEN value IS NULL THEN 'null value' ELSE 'negative odd' END AS reason
FROM elements WHERE value IS NULL OR value % 2 NOT IN (0, 1)
"""

SIGNED_REMAINDER_SQL = """
SELECT element_id, value, value % 2 AS rem, value % 2 = 0 AS is_even, value % 2 = 1 AS is_odd FROM elements
"""

INT_TO_STRING_SQL = "SELECT value, CAST(value AS VARCHAR) AS text FROM elements WHERE value IS NOT NULL"

MAP_ELEMENTS_SQL = "SELECT element_id, value, CAST(value AS VARCHAR) AS text FROM elements"

FILTER_BY_SQL = "SELECT element_id, value, source, emitted_at, arrived_at FROM elements WHERE value % 2 = 1"

LOG_TAP_SQL = """
SELECT 'LogAllLabel' AS label, '[LogAllLabel] processing ' || coalesce(CAST(value AS VARCHAR), 'null') AS message
FROM elements
"""

PARITY_TRACE_SQL = """
SELECT 'LogAllLabel' AS label, '[LogAllLabel] processing ' || coalesce(CAST(value AS VARCHAR), 'null') AS message
FROM elements
UNION ALL
SELECT 'LogEvenLabel', '[LogEvenLabel] processing ' || CAST(value AS VARCHAR) FROM elements WHERE value % 2 = 0
UNION ALL
SELECT 'LogOddLabel', '[LogOddLabel] processing ' || CAST(value AS VARCHAR) FROM elements WHERE value % 2 = 1
"""

SHARED_FANOUT_SQL = """
SELECT CASE WHEN value % 2 = 0 THEN 'even' ELSE 'odd' END AS branch, element_id, value
FROM elements WHERE value % 2 IN (0, 1)
"""

LOG_WORDS_SQL = "SELECT line AS word, 'processing ' || line AS message FROM text_lines WHERE line IS NOT NULL"

# Unicode white space: RE2's \\s and \\pZ, plus vertical tab and next-line.
LINE_WORDS_SQL = r"""
SELECT line_id, CAST(generate_subscripts(w, 1) AS INTEGER) AS position, unnest(w) AS word
FROM (SELECT line_id, regexp_extract_all(line, '[^\s\pZ\x{0B}\x{85}]+') AS w FROM text_lines WHERE line IS NOT NULL)
"""

WORD_COUNTS_SQL = r"""
SELECT word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT unnest(regexp_extract_all(line, '[^\s\pZ\x{0B}\x{85}]+')) AS word FROM text_lines WHERE line IS NOT NULL)
GROUP BY word
"""
