"""Monitoring the landing zone: load state, late and re-delivered files, record quality."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ingestflow.functions import utf8_safe
from ingestflow.operators.lookup import fits_broadcast
from ingestflow.tables import read_table

DAY_SECONDS = 86400


def load_status_report(landed: DataFrame, log: DataFrame) -> DataFrame:
    """The current load state of every delivered file from its load-log entries."""
    per_file = log.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "succeeded").alias("_ok"),
        F.count_if(F.col("status") == "running").alias("_running"),
        F.count_if(F.col("status") == "failed").alias("_failed"),
        F.max("started_at").alias("last_started_at"),
    )
    state = (
        F.when(F.col("_ok") > 0, "loaded")
        .when(F.col("_running") > 0, "running")
        .when(F.col("_failed") > 0, "failed")
        .otherwise("pending")
    )
    joined = landed.select("file_id", "path", "subject").join(per_file, "file_id", "left")
    return joined.select(
        "file_id",
        "path",
        "subject",
        F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"),
        state.alias("state"),
        "last_started_at",
        (F.coalesce("_ok", F.lit(0)) > 1).alias("loaded_twice"),
    )


def load_status_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Current load state of every delivered file, from the load log."""
    return load_status_report(read_table(spark, root, "landed_files"), read_table(spark, root, "load_log"))


def stuck_runs(log: DataFrame) -> DataFrame:
    """Attempts still ``running`` with no finish time, for files never loaded successfully."""
    done = log.where(F.col("status") == "succeeded").select("file_id")
    running = log.where((F.col("status") == "running") & F.col("finished_at").isNull())
    return running.join(done, "file_id", "left_anti").select("entry_id", "file_id", "started_at")


def stuck_runs_job(spark: SparkSession, root: str) -> DataFrame:
    """Running load attempts with no finish and no success for their file."""
    return stuck_runs(read_table(spark, root, "load_log"))


def redelivered_files(landed: DataFrame) -> DataFrame:
    """Paths delivered more than once, with the first delivery and the landing span."""
    first = F.min_by("file_id", F.struct("landed_at", "file_id"))
    grouped = landed.groupBy("path").agg(
        F.count("file_id").alias("deliveries"),
        first.alias("first_file_id"),
        F.min("landed_at").alias("first_landed_at"),
        F.max("landed_at").alias("last_landed_at"),
    )
    return grouped.where(F.col("deliveries") > 1)


def redelivered_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Paths delivered more than once, with their first delivery."""
    return redelivered_files(read_table(spark, root, "landed_files"))


def delay_seconds() -> F.Column:
    """Seconds from the start of the batch date (00:00 UTC) to the landing time."""
    batch_start = F.unix_date("batch_date").cast("bigint") * DAY_SECONDS
    return F.unix_micros("landed_at") / 1e6 - batch_start


def late_files(landed: DataFrame, allowed_hours: float = 24.0) -> DataFrame:
    """Files that landed more than ``allowed_hours`` after the start of their batch date."""
    hours = delay_seconds() / 3600.0
    out = landed.select("file_id", "path", "batch_date", "landed_at", hours.alias("delay_hours"))
    return out.where(F.col("delay_hours") > allowed_hours)


def late_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Files that landed more than a day after the start of their batch date."""
    return late_files(read_table(spark, root, "landed_files"))


def file_flags(landed: DataFrame) -> DataFrame:
    """Per file: ``late`` (landed over a day after its batch date) and ``redelivered``.

    A file is a re-delivery when its path also belongs to an earlier-landed
    file (equal landing times: the larger file_id is the later), that is when
    it is not the first delivery of its path.  The first delivery per path is
    an aggregation, combined in every task before the shuffle, so a path
    delivered very many times does not gather its files in one task.
    """
    first = landed.groupBy("path").agg(F.min_by("file_id", F.struct("landed_at", "file_id")).alias("_first"))
    flagged = landed.join(first, "path")
    return flagged.select(
        "file_id",
        "path",
        "batch_date",
        (delay_seconds() > DAY_SECONDS).alias("late"),
        (F.col("file_id") != F.col("_first")).alias("redelivered"),
    )


def records_per_batch_date(landed: DataFrame, records: DataFrame) -> DataFrame:
    """Person records per batch date, with late and re-delivered records counted apart.

    Every person file counts, those without records as well.  Records are
    counted per file first, so the join and the final grouping see one row per
    file rather than one per record.
    """
    per_file = records.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    files = file_flags(landed.where(F.col("subject") == "person"))
    return files.join(per_file, "file_id", "left").groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("records"),
        F.coalesce(F.sum(F.when(F.col("late"), F.col("n"))), F.lit(0)).cast("bigint").alias("late_records"),
        F.coalesce(F.sum(F.when(F.col("redelivered"), F.col("n"))), F.lit(0)).cast("bigint").alias("redelivered_records"),
    )


def records_per_batch_date_job(spark: SparkSession, root: str) -> DataFrame:
    """Person records per batch date, with late and re-delivered records apart."""
    return records_per_batch_date(read_table(spark, root, "landed_files"), read_table(spark, root, "person_records"))


def body_decode_report(landed: DataFrame, records: DataFrame, subject: str = "person") -> DataFrame:
    """Per file of ``subject``: records, NULL names, NULL / empty / invalid-UTF-8 bodies, largest body."""
    per_file = records.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("name").isNull()).alias("null_names"),
        F.count_if(F.col("body").isNull()).alias("null_bodies"),
        F.count_if(F.length("body") == 0).alias("empty_bodies"),
        F.count_if(F.col("body").isNotNull() & utf8_safe("body").isNull()).alias("invalid_utf8"),
        F.max(F.length("body")).cast("int").alias("max_body_bytes"),
    )
    files = landed.where(F.col("subject") == subject).select("file_id", "path")
    joined = files.join(per_file, "file_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "file_id",
        "path",
        *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in ("records", "null_names", "null_bodies", "empty_bodies", "invalid_utf8")],
        "max_body_bytes",
    )


def body_decode_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Per person file, missing, empty and invalid-UTF-8 bodies, to judge a load before it runs."""
    return body_decode_report(read_table(spark, root, "landed_files"), read_table(spark, root, "person_records"))


def duplicate_records(records: DataFrame) -> DataFrame:
    """(file_id, record_index) groups read more than once, with their copy count."""
    g = records.groupBy("file_id", "record_index").agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") > 1)


def duplicate_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Person records read more than once from the same file."""
    return duplicate_records(read_table(spark, root, "person_records"))


def top_names(records: DataFrame, k: int = 20) -> DataFrame:
    """Names ranked by distinct (file_id, record_index) count; ties share a rank, boundary ties kept.

    No window runs over all names: the k-th largest count comes from a
    distributed top-k, and ranks from the small table of counts at or above
    it.  A name that holds a large share of the rows is pre-aggregated in
    every task before the shuffle.
    """
    distinct_rows = records.where(F.col("name").isNotNull()).select("name", "file_id", "record_index").distinct()
    # One row per name, written once to the checkpoint folder: the top-k,
    # the ranked set and the tie counts all read it instead of recounting.
    counts = distinct_rows.groupBy("name").agg(F.count(F.lit(1)).alias("records")).checkpoint()
    top_k = counts.select("records").orderBy(F.desc("records")).limit(k).agg(F.min("records")).collect()[0][0]
    if top_k is None:
        return counts.select("name", "records", F.lit(None).cast("int").alias("rank")).limit(0)
    top = counts.where(F.col("records") >= top_k)
    freq = top.groupBy("records").agg(F.count(F.lit(1)).alias("_names"))
    w = Window.orderBy(F.desc("records")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = freq.select("records", (F.coalesce(F.sum("_names").over(w), F.lit(0)) + 1).cast("int").alias("rank"))
    return top.join(F.broadcast(ranks), "records").where(F.col("rank") <= k).select("name", "records", "rank")


def top_names_job(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Person names ranked by distinct records, the k heaviest with ties."""
    return top_names(read_table(spark, root, "person_records"), k)


@F.pandas_udf(T.StringType())
def _normal_name(names: pd.Series) -> pd.Series:
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s.strip()).casefold())


# Trim surrounding white space, compose to NFC, then fold case fully; accents
# stay.  Marked non-deterministic so Catalyst keeps it above the per-name
# aggregation instead of pushing a filter on it down to every row.
normal_name = _normal_name.asNondeterministic()


def name_variants(records: DataFrame) -> DataFrame:
    """Normal forms spelled in at least two distinct ways, with spelling and record counts.

    Rows are first counted per stored name, so the Python normalisation runs
    once per distinct spelling, not once per row.
    """
    per_name = records.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("n"))
    normal = per_name.withColumn("normal_name", normal_name("name"))
    grouped = normal.groupBy("normal_name").agg(
        F.count(F.lit(1)).alias("spellings"), F.sum("n").cast("bigint").alias("records")
    )
    return grouped.where((F.col("spellings") >= 2) & (F.col("normal_name") != ""))


def name_variants_job(spark: SparkSession, root: str) -> DataFrame:
    """Person names that differ only in case, surrounding space or composition."""
    return name_variants(read_table(spark, root, "person_records"))


def with_batch_date(landed: DataFrame, records: DataFrame, columns: list[str]) -> DataFrame:
    """Record columns with their file's batch date; file metadata is broadcast when proven small."""
    files = landed.select("file_id", "batch_date")
    if fits_broadcast(files):
        files = F.broadcast(files)
    return records.select("file_id", *columns).join(files, "file_id")


def approx_distinct_names(landed: DataFrame, records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL names per batch date (HyperLogLog++, relative error ``rsd``)."""
    rows = with_batch_date(landed, records, ["name"])
    return rows.groupBy("batch_date").agg(F.approx_count_distinct("name", rsd).cast("bigint").alias("distinct_names"))


def approx_distinct_names_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct person names per batch date."""
    return approx_distinct_names(read_table(spark, root, "landed_files"), read_table(spark, root, "person_records"))


def approx_body_quantiles(landed: DataFrame, records: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimated median and 99th percentile body size in bytes per batch date.

    A rank error of at most ``1/accuracy`` of the rows, from mergeable sketches
    built in every task.
    """
    rows = with_batch_date(landed, records, ["body"]).where(F.col("body").isNotNull())
    q = F.percentile_approx(F.length("body"), [0.5, 0.99], accuracy)
    out = rows.groupBy("batch_date").agg(q.alias("_q"))
    return out.select("batch_date", F.col("_q")[0].cast("int").alias("p50_bytes"), F.col("_q")[1].cast("int").alias("p99_bytes"))


def approx_body_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated median and 99th percentile body size per batch date."""
    return approx_body_quantiles(read_table(spark, root, "landed_files"), read_table(spark, root, "person_records"))


# Reference SQL (DuckDB) for the monitoring jobs.
LOAD_STATUS_REPORT_SQL = """
SELECT f.file_id, f.path, f.subject, CAST(count(l.entry_id) AS BIGINT) AS attempts,
  CASE WHEN count(*) FILTER (WHERE l.status = 'succeeded') > 0 THEN 'loaded'
       WHEN count(*) FILTER (WHERE l.status = 'running') > 0 THEN 'running'
       WHEN count(*) FILTER (WHERE l.status = 'failed') > 0 THEN 'failed'
       ELSE 'pending' END AS state,
  max(l.started_at) AS last_started_at,
  count(*) FILTER (WHERE l.status = 'succeeded') > 1 AS loaded_twice
FROM landed_files f LEFT JOIN load_log l ON l.file_id = f.file_id
GROUP BY f.file_id, f.path, f.subject
"""

STUCK_RUNS_SQL = """
SELECT entry_id, file_id, started_at FROM load_log
WHERE status = 'running' AND finished_at IS NULL
  AND file_id NOT IN (SELECT file_id FROM load_log WHERE status = 'succeeded')
"""

REDELIVERED_FILES_SQL = """
SELECT path, CAST(count(*) AS BIGINT) AS deliveries,
  (array_agg(file_id ORDER BY landed_at, file_id))[1] AS first_file_id,
  min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at
FROM landed_files GROUP BY path HAVING count(*) > 1
"""

LATE_FILES_SQL = """
SELECT file_id, path, batch_date, landed_at,
  (epoch_us(landed_at) - epoch_us(CAST(batch_date AS TIMESTAMP))) / 3600e6 AS delay_hours
FROM landed_files
WHERE epoch_us(landed_at) - epoch_us(CAST(batch_date AS TIMESTAMP)) > 86400e6
"""

RECORDS_PER_BATCH_DATE_SQL = """
WITH f AS (
  SELECT file_id, batch_date,
    epoch_us(landed_at) - epoch_us(CAST(batch_date AS TIMESTAMP)) > 86400e6 AS late,
    row_number() OVER (PARTITION BY path ORDER BY landed_at, file_id) > 1 AS redelivered
  FROM landed_files WHERE subject = 'person'
), n AS (SELECT file_id, count(*) AS n FROM person_records GROUP BY file_id)
SELECT batch_date, CAST(count(*) AS BIGINT) AS files, CAST(coalesce(sum(n), 0) AS BIGINT) AS records,
  CAST(coalesce(sum(n) FILTER (WHERE late), 0) AS BIGINT) AS late_records,
  CAST(coalesce(sum(n) FILTER (WHERE redelivered), 0) AS BIGINT) AS redelivered_records
FROM f LEFT JOIN n USING (file_id) GROUP BY batch_date
"""

BODY_DECODE_REPORT_SQL = """
SELECT f.file_id, f.path,
  CAST(count(p.record_index) AS BIGINT) AS records,
  CAST(count(*) FILTER (WHERE p.record_index IS NOT NULL AND p.name IS NULL) AS BIGINT) AS null_names,
  CAST(count(*) FILTER (WHERE p.record_index IS NOT NULL AND p.body IS NULL) AS BIGINT) AS null_bodies,
  CAST(count(*) FILTER (WHERE octet_length(p.body) = 0) AS BIGINT) AS empty_bodies,
  CAST(count(*) FILTER (WHERE p.body IS NOT NULL AND try(decode(p.body)) IS NULL) AS BIGINT) AS invalid_utf8,
  CAST(max(octet_length(p.body)) AS INTEGER) AS max_body_bytes
FROM landed_files f LEFT JOIN person_records p ON p.file_id = f.file_id
WHERE f.subject = 'person'
GROUP BY f.file_id, f.path
"""

DUPLICATE_RECORDS_SQL = """
SELECT file_id, record_index, CAST(count(*) AS BIGINT) AS copies
FROM person_records GROUP BY file_id, record_index HAVING count(*) > 1
"""

TOP_NAMES_SQL = """
WITH c AS (
  SELECT name, CAST(count(DISTINCT (file_id, record_index)) AS BIGINT) AS records
  FROM person_records WHERE name IS NOT NULL GROUP BY name
), r AS (SELECT name, records, CAST(rank() OVER (ORDER BY records DESC) AS INTEGER) AS rank FROM c)
SELECT name, records, rank FROM r WHERE rank <= 20
"""


def landing_codec_report(landed: DataFrame, records: DataFrame) -> DataFrame:
    """Files and records per (batch date, subject, codec); an unknown codec is shown as ``unknown``.

    Records are counted per file first, so the join sees one row per file.
    """
    per_file = records.groupBy("file_id").agg(F.count(F.lit(1)).alias("n"))
    files = landed.select("file_id", "batch_date", "subject", F.coalesce("codec", F.lit("unknown")).alias("codec"))
    joined = files.join(per_file, "file_id", "left")
    return joined.groupBy("batch_date", "subject", "codec").agg(
        F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("records")
    )


def landing_codec_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Person and profile records per codec and batch date (profile records counted from their table)."""
    records = read_table(spark, root, "person_records").select("file_id").unionByName(
        read_table(spark, root, "profile_records").select("file_id")
    )
    return landing_codec_report(read_table(spark, root, "landed_files"), records)


def load_latency(landed: DataFrame, log: DataFrame) -> DataFrame:
    """Per batch date: files, files loaded, and hours from landing to the first successful finish.

    ``p50_hours`` (a mergeable sketch, rank error at most 1/10000 of the
    files) and ``max_hours`` cover loaded files; files without a successful
    load count in ``unloaded``.
    """
    first_ok = log.where((F.col("status") == "succeeded") & F.col("finished_at").isNotNull()).groupBy("file_id").agg(
        F.min("finished_at").alias("loaded_at")
    )
    files = landed.select("file_id", "batch_date", "landed_at").join(first_ok, "file_id", "left")
    hours = (F.unix_micros("loaded_at") - F.unix_micros("landed_at")) / 3.6e9
    return files.groupBy("batch_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.count("loaded_at").alias("loaded"),
        F.count_if(F.col("loaded_at").isNull()).alias("unloaded"),
        F.percentile_approx(hours, 0.5, 10_000).alias("p50_hours"),
        F.max(hours).alias("max_hours"),
    )


def load_latency_job(spark: SparkSession, root: str) -> DataFrame:
    """Per batch date, loaded and unloaded files and hours from landing to loading."""
    return load_latency(read_table(spark, root, "landed_files"), read_table(spark, root, "load_log"))


LANDING_CODEC_REPORT_SQL = """
WITH r AS (
  SELECT file_id, count(*) AS n FROM (SELECT file_id FROM person_records UNION ALL SELECT file_id FROM profile_records)
  GROUP BY file_id
)
SELECT f.batch_date, f.subject, coalesce(f.codec, 'unknown') AS codec, CAST(count(*) AS BIGINT) AS files,
  CAST(coalesce(sum(r.n), 0) AS BIGINT) AS records
FROM landed_files f LEFT JOIN r ON r.file_id = f.file_id
GROUP BY f.batch_date, f.subject, coalesce(f.codec, 'unknown')
"""
