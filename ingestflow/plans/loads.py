"""Loading Avro records into catalog tables.

The person load validates the REQUIRED fields, writes the rows as Snappy
Avro load files under the record schema, scans them back by glob with the
same reader schema, appends them to a table created from the derived schema
and reads the table back.  Variants quarantine bad rows, resume a stopped
load from the load log, or merge re-delivered files by key.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ingestflow.functions import utf8_safe
from ingestflow.operators.conform import conform_plan
from ingestflow.operators.lookup import fits_broadcast
from ingestflow.operators.routing import report_counters
from ingestflow.operators.schema_merge import file_schemas, merged_schema
from ingestflow.session import remove_work_folder, unique_name, work_path
from ingestflow.sources.avro import avro_schema_for, nullable_fields, read_avro, write_avro
from ingestflow.sources.tables import append_table, create_partitioned, overwrite_partition, replace_partitions
from ingestflow.tables import read_table

# The Avro record schema of person files: two required fields.
PERSON_SCHEMA = (
    '{"type": "record", "name": "myRecord", "fields": ['
    '{"name": "name", "type": "string"}, {"name": "body", "type": "bytes"}]}'
)
PERSON_COLUMNS = ["name", "body"]


def required_failures(df: DataFrame, columns: list[str]) -> F.Column:
    """``'a is null; b is null'`` naming the REQUIRED columns that are NULL, else NULL."""
    parts = [F.when(F.col(c).isNull(), F.lit(f"{c} is null")) for c in columns]
    return F.nullif(F.concat_ws("; ", *parts), F.lit(""))


def load_avro_records(
    spark: SparkSession,
    records: DataFrame,
    table: str,
    *,
    avro_schema: str = PERSON_SCHEMA,
    staging: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Load rows into ``table`` through Avro load files; return the table's rows.

    Any NULL in a REQUIRED field fails the job with an error naming the
    field, before anything is appended.  The table is created if missing, with
    field docs as column descriptions, and is always appended to.  Load files
    the job stages itself are removed once the table holds their rows.
    """
    plan = conform_plan(avro_schema, records.schema)
    own_staging = staging is None
    staging = staging or work_path(spark, "load-files")
    checked = records.select(*plan.checked_columns())
    write_avro(checked, staging, avro_schema)
    scanned = read_avro(spark, f"{staging}/**/*.avro", avro_schema).select(*plan.names)
    append_table(scanned, table, path=location, descriptions=plan.descriptions)
    if own_staging:
        remove_work_folder(spark, staging)
    return spark.table(table)


def load_avro_files(
    spark: SparkSession, files: str, table: str, *, avro_schema: str | None = None, location: str | None = None
) -> DataFrame:
    """Append the records of existing Avro files to ``table``; return the table's rows.

    ``files`` is a path or glob (``landing/person/**/*.avro``).  The table's columns and descriptions follow
    from ``avro_schema``, by default from the schemas inside the files: a column is NULLABLE if it is in any of
    them or missing from one.  A field whose type differs between files, or a NULL in a REQUIRED field, fails the
    load and appends nothing.
    """
    if avro_schema is None:
        texts = [r["schema_json"] for r in file_schemas(spark, files).collect()]
        if not texts:
            raise FileNotFoundError(f"no Avro file matches {files}")
        avro_schema = json.dumps(merged_schema(texts))
    scanned = read_avro(spark, files, nullable_fields(avro_schema))
    plan = conform_plan(avro_schema, scanned.schema)
    append_table(scanned.select(*plan.checked_columns()), table, path=location, descriptions=plan.descriptions)
    return spark.table(table)


def read_back(spark: SparkSession, table: str) -> DataFrame:
    """The loaded person table as ``name, body, body_as_string`` (NULL for invalid UTF-8)."""
    t = spark.table(table)
    return t.select("name", "body", utf8_safe("body").alias("body_as_string"))


def avro_load_person_job(spark: SparkSession, root: str) -> DataFrame:
    """Load every person record through Avro into a new table and read it back."""
    records = read_table(spark, root, "person_records").select(*PERSON_COLUMNS)
    table = unique_name("person")
    load_avro_records(spark, records, table, location=work_path(spark, "tables", table))
    return read_back(spark, table)


def load_read_back_job(spark: SparkSession, root: str) -> DataFrame:
    """Read back the table that holds the person records with both REQUIRED fields."""
    records = read_table(spark, root, "person_records").where(F.col("name").isNotNull() & F.col("body").isNotNull())
    table = unique_name("person")
    load_avro_records(spark, records.select(*PERSON_COLUMNS), table, location=work_path(spark, "tables", table))
    return read_back(spark, table)


@dataclass
class QuarantineRun:
    """Every input row with its load status, and the loaded and quarantined counts."""

    rows: DataFrame
    loaded: int
    quarantined: int


def quarantine_load(
    spark: SparkSession, records: DataFrame, target: str, quarantine: str, columns: list[str] = PERSON_COLUMNS
) -> QuarantineRun:
    """Append good rows to ``target`` and rows with NULL REQUIRED fields to ``quarantine``.

    Returns every input row with ``status`` (``loaded`` or ``quarantined``)
    and ``reason`` (which REQUIRED fields are NULL), plus the two counts,
    observed while the rows are written.  Each table is filled by its own
    filtered scan instead of caching the input: the quarantine scan's
    ``IS NULL`` filter lets Parquet skip row groups without NULLs.
    """
    tagged = records.withColumn("reason", required_failures(records, columns)).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("quarantined"))
    )
    any_null = _any_null(columns)
    good, good_obs = _observed(records.where(~any_null), "loaded")
    bad, bad_obs = _observed(tagged.where(any_null).drop("status"), "quarantined")
    append_table(good.select(*columns), target, path=work_path(spark, "tables", target))
    append_table(bad, quarantine, path=work_path(spark, "tables", quarantine))
    rows = (
        tagged.where(~any_null)
        .select("file_id", "record_index", "name", "body", "status", "reason")
        .unionByName(
            spark.table(quarantine).select("file_id", "record_index", "name", "body", F.lit("quarantined").alias("status"), "reason")
        )
    )
    return QuarantineRun(rows, good_obs.get["n"], bad_obs.get["n"])


def _any_null(columns: list[str]) -> F.Column:
    cond = F.col(columns[0]).isNull()
    for c in columns[1:]:
        cond = cond | F.col(c).isNull()
    return cond


def _observed(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("n")), obs


def avro_load_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Load person records from Avro files, quarantining rows with a NULL name or body.

    The counts of loaded and quarantined rows are stored beside the files.
    """
    records = read_table(spark, root, "person_records").select("file_id", "record_index", "name", "body")
    files = work_path(spark, "person-files")
    schema = avro_schema_for(records, nullable_from_data=False)
    write_avro(records, files, schema)
    run = quarantine_load(spark, read_avro(spark, files, schema), unique_name("person"), unique_name("person_quarantine"))
    report_counters(spark, {"loaded": run.loaded, "quarantined": run.quarantined}, f"{files}-counters")
    return run.rows


def pending_files(landed: DataFrame, log: DataFrame, subject: str = "person") -> DataFrame:
    """Files of ``subject`` without a load-log entry whose status is exactly ``succeeded``."""
    done = log.where(F.col("status") == "succeeded").select("file_id")
    return landed.where(F.col("subject") == subject).select("file_id").join(done, "file_id", "left_anti")


RUN_COLUMN = "load_run"


def _run_holding(spark: SparkSession, table: str, files: DataFrame) -> int | None:
    """The latest run that put rows of ``files`` into ``table``, if any did."""
    if not spark.catalog.tableExists(table):
        return None
    return spark.table(table).join(small_side(files), "file_id", "left_semi").agg(F.max(RUN_COLUMN)).first()[0]


def restart_load(
    spark: SparkSession,
    landed: DataFrame,
    records: DataFrame,
    log_table: str,
    target: str,
    quarantine: str,
) -> DataFrame:
    """Load only files that the log does not record as loaded; return what this run loaded.

    Valid rows of pending files go to ``target``, rows with a NULL REQUIRED
    field to ``quarantine``, and each file gets one new ``succeeded`` entry in
    ``log_table``, so running again loads nothing.

    Both tables are partitioned by the run, numbered by the highest log entry
    before it.  The log changes last: a run that stopped earlier left rows of
    files that are still pending, and the next one takes its number and
    replaces both partitions, whatever others have logged in between.
    """
    log = spark.table(log_table)
    logged = log.agg(F.max("entry_id")).first()[0] or 0
    run_files = pending_files(landed, log).distinct().checkpoint()
    stopped = [_run_holding(spark, table, run_files) for table in (target, quarantine)]
    run = max((r for r in stopped if r is not None), default=logged)
    rows = records.select("file_id", "record_index", *PERSON_COLUMNS).join(small_side(run_files), "file_id", "left_semi")
    any_null = _any_null(PERSON_COLUMNS)
    bad = rows.where(any_null).withColumn("reason", required_failures(rows, PERSON_COLUMNS))
    overwrite_partition(rows.where(~any_null), target, RUN_COLUMN, run, path=work_path(spark, "tables", target))
    overwrite_partition(bad, quarantine, RUN_COLUMN, run, path=work_path(spark, "tables", quarantine))
    entries = run_files.select(
        (F.lit(logged) + 1 + F.monotonically_increasing_id()).alias("entry_id"),
        "file_id",
        F.lit("succeeded").alias("status"),
        F.current_timestamp().alias("started_at"),
        F.current_timestamp().alias("finished_at"),
    )
    append_table(entries, log_table)
    return spark.table(target).where(F.col(RUN_COLUMN) == run).drop(RUN_COLUMN)


def avro_load_restart_job(spark: SparkSession, root: str) -> DataFrame:
    """Resume the person load from the load log; a second run would append nothing."""
    landed = read_table(spark, root, "landed_files")
    records = read_table(spark, root, "person_records").select("file_id", "record_index", "name", "body")
    log_table = unique_name("load_log")
    append_table(read_table(spark, root, "load_log"), log_table, path=work_path(spark, "tables", log_table))
    return restart_load(spark, landed, records, log_table, unique_name("person"), unique_name("person_quarantine"))


def load_reconciliation(landed: DataFrame, records: DataFrame, target: DataFrame, quarantine: DataFrame) -> DataFrame:
    """Per person file, source rows against what a load put in the target and quarantine tables.

    ``state``: ``complete`` when the target holds every valid row once per
    copy and the quarantine every invalid row, ``partial`` when rows are
    missing, ``duplicated`` when a table holds more rows than the source,
    ``not loaded`` when neither table holds any, ``empty`` for a file without
    records.  Every side is counted per file before the join, so the join
    sees one row per file.
    """
    valid = F.col("name").isNotNull() & F.col("body").isNotNull()
    source = records.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("source_rows"), F.count_if(valid).alias("valid_rows")
    )
    loaded = target.groupBy("file_id").agg(F.count(F.lit(1)).alias("loaded_rows"))
    held = quarantine.groupBy("file_id").agg(F.count(F.lit(1)).alias("quarantined_rows"))
    files = landed.where(F.col("subject") == "person").select("file_id", "path")
    joined = files.join(source, "file_id", "left").join(loaded, "file_id", "left").join(held, "file_id", "left")
    n = {c: F.coalesce(F.col(c), F.lit(0)).cast("bigint") for c in ("source_rows", "valid_rows", "loaded_rows", "quarantined_rows")}
    invalid = n["source_rows"] - n["valid_rows"]
    state = (
        F.when(n["source_rows"] == 0, "empty")
        .when((n["loaded_rows"] == 0) & (n["quarantined_rows"] == 0), "not loaded")
        .when((n["loaded_rows"] > n["valid_rows"]) | (n["quarantined_rows"] > invalid), "duplicated")
        .when((n["loaded_rows"] == n["valid_rows"]) & (n["quarantined_rows"] == invalid), "complete")
        .otherwise("partial")
    )
    return joined.select("file_id", "path", *[v.alias(k) for k, v in n.items()], state.alias("state"))


def load_reconciliation_job(spark: SparkSession, root: str) -> DataFrame:
    """Resume the person load from the load log into new tables, then reconcile every person file against them.

    A file that the log already records as loaded, but whose rows are in neither table, shows as ``not loaded``.
    """
    landed = read_table(spark, root, "landed_files")
    records = read_table(spark, root, "person_records").select("file_id", "record_index", "name", "body")
    log_table, target, quarantine = unique_name("load_log"), unique_name("person"), unique_name("person_quarantine")
    append_table(read_table(spark, root, "load_log"), log_table, path=work_path(spark, "tables", log_table))
    restart_load(spark, landed, records, log_table, target, quarantine)
    return load_reconciliation(landed, records, spark.table(target), spark.table(quarantine))


MERGE_KEY = ["path", "record_index"]


def latest_per_key(rows: DataFrame, keys: list[str] = MERGE_KEY) -> DataFrame:
    """One row per key: the delivery with the latest ``landed_at``, ties to the larger ``file_id``."""
    value_cols = [c for c in rows.columns if c not in keys]
    best = F.max_by(F.struct(*value_cols), F.struct("landed_at", "file_id")).alias("_best")
    return rows.groupBy(*keys).agg(best).select(*keys, "_best.*")


MERGE_COLUMNS = ["path", "record_index", "file_id", "name", "body", "landed_at"]
# Partition of the merged table: the date folder of the path, so a delivery
# rewrites only the dates it belongs to.
MERGE_PARTITION = "path_date"
UNDATED = "none"


def path_date(path: str = "path") -> F.Column:
    """The ``yyyy-mm-dd`` folder of a landing path, or ``none`` when it has none."""
    d = F.regexp_extract(F.col(path), r"(?:^|/)(\d{4}-\d{2}-\d{2})/", 1)
    return F.when(d == "", F.lit(UNDATED)).otherwise(d)


def resolve_latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The latest delivery per key, laid out for a partitioned write.

    Rows are range-partitioned by date folder and key: each task holds a
    contiguous run of dates, so it writes into few partition folders, and a
    date or a path with a large share of the rows is split between tasks.  The
    key aggregation reuses this partitioning, so there is one exchange.
    """
    laid_out = rows.repartitionByRange(MERGE_PARTITION, *keys)
    return latest_per_key(laid_out, keys + [MERGE_PARTITION]).select(*MERGE_COLUMNS, MERGE_PARTITION)


def _touched_rows(merged: DataFrame, incoming: DataFrame) -> DataFrame:
    """Rows of ``merged`` in the partitions that ``incoming`` has rows for; other dates are pruned from the scan."""
    dates = incoming.select(MERGE_PARTITION).distinct().checkpoint()
    first, last = dates.where(F.col(MERGE_PARTITION) != UNDATED).agg(F.min(MERGE_PARTITION), F.max(MERGE_PARTITION)).first()
    near = F.col(MERGE_PARTITION).between(F.lit(first), F.lit(last)) | (F.col(MERGE_PARTITION) == UNDATED)
    return merged.where(near).join(small_side(dates), MERGE_PARTITION, "left_semi")


def merge_into(spark: SparkSession, table: str, incoming: DataFrame, keys: list[str] = MERGE_KEY) -> DataFrame:
    """Upsert ``incoming`` into ``table`` by key: matched keys take the later delivery, new keys are inserted.

    The table is partitioned by the path's date folder.  A merge resolves the
    keys of the partitions that the incoming rows touch and overwrites exactly
    those in one statement, after all their rows are written.  A merge that
    fails before that leaves the table as it was; merging again after a failure
    gives the same table as merging once.
    """
    incoming = incoming.select(*MERGE_COLUMNS).withColumn(MERGE_PARTITION, path_date())
    rows = incoming
    if spark.catalog.tableExists(table):
        rows = _touched_rows(spark.table(table), incoming).select(*incoming.columns).unionByName(incoming)
    create_partitioned(incoming, table, MERGE_PARTITION, work_path(spark, "tables", table))
    replace_partitions(resolve_latest(rows, keys), table)
    return spark.table(table).select(*MERGE_COLUMNS)


def small_side(df: DataFrame) -> DataFrame:
    """``df`` marked for broadcast when a bounded count proves it small, else as it is.

    File-level tables (one row per file) usually are; joining them by
    broadcast keeps a file that holds a large share of the records from
    landing in one shuffle task.
    """
    return F.broadcast(df) if fits_broadcast(df) else df


def deliveries(landed: DataFrame, records: DataFrame) -> DataFrame:
    """Person records with their file's path and landing time; NULL REQUIRED fields excluded."""
    valid = records.where(F.col("name").isNotNull() & F.col("body").isNotNull())
    files = small_side(landed.select("file_id", "path", "landed_at"))
    return valid.join(files, "file_id")


def avro_load_merge_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge person records by (path, record_index) so re-deliveries replace earlier rows."""
    landed = read_table(spark, root, "landed_files")
    records = read_table(spark, root, "person_records")
    return merge_into(spark, unique_name("person_merged"), deliveries(landed, records))


def registered_descriptions(registry: DataFrame, subject: str) -> dict[str, str]:
    """Column descriptions from the top-level field docs of a subject's registered schemas.

    A column takes the doc of the latest version that documents it.  The docs
    are read with ``from_json`` in the JVM; schema texts that are not JSON
    give none.  Only one row per documented column reaches the driver.
    """
    fields = F.from_json("schema_json", "struct<fields: array<struct<name: string, doc: string>>>")
    docs = (
        registry.where(F.col("subject") == subject)
        .select("version", "registered_at", "schema_id", F.explode_outer(fields.getField("fields")).alias("f"))
        .where(F.col("f.doc").isNotNull())
        .groupBy(F.col("f.name").alias("name"))
        .agg(F.max_by("f.doc", F.struct("version", "registered_at", "schema_id")).alias("doc"))
        .collect()
    )
    return {r["name"]: r["doc"] for r in docs}


def table_append_job(spark: SparkSession, root: str) -> DataFrame:
    """Append the valid person rows to a new table twice; the table holds each row twice.

    Column descriptions are the field docs of the registered person schemas.
    """
    rows = read_table(spark, root, "person_records").where(F.col("name").isNotNull() & F.col("body").isNotNull())
    plan = conform_plan(PERSON_SCHEMA, rows.schema)
    rows = rows.select(*plan.columns())
    table = unique_name("person")
    folder = work_path(spark, "tables", table)
    descriptions = registered_descriptions(read_table(spark, root, "schema_registry"), "person")
    append_table(rows, table, path=folder, descriptions=descriptions)
    append_table(rows, table, path=folder, descriptions=descriptions)
    return spark.table(table)


def expected_schema(landed: DataFrame, subject: str) -> str:
    """The writer schema carried by most files of ``subject`` (ties: the smaller text)."""
    top = (
        landed.where(F.col("subject") == subject)
        .groupBy("writer_schema")
        .count()
        .orderBy(F.desc("count"), "writer_schema")
        .limit(1)
        .collect()
    )
    if not top:
        raise ValueError(f"no file of subject {subject}")
    return top[0]["writer_schema"]


def profile_load(spark: SparkSession, records: DataFrame, avro_schema: str, table: str) -> DataFrame:
    """Convert profile rows to the derived table schema and append them; any violation fails the load."""
    plan = conform_plan(avro_schema, records.schema)
    converted = records.select(*plan.checked_columns())
    append_table(converted, table, path=work_path(spark, "tables", table), descriptions=plan.descriptions)
    return spark.table(table)


def profile_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Load every profile record under the profile files' schema (fails on these tables)."""
    landed = read_table(spark, root, "landed_files")
    records = read_table(spark, root, "profile_records")
    return profile_load(spark, records, expected_schema(landed, "profile"), unique_name("profile"))


def profile_quarantine(
    spark: SparkSession, records: DataFrame, avro_schema: str, target: str, quarantine: str
) -> DataFrame:
    """Append converted good rows to ``target`` and bad rows, unchanged, to ``quarantine``.

    Returns ``file_id, record_index, status, reason`` per input row, where
    ``reason`` is the dotted path of the first failing field in schema order.
    """
    plan = conform_plan(avro_schema, records.schema)
    tagged = records.withColumn("reason", F.try_element_at(plan.violations(), F.lit(1)).getField("field"))
    good = tagged.where(F.col("reason").isNull())
    append_table(good.select(*plan.columns()), target, path=work_path(spark, "tables", target), descriptions=plan.descriptions)
    append_table(tagged.where(F.col("reason").isNotNull()), quarantine, path=work_path(spark, "tables", quarantine))
    return tagged.select(
        "file_id",
        "record_index",
        F.when(F.col("reason").isNull(), F.lit("loaded")).otherwise(F.lit("quarantined")).alias("status"),
        "reason",
    )


def profile_load_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    """Load profile records, quarantining rows that break a mode or union rule."""
    landed = read_table(spark, root, "landed_files")
    records = read_table(spark, root, "profile_records")
    return profile_quarantine(
        spark, records, expected_schema(landed, "profile"), unique_name("profile"), unique_name("profile_quarantine")
    )


# Reference SQL (DuckDB) for the load jobs.
LOAD_READ_BACK_SQL = """
SELECT name, body, try(decode(body)) AS body_as_string
FROM person_records WHERE name IS NOT NULL AND body IS NOT NULL
"""

QUARANTINE_STATUS_SQL = """
SELECT file_id, record_index, name, body,
  CASE WHEN name IS NULL OR body IS NULL THEN 'quarantined' ELSE 'loaded' END AS status,
  CASE WHEN name IS NULL AND body IS NULL THEN 'name is null; body is null'
       WHEN name IS NULL THEN 'name is null'
       WHEN body IS NULL THEN 'body is null' END AS reason
FROM person_records
"""

RESTART_ROWS_SQL = """
SELECT p.file_id, p.record_index, p.name, p.body
FROM person_records p JOIN landed_files f ON f.file_id = p.file_id
WHERE f.subject = 'person' AND p.name IS NOT NULL AND p.body IS NOT NULL
  AND p.file_id NOT IN (SELECT file_id FROM load_log WHERE status = 'succeeded')
"""

MERGED_ROWS_SQL = """
WITH d AS (
  SELECT DISTINCT f.path, p.record_index, p.file_id, p.name, p.body, f.landed_at
  FROM person_records p JOIN landed_files f ON f.file_id = p.file_id
  WHERE p.name IS NOT NULL AND p.body IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY path, record_index ORDER BY landed_at DESC, file_id DESC) AS rn FROM d
)
SELECT path, record_index, file_id, name, body, landed_at FROM r WHERE rn = 1
"""

APPENDED_TWICE_SQL = """
SELECT name, body FROM person_records WHERE name IS NOT NULL AND body IS NOT NULL
UNION ALL
SELECT name, body FROM person_records WHERE name IS NOT NULL AND body IS NOT NULL
"""

PROFILE_STATUS_SQL = """
SELECT file_id, record_index,
  CASE WHEN profile_id IS NULL OR full_name IS NULL OR len(list_filter(tags, lambda x: x IS NULL)) > 0
         OR extra.member1 IS NOT NULL THEN 'quarantined' ELSE 'loaded' END AS status,
  CASE WHEN profile_id IS NULL THEN 'profile_id'
       WHEN full_name IS NULL THEN 'full_name'
       WHEN len(list_filter(tags, lambda x: x IS NULL)) > 0 THEN 'tags'
       WHEN extra.member1 IS NOT NULL THEN 'extra' END AS reason
FROM profile_records
"""

LOADED_PERSON_ROWS_SQL = """
SELECT p.file_id, p.record_index, p.name, p.body
FROM person_records p JOIN landed_files f ON f.file_id = p.file_id
WHERE f.subject = 'person' AND p.name IS NOT NULL AND p.body IS NOT NULL
"""

RESUMED_LOAD_RECONCILIATION_SQL = """
WITH counted AS (
  SELECT f.file_id, f.path,
    f.file_id NOT IN (SELECT file_id FROM load_log WHERE status = 'succeeded') AS pending,
    CAST(count(p.record_index) AS BIGINT) AS source_rows,
    CAST(count(*) FILTER (WHERE p.name IS NOT NULL AND p.body IS NOT NULL) AS BIGINT) AS valid_rows
  FROM landed_files f LEFT JOIN person_records p ON p.file_id = f.file_id
  WHERE f.subject = 'person'
  GROUP BY f.file_id, f.path
)
SELECT file_id, path, source_rows, valid_rows,
  CASE WHEN pending THEN valid_rows ELSE 0 END AS loaded_rows,
  CASE WHEN pending THEN source_rows - valid_rows ELSE 0 END AS quarantined_rows,
  CASE WHEN source_rows = 0 THEN 'empty' WHEN pending THEN 'complete' ELSE 'not loaded' END AS state
FROM counted
"""
