"""Streaming jobs over landing folders.

Every job reads files as they land, keeps its progress in a checkpoint
folder and writes to an exactly-once sink, so a stopped job restarted on the
same checkpoint neither skips nor repeats input.  ``trigger`` defaults to
processing everything available and stopping; with a processing-time
trigger the job runs until its query is stopped.

Sinks are Spark's file and table sinks, which commit each micro-batch through
the checkpoint, and ``foreachBatch`` writers that overwrite one folder or one
table partition per batch number, so a replayed batch replaces its own output.
A new checkpoint on an existing output goes on after the numbers in use.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ingestflow.functions import concat_null_literal, int_to_string, signed_remainder, utc_day
from ingestflow.operators.catalog import schema_catalog
from ingestflow.operators.lookup import check_unique_keys, enrich
from ingestflow.operators.routing import PARITY_COUNTERS, counter_columns, matched_tags, parity_routes, route
from ingestflow.operators.trace import ALL_LABEL, trace
from ingestflow.plans.loads import PERSON_COLUMNS, required_failures
from ingestflow.session import unique_name, work_path

AVAILABLE_NOW = {"availableNow": True}


def table_stream(spark: SparkSession, root: str, name: str, files_per_batch: int | None = 1000) -> DataFrame:
    """The Parquet files of table ``name`` under ``root`` as a file stream.

    Files are taken oldest first; ``files_per_batch`` bounds each micro-batch.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    # A one-character glob class makes the file source list the path as a
    # pattern, which works whether the table is one file or a folder of files.
    pattern = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(pattern)


def folder_stream(spark: SparkSession, folder: str, schema, fmt: str = "parquet", files_per_batch: int | None = None, **options) -> DataFrame:
    """Files landing in ``folder`` (a folder or glob) as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema).format(fmt).options(**options)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(folder)


def avro_landing_stream(
    spark: SparkSession, folder: str, reader_schema: str, spark_schema: str, files_per_batch: int | None = 1000
) -> DataFrame:
    """Avro files landing anywhere under ``folder`` as a stream, read under ``reader_schema``.

    ``spark_schema`` is the DDL of the rows the reader schema yields; files
    are taken oldest first, at most ``files_per_batch`` per micro-batch.
    """
    from ingestflow.sources.avro import avro_format

    return folder_stream(
        spark, folder, spark_schema, fmt=avro_format(spark), files_per_batch=files_per_batch,
        avroSchema=reader_schema, recursiveFileLookup="true",
    )


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def to_files(df: DataFrame, out: str, checkpoint: str, *, partition_by: list[str] | None = None, trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Append a stream to Parquet files under ``out`` through the exactly-once file sink."""
    w = df.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).outputMode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if name:
        w = w.queryName(name)
    return w.trigger(**(trigger or AVAILABLE_NOW)).start()


def _is_whole(spark: SparkSession, folder: str) -> bool:
    """Whether a Spark write to ``folder`` was completed."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def _first_number(spark: SparkSession, checkpoint: str, free: Callable[[], int]) -> int:
    """The output number of the checkpoint's first batch: ``free()`` when the checkpoint is new, then kept in it."""
    kept = f"{checkpoint}/first_batch"
    if not _is_whole(spark, kept):
        spark.createDataFrame([(free(),)], "n bigint").coalesce(1).write.mode("overwrite").parquet(kept)
    return spark.read.parquet(kept).first()[0]


def per_batch(
    df: DataFrame, checkpoint: str, fn: Callable[[DataFrame, int], None], free: Callable[[], int], *, trigger: dict | None = None
) -> StreamingQuery:
    """Run ``fn(batch, number)`` per micro-batch; ``fn`` must replace its output for a replayed number.

    Numbers start at ``free()``, the first one that the output does not hold
    yet, so a new checkpoint never replaces what an earlier one wrote.
    """
    first = _first_number(df.sparkSession, checkpoint, free)
    w = df.writeStream.foreachBatch(lambda batch, batch_id: fn(batch, first + batch_id)).option("checkpointLocation", checkpoint)
    return w.trigger(**(trigger or AVAILABLE_NOW)).start()


@dataclass
class StreamRun:
    """What a streaming job wrote: rows read back, and counters where the job keeps them."""

    rows: DataFrame
    counters: dict[str, int] | None = None


def route_stream(spark: SparkSession, elements: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamRun:
    """Route streaming elements to even and odd outputs, counting every route per batch.

    Each batch writes its lines under ``lines/batch=<id>/tag=<tag>`` and its
    counters under ``counters/batch=<id>``, replacing both if the batch is
    replayed after a failure.  The running counters are the sums over batches.
    """
    routes = parity_routes("value")
    cols = counter_columns(routes, PARITY_COUNTERS)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("value").persist()
        try:
            lines = route(batch, routes).select("tag", int_to_string("value").alias("line"))
            lines.write.mode("overwrite").partitionBy("tag").parquet(f"{out}/lines/batch={batch_id}")
            batch.agg(*[c.alias(n) for n, c in cols.items()]).write.mode("overwrite").parquet(f"{out}/counters/batch={batch_id}")
        finally:
            batch.unpersist()

    _run(per_batch(elements, checkpoint, write, lambda: _free_number(spark, f"{out}/lines", "batch"), trigger=trigger))
    return collect_route_stream(spark, out)


def collect_route_stream(spark: SparkSession, out: str) -> StreamRun:
    """The lines and summed counters written so far by :func:`route_stream`."""
    lines = spark.read.option("basePath", f"{out}/lines").schema("line string, batch bigint, tag string").parquet(f"{out}/lines")
    sums = spark.read.parquet(f"{out}/counters").drop("batch")
    totals = sums.agg(*[F.sum(c).cast("bigint").alias(c) for c in sums.columns]).collect()[0].asDict()
    return StreamRun(lines.select("tag", "line"), {k: int(v or 0) for k, v in totals.items()})


def route_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the elements table through parity routing; the lines written, as (tag, line)."""
    base = work_path(spark, "route-stream")
    return route_stream(spark, table_stream(spark, root, "elements"), f"{base}/out", f"{base}/checkpoint").rows


def enrich_stream(spark: SparkSession, elements: DataFrame, lookup: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> DataFrame:
    """Enrich streaming elements from a static lookup by value % 2; the lookup keys are checked first."""
    check_unique_keys(lookup, "map_key")
    joined = enrich(elements.select("value"), lookup, signed_remainder("value", 2), "map_key")
    rows = joined.select("value", concat_null_literal("value", "label").alias("enriched"))
    _run(to_files(rows, out, checkpoint, trigger=trigger))
    return spark.read.parquet(out)


def enrich_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the elements table through the label lookup by value % 2."""
    base = work_path(spark, "enrich-stream")
    lookup = spark.read.parquet(f"{root.rstrip('/')}/label_map.parquet")
    return enrich_stream(spark, table_stream(spark, root, "elements"), lookup, f"{base}/out", f"{base}/checkpoint")


def parity_tag() -> F.Column:
    """``even``, ``odd`` or ``unrouted`` for each element value."""
    tags = matched_tags(parity_routes("value"))
    return F.when(F.size(tags) == 0, F.lit("unrouted")).otherwise(tags.getItem(0))


def route_counts_windowed(
    spark: SparkSession, elements: DataFrame, out: str, checkpoint: str, *, trigger: dict | None = None
) -> DataFrame:
    """Counts per (UTC emission hour, parity tag); a row counts in its emission hour however late it arrives.

    Each batch writes the counts of its own rows under ``updates/batch=<id>``,
    replacing them if it is replayed; :func:`window_counts` adds them up.  No
    window is kept open in state, so no row is ever too late.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        hour = F.window("emitted_at", "1 hour").start.alias("window_start")
        counts = batch.groupBy(hour, parity_tag().alias("tag")).agg(F.count(F.lit(1)).alias("n"))
        counts.write.mode("overwrite").parquet(f"{out}/updates/batch={batch_id}")

    _run(per_batch(elements, checkpoint, write, lambda: _free_number(spark, f"{out}/updates", "batch"), trigger=trigger))
    return window_counts(spark, out)


def _folder_numbers(spark: SparkSession, root: str, key: str) -> list[int]:
    """The numbers ``v`` of the completely written ``key=v`` folders directly under ``root``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = [st.getPath() for st in fs.listStatus(path) if st.isDirectory() and st.getPath().getName().startswith(f"{key}=")]
    whole = [p for p in found if fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))]
    return sorted(int(p.getName().split("=", 1)[1]) for p in whole)


def _free_number(spark: SparkSession, root: str, key: str) -> int:
    return max(_folder_numbers(spark, root, key), default=-1) + 1


def window_counts(spark: SparkSession, out: str) -> DataFrame:
    """The count per (window_start, tag) over all batches written by :func:`route_counts_windowed`.

    It adds the batches written since the newest snapshot to that snapshot and
    stores the sums as a new one, ``snapshots/upto=<last batch>``, so a
    long-running stream never re-reads more than one snapshot and its recent
    batches.  A snapshot that a crash left half written is ignored and replaced.
    """
    updates, snapshots = f"{out}/updates", f"{out}/snapshots"
    taken = _folder_numbers(spark, snapshots, "upto")
    upto = taken[-1] if taken else -1
    newer = [b for b in _folder_numbers(spark, updates, "batch") if b > upto]
    if newer:
        rows = spark.read.parquet(updates).where(F.col("batch").between(upto + 1, newer[-1])).select("window_start", "tag", "n")
        if upto >= 0:
            rows = rows.unionByName(spark.read.parquet(f"{snapshots}/upto={upto}"))
        upto = newer[-1]
        sums = rows.groupBy("window_start", "tag").agg(F.sum("n").alias("n"))
        sums.write.mode("overwrite").parquet(f"{snapshots}/upto={upto}")
    if upto < 0:
        return spark.createDataFrame([], "window_start timestamp, tag string, n bigint")
    return spark.read.parquet(f"{snapshots}/upto={upto}")


def route_counts_windowed_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the elements table into hourly per-tag counts."""
    base = work_path(spark, "windowed-counts")
    return route_counts_windowed(spark, table_stream(spark, root, "elements"), f"{base}/out", f"{base}/checkpoint")


def dedupe_stream(spark: SparkSession, elements: DataFrame, out: str, checkpoint: str, *, trigger: dict | None = None) -> DataFrame:
    """Pass each element_id once, however late its copies arrive.

    Copies of an element are identical, arrival time included, so a batch is
    compared only with the rows kept earlier for its own arrival days.  Each
    batch writes ``batch=<id>/arrived_on=<day>`` and ignores its own earlier
    output when it is replayed.
    """
    schema = T.StructType([*elements.schema.fields, T.StructField("batch", T.LongType()), T.StructField("arrived_on", T.DateType())])

    def kept() -> DataFrame:
        return spark.read.schema(schema).parquet(out)

    def write(batch: DataFrame, batch_id: int) -> None:
        day = F.coalesce(utc_day("arrived_at"), F.lit("1970-01-01").cast("date"))
        fresh = batch.dropDuplicates(["element_id"]).withColumn("arrived_on", day)
        if _folder_numbers(spark, out, "batch"):
            days = [r[0] for r in fresh.select("arrived_on").distinct().collect()]
            before = kept().where(F.col("arrived_on").isin(days) & (F.col("batch") < batch_id)).select("element_id")
            fresh = fresh.join(before, "element_id", "left_anti")
        fresh.write.mode("overwrite").partitionBy("arrived_on").parquet(f"{out}/batch={batch_id}")

    _run(per_batch(elements, checkpoint, write, lambda: _free_number(spark, out, "batch"), trigger=trigger))
    return kept().select(*elements.columns)


def dedupe_elements_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the elements table, passing each element_id once."""
    base = work_path(spark, "dedupe-stream")
    return dedupe_stream(spark, table_stream(spark, root, "elements"), f"{base}/out", f"{base}/checkpoint")


def trace_stream(spark: SparkSession, elements: DataFrame, out: str, checkpoint: str, label: str = ALL_LABEL, trigger: dict | None = None) -> DataFrame:
    """A labelled trace message per streaming element, written exactly once."""
    _run(to_files(trace(elements, label, "value"), out, checkpoint, trigger=trigger))
    return spark.read.parquet(out)


def trace_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the elements table through a labelled trace."""
    base = work_path(spark, "trace-stream")
    return trace_stream(spark, table_stream(spark, root, "elements"), f"{base}/out", f"{base}/checkpoint")


def schema_catalog_stream(spark: SparkSession, registry: DataFrame, table: str, checkpoint: str, path: str | None = None, trigger: dict | None = None) -> DataFrame:
    """Convert schemas as they are registered and append their catalog rows to ``table``.

    A bad schema yields its error row and the stream goes on.  The table sink
    commits each micro-batch through the checkpoint, so a restart appends
    every schema's rows exactly once.
    """
    rows = schema_catalog(registry).drop("reason")
    w = rows.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    if path:
        w = w.option("path", path)
    _run(w.trigger(**(trigger or AVAILABLE_NOW)).toTable(table))
    return spark.table(table)


def schema_catalog_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the schema registry into a table of catalog rows."""
    base = work_path(spark, "catalog-stream")
    stream = table_stream(spark, root, "schema_registry")
    return schema_catalog_stream(spark, stream, unique_name("schema_catalog"), f"{base}/checkpoint", path=f"{base}/table")


BATCH_COLUMN = "load_batch"


def _batch_table(spark: SparkSession, table: str, schema: str, path: str) -> None:
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE {table} ({schema}, {BATCH_COLUMN} BIGINT) USING parquet PARTITIONED BY ({BATCH_COLUMN}) LOCATION '{path}'")


def load_stream(
    spark: SparkSession, records: DataFrame, table: str, quarantine: str, checkpoint: str, *, location: str, trigger: dict | None = None
) -> DataFrame:
    """Append streaming records to ``table``; rows with NULL REQUIRED fields go to ``quarantine``.

    Both tables are partitioned by micro-batch number, and each batch overwrites
    only its own partition, so a batch replayed after a failure replaces what
    it wrote and every landed file is loaded exactly once.
    """
    columns = "file_id BIGINT, record_index INT, name STRING, body BINARY"
    _batch_table(spark, table, columns, f"{location}/table")
    _batch_table(spark, quarantine, columns + ", reason STRING", f"{location}/quarantine")

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", required_failures(batch, PERSON_COLUMNS)).persist()
        view = unique_name("load_batch")
        try:
            tagged.createOrReplaceTempView(view)
            spec = f"PARTITION ({BATCH_COLUMN} = {int(batch_id)})"
            tagged.sparkSession.sql(
                f"INSERT OVERWRITE TABLE {table} {spec} SELECT file_id, record_index, name, body FROM {view} WHERE reason IS NULL"
            )
            tagged.sparkSession.sql(
                f"INSERT OVERWRITE TABLE {quarantine} {spec} "
                f"SELECT file_id, record_index, name, body, reason FROM {view} WHERE reason IS NOT NULL"
            )
        finally:
            tagged.sparkSession.catalog.dropTempView(view)
            tagged.unpersist()

    def free() -> int:
        held = spark.table(table).select(BATCH_COLUMN).union(spark.table(quarantine).select(BATCH_COLUMN))
        return held.agg(F.coalesce(F.max(BATCH_COLUMN), F.lit(-1)) + 1).first()[0]

    _run(per_batch(records, checkpoint, write, free, trigger=trigger))
    return spark.table(table).drop(BATCH_COLUMN)


# Reference SQL (DuckDB) for the streaming jobs' final results.
DISTINCT_ELEMENTS_SQL = "SELECT DISTINCT element_id, value, source, emitted_at, arrived_at FROM elements"

HOURLY_ROUTE_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, emitted_at AT TIME ZONE 'UTC') AS window_start,
  CASE WHEN value % 2 = 0 THEN 'even' WHEN value % 2 = 1 THEN 'odd' ELSE 'unrouted' END AS tag,
  CAST(count(*) AS BIGINT) AS n
FROM elements GROUP BY ALL
"""
