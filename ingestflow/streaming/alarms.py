"""Alarms for subjects that have had no new file for too long."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestflow.session import work_path
from ingestflow.streaming.jobs import _folder_numbers, _free_number, _run, per_batch, table_stream

DAY = 86_400_000_000
STATE = "subject string, first bigint, last bigint, alarmed boolean"


def missing_delivery_alarms(
    spark: SparkSession, files: DataFrame, out: str, checkpoint: str, *, quiet: int = DAY, trigger: dict | None = None
) -> DataFrame:
    """One alarm for every time a subject had no new file for more than ``quiet`` microseconds.

    The stream's time is the newest landing time of any subject, so an alarm is
    raised even if the subject never gets another file.  Files must arrive in
    the order of their landing times, batch by batch.

    Each batch keeps, per subject, its last landing time and whether that has
    raised an alarm, and writes its alarms to a folder of its own, which a replay
    replaces.  Within a batch, files are first summed up by slots of ``quiet``
    length: a gap that long never lies inside a slot, so a busy subject
    leaves few rows.
    """
    alarms, state = f"{out}/alarms", f"{out}/state"

    def write(batch: DataFrame, batch_id: int) -> None:
        landed = batch.select("subject", F.unix_micros("landed_at").alias("at"))
        slots = landed.groupBy("subject", F.floor(F.col("at") / quiet)).agg(F.min("at").alias("first"), F.max("at").alias("last"))
        seen = slots.select("subject", "first", "last", F.lit(False).alias("alarmed"))
        earlier = [n for n in _folder_numbers(spark, state, "batch") if n < batch_id]
        if earlier:
            seen = seen.unionByName(spark.read.schema(STATE).parquet(f"{state}/batch={earlier[-1]}"))
        seen = seen.persist()
        newest = F.lit(seen.agg(F.max("last")).first()[0]).cast("long")
        following = F.lead("first").over(Window.partitionBy("subject").orderBy("last"))
        gaps = seen.withColumn("until", F.coalesce(following, newest)).where((F.col("until") - F.col("last") > quiet) & ~F.col("alarmed"))
        gaps.select(
            "subject", F.timestamp_micros("last").alias("last_landed_at"), F.timestamp_micros(F.col("last") + quiet).alias("alarm_at")
        ).write.mode("overwrite").parquet(f"{alarms}/batch={batch_id}")
        last = seen.groupBy("subject").agg(F.max("last").alias("last"))
        kept = last.select("subject", F.col("last").alias("first"), "last", (newest - F.col("last") > quiet).alias("alarmed"))
        kept.coalesce(1).write.mode("overwrite").parquet(f"{state}/batch={batch_id}")
        seen.unpersist()

    _run(per_batch(files, checkpoint, write, lambda: _free_number(spark, state, "batch"), trigger=trigger))
    return spark.read.schema("subject string, last_landed_at timestamp, alarm_at timestamp, batch bigint").parquet(alarms).drop("batch")


def missing_delivery_alarm_job(spark: SparkSession, root: str) -> DataFrame:
    """Stream the landed files and raise an alarm when a subject has had none for more than a day."""
    base = work_path(spark, "delivery-alarms")
    return missing_delivery_alarms(spark, table_stream(spark, root, "landed_files"), f"{base}/out", f"{base}/checkpoint")


# Reference SQL (DuckDB).
GAPS_BETWEEN_DELIVERIES_SQL = """
WITH f AS (
  SELECT subject, landed_at, lead(landed_at, 1, (SELECT max(landed_at) FROM landed_files)) OVER (PARTITION BY subject ORDER BY landed_at) AS until
  FROM landed_files
)
SELECT subject, landed_at AS last_landed_at, landed_at + INTERVAL 1 DAY AS alarm_at FROM f WHERE until - landed_at > INTERVAL 1 DAY
"""
