"""How the merged person table grows, partition by partition, to size merges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestflow.functions import utc_day
from ingestflow.plans.loads import MERGE_KEY, MERGE_PARTITION, deliveries, path_date
from ingestflow.tables import read_table


def merge_partition_report(landed: DataFrame, records: DataFrame) -> DataFrame:
    """Rows, keys and deliveries per partition of the merged table after each merge.

    One merge runs per UTC landing date.  A key counts from the first merge it
    appears in, a delivery from its own, so running distinct counts are running
    sums.  Partitions that a merge leaves alone keep their numbers and have a row too.
    """
    rows = deliveries(landed, records).select(
        *MERGE_KEY, "file_id", path_date().alias(MERGE_PARTITION), utc_day("landed_at").alias("merge_date")
    )
    place = [MERGE_PARTITION, "merge_date"]
    files = rows.groupBy("file_id", *place).agg(F.count("*").alias("n"))
    merged = files.groupBy(*place).agg(F.sum("n").alias("rows_merged"), F.count("*").alias("deliveries"), F.lit(0).cast("long").alias("keys"))
    first_seen = rows.groupBy(*MERGE_KEY, MERGE_PARTITION).agg(F.min("merge_date").alias("merge_date"))
    keys = first_seen.groupBy(*place).agg(F.count("*").alias("keys"))
    zero = F.lit(0).cast("long")
    changes = merged.unionByName(keys.select(*place, "keys", zero.alias("rows_merged"), zero.alias("deliveries"))).checkpoint()
    # One value per day on which files landed.
    dates = F.array(*[F.lit(r[0]) for r in changes.select("merge_date").distinct().orderBy("merge_date").collect()]).cast("array<date>")
    begun = changes.groupBy(MERGE_PARTITION).agg(F.min("merge_date").alias("begun"))
    untouched = begun.select(MERGE_PARTITION, F.explode(F.filter(dates, lambda d: d >= F.col("begun"))).alias("merge_date"))
    counters = ["rows_merged", "keys", "deliveries"]
    every = changes.unionByName(untouched, allowMissingColumns=True).groupBy(*place).agg(*[F.sum(c).alias(c) for c in counters])
    so_far = Window.partitionBy(MERGE_PARTITION).orderBy("merge_date")
    return every.select("merge_date", MERGE_PARTITION, *[F.sum(c).over(so_far).alias(c) for c in counters])


def merge_partition_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows, keys and deliveries per partition of the merged person table after each day's merge."""
    return merge_partition_report(read_table(spark, root, "landed_files"), read_table(spark, root, "person_records"))


# Reference SQL (DuckDB).
MERGED_PARTITION_SIZES_SQL = r"""
WITH r AS (
  SELECT f.path, p.record_index, p.file_id, CAST(f.landed_at AT TIME ZONE 'UTC' AS DATE) AS d,
    coalesce(nullif(regexp_extract(f.path, '(?:^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1), ''), 'none') AS path_date
  FROM person_records p JOIN landed_files f USING (file_id)
  WHERE p.name IS NOT NULL AND p.body IS NOT NULL
), merges AS (SELECT DISTINCT d AS merge_date FROM r)
SELECT merge_date, path_date, count(*) AS rows_merged,
  count(DISTINCT (path, record_index)) AS keys, count(DISTINCT file_id) AS deliveries
FROM merges JOIN r ON r.d <= merge_date GROUP BY merge_date, path_date
"""
