"""How many load attempts ran at the same time, to size the cluster and its limits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ingestflow.tables import read_table

MINUTE = 60_000_000
HOUR = 60 * MINUTE


def _before(part: list, order: str) -> F.Column:
    """The sum of ``change`` over the earlier rows of a part."""
    window = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum("change").over(window), F.lit(0))


def load_overlap(log: DataFrame) -> DataFrame:
    """Per UTC hour the most attempts running at one moment, the earliest such moment, and unfinished attempts.

    An attempt adds one when it starts and takes one away when it finishes.
    Running sums are made in three steps, over hours, minutes and moments, so
    that no task sees more than one minute's moments however busy an hour is.
    """
    spark = log.sparkSession
    times = log.select(F.unix_micros("started_at").alias("start"), F.unix_micros("finished_at").alias("finish"))
    ran = times.where("finish > start").select(F.inline(F.array(
        F.struct(F.col("start").alias("moment"), F.lit(1).alias("change")), F.struct(F.col("finish").alias("moment"), F.lit(-1).alias("change"))
    )))
    first, last = ran.agg(F.floor(F.min("moment") / HOUR), F.floor(F.max("moment") / HOUR)).first()
    hours = spark.range(first, last + 1) if first is not None else spark.range(0)
    # Attempts from earlier hours count from the start of an hour on, even if nothing changes in it.
    every = ran.unionByName(hours.select((F.col("id") * HOUR).alias("moment"), F.lit(0).alias("change")))
    moments = every.groupBy("moment").agg(F.sum("change").alias("change")).select(
        "*", F.floor(F.col("moment") / MINUTE).alias("minute"), F.floor(F.col("moment") / HOUR).alias("hour")
    ).checkpoint()
    by_minute = moments.groupBy("hour", "minute").agg(F.sum("change").alias("change"))
    by_hour = by_minute.groupBy("hour").agg(F.sum("change").alias("change"))
    carried = by_hour.select("hour", _before([], "hour").alias("from_hours"))
    started = by_minute.select("hour", "minute", _before(["hour"], "minute").alias("from_minutes")).join(carried, "hour")
    within = moments.select("minute", "moment", (_before(["minute"], "moment") + F.col("change")).alias("so_far"))
    running = within.join(started, "minute").select("hour", "moment", (F.col("so_far") + F.col("from_minutes") + F.col("from_hours")).alias("n"))
    most = running.groupBy("hour").agg(F.max(F.struct("n", (-F.col("moment")).alias("back"))).alias("most"))
    open_ = times.where("finish is null").groupBy(F.floor(F.col("start") / HOUR).alias("hour")).agg(F.count("*").alias("unfinished"))
    n, zero = F.coalesce(F.col("most.n"), F.lit(0)), F.lit(0).cast("long")
    return (
        most.join(open_, "hour", "full")
        .where((n > 0) | F.col("unfinished").isNotNull())
        .select(
            F.timestamp_micros(F.col("hour") * HOUR).alias("hour"),
            n.cast("long").alias("most_running"),
            F.when(n > 0, F.timestamp_micros(-F.col("most.back"))).alias("reached_at"),
            F.coalesce("unfinished", zero).alias("unfinished"),
        )
    )


def load_overlap_job(spark: SparkSession, root: str) -> DataFrame:
    """The most load attempts that ran at the same time, per hour."""
    return load_overlap(read_table(spark, root, "load_log"))


# Reference SQL (DuckDB): attempts running at each start and at the start of each hour.
MOST_RUNNING_PER_HOUR_SQL = """
WITH a AS (SELECT started_at AS s, finished_at AS e FROM load_log WHERE finished_at > started_at),
hours AS (
  SELECT DISTINCT unnest(generate_series(date_trunc('hour', s), e - INTERVAL 1 MICROSECOND, INTERVAL 1 HOUR)) AS hour FROM a
), moments AS (SELECT hour, hour AS m FROM hours UNION SELECT date_trunc('hour', s), s FROM a),
running AS (SELECT hour, m, (SELECT count(*) FROM a WHERE s <= m AND e > m) AS n FROM moments),
most AS (SELECT hour, max(n) AS n, arg_max(m, (n, -epoch_us(m))) AS m FROM running GROUP BY hour),
u AS (SELECT date_trunc('hour', started_at) AS hour, count(*) AS unfinished FROM load_log WHERE finished_at IS NULL GROUP BY 1)
SELECT hour, coalesce(n, 0) AS most_running, m AS reached_at, coalesce(unfinished, 0) AS unfinished
FROM most FULL JOIN u USING (hour)
"""
