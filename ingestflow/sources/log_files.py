"""Log files of cluster workers as rows, one per entry.

An entry starts at a line like ``2026-09-01 07:05:09,031 [worker-3] INFO  Words:19 - text``
and goes on to the next such line, so messages of several lines stay whole.
Files are read in blocks by many tasks; an entry that crosses a block's end is
put together again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_START = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} \["
_HEAD = r"(?s)^(.{23}) \[(.*?)\]\s*(\S*)\s*(.*)$"


def read_log_entries(spark: SparkSession, folder: str) -> DataFrame:
    """logged_at, worker, level, source and message of every entry in the files under ``folder``.

    Only line feeds end a line.  The message is all after the first ``" - "``,
    untrimmed and without the entry's last line feed; an entry without that mark has a
    NULL message.  Times are UTC; one that is no date gives NULL.  Lines before a file's first entry are left out.
    """
    lines = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(folder)
        .select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            # Rises within a block, which one task reads from start to end.
            F.monotonically_increasing_id().alias("at"),
            "value",
        )
        .withColumn("start", F.when(F.col("value").rlike(_START), F.struct("block", "at")))
    )
    # The entry that is open where a block begins, from one row per block.
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    opened = lines.groupBy("file", "block").agg(F.max("start").alias("last")).select("file", "block", F.max("last").over(earlier).alias("open"))
    so_far = Window.partitionBy("file", "block").orderBy("at")
    entries = (
        lines.withColumn("start", F.max("start").over(so_far))
        .join(opened, ["file", "block"])
        .withColumn("entry", F.coalesce("start", "open"))
        .where("entry is not null")
        .groupBy("file", "entry")
        .agg(F.array_sort(F.collect_list(F.struct("block", "at", "value"))).alias("lines"))
        .select(F.array_join("lines.value", "\n").alias("text"))
    )
    mark = F.instr("text", " - ")
    head = F.when(mark > 0, F.col("text").substr(F.lit(1), mark - 1)).otherwise(F.col("text"))
    part = [F.regexp_extract(head, _HEAD, i) for i in range(5)]
    return entries.select(
        F.concat(F.translate(part[1], ",", "."), F.lit("Z")).try_cast("timestamp").alias("logged_at"),
        part[2].alias("worker"),
        part[3].alias("level"),
        part[4].alias("source"),
        F.when(mark > 0, F.col("text").substr(mark + 3, F.length("text"))).alias("message"),
    )
