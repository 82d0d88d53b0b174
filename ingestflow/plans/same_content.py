"""Finding landed files that hold the same records, under whatever path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.tables import read_table

PARTS = 4


def record_digest(columns: list[str]) -> Column:
    """A 128-bit digest of a record as four whole numbers; NULL and empty values differ, NaN equals NaN."""
    options = {"ignoreNullFields": "false", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
    digest = F.md5(F.to_json(F.struct(*columns), options))
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(PARTS)])


def content_digests(records: DataFrame, file_col: str = "file_id", index_col: str = "record_index") -> DataFrame:
    """``file_col``, records and content: a digest of each file's records that their order does not change.

    The digests of a file's records are added up part by part, in every task
    first, so a file with very many records is no burden to one task.  Rows equal in
    file and place are one record.
    """
    columns = [c for c in records.columns if c not in (file_col, index_col)]
    once = records.select(file_col, index_col, record_digest(columns).alias("digest")).dropDuplicates([file_col, index_col])
    sums = [F.sum(F.col("digest")[i]).alias(f"part{i}") for i in range(PARTS)]
    return once.groupBy(file_col).agg(F.count("*").alias("records"), *sums).select(
        file_col, "records", F.array(*[f"part{i}" for i in range(PARTS)]).alias("content")
    )


def same_content_files(landed: DataFrame, records: dict[str, DataFrame]) -> DataFrame:
    """Files whose records at least one other file of their subject holds, equally often.

    ``records`` gives the table of each subject's records.  ``content_id`` is the smallest file with
    that content; ``paths`` of 1 means a plain re-delivery.
    """
    files = None
    for subject, rows in records.items():
        found = landed.where(F.col("subject") == subject).select("file_id", "path", "subject").join(content_digests(rows), "file_id")
        files = found if files is None else files.unionByName(found)
    files = files.checkpoint()
    key = ["subject", "records", "content"]
    groups = files.groupBy(*key).agg(
        F.min("file_id").alias("content_id"), F.count("*").alias("files"), F.countDistinct("path").alias("paths")
    )
    return files.join(groups.where("files > 1"), key).select("file_id", "path", "content_id", "records", "files", "paths")


def same_content_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Landed files that hold the same records as another file."""
    records = {subject: read_table(spark, root, f"{subject}_records") for subject in ("person", "profile")}
    return same_content_files(read_table(spark, root, "landed_files"), records)


# Reference SQL (DuckDB): whole records compared as sorted lists.
FILES_BY_CONTENT_SQL = """
WITH r AS (
  SELECT file_id, 'person' AS subject, record_index, to_json(row(name, hex(body))) AS v FROM person_records
  UNION ALL
  SELECT file_id, 'profile', record_index, to_json(row(profile_id, full_name, birth_date, epoch_us(signup_ts), local_signup_us, wake_time_us,
    wake_time_ms, CAST(score AS VARCHAR), balance, active, nickname, tags, visits, address, phones, extra, hex(avatar))) FROM profile_records
), once AS (SELECT DISTINCT * FROM r),
c AS (SELECT file_id, subject, count(*) AS records, list_sort(list(v)) AS content FROM once GROUP BY file_id, subject),
f AS (SELECT l.file_id, l.path, c.subject, c.records, c.content FROM c JOIN landed_files l ON l.file_id = c.file_id AND l.subject = c.subject),
g AS (
  SELECT subject, content, min(file_id) AS content_id, count(*) AS files, count(DISTINCT path) AS paths
  FROM f GROUP BY subject, content HAVING count(*) > 1
)
SELECT file_id, path, content_id, records, files, paths FROM f JOIN g USING (subject, content)
"""
