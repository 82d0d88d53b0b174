"""The full history of each profile: which version was valid from when to when.

The stored table keeps one row per profile and landing time, also where nothing
changed, because a late record can split a period: the row after it may then
open a version of its own.  So files may be taken in in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.operators.sequence import with_previous
from ingestflow.plans.loads import small_side
from ingestflow.session import unique_name, work_path
from ingestflow.sources.tables import create_partitioned, replace_partitions
from ingestflow.tables import read_table

PERIOD = ["profile_id", "valid_from", "valid_to"]
GROUP = "profile_group"
GROUPS = 64
_OWN = [*PERIOD, "opens", GROUP]


def landed_profiles(landed: DataFrame, records: DataFrame) -> DataFrame:
    """Profile records with ``valid_from``, their file's landing time; rows without a profile_id are left out."""
    files = small_side(landed.select("file_id", F.col("landed_at").alias("valid_from")))
    return records.where(F.col("profile_id").isNotNull()).join(files, "file_id")


def _last_at_each_time(rows: DataFrame) -> DataFrame:
    """Of a profile's rows with equal landing times, the last by file and place in it."""
    values = [c for c in rows.columns if c not in ("profile_id", "valid_from")]
    last = F.max_by(F.struct(*values), F.struct("file_id", "record_index")).alias("_last")
    return rows.groupBy("profile_id", "valid_from").agg(last).select("profile_id", "valid_from", "_last.*")


def versions(rows: DataFrame) -> DataFrame:
    """``rows`` with ``opens`` (whether they differ from the profile's row before) and ``valid_to`` of those that do.

    ``file_id`` and ``record_index`` do not make a difference; NULL equals NULL and NaN equals NaN.
    """
    content = [c for c in rows.columns if c not in ("profile_id", "valid_from", "file_id", "record_index")]
    state = rows.withColumn("_state", F.struct(*content))
    before = with_previous(state, "profile_id", ["profile_id", "valid_from"], ["_state"])
    told = before.withColumn("opens", ~F.col("_state").eqNullSafe(F.col("previous__state"))).drop("_state", "previous__state").checkpoint()
    # The next version is the one before in reversed order.
    reversed_ = told.where("opens").withColumn("_back", -F.unix_micros("valid_from"))
    ended = with_previous(reversed_, "profile_id", ["profile_id", "_back"], ["valid_from"], prefix="_next_")
    opened = ended.withColumnRenamed("_next_valid_from", "valid_to").drop("_back")
    return opened.unionByName(told.where("not opens"), allowMissingColumns=True)


def update_history(spark: SparkSession, table: str, incoming: DataFrame) -> DataFrame:
    """Take landed profile records into the history in ``table``; return all versions.

    Only the groups of profiles that ``incoming`` touches are rewritten, in one
    statement.  Taking the same records in again changes nothing.
    """
    group = F.pmod(F.xxhash64("profile_id"), F.lit(GROUPS)).cast("int")
    columns = incoming.columns
    rows = incoming
    if spark.catalog.tableExists(table):
        # At most GROUPS values.
        touched = [r[0] for r in incoming.select(group).distinct().collect()]
        rows = spark.table(table).where(F.col(GROUP).isin(touched)).select(*columns).unionByName(incoming)
    found = versions(_last_at_each_time(rows))
    values = [c for c in columns if c not in _OWN]
    found = found.withColumn(GROUP, group).select(*PERIOD, *values, "opens", GROUP)
    create_partitioned(found, table, GROUP, work_path(spark, "tables", table))
    replace_partitions(found.repartition(GROUP, F.pmod(F.xxhash64("profile_id", "valid_from"), F.lit(8))), table)
    return history(spark, table)


def history(spark: SparkSession, table: str) -> DataFrame:
    """One row per version: its period and the record that opened it."""
    return spark.table(table).where("opens").drop("opens", GROUP)


def profile_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The versions of every profile from its delivered records, each with the period in which it was valid."""
    incoming = landed_profiles(read_table(spark, root, "landed_files"), read_table(spark, root, "profile_records"))
    return update_history(spark, unique_name("profile_history"), incoming)


# Reference SQL (DuckDB).
PROFILE_VERSIONS_SQL = """
WITH r AS (
  SELECT p.*, f.landed_at,
    row_number() OVER (PARTITION BY profile_id, landed_at ORDER BY p.file_id DESC, record_index DESC) AS n
  FROM profile_records p JOIN landed_files f USING (file_id) WHERE profile_id IS NOT NULL
), s AS (
  SELECT * EXCLUDE (n), row(full_name, birth_date, signup_ts, local_signup_us, wake_time_us, wake_time_ms, score, balance,
    active, nickname, tags, visits, address, phones, extra, avatar) AS state
  FROM r WHERE n = 1
), c AS (
  SELECT *, lag(state) OVER w IS NOT DISTINCT FROM state AND lag(file_id) OVER w IS NOT NULL AS same
  FROM s WINDOW w AS (PARTITION BY profile_id ORDER BY landed_at)
)
SELECT profile_id, landed_at AS valid_from, lead(landed_at) OVER (PARTITION BY profile_id ORDER BY landed_at) AS valid_to,
  file_id, record_index, full_name, birth_date, signup_ts, local_signup_us, wake_time_us, wake_time_ms, score, balance,
  active, nickname, tags, visits, address, phones, extra, avatar
FROM c WHERE NOT same
"""
