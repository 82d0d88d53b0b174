"""Loading person records with a permanent number in place of each name.

Long names are stored once, in a table of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.operators.hot_keys import join_unique
from ingestflow.operators.sequence import with_positions
from ingestflow.plans.loads import small_side
from ingestflow.session import unique_name, work_path
from ingestflow.sources.tables import append_table
from ingestflow.tables import read_table

FIRST_SEEN = ["landed_at", "file_id", "record_index"]


def number_new_names(spark: SparkSession, records: DataFrame, names: str) -> None:
    """Append the names of ``records`` that the table ``names`` lacks, numbered on from its largest key.

    New names are numbered without gaps in the order in which they first appear.  The
    table is created if it is missing, and keys in it never change, so a load that
    stopped half-way can be repeated.  Only one load may run at a time.
    """
    found = records.where("name is not null").groupBy("name").agg(F.min(F.struct(*FIRST_SEEN)).alias("first"))
    top = 0
    if spark.catalog.tableExists(names):
        known = spark.table(names)
        top = known.agg(F.max("name_key")).first()[0] or 0
        found = found.join(known, "name", "left_anti")
    numbered = with_positions(found.select("first.*", "name"), [*FIRST_SEEN, "name"])
    append_table(numbered.select((F.col("_position") + 1 + top).alias("name_key"), "name"), names, path=work_path(spark, "tables", names))


def load_with_name_keys(spark: SparkSession, records: DataFrame, names: str, target: str) -> None:
    """Append ``records`` to the table ``target`` with name_key in place of their name.

    ``records`` has landed_at, file_id, record_index, name and body.  Names are
    compared exactly as stored, the empty one included; rows without a name or a body are
    not loaded, and repeated rows all are.
    """
    rows = records.where("name is not null and body is not null")
    number_new_names(spark, rows, names)
    keyed = join_unique(rows.drop("landed_at"), spark.table(names), "name")
    append_table(keyed.select("file_id", "record_index", "name_key", "body"), target, path=work_path(spark, "tables", target))


def read_named(spark: SparkSession, names: str, target: str) -> DataFrame:
    """The rows of ``target`` with the name behind each key."""
    return join_unique(spark.table(target), spark.table(names), "name_key").select("file_id", "record_index", "name_key", "name", "body")


def name_key_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Load all person records into a new pair of tables, names and records, and read them back."""
    landed = read_table(spark, root, "landed_files").select("file_id", "landed_at")
    records = read_table(spark, root, "person_records").join(small_side(landed), "file_id")
    names, target = unique_name("person_names"), unique_name("person_keyed")
    load_with_name_keys(spark, records, names, target)
    return read_named(spark, names, target)


# Reference SQL (DuckDB).
NUMBERED_NAMES_SQL = """
WITH r AS (
  SELECT p.*, f.landed_at FROM person_records p JOIN landed_files f USING (file_id)
  WHERE p.name IS NOT NULL AND p.body IS NOT NULL
), firsts AS (SELECT name, min((landed_at, file_id, record_index)) AS seen FROM r GROUP BY name),
names AS (SELECT name, row_number() OVER (ORDER BY seen, name) AS name_key FROM firsts)
SELECT file_id, record_index, name_key, name, body FROM r JOIN names USING (name)
"""
