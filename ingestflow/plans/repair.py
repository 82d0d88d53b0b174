"""Repairing append-only tables in which files were loaded more than once."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ingestflow.plans.loads import small_side
from ingestflow.sources.tables import replace_partitions


@dataclass
class Repair:
    """The table's rows after a repair, and per file loaded more than once: loads, kept_load and removed_rows."""

    rows: DataFrame
    report: DataFrame


def repair_double_loads(spark: SparkSession, table: str, partition: str, *, file_col: str = "file_id", load_col: str = "entry_id") -> Repair:
    """Leave each file's rows of its first load in ``table`` and remove those of later ones.

    ``load_col`` tells which load brought a row, and all rows of a file must lie
    in one value of the ``partition`` column.  Only partitions with such files are rewritten,
    in one statement.  Rows repeated within a load stay, and so do rows without a
    file or a load.  Repairing again changes nothing.
    """
    stored = spark.table(table)
    loads = stored.where(F.col(file_col).isNotNull() & F.col(load_col).isNotNull())
    loads = loads.groupBy(file_col, load_col, partition).agg(F.count("*").alias("rows")).checkpoint()
    doubled = loads.groupBy(file_col).agg(
        F.countDistinct(load_col).alias("loads"), F.min(load_col).alias("kept_load"), F.countDistinct(F.struct(partition)).alias("places")
    ).where("loads > 1")
    if not doubled.where("places > 1").isEmpty():
        raise ValueError(f"a file of {table} has rows in several values of {partition}")
    surplus = loads.join(doubled, file_col).where(F.col(load_col) != F.col("kept_load")).checkpoint()
    report = surplus.groupBy(file_col, "loads", "kept_load").agg(F.sum("rows").alias("removed_rows"))
    if not surplus.isEmpty():
        touched = small_side(surplus.select(partition).distinct())
        rows = stored.join(touched, stored[partition].eqNullSafe(touched[partition]), "left_semi")
        # Each file keeps a load, so no partition is left without rows to replace it.
        replace_partitions(rows.join(small_side(surplus.select(file_col, load_col)), [file_col, load_col], "left_anti").select(*stored.columns), table)
    return Repair(spark.table(table), report)
