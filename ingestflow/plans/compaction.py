"""Few large Avro files in place of many small ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingestflow.plans.loads import small_side
from ingestflow.sources.avro import avro_schema_for, read_avro, write_avro

MAX_RECORDS = 1_000_000


class IncompleteCompaction(RuntimeError):
    """The new files do not hold as many records as were read."""


def compact(records: DataFrame, out: str, *, by: str = "batch_date", max_records: int = MAX_RECORDS) -> DataFrame:
    """Write ``records`` as few Avro files, one folder under ``out`` per value of ``by``; return what they hold.

    No file holds more than ``max_records``, and a folder has at most twice as
    many files as that needs.  The new files appear once all are written, and
    their records are counted before the function returns.  The small files
    behind ``records`` stay; ``out`` must be a new folder.
    """
    spark = records.sparkSession
    counts = records.groupBy(by).agg(F.count("*").alias("_rows"), F.ceil(F.count("*") / max_records).alias("_slices")).checkpoint()
    total = counts.agg(F.sum("_rows")).first()[0] or 0
    # A slice goes to one task and is cut where it is too long: k slices of max_records or fewer on average give 2k files at most.
    sliced = records.join(small_side(counts), records[by].eqNullSafe(counts[by])).select(
        *[records[c] for c in records.columns], F.pmod(F.xxhash64(*[records[c] for c in records.columns]), F.col("_slices")).alias("_slice")
    )
    schema = avro_schema_for(records.drop(by), nullable_from_data=False)
    write_avro(sliced.repartition(by, "_slice").drop("_slice"), out, schema, partition_by=[by], max_records_per_file=max_records)
    if not total:
        return records.limit(0)
    new = read_avro(spark, out, schema)
    if new.count() != total:
        raise IncompleteCompaction(f"{out} does not hold the {total} records that were read")
    return new.select(*[F.col(f.name).cast(f.dataType) for f in records.schema.fields])
