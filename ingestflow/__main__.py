"""Run one job over a folder of tables and write its result.

    spark-submit --py-files ingestflow.zip ingestflow/__main__.py route_counters \\
        --tables hdfs:///landing/tables --out hdfs:///reports/route_counters

    spark-submit --py-files ingestflow.zip ingestflow/__main__.py load_avro_files \\
        --files 'hdfs:///landing/person/**/*.avro' --table person --schema hdfs:///schemas/person.avsc

``--list`` prints the job names.  The result is written as Parquet (or
shown with ``--show N``); jobs that load tables or stream also leave their
tables and checkpoints under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import logging
import sys

from ingestflow.jobs import JOBS


def _print_counters() -> None:
    """Send the counters that jobs report to standard output."""
    log = logging.getLogger("ingestflow")
    log.setLevel(logging.INFO)
    log.handlers = [logging.StreamHandler(sys.stdout)]


def _load_files(files: str, table: str, schema: str | None) -> int:
    from pyspark.sql import SparkSession

    from ingestflow.plans.loads import load_avro_files

    spark = SparkSession.builder.appName("ingestflow-load_avro_files").getOrCreate()
    text = spark.read.text(schema, wholetext=True).first()[0] if schema else None
    load_avro_files(spark, files, table, avro_schema=text)
    return 0


def main(argv: list[str] | None = None) -> int:
    """Parse the arguments, run the job and write or show its result; return the exit code."""
    parser = argparse.ArgumentParser(prog="ingestflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("--tables", help="folder holding <table>.parquet inputs")
    parser.add_argument("--out", help="folder to write the result to as Parquet")
    parser.add_argument("--show", type=int, default=0, help="print the first N rows instead of writing")
    parser.add_argument("--files", help="load_avro_files: path or glob of the Avro files to load")
    parser.add_argument("--table", help="load_avro_files: catalog table to append to")
    parser.add_argument("--schema", help="load_avro_files: file with the Avro record schema; by default the schemas inside the files")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--tune", action="store_true", help="size shuffle and scan partitions from the input size")
    args = parser.parse_args(argv)
    if args.list:
        for name in sorted(JOBS):
            print(name)
        return 0
    if args.job == "load_avro_files" and args.files and args.table:
        return _load_files(args.files, args.table, args.schema)
    if args.job not in JOBS or not args.tables or not (args.out or args.show):
        parser.print_usage(sys.stderr)
        return 2
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"ingestflow-{args.job}").getOrCreate()
    if args.tune:
        from ingestflow.session import tune_for_input

        tune_for_input(spark, args.tables)
    _print_counters()
    result = JOBS[args.job](spark, args.tables)
    if args.show:
        result.show(args.show, truncate=False)
    else:
        result.write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
