"""Text sinks: one line per row, one destination per branch tag."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_lines_by_tag(df: DataFrame, root: str, tag: str = "tag", line: str = "line") -> None:
    """Write every tag's lines in one pass, one folder ``<root>/<tag>=<value>`` per tag.

    A tag with no lines gets no folder.  Lines are written as given; a line
    that holds a newline would read back as two lines.
    """
    df.select(F.col(tag), F.col(line).alias("value")).write.partitionBy(tag).text(root)


def read_lines_by_tag(spark: SparkSession, root: str, tag: str = "tag", line: str = "line") -> DataFrame:
    """Read back what :func:`write_lines_by_tag` wrote, as ``(tag, line)``.

    The tag is taken as text from the folder name, never inferred as a number.
    Without any tag folder the result is empty.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root, f"{tag}=*")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.globStatus(path):
        return spark.createDataFrame([], f"`{tag}` string, `{line}` string")
    df = spark.read.schema(f"value string, `{tag}` string").text(root)
    return df.select(F.col(tag), F.col("value").alias(line))


def write_branches(branches: Mapping[str, DataFrame], root: str, line: str = "line") -> dict[str, str]:
    """Write each branch's lines to its own destination ``<root>/<tag>``.

    Each write is its own Spark job; share the branches' input with
    :func:`ingestflow.operators.fanout.shared` so it is computed once.
    """
    paths = {}
    for tag, df in branches.items():
        path = f"{root.rstrip('/')}/{tag}"
        df.select(F.col(line).alias("value")).write.text(path)
        paths[tag] = path
    return paths


def read_branches(spark: SparkSession, paths: Mapping[str, str], line: str = "line") -> DataFrame:
    """Read back each branch destination as ``(tag, line)`` rows."""
    out = None
    for tag, path in paths.items():
        part = spark.read.text(path).select(F.lit(tag).alias("tag"), F.col("value").alias(line))
        out = part if out is None else out.unionByName(part)
    if out is None:
        return spark.createDataFrame([], "tag string, line string")
    return out
