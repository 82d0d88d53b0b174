"""Loading person records into one table per format of their body."""

from __future__ import annotations

import json
import re
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from ingestflow.functions import utf8_safe
from ingestflow.operators.routing import report_counters
from ingestflow.session import remove_work_folder, unique_name, work_path
from ingestflow.sources.tables import append_table
from ingestflow.tables import read_table

TAGS = ["refused", "json", "text", "bytes"]
COLUMNS = ["file_id", "record_index", "name", "body"]

# One JSON token after white space: a mark, a string, or a number or literal name (RFC 8259).
_TOKEN = re.compile(
    r"[ \t\n\r]*+(?:([{}\[\],:])"
    r'|("(?:[^"\\\x00-\x1f]|\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4}))*+")'
    r"|((?:-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null)))"
)


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


# Numbers are checked, not converted, so their length does not matter.
_DECODER = json.JSONDecoder(parse_int=len, parse_float=len, parse_constant=_refuse)


def is_deep_object(text: str) -> bool:
    """Whether ``text``, which starts with ``{``, is one JSON object, however deeply it nests."""
    open_, expected, at = [], "value", 0
    while token := _TOKEN.match(text, at):
        mark, string, at = token[1], token[2], token.end()
        if mark in ("}", "]") and open_ and open_[-1] == mark and expected in ("next", f"first {mark}"):
            open_.pop()
            if not open_:
                return not text[at:].strip(" \t\n\r")
            expected = "next"
        elif expected in ("value", "first ]"):
            if mark in ("{", "["):
                open_.append("}" if mark == "{" else "]")
                expected = f"first {open_[-1]}"
            elif mark:
                return False
            else:
                expected = "next"
        elif expected in ("name", "first }") and string:
            expected = ":"
        elif expected == ":" and mark == ":":
            expected = "value"
        elif expected == "next" and mark == ",":
            expected = "name" if open_[-1] == "}" else "value"
        else:
            return False
    return False


def is_json_object(text: str | None) -> bool:
    """Whether the whole text is one JSON object; white space around it and repeated keys are allowed."""
    if text is None or not text.lstrip(" \t\n\r").startswith("{"):
        return False
    try:
        _DECODER.decode(text)
    except RecursionError:
        return is_deep_object(text)
    except ValueError:
        return False
    return True


@F.pandas_udf(BooleanType())
def _json_objects(texts: pd.Series) -> pd.Series:
    return texts.map(is_json_object).astype(bool)


def format_tag() -> Column:
    """``refused`` if name or body is NULL, else ``json`` for one JSON object, ``text`` for other UTF-8, ``bytes`` for the rest."""
    text = utf8_safe("body")
    # Only texts that start like an object reach Python.
    candidate = F.when(text.rlike(r"^[ \t\n\r]*\{"), text)
    return (
        F.when(F.col("name").isNull() | F.col("body").isNull(), "refused")
        .when(_json_objects(candidate), "json")
        .when(text.isNotNull(), "text")
        .otherwise("bytes")
    )


@dataclass
class FormatLoad:
    """The rows that one run loaded, with their tag, and how many went to each table."""

    rows: DataFrame
    counters: dict[str, int]


def load_by_format(spark: SparkSession, records: DataFrame, tables: dict[str, str]) -> FormatLoad:
    """Append every record to the table that ``tables`` names for its tag; missing tables are created.

    Bodies are tested once: the tagged rows are written to a staging folder,
    from which each table takes its part.  The folder is removed afterwards.
    """
    staging = work_path(spark, "body-formats")
    rows = records.select(*COLUMNS)
    rows.withColumn("tag", format_tag()).write.partitionBy("tag").parquet(staging)
    staged = spark.read.schema(rows.withColumn("tag", F.lit("")).schema).parquet(staging)
    found = {r["tag"]: r["count"] for r in staged.groupBy("tag").count().collect()}
    for tag in TAGS:
        append_table(staged.where(F.col("tag") == tag).drop("tag"), tables[tag], path=work_path(spark, "tables", tables[tag]))
    remove_work_folder(spark, staging)
    loaded = [spark.table(tables[tag]).select(F.lit(tag).alias("tag"), *COLUMNS) for tag in TAGS]
    every = loaded[0]
    for part in loaded[1:]:
        every = every.unionByName(part)
    return FormatLoad(every, {f"{tag}_count": found.get(tag, 0) for tag in TAGS})


def body_format_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Load person records into a table each for JSON, text, raw-byte and refused bodies; their counters are stored and logged."""
    run = load_by_format(spark, read_table(spark, root, "person_records"), {tag: unique_name(f"person_{tag}") for tag in TAGS})
    report_counters(spark, run.counters, work_path(spark, "body-format-counters"))
    return run.rows
