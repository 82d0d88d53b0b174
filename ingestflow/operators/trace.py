"""Trace taps: pass rows through and record one labelled message per row.

The testable form of a tap is a trace DataFrame ``(label, message)``; it is an
ordinary projection.  :func:`log_tap` is the executor-log form: it writes each
message to the Python log of the task that processes the row and returns the
rows unchanged, one Arrow batch at a time.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingestflow.functions import trace_message

ALL_LABEL, EVEN_LABEL, ODD_LABEL = "LogAllLabel", "LogEvenLabel", "LogOddLabel"


def trace(df: DataFrame, label: str, value: str | Column = "value") -> DataFrame:
    """``(label, message)`` with ``message = [label] processing <value>`` per row."""
    return df.select(F.lit(label).alias("label"), trace_message(label, F.col(value) if isinstance(value, str) else value).alias("message"))


def trace_taps(df: DataFrame, taps: Mapping[str, Column | None], value: str = "value") -> DataFrame:
    """Several taps over one input in a single pass.

    ``taps`` maps a label to the condition of the rows it sees (None for
    every row).  Each row yields one message per tap that sees it, so the
    input is scanned once however many taps there are.
    """
    labels = F.array_compact(
        F.array(*[F.lit(lab) if cond is None else F.when(cond, F.lit(lab)) for lab, cond in taps.items()])
    )
    exploded = df.select(F.explode(labels).alias("label"), F.col(value))
    return exploded.select("label", trace_message(F.col("label"), F.col(value)).alias("message"))


def log_tap(df: DataFrame, label: str, value: str = "value", logger: str = "ingestflow.trace") -> DataFrame:
    """Return ``df`` unchanged, logging ``[label] processing <value>`` per row on the executor."""
    schema = df.schema
    idx = df.columns.index(value)

    def passthrough(batches: Iterator) -> Iterator:
        log = logging.getLogger(logger)
        for batch in batches:
            for v in batch.column(idx).to_pylist():
                log.info("[%s] processing %s", label, "null" if v is None else v)
            yield batch

    return df.mapInArrow(passthrough, schema)
