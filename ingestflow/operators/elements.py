"""User functions over elements: one-to-one maps and zero-or-more flat maps.

Pass a function of Columns where one exists; it becomes part of the plan and
runs in the JVM.  A plain Python function is the slow path: a map runs as an
Arrow-batched Python UDF (values arrive as Python objects, NULL as None) and a
flat map through ``mapInPandas``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def map_elements(
    df: DataFrame, fn: Callable[[Any], Any], output: str, return_type: str | None = None, source: str = "value"
) -> DataFrame:
    """Add ``output = fn(source)`` to every row.

    With ``return_type`` None, ``fn`` takes and returns a Column.  Otherwise
    ``fn`` is a Python function of one non-NULL value; NULL stays NULL.
    """
    if return_type is None:
        return df.withColumn(output, fn(F.col(source)))
    udf = F.udf(lambda v: None if v is None else fn(v), return_type, useArrow=True)
    return df.withColumn(output, udf(F.col(source)))


def flat_map_elements(df: DataFrame, fn: Callable[[dict[str, Any]], Iterable[dict[str, Any]]], schema: str) -> DataFrame:
    """Rows ``fn(row)`` for every input row (zero or more each), with the given output schema."""
    names = [part.strip().split()[0].strip("`") for part in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = [r for row in batch.to_dict("records") for r in fn(row)]
            yield pd.DataFrame(out, columns=names)

    return df.mapInPandas(run, schema)

