"""Column expressions shared by the jobs; all run inside the JVM."""

from ingestflow.functions.columns import (
    concat_null_literal,
    int_to_string,
    latin1_text,
    null_text,
    signed_remainder,
    trace_message,
    utc_day,
    utc_hour_start,
    utf8_lossy,
    utf8_safe,
)

__all__ = [
    "concat_null_literal",
    "int_to_string",
    "latin1_text",
    "null_text",
    "signed_remainder",
    "trace_message",
    "utc_day",
    "utc_hour_start",
    "utf8_lossy",
    "utf8_safe",
]
