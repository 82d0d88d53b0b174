"""Batch ingestion and routing on Spark DataFrames.

The package loads Avro records into catalog tables under a schema derived
from the Avro schema, routes integer elements to named outputs while counting
each route, enriches rows from small lookup maps, shares intermediate results
between branches and exports text, JSON and Avro.  Every job is a plain
function from DataFrames (or table folders) to DataFrames, so Catalyst plans
and Spark runs the work on a cluster.

Subpackages:

* ``functions``  column expressions (signed remainder, null-printing concat,
  UTF-8 decodings, decimal formatting).
* ``sources``    Avro scan and sink, catalog tables, text and JSON sinks.
* ``operators``  routing, counters, lookups, traces, fan-out, flat-map,
  Avro-schema conversion and conforming.
* ``plans``      the jobs built from the operators.
* ``streaming``  the same jobs over Structured Streaming sources.
"""

from ingestflow.session import work_path, unique_name
from ingestflow.tables import read_table

__all__ = ["work_path", "unique_name", "read_table"]
