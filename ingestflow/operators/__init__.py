"""DataFrame operators: routing, counters, lookups, traces, fan-out, flat-map,
Avro-schema conversion and conforming rows to a table schema."""
