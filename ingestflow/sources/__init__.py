"""Scans and sinks: Avro files, catalog tables, text and JSON lines."""
