"""Every job by name, each a function of (spark, tables folder) returning a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ingestflow.plans import (
    body_formats,
    enrich_jobs,
    exports,
    history,
    load_overlap,
    loads,
    merge_report,
    monitoring,
    name_typos,
    routing_jobs,
    same_content,
    schema_jobs,
)
from ingestflow.streaming import alarms
from ingestflow.streaming import jobs as streams

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "avro_load_person": loads.avro_load_person_job,
    "avro_load_quarantine": loads.avro_load_quarantine_job,
    "avro_load_restart": loads.avro_load_restart_job,
    "avro_load_merge": loads.avro_load_merge_job,
    "load_read_back": loads.load_read_back_job,
    "table_append": loads.table_append_job,
    "load_reconciliation": loads.load_reconciliation_job,
    "body_format_load": body_formats.body_format_load_job,
    "merge_partition_report": merge_report.merge_partition_report_job,
    "profile_history": history.profile_history_job,
    "profile_load": loads.profile_load_job,
    "profile_load_quarantine": loads.profile_load_quarantine_job,
    "route_to_text": routing_jobs.route_to_text_job,
    "text_sink": routing_jobs.text_sink_job,
    "route_to_folders": routing_jobs.route_to_folders_job,
    "multi_output_route": routing_jobs.multi_output_route_job,
    "route_counters": routing_jobs.route_counters_job,
    "route_counts_by_day": routing_jobs.route_counts_by_day_job,
    "unrouted_elements": routing_jobs.unrouted_elements_job,
    "signed_remainder": routing_jobs.signed_remainder_job,
    "int_to_string": routing_jobs.int_to_string_job,
    "map_elements": routing_jobs.map_elements_job,
    "filter_by": routing_jobs.filter_by_job,
    "log_tap": routing_jobs.log_tap_job,
    "route_traced": routing_jobs.route_traced_job,
    "shared_filters_traced": routing_jobs.shared_filters_traced_job,
    "shared_fanout": routing_jobs.shared_fanout_job,
    "log_words": routing_jobs.log_words_job,
    "flat_map_fn": routing_jobs.flat_map_fn_job,
    "counting_job": routing_jobs.counting_job,
    "enrich_with_label": enrich_jobs.enrich_with_label_job,
    "side_map_view": enrich_jobs.side_map_view_job,
    "side_input_lookup": enrich_jobs.side_input_lookup_job,
    "concat_null_literal": enrich_jobs.concat_null_literal_job,
    "enrich_mod_k": enrich_jobs.enrich_mod_k_job,
    "load_status_report": monitoring.load_status_report_job,
    "stuck_runs": monitoring.stuck_runs_job,
    "redelivered_files": monitoring.redelivered_files_job,
    "late_files": monitoring.late_files_job,
    "records_per_batch_date": monitoring.records_per_batch_date_job,
    "body_decode_report": monitoring.body_decode_report_job,
    "duplicate_records": monitoring.duplicate_records_job,
    "top_names": monitoring.top_names_job,
    "name_variants": monitoring.name_variants_job,
    "approx_distinct_names": monitoring.approx_distinct_names_job,
    "approx_body_quantiles": monitoring.approx_body_quantiles_job,
    "landing_codec_report": monitoring.landing_codec_report_job,
    "load_latency": monitoring.load_latency_job,
    "load_overlap": load_overlap.load_overlap_job,
    "same_content_files": same_content.same_content_files_job,
    "name_typos": name_typos.name_typos_job,
    "missing_delivery_alarm": alarms.missing_delivery_alarm_job,
    "profile_to_json": exports.profile_to_json_job,
    "avro_sink": exports.avro_sink_job,
    "avro_roundtrip_profile": exports.avro_roundtrip_profile_job,
    "record_project": exports.record_project_job,
    "bytes_to_string_lossy": exports.bytes_to_string_lossy_job,
    "bytes_to_string_safe": exports.bytes_to_string_safe_job,
    "table_preview": exports.table_preview_job,
    "conform_types": exports.conform_types_job,
    "conform_modes": exports.conform_modes_job,
    "conform_nested": exports.conform_nested_job,
    "schema_catalog": schema_jobs.schema_catalog_job,
    "schema_json_fields": schema_jobs.schema_json_fields_job,
    "schema_errors": schema_jobs.schema_errors_job,
    "schema_type_closure": schema_jobs.schema_type_closure_job,
    "writer_schema_check": schema_jobs.writer_schema_check_job,
    "table_schema_compat": schema_jobs.table_schema_compat_job,
    "schema_version_compat": schema_jobs.schema_version_compat_job,
    "route_stream": streams.route_stream_job,
    "enrich_stream": streams.enrich_stream_job,
    "route_counts_windowed": streams.route_counts_windowed_job,
    "dedupe_elements_stream": streams.dedupe_elements_stream_job,
    "trace_stream": streams.trace_stream_job,
    "schema_catalog_stream": streams.schema_catalog_stream_job,
}
