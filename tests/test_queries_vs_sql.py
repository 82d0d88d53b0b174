"""Every job with a reference SQL statement returns the same bag of rows as DuckDB.

Each job runs over whole tables: the sf0.01 tables and the small odd tables
with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from ingestflow.plans import enrich_jobs, exports, history, load_overlap, loads, merge_report, monitoring, name_keys, routing_jobs, same_content
from ingestflow.streaming import alarms
from ingestflow.streaming import jobs as streams
from tests.compare import assert_same_bag, duck

CASES = {
    "load_read_back": (loads.load_read_back_job, loads.LOAD_READ_BACK_SQL),
    "avro_load_quarantine": (loads.avro_load_quarantine_job, loads.QUARANTINE_STATUS_SQL),
    "avro_load_restart": (loads.avro_load_restart_job, loads.RESTART_ROWS_SQL),
    "avro_load_merge": (loads.avro_load_merge_job, loads.MERGED_ROWS_SQL),
    "table_append": (loads.table_append_job, loads.APPENDED_TWICE_SQL),
    "load_reconciliation": (loads.load_reconciliation_job, loads.RESUMED_LOAD_RECONCILIATION_SQL),
    "merge_partition_report": (merge_report.merge_partition_report_job, merge_report.MERGED_PARTITION_SIZES_SQL),
    "name_key_load": (name_keys.name_key_load_job, name_keys.NUMBERED_NAMES_SQL),
    "profile_history": (history.profile_history_job, history.PROFILE_VERSIONS_SQL),
    "load_overlap": (load_overlap.load_overlap_job, load_overlap.MOST_RUNNING_PER_HOUR_SQL),
    "same_content_files": (same_content.same_content_files_job, same_content.FILES_BY_CONTENT_SQL),
    "missing_delivery_alarm": (alarms.missing_delivery_alarm_job, alarms.GAPS_BETWEEN_DELIVERIES_SQL),
    "profile_load_quarantine": (loads.profile_load_quarantine_job, loads.PROFILE_STATUS_SQL),
    "route_to_text": (routing_jobs.route_to_text_job, routing_jobs.PARITY_LINES_SQL),
    "text_sink": (routing_jobs.text_sink_job, routing_jobs.PARITY_LINES_SQL),
    "route_to_folders": (routing_jobs.route_to_folders_job, routing_jobs.RULE_LINES_SQL),
    "multi_output_route": (routing_jobs.multi_output_route_job, routing_jobs.RULE_ROUTES_SQL),
    "route_counters": (routing_jobs.route_counters_job, routing_jobs.ROUTE_COUNTERS_SQL),
    "route_counts_by_day": (routing_jobs.route_counts_by_day_job, routing_jobs.ROUTE_COUNTS_BY_DAY_SQL),
    "unrouted_elements": (routing_jobs.unrouted_elements_job, routing_jobs.UNROUTED_ELEMENTS_SQL),
    "signed_remainder": (routing_jobs.signed_remainder_job, routing_jobs.SIGNED_REMAINDER_SQL),
    "int_to_string": (routing_jobs.int_to_string_job, routing_jobs.INT_TO_STRING_SQL),
    "map_elements": (routing_jobs.map_elements_job, routing_jobs.MAP_ELEMENTS_SQL),
    "filter_by": (routing_jobs.filter_by_job, routing_jobs.FILTER_BY_SQL),
    "log_tap": (routing_jobs.log_tap_job, routing_jobs.LOG_TAP_SQL),
    "route_traced": (routing_jobs.route_traced_job, routing_jobs.PARITY_TRACE_SQL),
    "shared_filters_traced": (routing_jobs.shared_filters_traced_job, routing_jobs.PARITY_TRACE_SQL),
    "shared_fanout": (routing_jobs.shared_fanout_job, routing_jobs.SHARED_FANOUT_SQL),
    "log_words": (routing_jobs.log_words_job, routing_jobs.LOG_WORDS_SQL),
    "flat_map_fn": (routing_jobs.flat_map_fn_job, routing_jobs.LINE_WORDS_SQL),
    "counting_job": (routing_jobs.counting_job, routing_jobs.WORD_COUNTS_SQL),
    "enrich_with_label": (enrich_jobs.enrich_with_label_job, enrich_jobs.ENRICH_WITH_LABEL_SQL),
    "side_map_view": (enrich_jobs.side_map_view_job, enrich_jobs.SIDE_MAP_VIEW_SQL),
    "side_input_lookup": (enrich_jobs.side_input_lookup_job, enrich_jobs.SIDE_INPUT_LOOKUP_SQL),
    "concat_null_literal": (enrich_jobs.concat_null_literal_job, enrich_jobs.CONCAT_NULL_LITERAL_SQL),
    "enrich_mod_k": (enrich_jobs.enrich_mod_k_job, enrich_jobs.ENRICH_MOD_10_SQL),
    "load_status_report": (monitoring.load_status_report_job, monitoring.LOAD_STATUS_REPORT_SQL),
    "stuck_runs": (monitoring.stuck_runs_job, monitoring.STUCK_RUNS_SQL),
    "redelivered_files": (monitoring.redelivered_files_job, monitoring.REDELIVERED_FILES_SQL),
    "late_files": (monitoring.late_files_job, monitoring.LATE_FILES_SQL),
    "records_per_batch_date": (monitoring.records_per_batch_date_job, monitoring.RECORDS_PER_BATCH_DATE_SQL),
    "body_decode_report": (monitoring.body_decode_report_job, monitoring.BODY_DECODE_REPORT_SQL),
    "duplicate_records": (monitoring.duplicate_records_job, monitoring.DUPLICATE_RECORDS_SQL),
    "top_names": (monitoring.top_names_job, monitoring.TOP_NAMES_SQL),
    "landing_codec_report": (monitoring.landing_codec_report_job, monitoring.LANDING_CODEC_REPORT_SQL),
    "bytes_to_string_safe": (exports.bytes_to_string_safe_job, exports.SAFE_DECODE_SQL),
    "table_preview": (exports.table_preview_job, exports.TABLE_PREVIEW_SQL),
    "avro_sink": (exports.avro_sink_job, exports.PROFILE_SCALARS_SQL),
    "avro_roundtrip_profile": (exports.avro_roundtrip_profile_job, exports.PROFILE_ROWS_SQL),
    "conform_types": (exports.conform_types_job, exports.CONFORMED_TYPES_SQL),
    "conform_modes": (exports.conform_modes_job, exports.MODE_VIOLATIONS_SQL),
    "conform_nested": (exports.conform_nested_job, exports.CONFORMED_NESTED_SQL),
    "route_stream": (streams.route_stream_job, routing_jobs.PARITY_LINES_SQL),
    "enrich_stream": (streams.enrich_stream_job, enrich_jobs.ENRICH_WITH_LABEL_SQL),
    "trace_stream": (streams.trace_stream_job, routing_jobs.LOG_TAP_SQL),
    "dedupe_elements_stream": (streams.dedupe_elements_stream_job, streams.DISTINCT_ELEMENTS_SQL),
    "route_counts_windowed": (streams.route_counts_windowed_job, streams.HOURLY_ROUTE_COUNTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_sf001(spark, sf001, name):
    job, sql = CASES[name]
    assert_same_bag(job(spark, sf001), duck(sf001), sql)


# The odd label_map repeats a key; a lookup must refuse it rather than multiply rows.
LOOKUP_JOBS = {"concat_null_literal", "enrich_mod_k", "enrich_stream", "enrich_with_label", "side_input_lookup", "side_map_view"}


@pytest.mark.parametrize("name", sorted(set(CASES) - LOOKUP_JOBS))
def test_matches_sql_odd(spark, odd, name):
    job, sql = CASES[name]
    assert_same_bag(job(spark, odd), duck(odd), sql)


@pytest.mark.parametrize("name", sorted(LOOKUP_JOBS))
def test_repeated_lookup_key_fails(spark, odd, name):
    job, _ = CASES[name]
    with pytest.raises(Exception, match="occurs more than once"):
        job(spark, odd).collect()


TIME_JOBS = ["load_overlap", "missing_delivery_alarm", "merge_partition_report", "route_counts_by_day", "late_files", "records_per_batch_date", "route_counts_windowed", "avro_roundtrip_profile"]


@pytest.mark.parametrize("name", TIME_JOBS)
def test_results_do_not_depend_on_session_time_zone(spark, sf001, name):
    job, sql = CASES[name]
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same_bag(job(spark, sf001), duck(sf001), sql)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


ANSI_JOBS = ["route_counters", "enrich_with_label", "conform_modes", "profile_load_quarantine", "bytes_to_string_safe", "signed_remainder"]


@pytest.mark.parametrize("name", ANSI_JOBS)
def test_results_do_not_depend_on_ansi_mode(spark, sf001, name):
    job, sql = CASES[name]
    old = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        assert_same_bag(job(spark, sf001), duck(sf001), sql)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", old)
