"""The project's own literal inputs through the operators, with the outputs they must give."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ingestflow.functions import concat_null_literal, signed_remainder
from ingestflow.operators.lookup import enrich, unique_lookup
from ingestflow.operators.routing import (
    PARITY_COUNTERS,
    branch,
    counters_table,
    observe_counters,
    parity_routes,
    route,
)
from ingestflow.operators.trace import ALL_LABEL, trace
from ingestflow.plans.routing_jobs import parity_taps, route_traced, route_to_text, shared_fanout, shared_filters_traced
from ingestflow.operators.trace import trace_taps


def ints(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value int")


def test_words_are_traced_once(spark):
    df = spark.createDataFrame([("amber",), ("maple",), ("river",)], "value string")
    got = sorted(r.message for r in trace(df, "words", "value").collect())
    assert got == ["[words] processing amber", "[words] processing maple", "[words] processing river"]


def test_signed_integers_route(spark):
    routed = route(ints(spark, [1, -1, 2, 0, -2]), parity_routes())
    assert sorted(r.value for r in branch(routed, "even").collect()) == [-2, 0, 2]
    assert [r.value for r in branch(routed, "odd").collect()] == [1]
    counts = {r.name: r.value for r in counters_table(ints(spark, [1, -1, 2, 0, -2]), parity_routes(), PARITY_COUNTERS).collect()}
    assert counts == {"even_numbers_count": 3, "odd_numbers_count": 1, "unrouted": 1}


def test_empty_and_null_input_counts(spark):
    counts = {r.report for r in counters_table(ints(spark, []), parity_routes(), PARITY_COUNTERS).collect()}
    assert counts == {"even_numbers_count=0", "odd_numbers_count=0", "unrouted=0"}
    counts = {r.name: r.value for r in counters_table(ints(spark, [None, 3]), parity_routes(), PARITY_COUNTERS).collect()}
    assert counts == {"even_numbers_count": 0, "odd_numbers_count": 1, "unrouted": 1}


def test_overlapping_routes_send_a_row_twice(spark):
    routes = {**parity_routes(), "positive": F.col("value") > 0}
    got = Counter(r.value for r in route(ints(spark, [1, -1, 2, 0, -2]), routes).collect())
    assert got == Counter({1: 2, 2: 2, 0: 1, -2: 1})


def test_observed_counters_during_text_write(spark, tmp_path):
    run = route_to_text(spark, ints(spark, [1, -1, 2, 0, -2]), str(tmp_path / "out"))
    assert Counter((r.tag, r.line) for r in run.lines.collect()) == Counter({("even", "2"): 1, ("even", "0"): 1, ("even", "-2"): 1, ("odd", "1"): 1})
    assert run.counters == {"even_numbers_count": 3, "odd_numbers_count": 1, "unrouted": 1}


def test_positive_integers_traced(spark, tmp_path):
    run = route_traced(spark, ints(spark, [1, 2, 4, 3, 5]), str(tmp_path / "t"))
    labels = Counter(r.label for r in run.trace.collect())
    assert labels == Counter({"LogAllLabel": 5, "LogEvenLabel": 2, "LogOddLabel": 3})
    assert run.counters == {"even_numbers_count": 2, "odd_numbers_count": 3}
    shared = shared_filters_traced(spark, ints(spark, [1, 2, 4, 3, 5]), out=str(tmp_path / "s"))
    assert Counter(r.message for r in shared.collect()) == Counter(r.message for r in run.trace.collect())
    persisted = route_traced(spark, ints(spark, [1, 2, 4, 3, 5]), str(tmp_path / "p"), level="MEMORY_AND_DISK_SER")
    assert Counter(r.message for r in persisted.trace.collect()) == Counter(r.message for r in run.trace.collect())
    assert persisted.counters == run.counters


def test_taps_in_one_pass_equal_separate_taps(spark):
    df = ints(spark, [1, -1, 2, None, 0])
    one_pass = Counter(tuple(r) for r in trace_taps(df, parity_taps()).collect())
    rem = signed_remainder("value", 2)
    separate = trace(df, ALL_LABEL).unionByName(trace(df.where(rem == 0), "LogEvenLabel")).unionByName(trace(df.where(rem == 1), "LogOddLabel"))
    assert one_pass == Counter(tuple(r) for r in separate.collect())


@pytest.mark.parametrize("cache,expected", [(True, 5), (False, 10)])
def test_shared_input_evaluations(spark, tmp_path, cache, expected):
    elements = spark.createDataFrame([(i, v) for i, v in enumerate([1, 2, 4, 3, 5])], "element_id bigint, value int")
    run = shared_fanout(spark, elements, cache=cache, out=str(tmp_path / str(cache)))
    assert run.shared_evaluations == expected
    assert Counter(r.branch for r in run.rows.collect()) == Counter({"even": 2, "odd": 3})


def test_lookup(spark):
    dim = spark.createDataFrame([(0, "a"), (1, "b")], "map_key int, label string")
    df = ints(spark, [1, 3, 2, -1, -2])
    out = enrich(df, unique_lookup(dim, "map_key", "label"), signed_remainder("value", 2), "map_key")
    got = sorted(r[0] for r in out.select(concat_null_literal("value", "label")).collect())
    assert got == sorted(["1b", "3b", "2a", "-1null", "-2a"])


def test_repeated_lookup_key_fails(spark):
    dim = spark.createDataFrame([(0, "a"), (0, "z"), (1, "b")], "map_key int, label string")
    with pytest.raises(Exception, match="map_key=0 occurs more than once"):
        unique_lookup(dim, "map_key", "label").collect()


def test_observation_counts_before_rows_are_dropped(spark):
    observed, obs = observe_counters(ints(spark, [1, -1, None, 2]), parity_routes(), PARITY_COUNTERS)
    route(observed, parity_routes()).write.format("noop").mode("overwrite").save()
    assert obs.get == {"even_numbers_count": 1, "odd_numbers_count": 1, "unrouted": 2}


def test_executor_log_tap_passes_rows_through(spark):
    from ingestflow.operators.trace import log_tap

    df = ints(spark, [1, None, -3])
    out = log_tap(df, "LogAllLabel")
    assert out.schema == df.schema
    assert sorted(out.collect(), key=str) == sorted(df.collect(), key=str)


def test_literal_sources_and_user_functions(spark):
    from ingestflow.operators.elements import flat_map_elements, map_elements
    from ingestflow.sources.literals import from_mapping, from_values

    words = from_values(spark, ["amber", "maple", "river"], "string")
    assert sorted(r.value for r in words.collect()) == ["amber", "maple", "river"]
    lookup = from_mapping(spark, {0: "a", 1: "b"}, key="map_key", value="label")
    assert sorted(tuple(r) for r in lookup.collect()) == [(0, "a"), (1, "b")]
    nums = from_values(spark, [1, -1, None])
    jvm = map_elements(nums, lambda c: c.cast("string"), "text")
    py = map_elements(nums, lambda v: str(int(v)), "text", "string")
    assert sorted(jvm.collect(), key=str) == sorted(py.collect(), key=str)
    pairs = flat_map_elements(words, lambda r: [{"value": r["value"], "ch": c} for c in r["value"][:2]], "value string, ch string")
    assert pairs.count() == 6


def test_route_to_separate_destinations(spark, tmp_path):
    dest = {"even": str(tmp_path / "even.txt"), "odd": str(tmp_path / "odd.txt")}
    run = route_to_text(spark, ints(spark, [1, -1, 2, 0, -2]), destinations=dest)
    assert sorted(spark.read.text(dest["even"]).collect()) == sorted(spark.createDataFrame([("2",), ("0",), ("-2",)], "value string").collect())
    assert [r.value for r in spark.read.text(dest["odd"]).collect()] == ["1"]
    assert run.counters == {"even_numbers_count": 3, "odd_numbers_count": 1, "unrouted": 1}


def test_late_files_allowance(spark):
    import datetime as dt

    from ingestflow.plans.monitoring import late_files

    utc = dt.timezone.utc
    landed = spark.createDataFrame(
        [
            (1, "p1", dt.date(2026, 9, 1), dt.datetime(2026, 9, 2, 0, 0, 1, tzinfo=utc)),
            (2, "p2", dt.date(2026, 9, 1), dt.datetime(2026, 9, 1, 23, 0, tzinfo=utc)),
            (3, "p3", dt.date(2026, 9, 1), dt.datetime(2026, 9, 1, 7, 0, tzinfo=utc)),
        ],
        "file_id bigint, path string, batch_date date, landed_at timestamp",
    )
    assert {r.file_id for r in late_files(landed).collect()} == {1}
    got = {r.file_id: round(r.delay_hours, 6) for r in late_files(landed, allowed_hours=6).collect()}
    assert got == {1: round(24 + 1 / 3600, 6), 2: 23.0, 3: 7.0}


def test_enrich_with_negative_k(spark):
    from ingestflow.plans.enrich_jobs import enrich_mod

    dim = unique_lookup(spark.createDataFrame([(-2, "m"), (2, "p")], "map_key int, label string"), "map_key", "label")
    out = {r.value: (r.lookup_key, r.label) for r in enrich_mod(ints(spark, [5, -5, 3]), dim, -3).collect()}
    assert out == {5: (2, "p"), -5: (-2, "m"), 3: (0, None)}


def test_counter_report_lines():
    from ingestflow.operators.routing import report_lines

    assert report_lines({"even_numbers_count": 3, "odd_numbers_count": 1}) == ["even_numbers_count=3", "odd_numbers_count=1"]


def test_enrichment_traces(spark, sf001):
    from ingestflow.plans.enrich_jobs import enrich_trace

    rows = enrich_trace(spark, sf001).collect()
    view = [r.message for r in rows if r.label == "LogViewLabel"]
    assert "[LogViewLabel] processing 0=a" in view and "[LogViewLabel] processing 4=null" in view
    assert sum(1 for r in rows if r.label == "LogEnrichedLabel") == spark.read.parquet(f"{sf001}/elements.parquet").count()


def test_empty_branch_writes_no_lines(spark, tmp_path):
    from ingestflow.plans.routing_jobs import parity_lines
    from ingestflow.sources.text import read_branches, read_lines_by_tag, write_branches, write_lines_by_tag

    lines = parity_lines(ints(spark, [2, 4, -1]))
    paths = write_branches({tag: lines.where(F.col("tag") == tag) for tag in ("even", "odd")}, str(tmp_path / "b"))
    assert sorted(tuple(r) for r in read_branches(spark, paths).collect()) == [("even", "2"), ("even", "4")]
    write_lines_by_tag(lines, str(tmp_path / "p"))
    assert sorted(p.name for p in (tmp_path / "p").iterdir() if p.name.startswith("tag=")) == ["tag=even"]
    assert sorted(tuple(r) for r in read_lines_by_tag(spark, str(tmp_path / "p")).collect()) == [("even", "2"), ("even", "4")]


def test_unmeasured_fanout_stays_in_the_jvm(spark, tmp_path):
    elements = spark.createDataFrame([(i, v) for i, v in enumerate([1, 2, None, -3])], "element_id bigint, value int")
    run = shared_fanout(spark, elements, measure=False, out=str(tmp_path / "f"))
    assert run.shared_evaluations is None
    assert sorted((r.branch, r.value) for r in run.rows.collect()) == [("even", 2), ("odd", 1)]
