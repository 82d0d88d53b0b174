"""Streaming jobs across a stop and restart: nothing lost, nothing repeated."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ingestflow.operators.routing import PARITY_COUNTERS, counters_table, parity_routes
from ingestflow.plans.routing_jobs import parity_lines
from ingestflow.streaming import jobs as S
from tests.compare import norm


def land_in_order(spark, elements, folder, parts):
    """Write the elements as ``parts`` files in arrival order, returning a writer per part."""
    ranked = elements.withColumn("_part", F.ntile(parts).over(Window.orderBy("arrived_at", "element_id")))
    for p in range(1, parts + 1):
        yield lambda p=p: ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture
def elements(spark, sf001):
    return spark.read.parquet(f"{sf001}/elements.parquet")


def bag(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def test_route_stream_restart(spark, elements, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    writers = list(land_in_order(spark, elements, landing, 4))
    writers[0]()
    writers[1]()
    stream = lambda: S.folder_stream(spark, landing, elements.schema, files_per_batch=1)
    S.route_stream(spark, stream(), out, ckpt)
    writers[2]()
    writers[3]()
    run = S.route_stream(spark, stream(), out, ckpt)
    assert bag(run.rows) == bag(parity_lines(elements))
    want = {r.name: r.value for r in counters_table(elements, parity_routes(), PARITY_COUNTERS).collect()}
    assert run.counters == want


def test_dedupe_stream_restart(spark, elements, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    writers = list(land_in_order(spark, elements, landing, 3))
    writers[0]()
    stream = lambda: S.folder_stream(spark, landing, elements.schema, files_per_batch=1)
    S.dedupe_stream(spark, stream(), out, ckpt)
    writers[1]()
    writers[2]()
    got = S.dedupe_stream(spark, stream(), out, ckpt)
    assert bag(got) == bag(elements.distinct())


def test_windowed_counts_restart(spark, elements, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    writers = list(land_in_order(spark, elements, landing, 3))
    writers[0]()
    stream = lambda: S.folder_stream(spark, landing, elements.schema, files_per_batch=1)
    S.route_counts_windowed(spark, stream(), out, ckpt)
    writers[1]()
    writers[2]()
    got = S.route_counts_windowed(spark, stream(), out, ckpt)
    want = elements.groupBy(F.window("emitted_at", "1 hour").start.alias("window_start"), S.parity_tag().alias("tag")).count()
    assert bag(got) == bag(want)


def test_trace_stream_restart(spark, elements, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    writers = list(land_in_order(spark, elements, landing, 2))
    writers[0]()
    stream = lambda: S.folder_stream(spark, landing, elements.schema, files_per_batch=1)
    S.trace_stream(spark, stream(), out, ckpt)
    writers[1]()
    got = S.trace_stream(spark, stream(), out, ckpt)
    from ingestflow.operators.trace import trace

    assert bag(got) == bag(trace(elements, "LogAllLabel", "value"))


def test_enrich_stream_checks_keys_first(spark, elements, tmp_path):
    lookup = spark.createDataFrame([(0, "a"), (0, "b")], "map_key int, label string")
    with pytest.raises(ValueError, match="occurs more than once"):
        S.enrich_stream(spark, S.folder_stream(spark, str(tmp_path), elements.schema), lookup, str(tmp_path / "o"), str(tmp_path / "c"))


def test_windowed_counts_snapshots(spark, elements, tmp_path):
    landing, out, ckpt = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    writers = list(land_in_order(spark, elements, landing, 2))
    stream = lambda: S.folder_stream(spark, landing, elements.schema, files_per_batch=1)
    writers[0]()
    S.route_counts_windowed(spark, stream(), out, ckpt)
    writers[1]()
    second = bag(S.route_counts_windowed(spark, stream(), out, ckpt))
    snapshots = sorted(p.name for p in (tmp_path / "out" / "snapshots").iterdir())
    third = bag(S.route_counts_windowed(spark, stream(), out, ckpt))
    assert third == second
    assert sorted(p.name for p in (tmp_path / "out" / "snapshots").iterdir()) == snapshots
    assert len(snapshots) == 2


def land_out_of_order(spark, elements, folder, parts=5):
    """The elements as files whose rows come latest first."""
    for write in reversed(list(land_in_order(spark, elements, folder, parts))):
        write()


def test_late_rows_are_counted_and_kept(spark, elements, tmp_path):
    landing = str(tmp_path / "in")
    land_out_of_order(spark, elements, landing)
    stream = lambda: S.folder_stream(spark, landing, elements.schema, files_per_batch=1)
    counts = S.route_counts_windowed(spark, stream(), str(tmp_path / "counts"), str(tmp_path / "c1"))
    want = elements.groupBy(F.window("emitted_at", "1 hour").start.alias("window_start"), S.parity_tag().alias("tag")).count()
    assert bag(counts) == bag(want)
    kept = S.dedupe_stream(spark, stream(), str(tmp_path / "kept"), str(tmp_path / "c2"))
    assert bag(kept) == bag(elements.distinct())


def test_half_written_snapshot_is_replaced(spark, elements, tmp_path):
    landing, out = str(tmp_path / "in"), tmp_path / "out"
    next(land_in_order(spark, elements, landing, 1))()
    (out / "snapshots" / "upto=0").mkdir(parents=True)
    got = S.route_counts_windowed(spark, S.folder_stream(spark, landing, elements.schema), str(out), str(tmp_path / "c"))
    assert got.agg(F.sum("n")).first()[0] == elements.count()


def test_second_checkpoint_keeps_what_the_first_wrote(spark, elements, tmp_path):
    """Two streams with checkpoints of their own, one after the other, write to the same outputs."""
    from ingestflow.session import unique_name

    landings = [str(tmp_path / "first"), str(tmp_path / "second")]
    for landing in landings:
        for write in land_in_order(spark, elements, landing, 2):
            write()
    # Made-up records for the test.
    people = spark.createDataFrame([(1, 0, "a", b"x"), (1, 1, None, b"y")], "file_id bigint, record_index int, name string, body binary")
    table, quarantine = unique_name("person"), unique_name("bad")
    for i, landing in enumerate(landings):
        stream = lambda: S.folder_stream(spark, landing, elements.schema, files_per_batch=1)
        at = lambda name: (str(tmp_path / name), str(tmp_path / f"{name}-checkpoint-{i}"))
        routed = S.route_stream(spark, stream(), *at("routed"))
        counts = S.route_counts_windowed(spark, stream(), *at("counts"))
        kept = S.dedupe_stream(spark, stream(), *at("kept"))
        people.write.parquet(str(tmp_path / f"people-{i}"))
        arriving = S.folder_stream(spark, str(tmp_path / f"people-{i}"), people.schema)
        loaded = S.load_stream(spark, arriving, table, quarantine, str(tmp_path / f"people-checkpoint-{i}"), location=str(tmp_path / "tables"))
    assert sum(routed.counters.values()) == 2 * elements.count()
    assert routed.rows.count() == 2 * elements.where("value % 2 in (0, 1)").count()
    assert counts.agg(F.sum("n")).first()[0] == 2 * elements.count()
    assert bag(kept) == bag(elements.distinct())
    assert loaded.count() == 2 and spark.table(quarantine).count() == 2
