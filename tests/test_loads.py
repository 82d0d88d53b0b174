"""Load jobs: failures that name the field, quarantine and restart laws, merge idempotence."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from ingestflow.plans import loads
from ingestflow.session import unique_name, work_path
from ingestflow.tables import read_table
from tests.compare import norm


def person_rows(spark, rows):
    return spark.createDataFrame(rows, "file_id bigint, record_index int, name string, body binary")


def test_null_required_field_fails_and_appends_nothing(spark):
    rows = person_rows(spark, [(1, 0, "a", bytearray(b"x")), (1, 1, None, bytearray(b"y"))])
    table = unique_name("person")
    with pytest.raises(Exception, match="null in required field name"):
        loads.load_avro_records(spark, rows.select("name", "body"), table, location=work_path(spark, "t"))
    assert not spark.catalog.tableExists(table)


def test_avro_records_load_twice_doubles(spark):
    # Made-up records for the test: ASCII, accented, empty and invalid UTF-8 bodies.
    rows = spark.createDataFrame(
        [("ascii", bytearray(b"abc")), ("accent", bytearray("é".encode())), ("empty", bytearray(b"")), ("broken", bytearray(b"a\xff"))],
        "name string, body binary",
    )
    table = unique_name("person")
    loc = work_path(spark, "t")
    loads.load_avro_records(spark, rows, table, location=loc)
    loads.load_avro_records(spark, rows, table)
    back = loads.read_back(spark, table).collect()
    got = Counter((r.name, bytes(r.body), r.body_as_string) for r in back)
    assert got == Counter({
        ("ascii", b"abc", "abc"): 2, ("accent", "é".encode(), "é"): 2, ("empty", b"", ""): 2, ("broken", b"a\xff", None): 2,
    })


def test_person_load_fails_on_tables_with_nulls(spark, sf001):
    with pytest.raises(Exception, match="null in required field"):
        loads.avro_load_person_job(spark, sf001).collect()


def test_table_append_job_stores_descriptions(spark, sf001):
    t = loads.table_append_job(spark, sf001)
    assert [f.metadata.get("comment") for f in t.schema.fields] == ["Display name of the person", None]


def test_quarantine_counts(spark, odd):
    records = read_table(spark, odd, "person_records").select("file_id", "record_index", "name", "body")
    run = loads.quarantine_load(spark, records, unique_name("p"), unique_name("q"))
    assert run.loaded + run.quarantined == records.count()
    assert run.quarantined == records.where("name is null or body is null").count()


def test_quarantine_loads_store_every_row(spark, odd):
    records = read_table(spark, odd, "person_records").select("file_id", "record_index", "name", "body")
    target, quarantine = unique_name("p"), unique_name("q")
    loads.quarantine_load(spark, records, target, quarantine)

    def bag(df):
        return Counter(tuple(norm(x) for x in r) for r in df.collect())

    assert bag(spark.table(target)) == bag(records.where("name is not null and body is not null").select("name", "body"))
    stored = spark.table(quarantine)
    assert bag(stored.select(*records.columns)) == bag(records.where("name is null or body is null"))
    assert stored.where("reason is null").count() == 0

    profiles = read_table(spark, odd, "profile_records")
    schema = loads.expected_schema(read_table(spark, odd, "landed_files"), "profile")
    target, quarantine = unique_name("p"), unique_name("q")
    status = loads.profile_quarantine(spark, profiles, schema, target, quarantine)
    loaded = status.where("status = 'loaded'").count()
    assert 0 < loaded < profiles.count()
    assert spark.table(target).count() == loaded
    assert spark.table(quarantine).count() == profiles.count() - loaded


def test_merge_in_any_split_gives_the_same_table(spark, odd):
    landed = read_table(spark, odd, "landed_files")
    records = read_table(spark, odd, "person_records")
    rows = loads.deliveries(landed, records)
    once = Counter(tuple(norm(x) for x in r) for r in loads.merge_into(spark, unique_name("m"), rows).collect())
    table = unique_name("m")
    times = sorted(r.landed_at for r in landed.select("landed_at").collect())
    cut = times[len(times) // 2]
    loads.merge_into(spark, table, rows.where(F.col("landed_at") <= cut))
    loads.merge_into(spark, table, rows.where(F.col("landed_at") > cut))
    again = loads.merge_into(spark, table, rows)
    assert Counter(tuple(norm(x) for x in r) for r in again.collect()) == once


def test_profile_load_fails_naming_the_field(spark, sf001):
    with pytest.raises(Exception, match="field (profile_id|full_name|tags|extra)"):
        loads.profile_load_job(spark, sf001).collect()


def test_only_own_folders_are_removed(spark, tmp_path):
    from ingestflow.session import remove_work_folder

    with pytest.raises(ValueError):
        remove_work_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_merge_keeps_untouched_dates_and_takes_undated_paths(spark):
    schema = "path string, record_index int, file_id bigint, name string, body binary, landed_at timestamp"
    from datetime import datetime

    def rows(*found):
        return spark.createDataFrame([(p, i, f, n, b"x", datetime(2026, 9, f)) for p, i, f, n in found], schema)

    table = unique_name("m")
    loads.merge_into(spark, table, rows(("l/2026-09-01/a", 0, 1, "a"), ("l/2026-09-02/b", 0, 1, "b"), ("l/2026-09-03/c", 0, 1, "c")))
    loads.merge_into(spark, table, rows(("l/2026-09-01/a", 0, 2, "a2"), ("l/2026-09-03/c", 1, 2, "c1"), ("undated", 0, 2, "u")))
    loads.merge_into(spark, table, rows(("undated", 0, 3, "u3")))
    got = sorted((r.path, r.record_index, r.name) for r in spark.table(table).collect())
    assert got == [("l/2026-09-01/a", 0, "a2"), ("l/2026-09-02/b", 0, "b"), ("l/2026-09-03/c", 0, "c"), ("l/2026-09-03/c", 1, "c1"), ("undated", 0, "u3")]


def test_merge_splits_a_path_with_many_records(spark):
    hot = spark.range(200_000).selectExpr(
        "'l/2026-09-01/a' path", "int(id) record_index", "1L file_id", "'n' name", "binary('x') body", "timestamp'2026-09-01' landed_at"
    ).withColumn(loads.MERGE_PARTITION, loads.path_date()).checkpoint()
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        resolved = loads.resolve_latest(hot, loads.MERGE_KEY)
        assert resolved.select(F.spark_partition_id()).distinct().count() > 4
        assert resolved._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_reconciliation_states(spark):
    # Made-up files and records for the test.
    landed = spark.createDataFrame(
        [(1, "a", "person"), (2, "b", "person"), (3, "c", "person"), (4, "d", "person"), (5, "e", "person"), (6, "f", "profile")],
        "file_id bigint, path string, subject string",
    )
    rec = [(1, 0, "x", bytearray(b"1")), (1, 1, None, bytearray(b"2")), (2, 0, "y", bytearray(b"3")), (2, 1, "z", bytearray(b"4")),
           (3, 0, "w", bytearray(b"5")), (4, 0, "v", bytearray(b"6"))]
    records = person_rows(spark, rec)
    target = person_rows(spark, [(1, 0, "x", bytearray(b"1")), (2, 0, "y", bytearray(b"3")), (3, 0, "w", bytearray(b"5")), (3, 0, "w", bytearray(b"5"))])
    quarantine = person_rows(spark, [(1, 1, None, bytearray(b"2"))])
    got = {r.file_id: r.state for r in loads.load_reconciliation(landed, records, target, quarantine).collect()}
    assert got == {1: "complete", 2: "partial", 3: "duplicated", 4: "not loaded", 5: "empty"}


def test_reconciliation_after_a_resumed_load(spark, sf001):
    rows = loads.load_reconciliation_job(spark, sf001).collect()
    assert len(rows) == read_table(spark, sf001, "landed_files").where("subject = 'person'").count()
    logged = {r.file_id for r in read_table(spark, sf001, "load_log").where("status = 'succeeded'").collect()}
    assert all(r.state in (("not loaded", "empty") if r.file_id in logged else ("complete", "empty")) for r in rows)
    assert {r.state for r in rows} >= {"complete", "not loaded"}
