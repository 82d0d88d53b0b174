"""Physical plans: lookups broadcast, routing needs no exchange, expressions run in the JVM."""

from __future__ import annotations

from ingestflow.plans import enrich_jobs, exports, routing_jobs


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_is_broadcast(spark, sf001):
    plan = plan_text(enrich_jobs.enrich_with_label_job(spark, sf001))
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan
    assert "SortMergeJoin" not in plan


def test_routing_needs_no_exchange(spark, sf001):
    for df in (routing_jobs.multi_output_route_job(spark, sf001), routing_jobs.signed_remainder_job(spark, sf001)):
        plan = plan_text(df)
        assert "Exchange" not in plan
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_projections_prune_columns(spark, sf001):
    plan = plan_text(exports.bytes_to_string_safe_job(spark, sf001))
    assert "ReadSchema: struct<file_id:bigint,record_index:int,body:binary>" in plan
    assert "ArrowEvalPython" not in plan


def test_filter_reaches_the_scan(spark, sf001):
    plan = plan_text(routing_jobs.int_to_string_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(value)]" in plan


def test_name_normalisation_runs_once_per_distinct_name(spark, sf001):
    from ingestflow.plans import monitoring

    plan = plan_text(monitoring.name_variants_job(spark, sf001))
    assert plan.count("ArrowEvalPython") == 1
    python_at = plan.index("ArrowEvalPython")
    assert "HashAggregate(keys=[name" in plan[python_at:]


def test_top_names_counts_once(spark, sf001):
    from ingestflow.plans import monitoring

    plan = plan_text(monitoring.top_names_job(spark, sf001))
    assert "person_records" not in plan


def test_merge_resolves_keys_with_one_range_exchange(spark, sf001):
    from ingestflow.plans import loads

    landed = spark.read.parquet(f"{sf001}/landed_files.parquet")
    records = spark.read.parquet(f"{sf001}/person_records.parquet")
    incoming = loads.deliveries(landed, records).withColumn(loads.MERGE_PARTITION, loads.path_date())
    plan = plan_text(loads.resolve_latest(incoming, loads.MERGE_KEY))
    assert plan.count("Exchange rangepartitioning") == 1
    assert "Exchange hashpartitioning" not in plan


def test_forms_of_names_are_shuffled_once(spark):
    from ingestflow.plans.name_typos import names_one_error_apart

    # Names made up for the test.
    pairs = names_one_error_apart(spark.createDataFrame([("Anna", 1), ("Ana", 2), ("Aan", 3)], "name string, records long"))
    assert sorted(map(tuple, pairs.collect())) == [("Aan", "Ana", 3, 2), ("Ana", "Anna", 2, 1)]
    plan = plan_text(pairs).split("Initial Plan")[0]
    assert plan.count("Generate explode") == 1 and "ReusedExchange" in plan
    assert "Broadcast" not in plan
