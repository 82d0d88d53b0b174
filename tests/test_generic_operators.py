"""The operators on other tables: routing, lookups, Avro round trips and conforming are generic."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from ingestflow.functions import concat_null_literal, signed_remainder
from ingestflow.operators.flatmap import flat_map, words
from ingestflow.operators.lookup import enrich, unique_lookup
from ingestflow.operators.routing import PARITY_COUNTERS, counters_table, parity_routes, route
from tests.compare import assert_same_bag, duck, norm


def views(folder):
    con = duck(folder)
    for t in ("customer", "nation", "orders", "lineitem", "part"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def test_account_balance_parity(spark, sf001):
    v = spark.read.parquet(f"{sf001}/customer.parquet").select(F.floor("c_acctbal").cast("int").alias("value"))
    counts = {r.name: r.value for r in counters_table(v, parity_routes(), PARITY_COUNTERS).collect()}
    assert counts == {"even_numbers_count": 753, "odd_numbers_count": 687, "unrouted": 60}
    con = views(sf001)
    sql = """SELECT CASE WHEN v % 2 = 0 THEN 'even' ELSE 'odd' END AS tag, v AS value
             FROM (SELECT CAST(floor(c_acctbal) AS INTEGER) AS v FROM customer) WHERE v % 2 IN (0, 1)"""
    assert_same_bag(route(v, parity_routes()), con, sql)


def test_nation_lookup(spark, sf001):
    customers = spark.read.parquet(f"{sf001}/customer.parquet").select("c_custkey", "c_nationkey")
    nations = unique_lookup(spark.read.parquet(f"{sf001}/nation.parquet"), "n_nationkey", "n_name")
    out = enrich(customers, nations, F.col("c_nationkey"), "n_nationkey").select(
        "c_custkey", concat_null_literal(F.col("c_custkey"), F.lit(":"), F.col("n_name")).alias("s")
    )
    sql = """SELECT c_custkey, CAST(c_custkey AS VARCHAR) || ':' || coalesce(n_name, 'null') AS s
             FROM customer LEFT JOIN nation ON n_nationkey = c_nationkey"""
    assert_same_bag(out, views(sf001), sql)
    v = spark.read.parquet(f"{sf001}/customer.parquet").select(F.floor("c_acctbal").cast("int").alias("value"))
    labels = unique_lookup(spark.createDataFrame([(0, "a"), (1, "b")], "map_key int, label string"), "map_key", "label")
    misses = enrich(v, labels, signed_remainder("value", 2), "map_key").where(F.col("label").isNull()).count()
    assert misses == 60


def test_part_name_words(spark, sf001):
    parts = spark.read.parquet(f"{sf001}/part.parquet").select("p_partkey", "p_name")
    got = flat_map(parts, lambda d: words("p_name"), "word", keep=["p_partkey"])
    sql = "SELECT p_partkey, unnest(string_split(p_name, ' ')) AS word FROM part"
    assert_same_bag(got, views(sf001), sql)


def test_routing_without_matches_reads_back_empty(spark):
    from ingestflow.plans.routing_jobs import route_to_text

    run = route_to_text(spark, spark.createDataFrame([(-3,), (None,)], "value int"))
    assert run.lines.count() == 0 and run.counters["unrouted"] == 2


def test_many_rules_and_repeated_tags(spark):
    from ingestflow.operators.routing import route, rule_routes

    rules = spark.range(20_000).selectExpr("concat('t', id % 9000) tag", "int(100 + id % 100) divisor", "int(id / 100) remainder", "true enabled")
    values = [5, -5, 199, 12345, None]
    df = spark.createDataFrame([(v,) for v in values], "value int")
    got = sorted((r.value, r.tag) for r in route(df, rule_routes(rules)).collect())
    want = [
        (v, f"t{i % 9000}") for v in values if v is not None and v >= 0 for i in range(20_000) if v % (100 + i % 100) == i // 100
    ]
    assert got == sorted(want + [(-5, f"t{i % 9000}") for i in range(20_000) if i // 100 == -5])
    same = spark.createDataFrame([("x", 2, 0, True), ("x", 3, 0, True), ("x", 5, 0, False)], "tag string, divisor int, remainder int, enabled boolean")
    assert route(spark.createDataFrame([(30,)], "value int"), rule_routes(same)).count() == 2


def test_a_large_lookup_is_read_only_where_remainders_fall(spark):
    from ingestflow.plans.enrich_jobs import enrich_mod

    labels = spark.range(-600_000, 600_000).selectExpr("int(id) map_key", "concat('l', id) label")
    out = enrich_mod(spark.createDataFrame([(4,), (-3,), (None,)], "value int"), labels)
    assert "BroadcastHashJoin" in out._jdf.queryExecution().executedPlan().toString()
    assert {(r.value, r.label) for r in out.collect()} == {(4, "l0"), (-3, "l-1"), (None, None)}


def test_enrichment_stores_its_traces(spark, sf001, monkeypatch, tmp_path):
    from ingestflow.plans import enrich_jobs

    monkeypatch.setattr(enrich_jobs, "work_path", lambda spark, *parts: str(tmp_path / parts[-1]))
    rows = enrich_jobs.enrich_with_label_job(spark, sf001)
    counts = {r.label: r["count"] for r in spark.read.parquet(str(tmp_path / "enrich-trace")).groupBy("label").count().collect()}
    assert counts == {"LogViewLabel": enrich_jobs.label_lookup(spark, sf001).count(), "LogEnrichedLabel": rows.count()}
