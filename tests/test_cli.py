"""The command-line runner."""

from __future__ import annotations

import os

from ingestflow.__main__ import main
from ingestflow.jobs import JOBS


def test_list_and_usage(capsys):
    assert main(["--list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)
    assert main(["no_such_job", "--tables", "x", "--show", "1"]) == 2


def test_runs_a_job(spark, sf001, tmp_path):
    out = str(tmp_path / "counters")
    assert main(["route_counters", "--tables", sf001, "--out", out]) == 0
    assert {r.name for r in spark.read.parquet(out).collect()} == {"even_numbers_count", "odd_numbers_count", "unrouted"}


def test_scale_conf_sizes_partitions():
    from ingestflow.session import scale_conf

    small = scale_conf(10 * 1024 * 1024, 8)
    assert small["spark.sql.shuffle.partitions"] == "24"
    big = scale_conf(100 * 1024**4, 8000)
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024 * 1024)
    assert big["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_tuned_run(spark, sf001, tmp_path):
    from ingestflow.session import scale_conf

    keys = list(scale_conf(1, 1))
    old = {k: spark.conf.get(k, None) for k in keys}
    out = str(tmp_path / "late")
    try:
        assert main(["late_files", "--tables", sf001, "--out", out, "--tune"]) == 0
        assert spark.read.parquet(out).columns == ["file_id", "path", "batch_date", "landed_at", "delay_hours"]
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_every_job_is_documented():
    import inspect

    for name, fn in JOBS.items():
        assert callable(fn), name
        assert (inspect.getdoc(fn) or "").strip(), f"{name} has no docstring"
        assert list(inspect.signature(fn).parameters)[:2] == ["spark", "root"], name


def test_counters_are_printed_and_stored(spark, sf001, tmp_path, capsys):
    import glob

    from ingestflow.session import shared_root

    assert main(["route_to_text", "--tables", sf001, "--out", str(tmp_path / "lines")]) == 0
    printed = dict(line.split("=") for line in capsys.readouterr().out.splitlines() if "=" in line)
    assert set(printed) == {"even_numbers_count", "odd_numbers_count", "unrouted"}
    assert sum(map(int, printed.values())) == spark.read.parquet(f"{sf001}/elements.parquet").count()
    stored = glob.glob(shared_root(spark).removeprefix("file:") + "/ingestflow/*/route-text-counters")
    assert {r["name"]: str(r["value"]) for r in spark.read.parquet(max(stored, key=os.path.getmtime)).collect()} == printed
