"""Log entries from files read in small blocks.  All log lines are made up for the tests."""

from __future__ import annotations

from collections import Counter

from ingestflow.sources.log_files import read_log_entries


def test_entries_cross_blocks(spark, tmp_path):
    messages = ["", "one", " two \n\n three\r\n", "x - y", "2026-09-01 no entry", "\n", "long " * 300 + "\nend", "\tat a\n" * 200]
    expected = Counter()
    for worker in "ab":
        entries = [(f"2026-09-01 00:{i // 60:02}:{i % 60:02},{i:03}", messages[(i * 7 + ord(worker)) % len(messages)]) for i in range(300)]
        text = "left over from an earlier file\n" + "".join(f"{t} [{worker} 1] WARN  Job:7 - {m}\n" for t, m in entries)
        (tmp_path / f"{worker}.log").write_bytes(text.encode())
        expected.update((t.replace(",", "."), f"{worker} 1", "WARN", "Job:7", m) for t, m in entries)
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "1000")
    try:
        rows = read_log_entries(spark, str(tmp_path)).collect()
    finally:
        spark.conf.set(key, before)
    found = Counter((r.logged_at.strftime("%Y-%m-%d %H:%M:%S.%f")[:-3], r.worker, r.level, r.source, r.message) for r in rows)
    assert found == expected


def test_odd_entries(spark, tmp_path):
    (tmp_path / "x.log").write_text("2026-99-01 00:00:00,000 [w] INFO  A:1 - m\n2026-09-01 00:00:00,000 [w] no mark")
    rows = {(r.logged_at is None, r.worker, r.message) for r in read_log_entries(spark, str(tmp_path)).collect()}
    assert rows == {(True, "w", "m"), (False, "w", None)}
    (tmp_path / "none").mkdir()
    (tmp_path / "none" / "empty.log").write_text("")
    assert read_log_entries(spark, str(tmp_path / "none")).count() == 0
