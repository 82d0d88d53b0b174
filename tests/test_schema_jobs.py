"""Schema jobs over whole registries, against direct per-schema conversion and brute force."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from ingestflow.plans.loads import PERSON_SCHEMA


def registry_rows(folder):
    return pq.read_table(f"{folder}/schema_registry.parquet").to_pylist()


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_schema_files_catalog(spark, tmp_path):
    from ingestflow.operators.catalog import file_schema_catalog

    folder = tmp_path / "schemas" / "team"
    folder.mkdir(parents=True)
    (folder / "person.avsc").write_text(json.dumps(json.loads(PERSON_SCHEMA), indent=2))
    (folder / "broken.avsc").write_text('{"type": "record", "name": "x", "fields": [')
    (folder / "readme.txt").write_text("not a schema")
    rows = file_schema_catalog(spark, f"{tmp_path}/schemas/**/*.avsc").collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_path.rsplit("/", 1)[-1], []).append(r)
    assert sorted(by_file) == ["broken.avsc", "person.avsc"]
    assert [(r.path, r.type, r.mode) for r in sorted(by_file["person.avsc"], key=lambda r: r.ordinal)] == [
        ("name", "STRING", "REQUIRED"), ("body", "BYTES", "REQUIRED"),
    ]
    assert by_file["broken.avsc"][0].error.startswith("invalid json")
