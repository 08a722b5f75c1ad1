"""File readers: exact round trips of small files the tests write, odd rows included."""

import os
import tempfile
import zipfile

import pytest


def _write(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding, newline="") as handle:
        handle.write(text)


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="payerlake-files-")


def test_bulk_lines_and_org_id(spark, folder):
    import glob as globmod

    from payerlake.plans.eligibility import organization_id
    from payerlake.sinks.tables import write_bulk_lines
    df = spark.createDataFrame([(f'{{"index":{{}}}}', f'{{"n":{i}}}') for i in range(5)],
                               "action_json string, document_json string").coalesce(1)
    write_bulk_lines(df, f"{folder}/bulk", max_records=2)
    parts = sorted(globmod.glob(f"{folder}/bulk/part-*"))
    assert len(parts) == 3
    lines = [line.rstrip("\n") for p in parts for line in open(p)]
    assert lines[0] == '{"index":{}}' and len(lines) == 10
    orgs = spark.createDataFrame([(11, "Acme"), (12, "Other"), (10, "Acme")], "id long, organization_name string")
    assert organization_id(orgs, "Acme") == 10
    with pytest.raises(ValueError):
        organization_id(orgs, "Missing")
