"""Writers refuse to overwrite published data; resource readers take NDJSON and bundles."""

import json
import os
import tempfile

from pyspark.sql.types import StringType, StructField, StructType

from payerlake.sinks import tables
from payerlake.sources.resources import read_bundle_resources, read_ndjson_resources


def test_a_rerun_replaces_its_own_stage(spark):
    root = tempfile.mkdtemp(prefix="payerlake-sinks-")
    df = spark.createDataFrame([(1, "a")], "n int, s string")
    tables.write_stage(df, root + "/stage", "r1", fmt="csv")
    tables.write_stage(df.union(df), root + "/stage", "r1", fmt="csv")
    assert spark.read.option("header", True).csv(root + "/stage/run_id=r1").count() == 2


def test_read_resources(spark):
    schema = StructType([StructField(c, StringType()) for c in ("resourceType", "id", "status")])
    root = tempfile.mkdtemp(prefix="payerlake-res-")
    with open(os.path.join(root, "export.ndjson"), "w") as f:
        f.write(json.dumps({"resourceType": "Coverage", "id": "c1", "status": "active"}) + "\n")
        f.write(json.dumps({"resourceType": "Patient", "id": "p1"}) + "\n")
    bundle = {"resourceType": "Bundle", "entry": [{"resource": {"resourceType": "Coverage", "id": "c2"}},
                                                  {"resource": {"resourceType": "Coverage", "id": "c3"}}]}
    os.makedirs(os.path.join(root, "bundles"))
    with open(os.path.join(root, "bundles", "page1.json"), "w") as f:
        f.write(json.dumps(bundle) + "\n")
    nd = read_ndjson_resources(spark, os.path.join(root, "export.ndjson"), schema, "Coverage").collect()
    assert [r.id for r in nd] == ["c1"]
    bd = read_bundle_resources(spark, os.path.join(root, "bundles"), schema, "Coverage").collect()
    assert sorted(r.id for r in bd) == ["c2", "c3"]
