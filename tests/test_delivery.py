"""Delivery: one outcome per request, failures recorded, retried batches idempotent."""

import glob
import json
import tempfile

import pytest
from pyspark.sql import functions as F

from payerlake.sinks.delivery import deliver, write_drops

REQUESTS = "request_key string, tenant string, resource_type string, method string, resource_id string, body string"


class FlakyClient:
    """Made-up server stand-in: refuses every resource whose id ends in 'x'."""

    def send(self, requests):
        return [{"ok": not (r["resource_id"] or "").endswith("x"), "status": 500 if (r["resource_id"] or "").endswith("x") else 200,
                 "resource_id": r["resource_id"], "error": None} for r in requests]


def test_one_outcome_per_request(spark):
    rows = [(f"k{i}", "t1", "Patient", "replace", f"id{i}{'x' if i % 7 == 0 else ''}",
             json.dumps({"resourceType": "Patient"})) for i in range(50)]
    out = deliver(spark.createDataFrame(rows, REQUESTS).repartition(4), FlakyClient, ["request_key"], batch_size=3, path=tempfile.mkdtemp(prefix="payerlake-sent-") + "/outcomes")
    got = {r.request_key: r for r in out.collect()}
    assert set(got) == {f"k{i}" for i in range(50)}
    assert {k for k, r in got.items() if not r.ok} == {f"k{i}" for i in range(50) if i % 7 == 0}


ROWS = [
    ("a", "t1", "Patient", "replace", "p1", '{"resourceType": "Patient",\n "id": "p1", "name": "}"}'),
    ("b", "t1", "Patient", "replace", None, json.dumps({"resourceType": "Patient"})),
    ("c", "t1", "Location", "delete", "l}\"1}", None),
    ("d", "t1", "Patient", "create", None, json.dumps({"resourceType": "Location"})),
    ("e", "t1", "Patient", "create", None, "not json"),
    ("f", "t1", "Patient", "create", None, json.dumps({"resourceType": "Patient", "id": "p9"})),
    ("g", "t1", "Patient", "merge", "p1", None),
    ("h", "t2", "Patient", None, "p1", None),
]


def test_drops_and_their_outcomes(spark):
    folder = tempfile.mkdtemp(prefix="payerlake-drop-") + "/load"
    outcomes = write_drops(spark.createDataFrame(ROWS, REQUESTS).repartition(3), folder, ["request_key"])
    for _ in range(2):  # reading the outcomes again sends nothing again
        out = {r.request_key: r for r in outcomes.collect()}
    assert {k: (r.ok, r.status) for k, r in out.items()} == {
        "a": (True, 200), "b": (False, 400), "c": (True, 204), "d": (False, 400), "e": (False, 400),
        "f": (True, 201), "g": (False, 400), "h": (False, 400)}
    assert out["f"].resource_id == "p9" and out["g"].error == "unknown method merge"
    files = glob.glob(f"{folder}/drops/tenant=t1/*/*/part-*")
    lines = [json.loads(line) for f in files for line in open(f)]
    assert sorted((x["method"], x["id"]) for x in lines) == [("create", "p9"), ("delete", 'l}"1}'), ("replace", "p1")]
    assert {x["id"]: x["resource"] for x in lines}["p1"] == {"resourceType": "Patient", "id": "p1", "name": "}"}


def test_a_failed_load_shows_no_drop(spark):
    folder = tempfile.mkdtemp(prefix="payerlake-drop-") + "/load"
    rows = spark.createDataFrame(ROWS, REQUESTS).repartition(3)
    failing = rows.withColumn("tenant", F.when(F.col("request_key") == "f", F.raise_error(F.lit("broken row"))).otherwise(F.col("tenant")))
    with pytest.raises(Exception, match="broken row"):
        write_drops(failing, folder, ["request_key"])
    assert not glob.glob(f"{folder}/**/part-*", recursive=True)
