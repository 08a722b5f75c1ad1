import json
import re

import pytest

from payerlake.operators.quality import validation_report
from payerlake.plans import feeds
from tests.conftest import scale_dir
from tests.test_directory import union_find_clusters


def expected_document(r):
    doc = {"resourceType": "Patient", "identifier": [{"system": "urn:source:patient"}]}
    if r["source_id"] is not None:
        doc["identifier"][0]["value"] = r["source_id"]
    name = {}
    if r["family"] is not None:
        name["family"] = r["family"]
    if r["given"] is not None:
        name["given"] = [r["given"]]
    if name:
        doc["name"] = [name]
    telecom = [{"system": s, "value": r[c]} for s, c in (("email", "email"), ("phone", "phone")) if r[c] is not None]
    if telecom:
        doc["telecom"] = telecom
    if r["gender"] is not None:
        doc["gender"] = r["gender"]
    if r["birth_date"] is not None:
        doc["birthDate"] = r["birth_date"].isoformat()
    address = {}
    if r["address_line"] is not None:
        address["line"] = [r["address_line"]]
    if r["postal_code"] is not None:
        address["postalCode"] = r["postal_code"]
    if address:
        doc["address"] = [address]
    return doc


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_patient_export_is_sparse_json_of_the_patient_rows(spark, sf):
    patients = feeds.patient_load_job(spark, scale_dir(sf))
    rows = {(r["file_name"], r["line_no"]): r for r in patients.collect()}
    exported = feeds.patient_resource_export(patients).collect()
    assert len(exported) == len(rows)
    for e in exported:
        r = rows[(e["file_name"], e["line_no"])]
        assert e["resource_id"] == r["resource_id"]
        assert json.loads(e["resource_json"]) == expected_document(r)


def test_patient_ids_are_stable_and_distinct(spark):
    folder = scale_dir("sf0.01")
    a = {(r[0], r[1]): r[2] for r in feeds.patient_load_job(spark, folder).select("file_name", "line_no", "resource_id").collect()}
    b = {(r[0], r[1]): r[2] for r in feeds.patient_load_job(spark, folder).repartition(7)
         .select("file_name", "line_no", "resource_id").collect()}
    assert a == b
    assert len(set(a.values())) == len(a)


@pytest.mark.parametrize("sf", ["odd", "sf0.01"])
def test_patient_clusters_match_union_find(spark, sf):
    patients = feeds.patient_load_job(spark, scale_dir(sf))
    rows = [r for r in patients.collect() if r["source_id"] is not None]
    links = []
    for r in rows:
        if r["email"] is not None:
            links.append((r["source_id"], "e:" + r["email"].strip().lower()))
        digits = re.sub(r"[^0-9]", "", r["phone"] or "")
        if len(digits) >= 7:
            links.append((r["source_id"], "p:" + digits))
    want = union_find_clusters(sorted({r["source_id"] for r in rows}), links)
    got = {r["source_id"]: (r["cluster_id"], r["cluster_size"])
           for r in feeds.patient_duplicate_clusters(patients).collect()}
    assert got == want


def test_outcome_split_keeps_every_input_row(spark):
    folder = scale_dir("odd")
    feed = spark.read.parquet(f"{folder}/observation_feed.parquet")
    split = feeds.feed_outcome_split_job(spark, folder)
    assert split.count() == feed.count()
    assert {r[0] for r in split.select("outcome").distinct().collect()} <= {"processed", "unprocessed"}


def test_unknown_expectation_is_refused(spark):
    # made-up rows for the test
    df = spark.createDataFrame([("f", "1")], "file_name string, patient_id string")
    with pytest.raises(ValueError):
        validation_report(df, [("patient_id", "between")])


def test_member_rows_come_from_the_patient_resource(spark):
    from pyspark.sql import functions as F
    from payerlake.plans import feeds
    from tests.conftest import scale_dir
    patients = feeds.patient_load_job(spark, scale_dir("odd"))
    details, members = feeds.patient_member_rows(patients, 7, 8, 9, F.lit("2024-05-01").cast("date"))
    want = {r.resource_id: (r.given, r.family, r.email, r.phone, r.birth_date) for r in patients.collect()}
    got = {r.patient_id: (r.first_name, r.last_name, r.email, r.phone, r.birth_date) for r in members.collect()}
    assert got == want
    row = members.first()
    assert (row.org_id, row.affiliate_id, row.lob_id, str(row.created_on)) == (7, 8, 9, "2024-05-01")
    assert details.count() == len(want)


def test_all_rules_of_a_file_in_one_scan(spark):
    rows = [("a", "1", None), ("a", "1 ", ""), ("a", "2", " "), ("a", None, "x"), ("b", "1", None), ("b", "3", None)]
    df = spark.createDataFrame(rows, "file_name string, id string, note string")
    rules = [("id", "unique"), ("id", "not_null"), ("note", "null"), ("note", "unique")]
    report = validation_report(df, rules)
    got = {(r.file_name, r.column_name, r.expectation): (r.element_count, r.unexpected_count) for r in report.collect()}
    assert got == {("a", "id", "unique"): (4, 2), ("a", "id", "not_null"): (4, 1), ("a", "note", "null"): (4, 1),
                   ("a", "note", "unique"): (4, 0), ("b", "id", "unique"): (2, 0), ("b", "id", "not_null"): (2, 0),
                   ("b", "note", "null"): (2, 0), ("b", "note", "unique"): (2, 0)}
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Generate") <= 2 and "Union" not in plan and "Join" not in plan
