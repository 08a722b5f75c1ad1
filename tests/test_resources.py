"""Resource builders on made-up feed rows: identifier slots, member matching, sparse JSON."""

import json

from payerlake.plans.resources import (COVERAGE_FEED_COLUMNS, PLAN_FEED_COLUMNS, PLACEHOLDER_PATIENT,
                                       build_enrollment_coverage, build_insurance_plan)

PATIENTS = "resource_id string, source_id string, given string, family string, email string, phone string"


def _feed(spark, columns, rows):
    full = [{c: r.get(c) for c in columns} | {"file_name": "f", "line_no": i + 1} for i, r in enumerate(rows)]
    schema = "file_name string, line_no bigint, " + ", ".join(f"`{c}` string" for c in columns)
    return spark.createDataFrame([tuple(r[c] for c in ["file_name", "line_no", *columns]) for r in full], schema)


def test_insurance_plan_uses_cms_id_for_cms_plan_types(spark):
    base = {"identifier_type_text": "plan_id", "cms_plan_id": "H1-001", "plan_id": "001.0",
            "identifier_type_text1": "contract", "identifier_value1": "H1", "name": "Gold",
            "extension_url": "segment_id", "extension_valueString": "2", "period_start": "2024-01-01",
            "plan_identifier_value": "001"}
    feed = _feed(spark, PLAN_FEED_COLUMNS, [base | {"type_text": "MA"}, base | {"type_text": "IFP"},
                                             base | {"type_text": "IFP", "extension_valueString": " "}])
    docs = [json.loads(r.resource_json) for r in build_insurance_plan(feed).orderBy("line_no").collect()]
    assert docs[0]["identifier"][0]["value"] == "H1-001"
    assert docs[1]["identifier"][0]["value"] == "001"
    assert docs[1]["plan"] == [{"identifier": [{"value": "001"}]}]
    assert "extension" in docs[1] and "extension" not in docs[2]
    assert all(len(d["identifier"]) == 2 for d in docs)  # third identifier has no value


def test_coverage_slots_status_and_member_match(spark):
    # made-up members and applications
    patients = spark.createDataFrame([
        ("p1", "0000000001", "Ann", "Lee", "ann@example.com", "555-0101"),
        ("p2", "0000000002", "Bo", "Kim", None, "555-0202"),
        ("p0", "0000000002", "Bo", "Kim", None, "555-0202"),
    ], PATIENTS)
    slots = {"identifier_type_text": "t0", "identifier_value": "v0", "identifier_type_text1": "t1",
             "identifier_value1": "v1", "identifier_type_text2": "t2", "identifier_value2": "v2",
             "identifier_use3": "usual", "identifier_system3": "s3", "identifier_value3": "v3",
             "identifier_type_text4": "t4", "identifier_value4": "v4",
             "extension_url1": "birth_date", "extension_valueString1": "1950-01-10",
             "class_type_text": "MA", "cms_plan_id": "H1-001", "plan_id": "001"}
    rows = [
        slots | {"type_coding_code": "MA", "status": "Approved", "pid": "0000000001.0"},
        slots | {"type_coding_code": "MA", "identifier_value1": None, "status": "Pending",
                 "first_name": "bo", "last_name": "KIM", "email": " ", "phone": "555-0202"},
        slots | {"type_coding_code": "IFP", "status": "Declined", "pid": "9",
                 "first_name": "Ann", "last_name": "Lee", "email": "ann@example.com"},
        slots | {"type_coding_code": "IFP", "status": "Other", "first_name": "Zed", "last_name": "Q"},
    ]
    out = build_enrollment_coverage(_feed(spark, COVERAGE_FEED_COLUMNS, rows), patients)
    got = {r.line_no: r for r in out.collect()}
    ids = {n: [i["value"] for i in json.loads(r.resource_json)["identifier"]] for n, r in got.items()}
    assert ids[1] == ["v0", "v1", "v2", "v3", "v4"]
    assert ids[2] == ["v0", "v4", "v2", "v3"]
    assert ids[3] == ["v0", "v1", "v2", "v3"]
    assert [got[n].status for n in (1, 2, 3, 4)] == ["active", "draft", "entered-in-error", "Other"]
    assert (got[1].patient_id, got[1].match_method) == ("p1", "id")
    assert (got[2].patient_id, got[2].match_method) == ("p0", "name_contact")
    # a source id that matches nobody does not fall back to the name
    assert (got[3].patient_id, got[3].match_method) == (PLACEHOLDER_PATIENT, "placeholder")
    assert got[3].warning == "no patient with id 9"
    assert got[4].match_method == "placeholder" and got[4].warning.startswith("no patient named")
    doc = json.loads(got[1].resource_json)
    assert doc["extension"] == [{"url": "birth_date", "value_string": "01-10-1950"}]
    assert doc["class"][0]["value"] == "H1-001"
    assert doc["beneficiary"] == doc["subscriber"] == doc["policyHolder"] == {"reference": "Patient/p1"}
    assert "period" not in doc
