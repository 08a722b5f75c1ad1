from collections import Counter

from pyspark.sql import functions as F

from payerlake.operators.mapping import apply_mapping
from payerlake.plans import directory
from tests.conftest import scale_dir


def union_find_clusters(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_attr = {}
    for n, a in links:
        if a is None or n is None:
            continue
        if a in by_attr:
            ra, rb = find(n), find(by_attr[a])
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        else:
            by_attr[a] = n
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    out = {}
    for group in members.values():
        cid = min(group)
        for n in group:
            out[n] = (cid, len(group))
    return out


def brute_force_entity_links(rows):
    links = []
    for r in rows:
        for i in r["identifiers"] or []:
            v = (i["value"] or "").strip()
            if i["system"] == "urn:id:us-npi" and v:
                links.append((r["entry_id"], "npi:" + v))
        line = (r["address_line"] or "").strip().lower()
        postal = (r["address_postal_code"] or "").strip()
        if line and postal:
            links.append((r["entry_id"], f"addr:{line}|{postal}"))
        for p in r["phones"] or []:
            if p is not None:
                links.append((r["entry_id"], "phone:" + p))
    return links


def test_entity_clusters_match_union_find(spark):
    for sf in ["odd", "sf0.01"]:
        entries = spark.read.parquet(f"{scale_dir(sf)}/directory_entries.parquet")
        rows = entries.collect()
        want = union_find_clusters([r["entry_id"] for r in rows], brute_force_entity_links(rows))
        got = {r["entry_id"]: (r["cluster_id"], r["cluster_size"])
               for r in directory.provider_entity_clusters(entries).collect()}
        assert got == want
        assert max(size for _, size in got.values()) > 1


def test_clusters_do_not_depend_on_partitioning(spark):
    entries = spark.read.parquet(f"{scale_dir('sf0.01')}/directory_entries.parquet")
    a = {tuple(r) for r in directory.provider_entity_clusters(entries.repartition(1)).collect()}
    b = {tuple(r) for r in directory.provider_entity_clusters(entries.repartition(13)).collect()}
    assert a == b


def test_change_set_is_the_union_of_decisions(spark):
    folder = scale_dir("sf0.01")
    feed = spark.read.parquet(f"{folder}/directory_feed.parquet")
    entries = spark.read.parquet(f"{folder}/directory_entries.parquet")
    changes = Counter(tuple(r) for r in directory.directory_change_set(feed, entries).collect())
    want = Counter()
    for df, rtype, key in [(directory.practitioner_directory_sync(feed, entries), "Practitioner", "npi"),
                           (directory.organization_directory_sync(feed, entries), "Organization", "name_key"),
                           (directory.location_directory_sync(feed, entries), "Location", "address_key")]:
        for r in df.where(F.col("action").isin("create", "tag")).collect():
            want[(rtype, r["action"], r[key], r["target_entry_id"] if r["action"] == "tag" else None)] += 1
    for r in directory.practitioner_name_backfill(feed, entries).collect():
        want[("Practitioner", "backfill_name", None, r["entry_id"])] += 1
    for r in directory.location_phone_merge(feed, entries).collect():
        want[("Location", "add_phones", None, r["entry_id"])] += 1
    for r in directory.surplus_duplicates(feed, entries).collect():
        change = "delete" if r["resource_type"] == "Location" else "report_duplicate"
        want[(r["resource_type"], change, r["match_key"], r["entry_id"])] += 1
    assert changes == want
    kinds = {k[1] for k in changes}
    assert {"create", "tag"} <= kinds


def test_mapping_rules_read_inputs_only(spark):
    # made-up feed rows for the test
    df = spark.createDataFrame(
        [("a", "b", None, "x+y"), (None, "b", "c", "z")], "p string, q string, r string, `s+t` string")
    spec = [("p+q", "joined", None), ("r/q/p", "first", None), ("s+t", "whole", None),
            ("p", "p", None), ("q", "copy_of_p", None), (None, "p", "fixed")]
    out = apply_mapping(df, spec).collect()
    assert [tuple(r) for r in out] == [("a b", "b", "x+y", "b", "fixed"), (None, "c", "z", "b", "fixed")]
    assert apply_mapping(df, spec).columns == ["joined", "first", "whole", "copy_of_p", "p"]


def test_new_resources_follow_create_decisions(spark):
    import json
    for sf in ("sf0.001", "odd"):
        folder = scale_dir(sf)
        feed = spark.read.parquet(f"{folder}/directory_feed.parquet")
        entries = spark.read.parquet(f"{folder}/directory_entries.parquet")
        built = directory.directory_new_resources(feed, entries).collect()
        want = Counter()
        for kind, fn, key in (("Practitioner", directory.practitioner_directory_sync, "npi"),
                              ("Organization", directory.organization_directory_sync, "name_key"),
                              ("Location", directory.location_directory_sync, "address_key")):
            want[kind] = fn(feed, entries).where(f"action = 'create' and {key} is not null").count()
        assert Counter(r.resource_type for r in built) == want
        assert len({r.resource_id for r in built}) == len(built)
        for r in built:
            doc = json.loads(r.resource_json)
            assert doc["resourceType"] == r.resource_type and doc["id"] == r.resource_id
            if r.resource_type == "Practitioner":
                assert doc["identifier"][0] == {
                    "type": {"coding": [directory.NPI_TYPE]}, "system": directory.NPI_SYSTEM, "value": r.match_key, "use": "official"}
                assert all("type" not in other for other in doc["identifier"][1:])
            if r.resource_type == "Location":
                assert doc["status"] == "active"
