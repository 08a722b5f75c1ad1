"""Next table states, snapshots, timelines and the price finder on small made-up rows."""

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from payerlake.plans.accumulators import refreshed_members
from payerlake.plans.directory import directory_next_state
from payerlake.plans.enrollment import apply_enrollment_updates
from payerlake.plans.snapshots import  prices_per_code, publish_prices, read_prices
from payerlake.plans.timeline import patient_timeline
from payerlake.sources.tables import read_table

ENROLLMENT = "sid string, status string, start_date date, expiry_date date, policy_number string, hot_link string, insurer string"


def test_only_pending_enrollments_are_updated(spark):
    rows = [(sid, status, None, None, "old", None, None)
            for sid, status in [("1", "Pending"), ("2", "pending"), ("3", None), ("4", "Pending")]]
    updates = spark.createDataFrame([(s, "active", dt.date(2024, 1, 1), None, None, "", "H1") for s in "1235"], ENROLLMENT)
    once = apply_enrollment_updates(spark.createDataFrame(rows, ENROLLMENT), updates)
    got = {r.sid: (r.updated, r.status, r.policy_number) for r in once.collect()}
    assert got == {"1": (True, "active", None), "2": (False, "pending", "old"), "3": (False, None, "old"),
                   "4": (False, "Pending", "old")}
    again = apply_enrollment_updates(once.drop("updated"), updates)
    assert sorted(again.drop("updated").collect()) == sorted(once.drop("updated").collect())


def test_refreshed_members_take_their_balance(spark):
    members = spark.createDataFrame([("f", 3, " 901", 11, "{}", None), ("f", 9, "901", 11, "{}", None), ("f", 20, "777", 11, "{}", None)],
                                    "file_name string, st_line_no bigint, subscriber_id string, org_id bigint, "
                                    "additional_info string, deductible_value decimal(18,2)")
    balances = spark.createDataFrame([("901", "20240101-20241231", "b", 1, Decimal("12.50")), ("555", None, "b", 2, Decimal("1.00"))],
                                     "subscriber_key string, date_range string, file_name string, line_no bigint, "
                                     "remaining_deductible decimal(18,2)")
    got = {r.st_line_no: r.deductible_value for r in refreshed_members(members, balances).collect()}
    assert got == {3: Decimal("12.50"), 9: Decimal("12.50"), 20: Decimal("0.00")}


def test_second_publication_of_a_date_is_refused(spark):
    path = tempfile.mkdtemp(prefix="payerlake-snapshots-")
    schema = "as_of_date date, coding_system string, billing_code string, npi string, allowed_amount decimal(18,2)"
    may, june = dt.date(2024, 5, 1), dt.date(2024, 6, 1)
    prices = spark.createDataFrame([(june, "CPT", "1", "a", Decimal(5)), (may, "CPT", "1", "a", Decimal(3)),
                                    (may, "CPT", "1", "a", Decimal(4)), (may, "CPT", "1", "b", Decimal(9))], schema)
    publish_prices(prices, path)
    july = prices.where("npi = 'b'").withColumn("as_of_date", F.lit(dt.date(2024, 7, 1)))
    with pytest.raises(ValueError, match="already published: 2024-05-01"):
        publish_prices(prices.where("npi = 'b'").union(july), path)
    # The new date is published all the same.
    read = read_prices(spark, path, prices.schema)
    assert read.where("as_of_date = '2024-07-01'").count() == 1
    got = sorted(map(tuple, prices_per_code(read.where("as_of_date < '2024-07-01'")).collect()))
    assert got == [(may, "CPT", "1", 3, 2, Decimal(3), Decimal(9)), (june, "CPT", "1", 1, 1, Decimal(5), Decimal(5))]
    assert read_prices(spark, path, prices.schema, "unknown").count() == 0
    assert read_prices(spark, path + "/none", prices.schema).count() == 0


def test_same_drop_changes_no_practitioner_or_location_again(spark, small_dir):
    feed, entries = read_table(spark, small_dir, "directory_feed"), read_table(spark, small_dir, "directory_entries")
    first = directory_next_state(feed, entries).checkpoint()
    assert first.count() == first.select("entry_id").distinct().count()
    assert first.where("created").where("partner_tag_count != 1").count() == 0
    second = directory_next_state(feed, first.select(*entries.columns)).checkpoint()
    assert second.where("created and resource_type != 'Organization'").count() == 0
    kept = "resource_type != 'Organization'"
    assert second.where(kept).count() == first.where(kept).count()
    assert second.where(kept).agg({"partner_tag_count": "sum"}).first() == first.where(kept).agg({"partner_tag_count": "sum"}).first()


def test_timeline_order_and_gaps(spark, small_dir):
    patients = spark.createDataFrame([("7",), ("7",)], "source_id string")
    observations = spark.createDataFrame([("o", 1, " 7.0", "01/05/2024"), ("o", 1, " 7.0", "01/05/2024"), ("o", 2, "8", "01/01/2024"),
                                          ("o", 3, "7", "02/30/2024")],
                                         "file_name string, line_no bigint, patient_id string, recorded_on string")
    clinical = read_table(spark, small_dir, "clinical_feeds")
    events = patient_timeline(patients, observations, clinical.limit(0)).orderBy("event_no").collect()
    assert [(e.event_no, e.line_no, e.event_date, e.days_since_previous) for e in events] == [
        (1, 1, dt.date(2024, 1, 5), None), (2, 3, None, None)]
