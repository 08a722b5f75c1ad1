"""Partner configuration rollup on made-up configuration rows."""

import json
import tempfile

from payerlake.plans.partners import (join_partner_config, partner_config_documents,
                                      rollup_partner_config)
from payerlake.sources.tables import read_table

BATCHES = ("id long, organization_id long, affliate_id long, lob_id long, organization_name string, "
           "affliate_name string, lob_name string, batch_start_date string, batch_schedule_time string")
RESOURCES = ("batch_id long, resource string, file_type string, resource_start_date string, "
             "schedule_time string, frequency string, schedule_type string, resource_sequence int")


def test_rollup_per_batch_in_sequence(spark):
    # made-up partner configuration
    batches = spark.createDataFrame([
        (1, 10, 20, 30, "Acme Health", "North & Co", "Medicare Adv.", "2024-01-01", "02:00"),
        (2, 10, 20, 30, "Acme Health", "North & Co", "Medicare Adv.", None, None),
        (3, 11, 21, 31, "Other", "X", "Y", None, None),
    ], BATCHES)
    resources = spark.createDataFrame([
        (1, "Coverage", "csv", "2024-01-02", "03:00", "daily", "file sensed", 2),
        (1, "Patient", "csv", "2024-01-01", "01:00", "hourly", "file sensed", 1),
        (1, "Coverage", "txt", "2024-02-01", "04:00", "weekly", "file sensed", 3),
        (2, "Claim", "psv", "2024-03-01", "05:00", "daily", "time based", 1),
        (3, "Claim", "psv", "2024-03-01", "05:00", "daily", "other", 1),
    ], RESOURCES)
    affiliates = spark.createDataFrame([(20, "tenant-a"), (21, "tenant-b")], "id long, tenant_name string")
    joined = join_partner_config(batches, resources, affiliates, "Acme Health", "North & Co", "Medicare Adv.")
    rows = {r.batch_id: r for r in rollup_partner_config(joined).collect()}
    assert set(rows) == {1, 2}
    one = rows[1]
    assert one.resources == ["Patient", "Coverage", "Coverage"]
    assert one.file_type == {"Patient": "csv", "Coverage": "txt"}
    assert one.frequency == {"Patient": "hourly", "Coverage": "weekly"}
    assert one.schedule_type == "filesensed" and one.tenant_name == "tenant-a"
    assert one.name == "acme-health-north---co-medicare-adv."
    assert rows[2].schedule_type == "time-based"
    docs = {r.batch_id: json.loads(r.config_json) for r in partner_config_documents(rollup_partner_config(joined)).collect()}
    assert docs[1]["batch_id"] == "1" and docs[1]["batch_start_date"] == "2024-01-01"
    assert "batch_start_date" not in docs[2]
