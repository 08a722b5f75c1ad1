"""Publishing built resources to the resource server, one outcome per request.

The load sends every Patient built from the patient feed as a replace under
its deterministic id (an upsert, safe to repeat) and deletes the surplus
partner-tagged Location duplicates a directory drop reveals.  The result
is one outcome row per request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payerlake.plans.directory import DEFAULT_PARTNER, surplus_duplicates
from payerlake.plans.feeds import DEFAULT_TENANT, patient_load, patient_resource_export
from payerlake.session import work_dir
from payerlake.sinks.delivery import write_drops
from payerlake.sources.tables import read_table


def patient_requests(patients: DataFrame, tenant: str = DEFAULT_TENANT) -> DataFrame:
    """A replace request per built Patient, keyed by its feed line."""
    docs = patient_resource_export(patients)
    return docs.select(
        F.concat_ws(":", F.lit("Patient"), "file_name", F.col("line_no").cast("string")).alias("request_key"),
        F.lit(tenant).alias("tenant"), F.lit("Patient").alias("resource_type"),
        F.lit("replace").alias("method"), "resource_id", F.col("resource_json").alias("body"))


def location_delete_requests(feed: DataFrame, entries: DataFrame, tenant: str = DEFAULT_TENANT,
                             partner: str = DEFAULT_PARTNER) -> DataFrame:
    """A delete request per surplus tagged Location of the drop."""
    surplus = surplus_duplicates(feed, entries, partner).where(F.col("action") == "delete")
    return surplus.select(
        F.concat_ws(":", F.lit("Location"), "match_key", "entry_id").alias("request_key"),
        F.lit(tenant).alias("tenant"), F.lit("Location").alias("resource_type"),
        F.lit("delete").alias("method"), F.col("entry_id").alias("resource_id"),
        F.lit(None).cast("string").alias("body"))


def resource_server_delivery_job(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Patients of the folder's feed and its surplus Locations, written as bulk files of JSON lines.

    ``target`` is a new folder that the server imports from (one under the
    session's work folder when not given).  Servers that take single requests
    are reached with ``sinks.delivery.deliver`` instead.
    """
    patients = patient_load(read_table(spark, folder, "patient_feed"))
    feed = read_table(spark, folder, "directory_feed")
    entries = read_table(spark, folder, "directory_entries")
    requests = patient_requests(patients).unionByName(location_delete_requests(feed, entries))
    return write_drops(requests, target or work_dir(spark, "resource-drop"), ["request_key"])
