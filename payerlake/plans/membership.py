"""The member table over time: enrolment files loaded one after the other, and who belonged where, when.

Each landed enrolment file replaces the member table in one step.  Readers see
the members of the file before until then, and every past version stays
readable, so the history of a subscriber needs no table of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payerlake.functions.text import trimmed
from payerlake.plans.eligibility import DEFAULT_ORG_ID, eligibility_members, member_network
from payerlake.sinks.versions import commits, read_versions, replace_table
from payerlake.sources.files import archive_file, read_segments, require_files

MEMBER_COLUMNS = ["subscriber_id", "org_id", "additional_info", "deductible_value"]
MEMBER_SCHEMA = "subscriber_id string, org_id bigint, additional_info string, deductible_value decimal(18,2)"


def load_enrollment_files(spark: SparkSession, landing: str, table: str, archive: str, org_id: int = DEFAULT_ORG_ID) -> list[str]:
    """Replace the member table by each file under ``landing`` in turn, by name, and archive the file.

    Returns the names of the files loaded.  A file without any member is a
    failed load: the table keeps its version, and the file stays where it is.
    A file that was loaded before makes no new version; it is archived.
    """
    listing = require_files(spark.read.format("binaryFile").load(landing), landing).select("path")
    loaded = []
    for path in sorted((row["path"] for row in listing.collect()), key=lambda path: path.rsplit("/", 1)[-1]):
        name = path.rsplit("/", 1)[-1]
        members = eligibility_members(read_segments(spark, path), org_id).select(*MEMBER_COLUMNS)
        if replace_table(members, table, name, needs_rows=True):
            loaded.append(name)
        elif commits(spark, table).where(F.col("load_id") == name).isEmpty():
            continue
        archive_file(spark, path, archive)
    return loaded


def membership_periods(versions: DataFrame) -> DataFrame:
    """Each unbroken run of versions in which a subscriber belonged to a network.

    ``versions`` holds the members of every version with its number.  Members
    without a network form a network of their own.  A subscriber's runs are
    found among distinct versions, of which there is one for each load.
    """
    held = versions.select(trimmed("subscriber_id").alias("subscriber_id"),
                           member_network(F.col("additional_info")).alias("network"), "version").distinct()
    in_order = Window.partitionBy("subscriber_id", "network").orderBy("version")
    newest = versions.agg(F.max("version")).scalar()
    return (held.withColumn("run", F.col("version") - F.row_number().over(in_order))
            .groupBy("subscriber_id", "network", "run")
            .agg(F.min("version").alias("from_version"), F.max("version").alias("to_version"))
            .select("subscriber_id", "network", "from_version", "to_version",
                    (F.col("to_version") == newest).alias("is_current")))


def member_history(spark: SparkSession, table: str) -> DataFrame:
    """Membership periods over all versions of the member table."""
    return membership_periods(read_versions(spark, table, MEMBER_SCHEMA))
