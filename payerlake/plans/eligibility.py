"""Benefit-enrolment (X12 834) jobs: segment parsing, transaction audit and the member table.

An enrolment file holds one segment per line: ``*``-separated elements ending
in ``~``.  A transaction set runs from an ``ST`` segment to the next ``SE``;
inside it the last ``NM1*IL`` names the subscriber and the last ``REF*ZZ``
carries the network code.

Each segment is assigned to the latest ``ST`` at or before it with an ordered
scan that works in bounded blocks of lines (``operators.ordered``), so a very
large file is not pulled into one task.  The per-set fields are then one
grouped aggregation keyed by (file, ST line).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerlake.functions.codes import UNKNOWN_NETWORK, recode_network
from payerlake.functions.text import trimmed
from payerlake.operators.ordered import running_last_position

DEFAULT_ORG_ID = 11

MEMBER_COLUMNS = ["file_name", "st_line_no", "subscriber_id", "org_id", "additional_info",
                  "deductible_value"]


def segment_elements(segments: DataFrame) -> DataFrame:
    """Split each segment line into its elements: trimmed, one trailing ``~`` removed, split on ``*``."""
    text = F.regexp_replace(trimmed("segment"), "~$", "")
    elements = F.split(text, r"\*", -1)
    return segments.select(
        "file_name", "line_no",
        elements[0].alias("segment_id"),
        elements.alias("elements"),
        F.size(elements).alias("element_count"))


def transaction_sets(segments: DataFrame, network_codes: Mapping[str, str] | None = None) -> DataFrame:
    """One row per ``ST`` segment with the closure, counts, subscriber and network of its set.

    The set's body is the ``ST`` and the lines after it up to the first
    ``SE``; a set with no ``SE`` before the next ``ST`` or the file end is not
    closed and its body runs to that point.
    """
    el = segment_elements(segments)
    is_st = F.col("segment_id") == "ST"
    is_se = F.col("segment_id") == "SE"
    scanned = running_last_position(el, ["file_name"], "line_no",
                                    {"st_line_no": is_st, "last_se": is_se})
    scanned = scanned.where(F.col("st_line_no").isNotNull())
    in_body = ~is_se & (F.col("last_se").isNull() | (F.col("last_se") < F.col("st_line_no")))
    second = F.try_element_at("elements", F.lit(2))
    is_nm1 = in_body & (F.col("segment_id") == "NM1") & (second == "IL")
    is_ref = in_body & (F.col("segment_id") == "REF") & (second == "ZZ")
    last_el = F.try_element_at("elements", F.lit(-1))
    se_count_txt = F.when(is_se, F.try_element_at("elements", F.lit(2)))
    sets = scanned.groupBy("file_name", "st_line_no").agg(
        F.max(F.when(is_st, F.try_element_at("elements", F.lit(3)))).alias("control_number"),
        F.min(F.when(is_se, F.col("line_no"))).alias("se_line_no"),
        F.min_by(se_count_txt, F.when(is_se, F.col("line_no"))).alias("_declared"),
        F.count_if(in_body).alias("_body"),
        F.count_if(is_nm1).alias("nm1_count"),
        F.max_by(F.when(is_nm1, last_el), F.when(is_nm1, F.col("line_no"))).alias("subscriber_id"),
        F.max_by(F.when(is_ref, last_el), F.when(is_ref, F.col("line_no"))).alias("network_code"),
    )
    closed = F.col("se_line_no").isNotNull()
    return sets.select(
        "file_name", "st_line_no", "control_number",
        closed.alias("closed"),
        "se_line_no",
        F.when(closed, F.col("_body") + 1).cast("int").alias("segment_count"),
        F.when(closed & F.col("_declared").rlike("^-?[0-9]+$"),
               F.col("_declared").try_cast("int")).alias("declared_count"),
        F.col("nm1_count").cast("int").alias("nm1_count"),
        "subscriber_id", "network_code",
        recode_network(F.col("network_code"), network_codes).alias("network"))


def eligibility_members(segments: DataFrame, org_id: int = DEFAULT_ORG_ID,
                        network_codes: Mapping[str, str] | None = None) -> DataFrame:
    """Member rows of the closed transaction sets with a known network.

    The subscriber is the last ``NM1*IL`` of the set (``''`` if none); the
    network is kept as a small JSON object and the deductible starts at 0.
    """
    sets = transaction_sets(segments, network_codes)
    kept = sets.where(F.col("closed") & (F.col("network") != UNKNOWN_NETWORK))
    return kept.select(
        "file_name", "st_line_no",
        F.coalesce("subscriber_id", F.lit("")).alias("subscriber_id"),
        F.lit(org_id).cast("bigint").alias("org_id"),
        F.concat(F.lit('{"network":"'), F.col("network"), F.lit('"}')).alias("additional_info"),
        F.lit(0).cast("decimal(18,2)").alias("deductible_value"))


def organization_id(orgs: DataFrame, name: str, name_col: str = "organization_name",
                    id_col: str = "id") -> int:
    """Id of the named organisation (lowest if several); the one value is read to the driver.

    Member rows carry it as a literal, so no join is needed to stamp it.
    """
    row = orgs.where(F.col(name_col) == name).agg(F.min(id_col).alias("id")).first()
    if row is None or row["id"] is None:
        raise ValueError(f"no organisation named {name!r}")
    return int(row["id"])


def member_network(additional_info: F.Column) -> F.Column:
    """The ``network`` value of a member's JSON ``additional_info``; null if absent or not JSON."""
    return F.get_json_object(additional_info, "$.network")


def members_by_network(members: DataFrame) -> DataFrame:
    """Transactions and distinct subscribers per network of a member load.

    Distinct subscribers are counted in two levels (per network and
    subscriber, then per network), which pre-combines a hot subscriber.
    """
    pairs = (members.select(member_network(F.col("additional_info")).alias("network"), "subscriber_id")
             .groupBy("network", "subscriber_id").agg(F.count(F.lit(1)).alias("n")))
    return pairs.groupBy("network").agg(
        F.sum("n").cast("bigint").alias("transaction_count"),
        F.count("subscriber_id").cast("bigint").alias("distinct_subscribers"))


def eligibility_refresh_diff(new_members: DataFrame, current_members: DataFrame) -> DataFrame:
    """Subscribers a full member refresh would add, remove or move to another network.

    Each side is reduced to distinct (subscriber, network) pairs and then to
    one row per subscriber before the two sides meet in a full outer join.
    """
    def side(df: DataFrame, prefix: str) -> DataFrame:
        pairs = (df.select(trimmed("subscriber_id").alias("subscriber_id"),
                           member_network(F.col("additional_info")).alias("network"))
                 .distinct())
        return pairs.groupBy("subscriber_id").agg(
            F.array_sort(F.collect_list(F.struct("network"))).alias(f"{prefix}_pairs"),
            F.array_sort(F.collect_list("network")).alias(f"{prefix}_networks"))

    old = side(current_members, "old")
    new = side(new_members, "new")
    joined = old.join(new, "subscriber_id", "full")
    empty = F.array().cast("array<string>")
    change = (F.when(F.col("old_pairs").isNull(), "added")
              .when(F.col("new_pairs").isNull(), "removed")
              .otherwise("changed"))
    differs = (F.col("old_pairs").isNull() | F.col("new_pairs").isNull()
               | (F.col("old_pairs") != F.col("new_pairs")))
    return joined.where(differs).select(
        "subscriber_id", change.alias("change"),
        F.coalesce("old_networks", empty).alias("old_networks"),
        F.coalesce("new_networks", empty).alias("new_networks"))


# Jobs over a data folder holding ``edi_segments`` (and ``members`` for the diff).

def _segments(spark, folder):
    from payerlake.sources.tables import read_table
    return read_table(spark, folder, "edi_segments")


def edi_segment_elements_job(spark, folder: str) -> DataFrame:
    """Parsed segments of the folder's enrolment files."""
    return segment_elements(_segments(spark, folder))


def edi_transactions_job(spark, folder: str) -> DataFrame:
    """Transaction-set audit of the folder's enrolment files."""
    return transaction_sets(_segments(spark, folder))


def eligibility_members_job(spark, folder: str) -> DataFrame:
    """Member rows folded from the folder's enrolment files."""
    return eligibility_members(_segments(spark, folder))


def members_by_network_job(spark, folder: str) -> DataFrame:
    """Network counts of the folder's member load."""
    return members_by_network(eligibility_members_job(spark, folder))


def eligibility_refresh_diff_job(spark, folder: str) -> DataFrame:
    """What a refresh from the folder's enrolment files would change in its member table."""
    from payerlake.sources.tables import read_table
    return eligibility_refresh_diff(eligibility_members_job(spark, folder),
                                    read_table(spark, folder, "members"))
