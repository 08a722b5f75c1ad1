"""Benefit-balance (accumulator) jobs: remaining deductibles and the member-table update.

Each balance row belongs to a member and optionally a dependant.  One row per
(member, dependant) is chosen (the smallest ``date_range`` text, missing
ranges last, then file order), its remaining deductible is computed, and the
result updates the deductible of matching subscribers in the member table.
No member is ever inserted.

All choices of "the one row per key" use ``min_by`` / ``max_by`` aggregates,
which combine partially before the shuffle, so a member holding a large share
of the rows is reduced on every task before it is moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerlake.functions.text import clean, clean_id, plain_decimal, trimmed

# The 25 text columns of a benefit-balance file after its lineage columns, in file order.
ACCUMULATOR_COLUMNS = [
    "version_number", "group_number", "ssn", "member_id", "alt_member_id", "dep_ssn",
    "dep_member_id", "dep_alt_member_id", "name", "accum_desc", "coverage_type",
    "specific_type", "current_amount", "maximum_amount", "in_network", "individual_accum",
    "count_met", "count_required", "count_type", "date_range", "claim_system_code",
    "bnft_plan", "benefit_code", "plan_year", "action_flag",
]

REMAINING_COLUMNS = ["member_id", "dep_member_id", "subscriber_key", "date_range", "current_amount",
                     "maximum_amount", "remaining_deductible", "file_name", "line_no"]


def subscriber_key(member_id: F.Column, dep_member_id: F.Column) -> F.Column:
    """The dependant's id, else the member id followed by ``01`` (the subscriber's suffix)."""
    return F.coalesce(dep_member_id, F.concat(member_id, F.lit("01")))


def remaining_deductible(maximum: F.Column, current: F.Column) -> F.Column:
    """Maximum minus current; the maximum when that is null; 0 when both are; never below 0."""
    return F.greatest(F.coalesce(maximum - current, maximum, F.lit(0)), F.lit(0)).cast("decimal(18,2)")


def remaining_deductibles(balances: DataFrame, keep: str = "earliest") -> DataFrame:
    """One balance row per (member, dependant) with its remaining deductible and subscriber key.

    ``keep='earliest'`` keeps the smallest ``date_range`` text (nulls last);
    ``keep='latest'`` the greatest, nulls still last.  Ties go to the smallest
    (file, line) for ``earliest`` and the greatest for ``latest``.
    """
    rows = balances.select(
        clean_id("member_id").alias("member_id"),
        clean_id("dep_member_id").alias("dep_member_id"),
        clean("date_range").alias("date_range"),
        plain_decimal(clean("current_amount")).alias("current_amount"),
        plain_decimal(clean("maximum_amount")).alias("maximum_amount"),
        "file_name", "line_no",
    ).where(F.col("member_id").isNotNull())
    payload = F.struct("date_range", "current_amount", "maximum_amount", "file_name", "line_no")
    if keep == "earliest":
        chosen = F.min_by(payload, F.struct(F.col("date_range").isNull(), F.col("date_range"),
                                            F.col("file_name"), F.col("line_no")))
    elif keep == "latest":
        chosen = F.max_by(payload, F.struct(F.col("date_range").isNotNull(), F.col("date_range"),
                                            F.col("file_name"), F.col("line_no")))
    else:
        raise ValueError(f"keep must be 'earliest' or 'latest', not {keep!r}")
    picked = rows.groupBy("member_id", "dep_member_id").agg(chosen.alias("r"))
    return picked.select(
        "member_id", "dep_member_id",
        subscriber_key(F.col("member_id"), F.col("dep_member_id")).alias("subscriber_key"),
        "r.date_range", "r.current_amount", "r.maximum_amount",
        remaining_deductible(F.col("r.maximum_amount"), F.col("r.current_amount"))
        .alias("remaining_deductible"),
        "r.file_name", "r.line_no")


def winning_balances(remaining: DataFrame) -> DataFrame:
    """One balance per subscriber key: the greatest (date_range, file, line), missing ranges lowest."""
    order = F.struct(F.col("date_range").isNotNull(), F.col("date_range"),
                     F.col("file_name"), F.col("line_no"))
    return (remaining.groupBy("subscriber_key")
            .agg(F.max_by("remaining_deductible", order).alias("remaining_deductible")))


def deductible_update(members: DataFrame, remaining: DataFrame) -> DataFrame:
    """The member table with each matching subscriber's deductible replaced.

    Every member row is kept with its multiplicity; a row whose trimmed
    subscriber id equals a balance's subscriber key takes that balance's
    remaining deductible, others are unchanged.  Applying the same balances
    again gives the same table.  The balance side has one row per key, so the
    join is many-to-one; a hot subscriber on the member side is split by
    adaptive skew-join handling.
    """
    winners = winning_balances(remaining).withColumn("_matched", F.lit(True))
    joined = members.join(winners, trimmed("subscriber_id") == winners["subscriber_key"], "left")
    return joined.select(
        members["subscriber_id"], members["org_id"], members["additional_info"],
        F.when(F.col("_matched"), F.col("remaining_deductible"))
        .otherwise(members["deductible_value"]).cast("decimal(18,2)").alias("deductible_value"))


def refreshed_members(members: DataFrame, remaining: DataFrame) -> DataFrame:
    """Freshly loaded member rows with the remaining deductible of their subscriber, 0 without a balance."""
    winners = winning_balances(remaining)
    joined = members.drop("deductible_value").join(
        winners, trimmed("subscriber_id") == winners["subscriber_key"], "left")
    return joined.select(
        "file_name", "st_line_no", "subscriber_id", "org_id", "additional_info",
        F.coalesce("remaining_deductible", F.lit(0)).cast("decimal(18,2)").alias("deductible_value"))


def unmatched_balances(members: DataFrame, remaining: DataFrame) -> DataFrame:
    """Subscriber keys with a balance but no member; the update never inserts them."""
    known = members.select(trimmed("subscriber_id").alias("subscriber_key")).distinct()
    return (winning_balances(remaining).join(known, "subscriber_key", "left_anti")
            .select("subscriber_key", "remaining_deductible",
                    F.lit(0).cast("bigint").alias("member_count")))


# Jobs over a data folder holding ``accumulators`` and ``members``.

def _tables(spark, folder):
    from payerlake.sources.tables import read_table
    return read_table(spark, folder, "accumulators"), read_table(spark, folder, "members")


def remaining_deductibles_job(spark, folder: str) -> DataFrame:
    """Remaining deductibles of the folder's balances."""
    balances, _ = _tables(spark, folder)
    return remaining_deductibles(balances)


def deductible_update_job(spark, folder: str) -> DataFrame:
    """The folder's member table after applying its balances."""
    balances, members = _tables(spark, folder)
    return deductible_update(members, remaining_deductibles(balances))


def unmatched_balances_job(spark, folder: str) -> DataFrame:
    """Balances of the folder that match no member."""
    balances, members = _tables(spark, folder)
    return unmatched_balances(members, remaining_deductibles(balances))


def member_table_refresh_job(spark, folder: str, table: str | None = None) -> DataFrame:
    """The member table built anew from the folder's enrolment files and balances.

    It replaces the member table at ``table`` (a new one if not given) in one step; readers see the old
    table until then, and keep it if the run fails.
    """
    from payerlake.plans.eligibility import eligibility_members_job
    from payerlake.session import work_dir
    from payerlake.sinks.versions import next_state
    balances, _ = _tables(spark, folder)
    members = refreshed_members(eligibility_members_job(spark, folder), remaining_deductibles(balances))
    return next_state(members, table or work_dir(spark, "members"))
