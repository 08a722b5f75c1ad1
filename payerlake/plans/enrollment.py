"""Coverage and enrolment jobs: unpack stored coverages, attach plans, derive enrolment updates.

Stored FHIR Coverage and InsurancePlan resources carry their business keys
in ``identifier`` (by ``type_text``) and ``extension`` (by ``url``) arrays.
Unpacking takes the last entry of each kind with higher-order functions, so
it is a narrow projection with no shuffle.  Plans are attached with one
equi-join on the (plan id, contract id) pair, after the plan side has been
reduced to its lowest resource id per pair.
"""

from __future__ import annotations

import re
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payerlake.functions.text import fixed_pad, iso_date

DEFAULT_SINCE = datetime(2024, 11, 1, tzinfo=timezone.utc)
DEFAULT_LINK_TEMPLATE = "https://quotes.example.com/{year}/{contract}-{plan}-{segment}?zip={zip}"

# Identifier type texts and extension urls unpacked from a Coverage, by output column.
COVERAGE_IDENTIFIERS = {
    "transaction_id": "transaction_id",
    "policy_number": "policy_number",
    "contract_id": "cms_contract_id/carrier_id",
    "plan_id": "plan_id",
}
COVERAGE_EXTENSIONS = {
    "county": "county",
    "birth_date": "birth_date",
    "gender": "gender",
    "zip": "zip",
    "csr_tier": "Csr Tier",
    "alliance_id": "Alliance ID",
}

UNPACKED_COLUMNS = ["resource_id", *COVERAGE_IDENTIFIERS, *COVERAGE_EXTENSIONS, "status",
                    "last_updated", "period_start"]


def last_identifier(identifiers: Column, type_text: str) -> Column:
    """Value of the last identifier with the given ``type_text``; null when there is none."""
    matching = F.filter(identifiers, lambda x: x["type_text"] == F.lit(type_text))
    return F.try_element_at(matching, F.lit(-1))["value"]


def last_extension(extensions: Column, url: str) -> Column:
    """``value_string`` of the last extension with the given url; null when there is none."""
    matching = F.filter(extensions, lambda x: x["url"] == F.lit(url))
    return F.try_element_at(matching, F.lit(-1))["value_string"]


def coverage_unpacked(resources: DataFrame) -> DataFrame:
    """One flat row per stored Coverage that has a transaction id."""
    coverages = resources.where(F.col("resource_type") == "Coverage")
    flat = coverages.select(
        "resource_id",
        *[last_identifier(F.col("identifier"), t).alias(c) for c, t in COVERAGE_IDENTIFIERS.items()],
        *[last_extension(F.col("extension"), u).alias(c) for c, u in COVERAGE_EXTENSIONS.items()],
        "status", "last_updated", "period_start")
    return flat.where(F.col("transaction_id").isNotNull())


def plan_pairs(resources: DataFrame) -> DataFrame:
    """Per (value a, value b) carried by one InsurancePlan: the lowest such plan and its segment and type.

    Each plan contributes the ordered pairs of its own distinct identifier
    values (a handful per resource), so the coverage side can find "a plan
    carrying both values" with a single equi-join.
    """
    plans = resources.where(F.col("resource_type") == "InsurancePlan").select(
        "resource_id",
        F.array_compact(F.array_distinct(F.transform("identifier", lambda x: x["value"]))).alias("vals"),
        F.try_element_at("extension", F.lit(1))["value_string"].alias("segment_id"),
        last_extension(F.col("extension"), "plan_type").alias("plan_type"))
    pairs = (plans.select("*", F.explode("vals").alias("a"))
             .select("*", F.explode("vals").alias("b")))
    return pairs.groupBy("a", "b").agg(
        F.min_by(F.struct("resource_id", "segment_id", "plan_type"), F.col("resource_id")).alias("plan"))


def coverage_plan_join(unpacked: DataFrame, resources: DataFrame) -> DataFrame:
    """Each unpacked coverage with the first plan carrying both its plan id and contract id."""
    pairs = plan_pairs(resources)
    joined = unpacked.join(pairs, (unpacked["plan_id"] == pairs["a"]) & (unpacked["contract_id"] == pairs["b"]),
                           "left")
    return joined.select(
        "resource_id", "transaction_id",
        F.col("plan.resource_id").alias("plan_resource_id"),
        F.col("plan.segment_id").alias("segment_id"),
        F.col("plan.plan_type").alias("plan_type"))


def coverage_changed_since(resources: DataFrame, since: datetime = DEFAULT_SINCE,
                           identifier_value: str | None = None) -> DataFrame:
    """Stored coverages updated strictly after ``since``, optionally carrying an identifier value."""
    cond = (F.col("resource_type") == "Coverage") & (F.col("last_updated") > F.lit(since))
    if identifier_value is not None:
        cond = cond & F.exists("identifier", lambda x: x["value"] == F.lit(identifier_value))
    return resources.where(cond).select("resource_id", "last_updated", "status")


_PLACEHOLDER = re.compile(r"\{(\w+)\}")


def fill_template(template: str, values: dict[str, Column]) -> Column:
    """A text column built from a ``{name}`` template; null when any named part is null."""
    parts, pos = [], 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos:m.start()]))
        parts.append(values[m.group(1)].cast("string"))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts)


def quote_link(plan_type: Column, csr_tier: Column, start: Column, contract: Column, plan: Column,
               segment: Column, zip_code: Column, template: str = DEFAULT_LINK_TEMPLATE) -> Column:
    """Quote link for ``MA`` plans and ``IFP`` plans with CSR tier ``0``; ``''`` otherwise.

    Plan id is left-padded to 3, segment id right-padded to 3 and ZIP
    left-padded to 5 with ``0``, never truncated.
    """
    link = fill_template(template, {
        "year": F.year(start), "contract": contract, "plan": fixed_pad(plan, 3, "0", "left"),
        "segment": fixed_pad(segment, 3, "0", "right"), "zip": fixed_pad(zip_code, 5, "0", "left")})
    eligible = (plan_type == "MA") | ((plan_type == "IFP") & (csr_tier == "0"))
    return F.when(F.coalesce(eligible, F.lit(False)), link).otherwise(F.lit(""))


def enrollment_sync(resources: DataFrame, since: datetime = DEFAULT_SINCE,
                    template: str = DEFAULT_LINK_TEMPLATE) -> DataFrame:
    """Enrolment updates from coverages changed after ``since`` that have a plan.

    One row per transaction id (``sid``): the earliest-updated coverage wins,
    ties to the smallest resource id.  The expiry is the start plus 364 days.
    """
    unpacked = coverage_unpacked(resources)
    planned = (coverage_plan_join(unpacked, resources).where(F.col("plan_resource_id").isNotNull())
               .select("resource_id", "segment_id", "plan_type"))
    changed = unpacked.join(planned, "resource_id").where(F.col("last_updated") > F.lit(since))
    payload = F.struct("status", "policy_number", "contract_id", "plan_id", "zip", "csr_tier",
                       "period_start", "segment_id", "plan_type")
    first = (changed.groupBy("transaction_id")
             .agg(F.min_by(payload, F.struct("last_updated", "resource_id")).alias("c")))
    start = iso_date(F.col("c.period_start"))
    return first.select(
        F.col("transaction_id").alias("sid"),
        F.col("c.status").alias("status"),
        start.alias("start_date"),
        F.date_add(start, 364).alias("expiry_date"),
        F.col("c.policy_number").alias("policy_number"),
        quote_link(F.col("c.plan_type"), F.col("c.csr_tier"), start, F.col("c.contract_id"),
                   F.col("c.plan_id"), F.col("c.segment_id"), F.col("c.zip"), template).alias("hot_link"),
        F.col("c.contract_id").alias("insurer"))


ENROLLMENT_FIELDS = ["status", "start_date", "expiry_date", "policy_number", "hot_link", "insurer"]


def apply_enrollment_updates(enrollment: DataFrame, updates: DataFrame,
                             guard_status: str = "Pending") -> DataFrame:
    """The enrolment table with updates applied to rows whose status is ``guard_status``.

    ``updates`` has one row per ``sid``; other rows and unmatched updates
    change nothing and nothing is inserted.  ``updated`` tells which rows changed.
    """
    upd = updates.select("sid", F.struct(*ENROLLMENT_FIELDS).alias("_new"))
    applies = F.coalesce(F.col("_new").isNotNull() & (F.col("status") == guard_status), F.lit(False))
    joined = enrollment.join(upd, "sid", "left").withColumn("updated", applies)
    return joined.select("sid", "updated", *[
        F.when(F.col("updated"), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in ENROLLMENT_FIELDS])


# Jobs over a data folder holding ``coverage_resources``.

def _resources(spark, folder):
    from payerlake.sources.tables import read_table
    return read_table(spark, folder, "coverage_resources")


def coverage_unpacked_job(spark, folder: str) -> DataFrame:
    """Flat coverages of the folder's resource store."""
    return coverage_unpacked(_resources(spark, folder))


def coverage_plan_join_job(spark, folder: str) -> DataFrame:
    """Coverages of the folder with their plans attached."""
    resources = _resources(spark, folder)
    return coverage_plan_join(coverage_unpacked(resources), resources)


def enrollment_sync_job(spark, folder: str) -> DataFrame:
    """Enrolment updates from the folder's recently changed coverages."""
    return enrollment_sync(_resources(spark, folder))


def coverage_changed_since_job(spark, folder: str) -> DataFrame:
    """Coverages of the folder changed after the default instant."""
    return coverage_changed_since(_resources(spark, folder))


def enrollment_table_update_job(spark, folder: str, table: str | None = None) -> DataFrame:
    """The folder's enrolment table after the updates of its recently changed coverages, which replaces that at ``table``."""
    from payerlake.session import work_dir
    from payerlake.sinks.versions import next_state
    from payerlake.sources.tables import read_table
    updated = apply_enrollment_updates(read_table(spark, folder, "enrollments"), enrollment_sync_job(spark, folder))
    return next_state(updated, table or work_dir(spark, "enrollments"))
