"""Clinical feed jobs: Patient and vital-sign Observation resources from flat CSV drops.

Patients get stable ids hashed from tenant, resource type, file and line, so
a rerun produces the same ids and a re-delivered line the same resource.
Observations are parsed (value and unit, reference range) with native
regular expressions and linked to the patient rows that carry their source
id; a line without a patient is rejected with a reason instead of stopping
the load.  Every input line gets exactly one outcome.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payerlake.functions.codes import recode_gender
from payerlake.functions.text import blank_to_null, clean, clean_id, digits_only, mdy_date
from payerlake.operators.components import clusters
from payerlake.operators.lookup import apart
from payerlake.operators.quality import validation_gate, validation_report

DEFAULT_TENANT = "default"
DEFAULT_PATIENT_SYSTEM = "urn:source:patient"

PATIENT_FEED_COLUMNS = ["patient_id", "first_name", "last_name", "email", "phone_number", "dob",
                        "gender", "address", "zipcode"]
OBSERVATION_FEED_COLUMNS = ["status", "code", "name", "recorded_on", "recorded_by", "value",
                            "reference_range", "test_result", "patient_id"]

PATIENT_COLUMNS = ["file_name", "line_no", "resource_id", "source_id", "family", "given", "email",
                   "phone", "birth_date", "gender", "address_line", "postal_code"]

# Default rule matrix of the patient feed: (column, expectation).
DEFAULT_PATIENT_RULES = [
    ("patient_id", "not_null"), ("first_name", "not_null"), ("last_name", "not_null"),
    ("dob", "not_null"), ("patient_id", "unique"),
]

# A leading number (optional minus, digits, optional fraction) and the text after it.
VALUE_PATTERN = r"^(-?[0-9]+(?:\.[0-9]+)?)\s*(.*)$"
# 'number[unit] - number[unit]', spaces optional, units of letters, '%' or '/'.
RANGE_PATTERN = r"^(-?[0-9]+(?:\.[0-9]+)?)\s*([A-Za-z%/]*)\s*-\s*(-?[0-9]+(?:\.[0-9]+)?)\s*([A-Za-z%/]*)$"

LOADED = "loaded"
NO_PATIENT = "rejected_no_patient"
UNKNOWN_PATIENT = "rejected_unknown_patient"


def resource_id(tenant: str, resource_type: str, *keys: Column) -> Column:
    """Deterministic resource id: SHA-256 of tenant, type and the row's lineage keys."""
    return F.sha2(F.concat_ws("|", F.lit(tenant), F.lit(resource_type),
                              *[k.cast("string") for k in keys]), 256)


def distinct_lines(df: DataFrame) -> DataFrame:
    """One row per (file_name, line_no); re-delivered copies of a line collapse."""
    return df.dropDuplicates(["file_name", "line_no"])


def patient_load(feed: DataFrame, tenant: str = DEFAULT_TENANT) -> DataFrame:
    """One Patient row per distinct feed line, with a stable id, parsed birth date and gender."""
    df = distinct_lines(feed).withColumns({c: clean(c) for c in PATIENT_FEED_COLUMNS})
    return df.select(
        "file_name", "line_no",
        resource_id(tenant, "Patient", F.col("file_name"), F.col("line_no")).alias("resource_id"),
        blank_to_null(F.regexp_replace("patient_id", r"\.0$", "")).alias("source_id"),
        F.col("last_name").alias("family"), F.col("first_name").alias("given"),
        "email", F.col("phone_number").alias("phone"),
        mdy_date("dob").alias("birth_date"), recode_gender(F.col("gender")).alias("gender"),
        F.col("address").alias("address_line"), F.col("zipcode").alias("postal_code"))


def patient_sources(patients: DataFrame) -> DataFrame:
    """Per source id: the patient row with the smallest (file_name, line_no)."""
    return (patients.where(F.col("source_id").isNotNull())
            .groupBy("source_id")
            .agg(F.min(F.struct("file_name", "line_no")).alias("first")))


def observation_rows(feed: DataFrame) -> DataFrame:
    """Parsed vital-sign lines: one row per distinct (file_name, line_no), before linking."""
    df = distinct_lines(feed).withColumns({c: clean(c) for c in OBSERVATION_FEED_COLUMNS})
    value_ok = F.col("value").rlike(VALUE_PATTERN)
    range_ok = F.col("reference_range").rlike(RANGE_PATTERN)

    def rng(i: int) -> Column:
        return F.when(range_ok, F.regexp_extract("reference_range", RANGE_PATTERN, i))

    low_unit, high_unit = blank_to_null(rng(2)), blank_to_null(rng(4))
    return df.select(
        "file_name", "line_no",
        F.lower("status").alias("status"), F.lit("vital-signs").alias("category"),
        "code", F.col("name").alias("display"),
        mdy_date("recorded_on").alias("effective_date"),
        F.col("recorded_by").alias("performer"),
        F.when(value_ok, F.regexp_extract("value", VALUE_PATTERN, 1)).try_cast("decimal(18,4)")
        .alias("value_number"),
        blank_to_null(F.when(value_ok, F.regexp_extract("value", VALUE_PATTERN, 2))).alias("value_unit"),
        rng(1).try_cast("decimal(18,4)").alias("range_low"),
        rng(3).try_cast("decimal(18,4)").alias("range_high"),
        F.coalesce(low_unit, high_unit).alias("range_unit"),
        F.col("test_result").alias("interpretation"),
        clean_id("patient_id").alias("patient_source_id"))


def observation_load(observations: DataFrame, patients: DataFrame) -> DataFrame:
    """Observations linked to a fed patient, or rejected with the reason.

    ``patients`` are Patient rows (``patient_load``); the known source ids
    are reduced to one row each before a many-to-one join.
    """
    known = patient_sources(patients).select(F.col("source_id").alias("_source"), F.lit(True).alias("_known"))
    rows = observation_rows(observations).join(
        known, apart("patient_source_id", "file_name", "line_no") == F.col("_source"), "left")
    outcome = (F.when(F.col("patient_source_id").isNull(), NO_PATIENT)
               .when(F.col("_known"), LOADED).otherwise(UNKNOWN_PATIENT))
    return rows.withColumn("outcome", outcome).select(
        "file_name", "line_no", "status", "category", "code", "display", "effective_date",
        "performer", "value_number", "value_unit", "range_low", "range_high", "range_unit",
        "interpretation", "patient_source_id", "outcome")


def load_feeds(patient_feed: DataFrame, observation_feed: DataFrame,
               tenant: str = DEFAULT_TENANT) -> DataFrame:
    """Patients and observations built in one run; each loaded observation names its patient row.

    The patient side is built first and reduced to its first row per source
    id; observations refer to it by that row's lineage, so a rerun links to
    the same patients.
    """
    patients = patient_load(patient_feed, tenant)
    obs = observation_load(observation_feed, patients)
    firsts = patient_sources(patients).select(F.col("source_id").alias("patient_source_id"), "first")
    linked = obs.join(firsts, "patient_source_id", "left")
    loaded = F.col("outcome") == LOADED
    return linked.select(
        "file_name", "line_no",
        F.when(loaded, F.col("first.file_name")).alias("patient_file_name"),
        F.when(loaded, F.col("first.line_no")).alias("patient_line_no"),
        "outcome")


def feed_outcome_split(observation_feed: DataFrame, observations: DataFrame) -> DataFrame:
    """The original feed rows, repeats kept, marked processed when their observation loaded."""
    outcomes = observations.select("file_name", "line_no", "outcome")
    joined = observation_feed.join(outcomes, ["file_name", "line_no"], "left")
    return joined.select(*observation_feed.columns,
                         F.when(F.col("outcome") == LOADED, "processed").otherwise("unprocessed")
                         .alias("outcome"))


def load_summary(observations: DataFrame) -> DataFrame:
    """Per file: lines, loaded, failed and the distinct failure reasons in order."""
    loaded = F.col("outcome") == LOADED
    return observations.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("total_lines"),
        F.count_if(loaded).alias("loaded_lines"),
        F.count_if(~loaded).alias("failed_lines"),
        F.array_sort(F.collect_set(F.when(~loaded, F.col("outcome")))).alias("failure_reasons"))


def patient_resource(patients: DataFrame, system: str = DEFAULT_PATIENT_SYSTEM) -> Column:
    """The FHIR Patient document of a patient row as a struct; absent parts are null."""
    def present(*cols: str) -> Column:
        cond = F.lit(False)
        for c in cols:
            cond = cond | F.col(c).isNotNull()
        return cond

    name = F.when(present("family", "given"), F.array(F.struct(
        F.col("family").alias("family"),
        F.when(F.col("given").isNotNull(), F.array("given")).alias("given"))))
    telecom = F.array_compact(F.array(
        F.when(F.col("email").isNotNull(), F.struct(F.lit("email").alias("system"), F.col("email").alias("value"))),
        F.when(F.col("phone").isNotNull(), F.struct(F.lit("phone").alias("system"), F.col("phone").alias("value")))))
    address = F.when(present("address_line", "postal_code"), F.array(F.struct(
        F.when(F.col("address_line").isNotNull(), F.array("address_line")).alias("line"),
        F.col("postal_code").alias("postalCode"))))
    return F.struct(
        F.lit("Patient").alias("resourceType"),
        F.array(F.struct(F.lit(system).alias("system"), F.col("source_id").alias("value"))).alias("identifier"),
        name.alias("name"),
        F.when(F.size(telecom) > 0, telecom).alias("telecom"),
        F.col("gender").alias("gender"),
        F.date_format("birth_date", "yyyy-MM-dd").alias("birthDate"),
        address.alias("address"))


def patient_resource_export(patients: DataFrame, system: str = DEFAULT_PATIENT_SYSTEM) -> DataFrame:
    """Patients as sparse JSON documents, one per row; null fields are left out."""
    doc = F.to_json(patient_resource(patients, system), {"ignoreNullFields": "true"})
    return patients.select("file_name", "line_no", "resource_id", doc.alias("resource_json"))


# Fewest digits a phone number must have to link patients.
MIN_PHONE_DIGITS = 7


def patient_duplicate_clusters(patients: DataFrame) -> DataFrame:
    """Source patients connected by a shared e-mail or phone, transitively."""
    rows = patients.where(F.col("source_id").isNotNull())
    email = F.lower(clean("email"))
    phone = digits_only(F.col("phone"))
    links = (rows.select("source_id", F.concat(F.lit("email:"), email).alias("attr"))
             .unionByName(rows.select("source_id", F.when(F.length(phone) >= MIN_PHONE_DIGITS,
                                                          F.concat(F.lit("phone:"), phone)).alias("attr")))
             .where(F.col("attr").isNotNull()))
    return clusters(rows.select("source_id"), links, "source_id")


# Jobs over a data folder holding ``patient_feed`` and ``observation_feed``.

def _read(spark, folder, name):
    from payerlake.sources.tables import read_table
    return read_table(spark, folder, name)


def patient_load_job(spark, folder: str) -> DataFrame:
    """Patients of the folder's patient feed."""
    return patient_load(_read(spark, folder, "patient_feed"))


def observation_load_job(spark, folder: str) -> DataFrame:
    """Observations of the folder's vital-sign feed, linked or rejected."""
    return observation_load(_read(spark, folder, "observation_feed"), patient_load_job(spark, folder))


def load_feeds_job(spark, folder: str) -> DataFrame:
    """Patients and observations of the folder loaded together."""
    return load_feeds(_read(spark, folder, "patient_feed"), _read(spark, folder, "observation_feed"))


def feed_validation_report_job(spark, folder: str) -> DataFrame:
    """Rule report of the folder's patient feed files."""
    return validation_report(_read(spark, folder, "patient_feed"), DEFAULT_PATIENT_RULES)


def feed_validation_gate_job(spark, folder: str) -> DataFrame:
    """Routes of the folder's patient feed files."""
    return validation_gate(feed_validation_report_job(spark, folder))


def feed_outcome_split_job(spark, folder: str) -> DataFrame:
    """Processed and unprocessed lines of the folder's vital-sign feed."""
    feed = _read(spark, folder, "observation_feed")
    split = feed_outcome_split(feed, observation_load_job(spark, folder))
    return split.select("file_name", "line_no", "outcome")


def load_summary_job(spark, folder: str) -> DataFrame:
    """Per-file load summary of the folder's vital-sign feed."""
    return load_summary(observation_load_job(spark, folder))


def patient_resource_export_job(spark, folder: str) -> DataFrame:
    """Sparse JSON Patient documents of the folder's patient feed."""
    return patient_resource_export(patient_load_job(spark, folder))


def patient_duplicate_clusters_job(spark, folder: str) -> DataFrame:
    """Clusters of source patients in the folder's patient feed."""
    return patient_duplicate_clusters(patient_load_job(spark, folder))


def patient_member_rows(patients: DataFrame, org_id: int, affiliate_id: int, lob_id: int,
                        load_date: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """The member-detail and member rows of loaded patients.

    Both come from the built Patient resource: the first name entry's first
    given name and family name, the last phone and the last e-mail among the
    contact points, the birth date, and the patient's resource id; the
    tenant ids and the load date (today unless given) are stamped on every
    row.
    """
    load_date = load_date if load_date is not None else F.current_date()
    doc = patient_resource(patients)
    name = F.try_element_at(doc["name"], F.lit(1))

    def last_contact(system: str) -> Column:
        return F.try_element_at(F.filter(doc["telecom"], lambda t: t["system"] == system), F.lit(-1))["value"]

    base = patients.select(
        F.col("resource_id").alias("patient_id"),
        F.try_element_at(name["given"], F.lit(1)).alias("first_name"), name["family"].alias("last_name"),
        last_contact("email").alias("email"), last_contact("phone").alias("phone"),
        F.col("birth_date"))
    details = base.select(F.lit(affiliate_id).cast("bigint").alias("affiliate_id"), "first_name", "last_name",
                          F.col("email").alias("email_id"), "phone", F.col("patient_id").alias("fhir_reference_id"),
                          "birth_date", load_date.alias("created_at"), load_date.alias("updated_at"))
    members = base.select("patient_id", "first_name", "last_name", "email", "phone", "birth_date",
                          F.lit(org_id).cast("bigint").alias("org_id"),
                          F.lit(affiliate_id).cast("bigint").alias("affiliate_id"),
                          F.lit(lob_id).cast("bigint").alias("lob_id"),
                          load_date.alias("created_on"), load_date.alias("updated_on"))
    return details, members


# Tenant ids stamped on member rows loaded from the patient feed.
DEFAULT_MEMBER_TENANT = {"org_id": 1, "affiliate_id": 1, "lob_id": 1}


def patient_member_rows_job(spark, folder: str) -> DataFrame:
    """Member rows of the folder's loaded patients."""
    _, members = patient_member_rows(patient_load_job(spark, folder), **DEFAULT_MEMBER_TENANT)
    return members
