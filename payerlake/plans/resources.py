"""Resource builders: flat, spec-mapped feeds into nested FHIR InsurancePlan and Coverage rows.

A builder is one projection: every nested field is a native struct or array
expression over the feed row, optional parts are left out when their source
is blank, and each row also gets its resource as sparse JSON (absent fields
omitted) ready for delivery.  Resource ids are SHA-256 hashes of tenant,
resource type and the row's lineage key, so a rerun gives the same ids.

The enrolment Coverage builder also finds the member each application is for
(``resolve_member``): by source patient id when the row has one, otherwise
by given name, family name and e-mail (or phone when the e-mail is blank).
A row that matches nobody is linked to a placeholder patient and carries a
warning; a row with an id that matches nobody does not fall back to names.
Both lookups are equi-joins against patient tables reduced to one row per
key first, so a key shared by many patients cannot skew the join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payerlake.functions.codes import recode_coverage_status
from payerlake.functions.text import blank_to_null, clean, strip_float_suffix
from payerlake.operators.lookup import apart

DEFAULT_TENANT = "default"
PLACEHOLDER_PATIENT = "placeholder-out-of-network"

# Plan types whose plans are keyed by the CMS plan id instead of the carrier's plan id.
CMS_KEYED_PLAN_TYPES = ["MA", "MD"]

# Flat InsurancePlan feed fields, as named after mapping.
PLAN_FEED_COLUMNS = [
    "identifier_type_text", "type_text", "cms_plan_id", "plan_id", "identifier_type_text1",
    "identifier_value1", "identifier_use2", "identifier_system2", "identifier_value2", "name",
    "extension_url", "extension_valueString", "period_start", "plan_identifier_value",
]

# Flat enrolment Coverage feed fields, as named after mapping.
COVERAGE_FEED_COLUMNS = [
    "identifier_type_text", "identifier_value", "identifier_type_text1", "identifier_value1",
    "identifier_type_text2", "identifier_value2", "identifier_use3", "identifier_system3",
    "identifier_value3", "identifier_type_text4", "identifier_value4", "status",
    *[f"extension_url{s}" for s in ["", "1", "2", "3", "4", "5", "6", "7"]],
    *[f"extension_valueString{s}" for s in ["", "1", "2", "3", "4", "5", "6", "7"]],
    "type_coding_code", "type_coding_display", "first_name", "last_name", "email", "phone", "pid",
    "period_start", "period_end", "class_type_text", "cms_plan_id", "plan_id", "class_name",
]

def resource_id(tenant: str, resource_type: str, keys: Sequence[str]) -> Column:
    """Deterministic id from tenant, resource type and the row's lineage key columns."""
    return F.sha2(F.concat_ws("|", F.lit(tenant), F.lit(resource_type),
                              *[F.col(k).cast("string") for k in keys]), 256)


def identifier(type_text: Column | None = None, value: Column | None = None,
               system: Column | None = None, use: Column | None = None) -> Column:
    """One identifier; null when its value is blank."""
    none = F.lit(None).cast("string")
    item = F.struct((type_text if type_text is not None else none).alias("type_text"),
                    (system if system is not None else none).alias("system"),
                    value.alias("value"),
                    (use if use is not None else none).alias("use"))
    return F.when(value.isNotNull(), item)


def extension(url: Column, value: Column) -> Column:
    """One string extension; null when its url or value is blank."""
    return F.when(url.isNotNull() & value.isNotNull(),
                  F.struct(url.alias("url"), value.alias("value_string")))


def plan_key(plan_type: Column, cms_plan_id: Column, plan_id: Column) -> Column:
    """The CMS plan id for CMS-keyed plan types, else the carrier plan id."""
    return F.when(plan_type.isin(*CMS_KEYED_PLAN_TYPES), cms_plan_id).otherwise(plan_id)


def _text(c: str) -> Column:
    return blank_to_null(clean(c))


def _id_text(c: str) -> Column:
    return blank_to_null(strip_float_suffix(clean(c)))


def sparse_json(resource: Column) -> Column:
    """Resource as JSON with absent fields left out."""
    return F.to_json(resource, {"ignoreNullFields": "true"})


def _filled(array: Column) -> Column:
    """The array, or null when it has no element."""
    return F.when(F.size(array) > 0, array)


def build_insurance_plan(feed: DataFrame, keys: Sequence[str] = ("file_name", "line_no"),
                         tenant: str = DEFAULT_TENANT) -> DataFrame:
    """One InsurancePlan per feed row: three identifiers, type, name, one extension, period, plan id.

    The first identifier carries the plan key (CMS plan id for CMS-keyed plan
    types), the second the contract, the third a typed system/use pair.
    """
    plan_type = _text("type_text")
    identifiers = F.array_compact(F.array(
        identifier(_text("identifier_type_text"),
                   plan_key(plan_type, _id_text("cms_plan_id"), _id_text("plan_id"))),
        identifier(_text("identifier_type_text1"), _id_text("identifier_value1")),
        identifier(value=_id_text("identifier_value2"), system=_text("identifier_system2"),
                   use=_text("identifier_use2")),
    ))
    plan_value = _id_text("plan_identifier_value")
    resource = F.struct(
        F.lit("InsurancePlan").alias("resourceType"),
        resource_id(tenant, "InsurancePlan", keys).alias("id"),
        identifiers.alias("identifier"),
        F.when(plan_type.isNotNull(), F.array(F.struct(plan_type.alias("text")))).alias("type"),
        _text("name").alias("name"),
        _filled(F.array_compact(F.array(extension(_text("extension_url"), _text("extension_valueString")))))
        .alias("extension"),
        F.when(_text("period_start").isNotNull(), F.struct(_text("period_start").alias("start")))
        .alias("period"),
        F.when(plan_value.isNotNull(),
               F.array(F.struct(F.array(F.struct(plan_value.alias("value"))).alias("identifier"))))
        .alias("plan"),
    )
    built = feed.select(*keys, resource.alias("r"))
    return built.select(*keys, F.col("r.id").alias("resource_id"), "r.identifier", "r.type", "r.name",
                        "r.extension", "r.period", "r.plan", sparse_json(F.col("r")).alias("resource_json"))


def patient_lookup_keys(patients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(source id → patient) and (given, family, contact kind, contact → patient) lookups.

    ``patients`` has ``resource_id``, ``source_id``, ``given``, ``family``,
    ``email`` and ``phone``.  Each lookup keeps the lowest resource id per
    key, aggregated map-side before the shuffle.
    """
    by_id = (patients.select(_id_text("source_id").alias("_pid"), "resource_id")
             .where(F.col("_pid").isNotNull())
             .groupBy("_pid").agg(F.min("resource_id").alias("_by_id")))
    named = patients.select(F.lower(_text("given")).alias("_given"),
                            F.lower(_text("family")).alias("_family"), "resource_id",
                            F.lower(_text("email")).alias("email"), _text("phone").alias("phone"))
    contacts = (named.select("_given", "_family", F.lit("email").alias("_kind"),
                             F.col("email").alias("_contact"), "resource_id")
                .unionByName(named.select("_given", "_family", F.lit("phone").alias("_kind"),
                                          F.col("phone").alias("_contact"), "resource_id")))
    by_name = (contacts.where(F.col("_given").isNotNull() & F.col("_family").isNotNull()
                              & F.col("_contact").isNotNull())
               .groupBy("_given", "_family", "_kind", "_contact")
               .agg(F.min("resource_id").alias("_by_name")))
    return by_id, by_name


def resolve_member(feed: DataFrame, patients: DataFrame,
                   placeholder: str = PLACEHOLDER_PATIENT) -> DataFrame:
    """Add ``patient_id``, ``match_method`` (id, name_contact, placeholder) and ``warning``."""
    by_id, by_name = patient_lookup_keys(patients)
    email = F.lower(_text("email"))
    rows = feed.withColumns({
        "_pid": _id_text("pid"),
        "_given": F.lower(_text("first_name")),
        "_family": F.lower(_text("last_name")),
        "_kind": F.when(email.isNotNull(), F.lit("email")).otherwise(F.lit("phone")),
        "_contact": F.coalesce(email, _text("phone")),
    })
    rows = rows.join(by_id.withColumnRenamed("_pid", "_id"), apart("_pid", *feed.columns) == F.col("_id"), "left").drop("_id")
    rows = rows.join(by_name, ["_given", "_family", "_kind", "_contact"], "left")
    has_pid = F.col("_pid").isNotNull()
    matched = F.when(has_pid, F.col("_by_id")).otherwise(F.col("_by_name"))
    method = (F.when(matched.isNotNull() & has_pid, "id")
              .when(matched.isNotNull(), "name_contact").otherwise("placeholder"))
    warning = (F.when(matched.isNotNull(), F.lit(None).cast("string"))
               .when(has_pid, F.concat(F.lit("no patient with id "), F.col("_pid")))
               .otherwise(F.concat(F.lit("no patient named "),
                                   F.concat_ws(" ", _text("first_name"), _text("last_name")))))
    return (rows.withColumns({"patient_id": F.coalesce(matched, F.lit(placeholder)),
                              "match_method": method, "warning": warning})
            .drop("_pid", "_given", "_family", "_kind", "_contact", "_by_id", "_by_name"))


def _mdy_from_iso(c: Column) -> Column:
    """``yyyy-MM-dd`` text as ``MM-dd-yyyy``; other text passes through."""
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"),
                  F.concat_ws("-", F.split(c, "-")[1], F.split(c, "-")[2], F.split(c, "-")[0])
                  ).otherwise(c)


def coverage_identifiers() -> Column:
    """Identifier slots of an enrolment Coverage.

    Slots 0, 1, 2, 3 in order; for ``MA`` coverages slot 4 follows when slot 1
    is present and replaces slot 1 when it is absent.
    """
    slot = {i: identifier(_text(f"identifier_type_text{'' if i == 0 else i}"),
                          _id_text(f"identifier_value{'' if i == 0 else i}"))
            for i in (0, 1, 2, 4)}
    slot[3] = identifier(value=_id_text("identifier_value3"), system=_text("identifier_system3"),
                         use=_text("identifier_use3"))
    is_ma = _text("type_coding_code") == "MA"
    has_one = _id_text("identifier_value1").isNotNull()
    ordered = (F.when(is_ma & has_one, F.array(slot[0], slot[1], slot[2], slot[3], slot[4]))
               .when(is_ma, F.array(slot[0], slot[4], slot[2], slot[3]))
               .otherwise(F.array(slot[0], slot[1], slot[2], slot[3])))
    return F.array_compact(ordered)


def build_enrollment_coverage(feed: DataFrame, patients: DataFrame,
                              keys: Sequence[str] = ("file_name", "line_no"),
                              tenant: str = DEFAULT_TENANT,
                              placeholder: str = PLACEHOLDER_PATIENT) -> DataFrame:
    """One enrolment Coverage per feed row, linked to its member as beneficiary, subscriber and holder."""
    linked = resolve_member(feed, patients, placeholder)
    suffixes = ["", "1", "2", "3", "4", "5", "6", "7"]
    ext_values = {s: _text(f"extension_valueString{s}") for s in suffixes}
    ext_values["1"] = _mdy_from_iso(ext_values["1"])
    extensions = F.array_compact(F.array(*[extension(_text(f"extension_url{s}"), ext_values[s])
                                           for s in suffixes]))
    class_type = _text("class_type_text")
    patient_ref = F.concat(F.lit("Patient/"), F.col("patient_id"))
    period = F.when(_text("period_start").isNotNull() | _text("period_end").isNotNull(),
                    F.struct(_text("period_start").alias("start"), _text("period_end").alias("end")))
    resource = F.struct(
        F.lit("Coverage").alias("resourceType"),
        resource_id(tenant, "Coverage", keys).alias("id"),
        coverage_identifiers().alias("identifier"),
        recode_coverage_status(_text("status")).alias("status"),
        extensions.alias("extension"),
        F.when(_text("type_coding_code").isNotNull() | _text("type_coding_display").isNotNull(),
               F.struct(F.array(F.struct(_text("type_coding_code").alias("code"),
                                         _text("type_coding_display").alias("display"))).alias("coding")))
        .alias("type"),
        F.struct(patient_ref.alias("reference")).alias("policyHolder"),
        F.struct(patient_ref.alias("reference")).alias("subscriber"),
        F.struct(patient_ref.alias("reference")).alias("beneficiary"),
        period.alias("period"),
        F.array(F.struct(plan_key(class_type, _id_text("cms_plan_id"), _id_text("plan_id")).alias("value"),
                         _text("class_name").alias("name"),
                         F.when(class_type.isNotNull(), F.struct(class_type.alias("text"))).alias("type")))
        .alias("class"),
    )
    built = linked.select(*keys, "patient_id", "match_method", "warning", resource.alias("r"))
    first = F.col("r.class")[0]
    has_class = F.coalesce(first["value"], first["name"], first["type"]["text"]).isNotNull()
    return built.select(*keys, F.col("r.id").alias("resource_id"), "patient_id", "match_method",
                        "warning", "r.status", "r.identifier", "r.extension", "r.period", "r.class",
                        sparse_json(F.col("r").withField("extension", _filled(F.col("r.extension")))
                                    .withField("class", F.when(has_class, F.col("r.class")))).alias("resource_json"))
