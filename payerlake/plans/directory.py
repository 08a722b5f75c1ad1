"""Provider-directory jobs: match a directory drop against the existing directory.

A directory drop lists providers at their service sites.  For each entity
type (Practitioner by NPI, Organization by normalised name, Location by
address line) the first feed row per key is kept in file order, matched
against existing entries of that type, and given an action:

* ``create`` when nothing matches,
* ``tag`` when matches exist but none carries this partner's identifier,
* ``keep`` when exactly one tagged match exists,
* ``duplicate`` when several do.

First rows are picked with ``min_by`` aggregates (partial, skew-safe); the
existing side is reduced to one summary row per key before the join, so
every match join is many-to-one.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from payerlake.functions.codes import normalize_org_name
from payerlake.functions.text import blank_to_null, clean, clean_id, trimmed
from payerlake.operators.components import clusters
from payerlake.operators.mapping import MappingRule, apply_mapping
from payerlake.session import work_dir
from payerlake.sinks.versions import next_state

DEFAULT_PARTNER = "urn:partner:northwind"
NPI_SYSTEM = "urn:id:us-npi"
# The public code that marks an identifier as an NPI.
NPI_TYPE = {"system": "http://terminology.hl7.org/CodeSystem/v2-0203", "code": "NPI",
            "display": "National provider identifier"}

# The 16 text columns of a directory drop after its lineage columns, in file order.
FEED_COLUMNS = [
    "prov_name", "prov_last_name", "prov_first_name", "prov_mid_init", "prov_title", "serv_name",
    "serv_addr_line_1", "serv_city", "serv_state", "serv_zip_cd", "area_code", "phone_number",
    "desco", "board_cert_fl", "new_patnt_in", "prov_npi",
]

# Mapping of directory drop columns to directory fields: (source, target, fixed value).
DEFAULT_FEED_SPEC: list[MappingRule] = [
    ("prov_npi", "identifier_value", None),
    ("prov_last_name", "name_family", None),
    ("prov_first_name", "name_given", None),
    ("prov_title", "name_prefix", None),
    ("prov_first_name+prov_last_name", "name_text", None),
    ("serv_name", "organization_name", None),
    ("serv_addr_line_1", "address_line", None),
    ("serv_city", "address_city", None),
    ("serv_state", "address_state", None),
    ("serv_zip_cd", "address_postalcode", None),
    ("area_code+phone_number", "telecom_value", None),
    ("desco/prov_title", "specialty", None),
    (None, "identifier_system", "urn:id:us-npi"),
    (None, "telecom_system", "phone"),
]

ORDER = ["file_name", "line_no"]


def clean_feed(feed: DataFrame) -> DataFrame:
    """Directory drop with every cell trimmed, blanks as null and NPIs without ``.0``."""
    cols = {c: clean(c) for c in FEED_COLUMNS}
    cols["prov_npi"] = clean_id("prov_npi")
    return feed.withColumns(cols)


def org_name(c: Column) -> Column:
    """Organisation name as matched: trimmed, blank as null, then '&', '+' and ',' replaced."""
    return normalize_org_name(blank_to_null(trimmed(c)))


def feed_phone() -> Column:
    """Feed phone text: area code, '-', number; null if either is missing."""
    return F.concat(F.col("area_code"), F.lit("-"), F.col("phone_number"))


def first_rows(df: DataFrame, key: str, columns: Iterable[str]) -> DataFrame:
    """The first row per ``key`` in (file_name, line_no) order; a null key forms one group."""
    cols = list(dict.fromkeys([*ORDER, *columns]))
    first = df.groupBy(key).agg(F.min_by(F.struct(*cols), F.struct(*ORDER)).alias("r"))
    return first.select(key, *[F.col(f"r.{c}").alias(c) for c in cols])


def is_tagged(partner: str) -> Column:
    """True for an entry carrying a secondary identifier of ``partner``."""
    return F.exists("identifiers", lambda x: (x["use"] == "secondary") & (x["system"] == F.lit(partner)))


def practitioner_keys(entries: DataFrame, partner: str) -> DataFrame:
    """(key, entry_id, tagged) for each NPI a Practitioner entry carries."""
    prac = entries.where(F.col("resource_type") == "Practitioner")
    ids = prac.select("entry_id", is_tagged(partner).alias("tagged"), F.explode("identifiers").alias("i"))
    return (ids.where(F.col("i.system") == NPI_SYSTEM)
            .select(clean(F.col("i.value")).alias("key"), "entry_id", "tagged")
            .where(F.col("key").isNotNull()).distinct())


def organization_keys(entries: DataFrame, partner: str) -> DataFrame:
    """(key, entry_id, tagged) for each Organization entry: its lower-cased normalised name."""
    orgs = entries.where(F.col("resource_type") == "Organization")
    return (orgs.select(F.lower(org_name(F.col("name"))).alias("key"), "entry_id",
                        is_tagged(partner).alias("tagged"))
            .where(F.col("key").isNotNull()))


def location_keys(entries: DataFrame, partner: str) -> DataFrame:
    """(key, entry_id, tagged) for each Location entry: its trimmed, lower-cased address line."""
    locs = entries.where(F.col("resource_type") == "Location")
    return (locs.select(F.lower(trimmed("address_line")).alias("key"), "entry_id",
                        is_tagged(partner).alias("tagged"))
            .where(F.col("key").isNotNull()))


def match_summary(keys: DataFrame) -> DataFrame:
    """Per key: matching entries, tagged ones, the lowest match and the lowest tagged match."""
    return keys.groupBy("key").agg(
        F.count(F.lit(1)).alias("match_count"),
        F.count_if("tagged").alias("tagged_count"),
        F.min("entry_id").alias("lowest_entry"),
        F.min(F.when(F.col("tagged"), F.col("entry_id"))).alias("lowest_tagged"))


def decide(first: DataFrame, key: str, summary: DataFrame) -> DataFrame:
    """Join first feed rows to the match summary and derive action and target."""
    joined = first.join(summary, first[key] == summary["key"], "left").drop("key")
    matches = F.coalesce("match_count", F.lit(0)).cast("bigint")
    tagged = F.coalesce("tagged_count", F.lit(0)).cast("bigint")
    action = (F.when(matches == 0, "create").when(tagged == 0, "tag")
              .when(tagged == 1, "keep").otherwise("duplicate"))
    target = (F.when(matches == 0, F.lit(None).cast("string"))
              .when(tagged == 0, F.col("lowest_entry")).otherwise(F.col("lowest_tagged")))
    return joined.withColumns({"action": action, "target_entry_id": target,
                               "match_count": matches, "tagged_count": tagged})


def practitioner_directory_sync(feed: DataFrame, entries: DataFrame,
                                partner: str = DEFAULT_PARTNER) -> DataFrame:
    """Per NPI of the drop: create, tag, keep or duplicate against existing practitioners."""
    df = clean_feed(feed).withColumn("npi", F.col("prov_npi"))
    first = first_rows(df, "npi", PRACTITIONER_FIELDS)
    return practitioner_decisions(first, match_summary(practitioner_keys(entries, partner)))


# Feed fields a practitioner decision carries from the first row of its NPI.
PRACTITIONER_FIELDS = ["prov_first_name", "prov_last_name", "prov_title"]


def practitioner_decisions(first: DataFrame, summary: DataFrame) -> DataFrame:
    """Decision rows from the first feed row per NPI and the existing-practitioner summary."""
    out = decide(first, "npi", summary)
    return out.select(
        "npi", "file_name", "line_no", "action", "target_entry_id", "match_count", "tagged_count",
        F.concat(F.col("prov_first_name"), F.lit(" "), F.col("prov_last_name")).alias("name_text"),
        F.col("prov_last_name").alias("name_family"), F.col("prov_first_name").alias("name_given"),
        F.col("prov_title").alias("name_prefix"))


def organization_directory_sync(feed: DataFrame, entries: DataFrame,
                                partner: str = DEFAULT_PARTNER) -> DataFrame:
    """Per normalised organisation name of the drop: create, tag, keep or duplicate."""
    df = feed.withColumn("name", org_name(F.col("serv_name"))).withColumn("name_key", F.lower("name"))
    first = first_rows(df, "name_key", ["name"])
    out = decide(first, "name_key", match_summary(organization_keys(entries, partner)))
    return out.select("name_key", "name", "file_name", "line_no", "action", "target_entry_id",
                      "match_count", "tagged_count", F.lit(True).alias("active"))


def location_directory_sync(feed: DataFrame, entries: DataFrame,
                            partner: str = DEFAULT_PARTNER) -> DataFrame:
    """Per address line of the drop: create, tag, keep or duplicate against existing locations."""
    df = clean_feed(feed).withColumn("address_key", F.lower("serv_addr_line_1"))
    first = first_rows(df, "address_key", ["serv_addr_line_1", "serv_city", "serv_state",
                                           "serv_zip_cd", "area_code", "phone_number"])
    out = decide(first, "address_key", match_summary(location_keys(entries, partner)))
    return out.select(
        "address_key", "file_name", "line_no", "action", "target_entry_id", "match_count",
        "tagged_count", F.col("serv_addr_line_1").alias("address_line"),
        F.col("serv_city").alias("city"), F.col("serv_state").alias("state"),
        F.col("serv_zip_cd").alias("postal_code"), feed_phone().alias("phone"),
        F.lit("active").alias("status"))


def location_phone_merge(feed: DataFrame, entries: DataFrame, partner: str = DEFAULT_PARTNER) -> DataFrame:
    """Phones from the drop that the first tagged location at the same address does not list.

    The new phones of a target are appended in feed order after its
    existing list; targets with nothing new are not listed.
    """
    df = (clean_feed(feed).withColumn("phone", feed_phone())
          .where(F.col("phone").isNotNull() & F.col("serv_addr_line_1").isNotNull())
          .withColumn("address_key", F.lower("serv_addr_line_1")))
    kept = (df.groupBy("address_key", "phone")
            .agg(F.min(F.struct(*ORDER)).alias("pos")))
    locs = location_keys(entries, partner).where("tagged")
    targets = (locs.groupBy("key").agg(F.min("entry_id").alias("entry_id"))
               .join(entries.select("entry_id", F.col("phones").alias("existing")), "entry_id"))
    joined = kept.join(targets, kept["address_key"] == targets["key"])
    new = joined.where(~F.coalesce(F.array_contains("existing", F.col("phone")), F.lit(False)))
    grouped = new.groupBy("entry_id").agg(
        F.first("existing").alias("existing"),
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "phone"))), lambda x: x["phone"]).alias("added"))
    return grouped.select("entry_id", F.concat("existing", "added").alias("phones"),
                          F.size("added").alias("added_count"))


def surplus_duplicates(feed: DataFrame, entries: DataFrame, partner: str = DEFAULT_PARTNER) -> DataFrame:
    """Every partner-tagged match beyond the lowest, for each drop key with several tagged matches.

    Locations are to be deleted; practitioners and organisations only reported.
    """
    cleaned = clean_feed(feed)
    kinds = [
        ("Practitioner", cleaned.select(F.col("prov_npi").alias("key")), practitioner_keys(entries, partner), "report"),
        ("Organization", feed.select(F.lower(org_name(F.col("serv_name"))).alias("key")),
         organization_keys(entries, partner), "report"),
        ("Location", cleaned.select(F.lower("serv_addr_line_1").alias("key")), location_keys(entries, partner),
         "delete"),
    ]
    parts = []
    for resource_type, feed_keys, keys, action in kinds:
        tagged = keys.where("tagged").join(feed_keys.where(F.col("key").isNotNull()).distinct(), "key", "left_semi")
        lowest = tagged.groupBy("key").agg(F.min("entry_id").alias("lowest"), F.count(F.lit(1)).alias("n"))
        surplus = (tagged.join(lowest.where(F.col("n") >= 2), "key")
                   .where(F.col("entry_id") != F.col("lowest")))
        parts.append(surplus.select("entry_id", F.lit(resource_type).alias("resource_type"),
                                    F.col("key").alias("match_key"), F.lit(action).alias("action")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def practitioner_name_backfill(feed: DataFrame, entries: DataFrame, partner: str = DEFAULT_PARTNER) -> DataFrame:
    """Given names to fill on kept practitioners whose given name is missing."""
    sync = practitioner_directory_sync(feed, entries, partner).where(F.col("action") == "keep")
    missing = entries.where(blank_to_null(trimmed("name_given")).isNull()).select("entry_id")
    candidates = (sync.where(F.col("name_given").isNotNull())
                  .join(missing, sync["target_entry_id"] == missing["entry_id"]))
    first = candidates.groupBy("entry_id").agg(
        F.min_by("name_given", F.struct(*ORDER)).alias("name_given"))
    return first.select("entry_id", "name_given")


def directory_feed_mapped(feed: DataFrame, spec: list[MappingRule] | None = None) -> DataFrame:
    """Drop rows projected through a mapping spec; cells trimmed and blanks null first."""
    cleaned = feed.withColumns({c: clean(c) for c in FEED_COLUMNS})
    return apply_mapping(cleaned, spec or DEFAULT_FEED_SPEC, keep=ORDER)


def organization_get_or_create(feed: DataFrame, entries: DataFrame) -> DataFrame:
    """Each organisation named in the drop with its existing entry, or marked to be created once."""
    names = (feed.select(F.lower(org_name(F.col("serv_name"))).alias("name_key"))
             .where(F.col("name_key").isNotNull()).distinct())
    existing = (organization_keys(entries, DEFAULT_PARTNER).groupBy("key")
                .agg(F.min("entry_id").alias("entry_id")))
    joined = names.join(existing, names["name_key"] == existing["key"], "left")
    return joined.select("name_key", "entry_id", F.col("entry_id").isNull().alias("created"))


def entity_links(entries: DataFrame) -> DataFrame:
    """(entry_id, attribute) links: a shared NPI, (address line, postal code) or phone text."""
    npi = (entries.select("entry_id", F.explode("identifiers").alias("i"))
           .where(F.col("i.system") == NPI_SYSTEM)
           .select("entry_id", F.concat(F.lit("npi:"), clean(F.col("i.value"))).alias("attr")))
    addr = entries.select("entry_id", F.concat(
        F.lit("addr:"), F.lower(clean("address_line")), F.lit("|"), clean("address_postal_code")).alias("attr"))
    phone = (entries.select("entry_id", F.explode("phones").alias("p"))
             .select("entry_id", F.concat(F.lit("phone:"), F.col("p")).alias("attr")))
    return npi.unionByName(addr).unionByName(phone).where(F.col("attr").isNotNull())


def provider_entity_clusters(entries: DataFrame) -> DataFrame:
    """Connected clusters of directory entries sharing an NPI, an address or a phone."""
    return clusters(entries.select("entry_id"), entity_links(entries), "entry_id")


def directory_change_set(feed: DataFrame, entries: DataFrame, partner: str = DEFAULT_PARTNER) -> DataFrame:
    """All changes one drop makes to the directory, as (resource_type, change, match_key, entry_id)."""
    def decisions(df: DataFrame, resource_type: str, key: str) -> DataFrame:
        return (df.where(F.col("action").isin("create", "tag"))
                .select(F.lit(resource_type).alias("resource_type"), F.col("action").alias("change"),
                        F.col(key).alias("match_key"),
                        F.when(F.col("action") == "tag", F.col("target_entry_id")).alias("entry_id")))

    parts = [
        decisions(practitioner_directory_sync(feed, entries, partner), "Practitioner", "npi"),
        decisions(organization_directory_sync(feed, entries, partner), "Organization", "name_key"),
        decisions(location_directory_sync(feed, entries, partner), "Location", "address_key"),
        practitioner_name_backfill(feed, entries, partner).select(
            F.lit("Practitioner").alias("resource_type"), F.lit("backfill_name").alias("change"),
            F.lit(None).cast("string").alias("match_key"), "entry_id"),
        location_phone_merge(feed, entries, partner).select(
            F.lit("Location").alias("resource_type"), F.lit("add_phones").alias("change"),
            F.lit(None).cast("string").alias("match_key"), "entry_id"),
        surplus_duplicates(feed, entries, partner).select(
            "resource_type",
            F.when(F.col("action") == "delete", "delete").otherwise("report_duplicate").alias("change"),
            "match_key", "entry_id"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Jobs over a data folder holding ``directory_feed`` and ``directory_entries``.

def _tables(spark, folder):
    from payerlake.sources.tables import read_table
    return read_table(spark, folder, "directory_feed"), read_table(spark, folder, "directory_entries")


def practitioner_directory_sync_job(spark, folder: str) -> DataFrame:
    """Practitioner decisions for the folder's directory drop."""
    return practitioner_directory_sync(*_tables(spark, folder))


def organization_directory_sync_job(spark, folder: str) -> DataFrame:
    """Organisation decisions for the folder's directory drop."""
    return organization_directory_sync(*_tables(spark, folder))


def location_directory_sync_job(spark, folder: str) -> DataFrame:
    """Location decisions for the folder's directory drop."""
    return location_directory_sync(*_tables(spark, folder))


def location_phone_merge_job(spark, folder: str) -> DataFrame:
    """Location phone additions from the folder's directory drop."""
    return location_phone_merge(*_tables(spark, folder))


def directory_surplus_duplicates_job(spark, folder: str) -> DataFrame:
    """Surplus tagged duplicates for the keys of the folder's directory drop."""
    return surplus_duplicates(*_tables(spark, folder))


def practitioner_name_backfill_job(spark, folder: str) -> DataFrame:
    """Given-name fills from the folder's directory drop."""
    return practitioner_name_backfill(*_tables(spark, folder))


def directory_feed_mapped_job(spark, folder: str) -> DataFrame:
    """The folder's directory drop through the default mapping spec."""
    feed, _ = _tables(spark, folder)
    return directory_feed_mapped(feed)


def organization_get_or_create_job(spark, folder: str) -> DataFrame:
    """Organisation lookups for the folder's directory drop."""
    return organization_get_or_create(*_tables(spark, folder))


def provider_entity_clusters_job(spark, folder: str) -> DataFrame:
    """Clusters of the folder's existing directory entries."""
    _, entries = _tables(spark, folder)
    return provider_entity_clusters(entries)


def directory_change_set_job(spark, folder: str) -> DataFrame:
    """The change set of the folder's directory drop."""
    return directory_change_set(*_tables(spark, folder))


# Identifier systems stamped on directory resources built from a drop.
SOURCE_SYSTEM = "urn:directory:source-line"


def _sparse(resource: Column) -> Column:
    return F.to_json(resource, {"ignoreNullFields": "true"})


def _directory_id(resource_type: str, key: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit("directory"), F.lit(resource_type), key), 256)


def directory_new_resources(feed: DataFrame, entries: DataFrame, partner: str = DEFAULT_PARTNER) -> DataFrame:
    """Resources to create for the (non-null) keys of a drop that match no existing entry.

    Practitioners carry the typed NPI, the drop line and the partner tag, and
    a name of text, family, given and prefix; organisations the normalised
    name; locations the address and phone, status ``active``.  Ids are
    hashes of the type and match key, so the same key always builds the same
    resource.  Returns ``resource_type``, ``match_key``, ``resource_id``,
    ``address_line`` (locations, for the new-location feed) and
    ``resource_json``.
    """
    line_id = F.concat_ws(":", "file_name", F.col("line_no").cast("string"))

    def identifier(system: str, value: Column, use: str | None, kind: Column) -> Column:
        return F.struct(kind.alias("type"), F.lit(system).alias("system"), value.alias("value"), F.lit(use).cast("string").alias("use"))

    typed = F.struct(F.array(F.struct(*[F.lit(v).alias(k) for k, v in NPI_TYPE.items()])).alias("coding"))
    untyped = F.when(F.lit(False), typed)

    def identifiers(first: Column | None) -> Column:
        parts = [identifier(SOURCE_SYSTEM, line_id, None, untyped), identifier(partner, F.lit("partner"), "secondary", untyped)]
        return F.array(*([first] if first is not None else []), *parts)

    prac = (practitioner_directory_sync(feed, entries, partner)
            .where((F.col("action") == "create") & F.col("npi").isNotNull()))
    prac_id = _directory_id("Practitioner", F.col("npi"))
    npi_identifier = identifier(NPI_SYSTEM, F.col("npi"), "official", typed)
    practitioner = F.struct(
        F.lit("Practitioner").alias("resourceType"), prac_id.alias("id"),
        identifiers(npi_identifier).alias("identifier"),
        F.array(F.struct(F.col("name_text").alias("text"), F.col("name_family").alias("family"),
                         F.when(F.col("name_given").isNotNull(), F.array("name_given")).alias("given"),
                         F.when(F.col("name_prefix").isNotNull(), F.array("name_prefix")).alias("prefix")))
        .alias("name"),
        F.lit(True).alias("active"))
    orgs = (organization_directory_sync(feed, entries, partner)
            .where((F.col("action") == "create") & F.col("name_key").isNotNull()))
    org_id = _directory_id("Organization", F.col("name_key"))
    organization = F.struct(F.lit("Organization").alias("resourceType"), org_id.alias("id"),
                            identifiers(None).alias("identifier"), F.col("name").alias("name"),
                            F.lit(True).alias("active"))
    locs = (location_directory_sync(feed, entries, partner)
            .where((F.col("action") == "create") & F.col("address_key").isNotNull()))
    loc_id = _directory_id("Location", F.col("address_key"))
    location = F.struct(
        F.lit("Location").alias("resourceType"), loc_id.alias("id"),
        identifiers(None).alias("identifier"), F.col("status").alias("status"),
        F.struct(F.when(F.col("address_line").isNotNull(), F.array("address_line")).alias("line"),
                 F.col("city").alias("city"), F.col("state").alias("state"),
                 F.col("postal_code").alias("postalCode")).alias("address"),
        F.when(F.col("phone").isNotNull(), F.array(F.struct(F.lit("phone").alias("system"),
                                                            F.col("phone").alias("value")))).alias("telecom"))
    none = F.lit(None).cast("string")
    return (prac.select(F.lit("Practitioner").alias("resource_type"), F.col("npi").alias("match_key"),
                        prac_id.alias("resource_id"), none.alias("address_line"),
                        _sparse(practitioner).alias("resource_json"))
            .unionByName(orgs.select(F.lit("Organization").alias("resource_type"), F.col("name_key").alias("match_key"),
                                     org_id.alias("resource_id"), none.alias("address_line"),
                                     _sparse(organization).alias("resource_json")))
            .unionByName(locs.select(F.lit("Location").alias("resource_type"), F.col("address_key").alias("match_key"),
                                     loc_id.alias("resource_id"), "address_line",
                                     _sparse(location).alias("resource_json"))))


def directory_new_resources_job(spark, folder: str) -> DataFrame:
    """Resources to create for the folder's directory drop."""
    return directory_new_resources(*_tables(spark, folder))


def directory_next_state(feed: DataFrame, entries: DataFrame, partner: str = DEFAULT_PARTNER) -> DataFrame:
    """The directory after one drop: entries created, tagged, completed, given phones or deleted.

    All changes to an entry are brought into one row first, so the directory
    is joined once.  New entries get ids hashed from their type and match
    key; the same drop applied to the result finds them and creates no
    practitioner or location again.
    """
    syncs = {"Practitioner": (practitioner_directory_sync(feed, entries, partner), "npi"),
             "Organization": (organization_directory_sync(feed, entries, partner), "name_key"),
             "Location": (location_directory_sync(feed, entries, partner), "address_key")}
    tag = F.struct(F.lit(partner).alias("system"), F.lit("partner").alias("value"), F.lit("secondary").alias("use"))
    changes = [sync.where(F.col("action") == "tag").select(F.col("target_entry_id").alias("entry_id"), F.lit(True).alias("tag"))
               for sync, _ in syncs.values()]
    changes += [
        practitioner_name_backfill(feed, entries, partner).withColumnRenamed("name_given", "new_given"),
        location_phone_merge(feed, entries, partner).select("entry_id", F.col("phones").alias("new_phones")),
        surplus_duplicates(feed, entries, partner).where(F.col("action") == "delete")
        .select("entry_id", F.lit(True).alias("deleted"))]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), changes).groupBy("entry_id").agg(
        *[F.max(c).alias(c) for c in ("tag", "new_given", "new_phones", "deleted")], F.lit(True).alias("changed"))
    kept = entries.join(merged, "entry_id", "left").where(F.col("deleted").isNull()).withColumns({
        "created": F.lit(False),
        "identifiers": F.when(F.col("tag"), F.concat("identifiers", F.array(tag))).otherwise(F.col("identifiers")),
        "name_given": F.coalesce("new_given", "name_given"),
        "phones": F.coalesce("new_phones", "phones"),
        "last_updated": F.when(F.col("changed"), F.current_timestamp()).otherwise(F.col("last_updated"))})

    def created(resource_type: str, values: dict[str, str], *first: Column) -> DataFrame:
        sync, key = syncs[resource_type]
        phones = F.array_compact(F.array("phone")) if "phone" in sync.columns else F.array().cast("array<string>")
        return sync.where((F.col("action") == "create") & F.col(key).isNotNull()).select(
            _directory_id(resource_type, F.col(key)).alias("entry_id"), F.lit(True).alias("created"),
            F.lit(resource_type).alias("resource_type"), F.array(*first, tag).alias("identifiers"),
            *[F.col(source).alias(target) for target, source in values.items()],
            phones.alias("phones"), F.lit(True).alias("active"), F.current_timestamp().alias("last_updated"))

    npi = F.struct(F.lit(NPI_SYSTEM).alias("system"), F.col("npi").alias("value"), F.lit("official").alias("use"))
    new = [created("Practitioner", {"name": "name_text", "name_family": "name_family", "name_given": "name_given"}, npi),
           created("Organization", {"name": "name"}),
           created("Location", {"address_line": "address_line", "address_city": "city", "address_state": "state",
                                "address_postal_code": "postal_code"})]
    columns = ["entry_id", "created", *[c for c in entries.columns if c != "entry_id"]]
    state = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [kept.select(*columns), *new])
    tags = F.size(F.filter("identifiers", lambda x: (x["use"] == "secondary") & (x["system"] == F.lit(partner))))
    return state.select(
        "entry_id", "created", "resource_type", "identifiers", tags.cast("bigint").alias("partner_tag_count"),
        "name", "name_family", "name_given", "address_line", "address_city", "address_state", "address_postal_code",
        "phones", "active", "last_updated")


def directory_next_state_job(spark, folder: str, table: str | None = None) -> DataFrame:
    """The folder's directory after its drop, which replaces that at ``table`` (a new one if not given)."""
    return next_state(directory_next_state(*_tables(spark, folder)), table or work_dir(spark, "directory"))
