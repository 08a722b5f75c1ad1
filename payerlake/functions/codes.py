"""Recoding of coded values: claim types, networks, genders, statuses and names."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Enrolment network codes (REF*ZZ) and the network each one names.
DEFAULT_NETWORK_CODES = {
    "NWA1": "alpha", "NWA2": "alpha", "NWA3": "alpha", "NWA4": "alpha", "NWA5": "alpha",
    "BRV": "bravo", "CRS": "charlie", "DLT": "delta", "ECO": "echo",
}

# The value used for a network code that is absent or unknown.
UNKNOWN_NETWORK = "Not Available"


def map_lookup(c: Column, mapping: Mapping[str, str]) -> Column:
    """Case-sensitive lookup of ``c`` in a literal map; null when absent."""
    if not mapping:
        return F.lit(None).cast("string")
    literal = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(literal, c)


def recode(c: Column, mapping: Mapping[str, str], default: str | None = None) -> Column:
    """Map literal lookup with a default for unmapped values."""
    looked_up = map_lookup(c, mapping)
    return looked_up if default is None else F.coalesce(looked_up, F.lit(default))


def billing_class(claim_type: Column) -> Column:
    """Claim type flag to billing class: '0' Professional, '1' Institutional, else Dental."""
    return (F.when(claim_type == "0", "Professional")
            .when(claim_type == "1", "Institutional")
            .otherwise("Dental"))


def recode_network(code: Column, mapping: Mapping[str, str] | None = None) -> Column:
    """Enrolment network code to network name, ``Not Available`` when unknown."""
    return recode(code, mapping or DEFAULT_NETWORK_CODES, UNKNOWN_NETWORK)


def recode_gender(c: Column) -> Column:
    """``Male`` / ``Female`` (exact) to the FHIR codes, anything else null."""
    return F.when(c == "Male", "male").when(c == "Female", "female")


def recode_coverage_status(c: Column) -> Column:
    """Enrolment status words to FHIR Coverage status; other text passes through."""
    return (F.when(c.isin("Active", "active", "Approved"), "active")
            .when(c.isin("Cancelled", "cancelled"), "cancelled")
            .when(c.isin("Draft", "draft", "Pending", "pending"), "draft")
            .when(c.isin("Declined", "declined", "Entered-in-error", "entered-in-error"),
                  "entered-in-error")
            .otherwise(c))


def normalize_org_name(c: Column) -> Column:
    """Organisation name as matched in the directory: '&' -> 'and', '+' -> 'plus', ',' -> ' '."""
    return F.replace(F.replace(F.replace(c, F.lit("&"), F.lit("and")),
                               F.lit("+"), F.lit("plus")),
                     F.lit(","), F.lit(" "))


def slug(*cols: Column) -> Column:
    """Lower-case, '-'-joined name with anything but letters, digits, '-' and '.' as '-'."""
    joined = F.concat_ws("-", *[F.lower(c) for c in cols])
    return F.regexp_replace(joined, r"[^a-z0-9.\-]", "-")
