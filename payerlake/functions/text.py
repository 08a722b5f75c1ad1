"""Column expressions for raw landed text: trimming, blanks, ids and number parsing.

All of these are native Spark expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from both ends of a cell: space, tab, CR, LF, FF, VT.
WHITESPACE = " \t\r\n\f\x0b"

# A plain decimal: optional minus, digits, optional point with one or two digits.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]{1,2})?$"

# A two-digit month and day and a four-digit year, separated by slashes.
MDY_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"

# Eight digits, yyyyMMdd.
YMD_COMPACT_SHAPE = r"^[0-9]{8}$"

# Four-digit year, two-digit month and day, separated by hyphens.
ISO_DATE_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Strip white space from both ends."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def blank_to_null(c: Column | str) -> Column:
    """Null for an empty string, the value otherwise.

    ``nullif`` lets code generation evaluate ``c`` once, where a
    ``when(c != '', c)`` evaluates it twice.
    """
    return F.nullif(_col(c), F.lit(""))


def clean(c: Column | str) -> Column:
    """Trimmed text with blank turned into null."""
    return blank_to_null(trimmed(c))


def strip_float_suffix(c: Column | str) -> Column:
    """Remove one trailing ``.0`` left by a float round trip: ``123.0`` -> ``123``."""
    return F.regexp_replace(_col(c), r"\.0$", "")


def clean_id(c: Column | str) -> Column:
    """Identifier text: trimmed, blank as null, one trailing ``.0`` removed."""
    return blank_to_null(strip_float_suffix(clean(c)))


def is_plain_decimal(c: Column | str) -> Column:
    """True when the text is a plain decimal (see PLAIN_DECIMAL); null for null."""
    return _col(c).rlike(PLAIN_DECIMAL)


def plain_decimal(c: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Decimal value of plain-decimal text, null for anything else."""
    c = _col(c)
    return F.when(is_plain_decimal(c), c.try_cast(f"decimal({precision},{scale})"))


def is_mdy_date(c: Column | str) -> Column:
    """True when the text is a real calendar date written MM/dd/yyyy."""
    c = _col(c)
    return c.rlike(MDY_SHAPE) & F.try_to_date(c, "MM/dd/yyyy").isNotNull()


def mdy_date(c: Column | str) -> Column:
    """Date of MM/dd/yyyy text (two-digit month and day), null when not a real date."""
    c = _col(c)
    return F.when(c.rlike(MDY_SHAPE), F.try_to_date(c, "MM/dd/yyyy"))


def compact_date(c: Column | str) -> Column:
    """Date of yyyyMMdd text, null when not a real date."""
    c = _col(c)
    return F.when(c.rlike(YMD_COMPACT_SHAPE), F.try_to_date(c, "yyyyMMdd"))


def iso_date(c: Column | str) -> Column:
    """Date of yyyy-MM-dd text, null when not a real date."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_SHAPE), F.try_to_date(c, "yyyy-MM-dd"))


def name_token(c: Column | str, n: int, sep: str = "_") -> Column:
    """The n-th (1-based) ``sep``-separated token of a file name, null if absent."""
    parts = F.split(_col(c), F.lit(sep), -1)
    return F.try_element_at(parts, F.lit(n))


def file_as_of_date(file_name: Column | str) -> Column:
    """As-of date of an extract: its fourth ``_`` token read as yyyyMMdd."""
    return compact_date(name_token(file_name, 4))


def fixed_pad(c: Column | str, width: int, pad: str, side: str = "left") -> Column:
    """Pad to ``width`` with ``pad``; text already that long is kept, never truncated."""
    c = _col(c)
    padded = F.lpad(c, width, pad) if side == "left" else F.rpad(c, width, pad)
    return F.when(F.length(c) >= width, c).otherwise(padded)


def digits_only(c: Column | str) -> Column:
    """Keep only the digits of the text."""
    return F.regexp_replace(_col(c), r"[^0-9]", "")
