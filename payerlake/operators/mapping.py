"""Spec-driven column mapping: project a flat feed into target fields in one ``select``.

A spec is a list of ``(source, target, fixed_value)`` rows:

* ``source`` naming a column copies it (a whole column name is matched first,
  so names containing ``+`` or ``/`` still work);
* ``a+b+...`` joins the parts with one space and is null if any part is null;
* ``a/b/...`` takes the first non-null part;
* a row with a ``fixed_value`` sets a constant, overriding any sourced target
  of the same name.

Every rule reads the input columns, never another target, and each target is
produced once: sourced targets first in spec order, then constants.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MappingRule = tuple[str | None, str, str | None]


def _quoted(name: str) -> Column:
    return F.col(f"`{name}`")


def source_expr(source: str, columns: Sequence[str]) -> Column:
    """Column expression for one mapping source over a frame with ``columns``."""
    if source in columns:
        return _quoted(source)
    if "+" in source:
        parts = [p.strip() for p in source.split("+")]
        pieces: list[Column] = []
        for i, p in enumerate(parts):
            if i:
                pieces.append(F.lit(" "))
            pieces.append(source_expr(p, columns))
        return F.concat(*pieces)
    if "/" in source:
        return F.coalesce(*[source_expr(p.strip(), columns) for p in source.split("/")])
    stripped = source.strip()
    if stripped in columns:
        return _quoted(stripped)
    raise ValueError(f"mapping source {source!r} names no input column")


def mapping_columns(columns: Sequence[str], spec: Iterable[MappingRule]) -> list[Column]:
    """Target columns of a spec, sourced targets first, then constants."""
    sourced: dict[str, Column] = {}
    constants: dict[str, Column] = {}
    for source, target, fixed in spec:
        if fixed is not None and fixed != "":
            constants[target] = F.lit(fixed)
        elif source:
            sourced.setdefault(target, source_expr(source, columns))
    ordered = [expr.alias(t) for t, expr in sourced.items() if t not in constants]
    ordered += [expr.alias(t) for t, expr in constants.items()]
    return ordered


def apply_mapping(df: DataFrame, spec: Iterable[MappingRule], keep: Sequence[str] = ()) -> DataFrame:
    """Project ``df`` through a mapping spec; ``keep`` columns (lineage) come first unchanged."""
    return df.select(*[_quoted(k) for k in keep], *mapping_columns(df.columns, spec))
