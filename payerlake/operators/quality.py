"""Data-quality checks over landed feed files: a column-by-expectation rule matrix.

Rules are evaluated per file, all in one scan.  Rows are counted per (file,
column, value) first, so a value repeated across a large share of rows is
combined map-side, and these counts answer every rule of a column.  The report is small (files x rules) and decides the route of each
whole file.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerlake.functions.text import clean

EXPECTATIONS = ("not_null", "null", "unique")

REPORT_COLUMNS = ["file_name", "column_name", "expectation", "success", "element_count",
                  "unexpected_count", "unexpected_percent"]


def check_rules(rules: Iterable[tuple[str, str]]) -> list[tuple[str, str]]:
    """The rule list, refusing expectation names other than not_null, null and unique."""
    rules = list(rules)
    for column, expectation in rules:
        if expectation not in EXPECTATIONS:
            raise ValueError(f"unknown expectation {expectation!r} for column {column!r}")
    return rules


def validation_report(df: DataFrame, rules: Sequence[tuple[str, str]], file_col: str = "file_name") -> DataFrame:
    """One row per (file, column, expectation): success, element and unexpected counts and percent.

    Values are trimmed and blank counts as null.  A rule given twice is reported once.
    """
    rules = check_rules(rules)
    unique = {c for c, e in rules if e == "unique"}
    # Values matter for uniqueness only; elsewhere all present ones count as one.
    entries = F.array(*[
        F.struct(F.lit(c).alias("column_name"),
                 (clean(f"`{c}`") if c in unique else F.when(clean(f"`{c}`").isNotNull(), "")).alias("value"))
        for c in dict.fromkeys(c for c, _ in rules)])
    counted = (df.select(file_col, F.inline(entries))
               .groupBy(file_col, "column_name", "value").agg(F.count(F.lit(1)).alias("n")))
    absent = F.col("value").isNull()
    totals = counted.groupBy(file_col, "column_name").agg(
        F.sum("n").alias("element_count"),
        F.coalesce(F.sum(F.when(absent, F.col("n"))), F.lit(0)).alias("not_null"),
        F.coalesce(F.sum(F.when(~absent, F.col("n"))), F.lit(0)).alias("null"),
        F.coalesce(F.sum(F.when(~absent & (F.col("n") > 1), F.col("n"))), F.lit(0)).alias("unique"))
    # Each column's counts meet the rules that name it.
    checks = F.array(*[
        F.when(F.col("column_name") == c, F.struct(F.lit(e).alias("expectation"), F.col(e).alias("unexpected_count")))
        for c, e in dict.fromkeys(rules)])
    report = totals.select(file_col, "column_name", "element_count", F.inline(F.array_compact(checks)))
    return report.select(
        F.col(file_col).alias("file_name"), "column_name", "expectation",
        (F.col("unexpected_count") == 0).alias("success"), "element_count", "unexpected_count",
        (F.lit(100.0) * F.col("unexpected_count") / F.col("element_count")).alias("unexpected_percent"))


def validation_gate(report: DataFrame) -> DataFrame:
    """Route each file as a whole: ``success`` when every rule passed, else ``failure``."""
    gate = report.groupBy("file_name").agg(F.count_if(~F.col("success")).alias("failed_rules"))
    passed = F.col("failed_rules") == 0
    return gate.select("file_name", passed.alias("passed"), F.col("failed_rules").cast("bigint"),
                       F.when(passed, "success").otherwise("failure").alias("route"))


def route_rows(df: DataFrame, gate: DataFrame, file_col: str = "file_name") -> DataFrame:
    """The feed rows with their file's route attached.

    The gate has one row per file; it is broadcast when its row count is
    within the lookup bound (checked), and joined by shuffle otherwise.
    """
    from payerlake.operators.lookup import bounded_broadcast
    return df.join(bounded_broadcast(gate.select(F.col("file_name").alias(file_col), "route")), file_col)
