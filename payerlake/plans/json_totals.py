"""Totals of the numbers held in JSON object text, the tutorial computation of the project.

Each value is parsed once into Spark's VARIANT type, whose per-value type
tells a JSON number from a string that merely looks like one; the sum is an
ordinary partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# VARIANT type names of JSON numbers.
NUMERIC_VARIANT_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def sum_json_values(df: DataFrame, column: str) -> DataFrame:
    """One row: the sum of every top-level JSON number in the objects of ``column``.

    Text that is null or not a JSON object contributes nothing; ``object_count``
    counts rows that parsed as objects and ``value_count`` the numbers summed.
    """
    members = F.try_variant_get(F.try_parse_json(column), "$", "map<string,variant>")
    per_row = df.select(members.alias("m")).select(
        F.col("m").isNotNull().alias("is_object"),
        F.filter(F.map_values("m"),
                 lambda v: F.schema_of_variant(v).rlike(NUMERIC_VARIANT_TYPES)).alias("nums"))
    per_row = per_row.select(
        "is_object",
        F.coalesce(F.size("nums"), F.lit(0)).alias("n"),
        F.aggregate("nums", F.lit(0.0),
                    lambda acc, v: acc + F.try_variant_get(v, "$", "double")).alias("s"))
    return per_row.agg(
        F.coalesce(F.sum("s"), F.lit(0.0)).alias("total"),
        F.count_if("is_object").alias("object_count"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("value_count"))


def json_value_total_job(spark, folder: str) -> DataFrame:
    """Total of the numbers in the ``props`` objects of the folder's ``events`` table."""
    from payerlake.sources.tables import read_table
    return sum_json_values(read_table(spark, folder, "events"), "props")
