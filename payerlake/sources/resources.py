"""Reading stored FHIR resources: NDJSON exports or saved search bundles.

A search result bundle holds its resources under ``entry[].resource``; an
NDJSON export holds one resource per line.  Both are read with an explicit
schema (no inference over large exports) and filtered to one resource type,
so the filter and the projection reach the JSON scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType


def read_ndjson_resources(spark: SparkSession, path: str, schema: StructType,
                          resource_type: str | None = None) -> DataFrame:
    """Resources stored one per line; ``schema`` must include ``resourceType``."""
    df = spark.read.schema(schema).json(path)
    return df.where(F.col("resourceType") == resource_type) if resource_type else df


def read_bundle_resources(spark: SparkSession, path: str, schema: StructType,
                          resource_type: str | None = None) -> DataFrame:
    """Resources of saved search bundles (one bundle per line), one row per entry."""
    bundle = StructType([
        StructField("resourceType", StringType()),
        StructField("entry", ArrayType(StructType([StructField("resource", schema)]))),
    ])
    bundles = spark.read.schema(bundle).json(path).where(F.col("resourceType") == "Bundle")
    rows = bundles.select(F.explode("entry").alias("e")).select("e.resource.*")
    return rows.where(F.col("resourceType") == resource_type) if resource_type else rows
