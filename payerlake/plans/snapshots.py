"""Dated price lists: published once, read by alias, and compared from date to date.

A snapshot is the distinct price rows of one as-of date.  It is committed
together with its aliases, so it is either published under all of them or not
at all, and a second publication of the date is refused.  Readers name an
alias and see every snapshot behind it.

A search index that holds one list is brought to the next with the prices that
were added or dropped, instead of all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from payerlake.plans.claims import ALLOWED_COLUMNS, allowed_amounts
from payerlake.session import work_dir
from payerlake.sinks.tables import write_bulk_lines, write_stage
from payerlake.sinks.versions import append_load, read_current
from payerlake.sources.tables import read_table

DEFAULT_ALIAS = "prices"
PRICE_COLUMNS = ALLOWED_COLUMNS[1:]


def publish_prices(prices: DataFrame, path: str, aliases: Sequence[str] = (DEFAULT_ALIAS,)) -> None:
    """Publish the price rows of every as-of date under ``path`` and ``aliases``.

    Dates that are published already stay as they are and raise, after the
    others are published; so a publication that was cut short is finished by
    the next.  There is one date for each periodic extract: the loop is short.
    """
    refused = []
    for (date,) in prices.select("as_of_date").distinct().sort("as_of_date").collect():
        if not append_load(prices.where(F.col("as_of_date") == F.lit(date)), path, date.isoformat(), aliases):
            refused.append(date.isoformat())
    if refused:
        raise ValueError(f"already published: {', '.join(refused)}")


def read_prices(spark: SparkSession, path: str, schema: StructType, alias: str = DEFAULT_ALIAS) -> DataFrame:
    """The price rows of all snapshots that ``alias`` names; none before the first."""
    return read_current(spark, path, schema, alias=alias)


def prices_per_code(prices: DataFrame) -> DataFrame:
    """Rows, providers and range of amounts per snapshot date and billing code."""
    code = ["as_of_date", "coding_system", "billing_code"]
    per_provider = prices.groupBy(*code, "npi").agg(
        F.count(F.lit(1)).alias("rows"), F.min("allowed_amount").alias("least"), F.max("allowed_amount").alias("most"))
    return per_provider.groupBy(*code).agg(
        F.sum("rows").alias("row_count"), F.count("npi").alias("provider_count"),
        F.min("least").alias("min_allowed"), F.max("most").alias("max_allowed"))


def price_list_changes(prices: DataFrame) -> DataFrame:
    """Prices that each date's list adds to, or drops from, the list of the date before.

    ``document_id`` is a hash of the price without its date, so a price keeps
    its id on every date.  Each price meets itself once per date and once for
    the date after; a price without a partner there is a change.
    """
    dated = prices.select(*ALLOWED_COLUMNS).distinct()
    dates = [row[0] for row in dated.select("as_of_date").distinct().sort("as_of_date").collect()]
    in_order = F.array(*map(F.lit, dates)).cast("array<date>")
    next_date = F.get(in_order, F.array_position(in_order, F.col("as_of_date")).cast("int"))
    seen = F.array(F.struct(F.col("as_of_date").alias("date"), F.lit(True).alias("listed")),
                   F.struct(next_date.alias("date"), F.lit(False).alias("listed")))
    identity = F.sha2(F.to_json(F.struct(*PRICE_COLUMNS)), 256)
    return (dated.select(identity.alias("document_id"), *PRICE_COLUMNS, F.explode(seen).alias("seen"))
            .where("seen.date is not null")
            .groupBy(F.col("seen.date").alias("as_of_date"), "document_id", *PRICE_COLUMNS)
            .agg(F.count(F.lit(1)).alias("times"), F.bool_or("seen.listed").alias("listed"))
            .where("times = 1")
            .select("as_of_date", F.when(F.col("listed"), "add").otherwise("delete").alias("change"),
                    "document_id", *PRICE_COLUMNS))


def index_changes(changes: DataFrame, index_name: str = "allowed-amounts") -> DataFrame:
    """Bulk-load lines that bring a search index from each date's list to the next; deletions have no document."""
    target = F.struct(F.lit(index_name).alias("_index"), F.col("document_id").alias("_id"))
    added = F.col("change") == "add"
    action = F.when(added, F.to_json(F.struct(target.alias("index")))).otherwise(F.to_json(F.struct(target.alias("delete"))))
    return changes.select("as_of_date", action.alias("action_json"),
                          F.when(added, F.to_json(F.struct("as_of_date", *PRICE_COLUMNS))).alias("document_json"))


def _prices(spark: SparkSession, folder: str, path: str) -> DataFrame:
    """Prices of all of the folder's claims extracts, written once for the steps that read them."""
    prices = allowed_amounts(read_table(spark, folder, "claim_extracts"), read_table(spark, folder, "billing_codes"))
    return spark.read.schema(prices.schema).parquet(write_stage(prices, f"{path}/stage", "all-dates"))


def allowed_amounts_by_snapshot_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the folder's claims extracts as snapshots and sum them up as read by alias."""
    path = work_dir(spark, "price-snapshots")
    prices = _prices(spark, folder, path)
    publish_prices(prices, f"{path}/published")
    return prices_per_code(read_prices(spark, f"{path}/published", prices.schema))


def price_list_changes_job(spark: SparkSession, folder: str, bulk: str | None = None) -> DataFrame:
    """Changes between the folder's dated price lists, also written as bulk files to ``bulk``, by date."""
    path = work_dir(spark, "price-changes")
    changes = price_list_changes(_prices(spark, folder, path))
    changes = spark.read.schema(changes.schema).parquet(write_stage(changes, f"{path}/changes", "all-dates"))
    lines = index_changes(changes)
    for (date,) in changes.select("as_of_date").distinct().sort("as_of_date").collect():
        write_bulk_lines(lines.where(F.col("as_of_date") == F.lit(date)), f"{bulk or path + '/bulk'}/{date.isoformat()}")
    return changes
