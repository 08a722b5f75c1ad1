"""Partner configuration: the ingestion settings of each partner batch, rolled up from its rows.

A partner batch (organisation, affiliate, line of business) lists the
resource feeds it sends, each with a file type, start date, schedule time
and frequency, in a resource sequence.  The rollup turns the joined
batch/resource/affiliate rows into one configuration row per
(organisation, affiliate, line of business, batch): the resources in
sequence order and four maps from resource to its settings, plus a slug name
used for the partner's folders.  Every batch gets its own row.

Configuration tables are small, but the plan is the same at any size: the
joins are equi-joins and each group holds one batch's resources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payerlake.functions.codes import slug
from payerlake.session import work_dir
from payerlake.sinks.tables import write_stage
from payerlake.sinks.versions import next_state
from payerlake.sources.tables import read_table

GROUP = ["organization_id", "affliate_id", "lob_id", "batch_id"]
SETTINGS = {"file_type": "file_type", "resource_start_date": "resource_start_date",
            "schedule_time": "schedule_time", "frequency": "frequency"}

# Schedule type words as stored, to the names the scheduler uses.
SCHEDULE_TYPES = {"file sensed": "filesensed", "time based": "time-based"}


def join_partner_config(batches: DataFrame, resources: DataFrame, affiliates: DataFrame,
                        organization: str | None = None, affiliate: str | None = None,
                        lob: str | None = None) -> DataFrame:
    """Batch rows with their resource rows and the affiliate's tenant, optionally for one partner.

    ``batches`` has ``id``, the group ids and names, ``batch_start_date`` and
    ``batch_schedule_time``; ``resources`` has ``batch_id``, ``resource``,
    the settings, ``schedule_type`` and ``resource_sequence``;
    ``affiliates`` has ``id`` and ``tenant_name``.
    """
    b = batches
    for column, value in (("organization_name", organization), ("affliate_name", affiliate),
                          ("lob_name", lob)):
        if value is not None:
            b = b.where(F.col(column) == value)
    r = resources.select("batch_id", "resource", *SETTINGS.values(), "schedule_type", "resource_sequence")
    a = affiliates.select(F.col("id").alias("_affiliate"), "tenant_name")
    return (b.withColumnRenamed("id", "batch_id")
            .join(r, "batch_id")
            .join(a, F.col("affliate_id") == F.col("_affiliate")).drop("_affiliate"))


def recode_schedule_type(c: F.Column) -> F.Column:
    """Stored schedule type to the scheduler's name; other values pass through."""
    out = c
    for word, name in SCHEDULE_TYPES.items():
        out = F.when(c == word, F.lit(name)).otherwise(out)
    return out


def rollup_partner_config(joined: DataFrame) -> DataFrame:
    """One configuration row per (organisation, affiliate, line of business, batch).

    Batch-level fields and the schedule type come from the batch's first
    resource row in sequence order.  ``resources`` lists every resource row
    in sequence order; each settings map holds, per resource, the value of
    its last row in that order.
    """
    order = F.struct("resource_sequence", "resource", *SETTINGS.values(), "schedule_type")
    rows = joined.withColumn("_order", order)
    listed = rows.groupBy(*GROUP).agg(
        F.min_by(F.struct("organization_name", "affliate_name", "lob_name", "batch_start_date",
                          "batch_schedule_time", "tenant_name", "schedule_type"), "_order").alias("b"),
        F.sort_array(F.collect_list(F.struct("_order", "resource"))).alias("_resources"))
    latest = (rows.where(F.col("resource").isNotNull()).groupBy("batch_id", "resource")
              .agg(F.max_by(F.struct(*SETTINGS.values()), "_order").alias("s"))
              .groupBy("batch_id")
              .agg(*[F.map_from_entries(F.collect_list(F.struct("resource", F.col(f"s.{c}"))))
                     .alias(name) for name, c in SETTINGS.items()]))
    out = listed.join(latest, "batch_id", "left")
    return out.select(
        *GROUP,
        "b.organization_name", "b.affliate_name", "b.lob_name", "b.batch_start_date",
        "b.batch_schedule_time", "b.tenant_name",
        recode_schedule_type(F.col("b.schedule_type")).alias("schedule_type"),
        F.transform("_resources", lambda x: x["resource"]).alias("resources"),
        *SETTINGS,
        slug(F.col("b.organization_name"), F.col("b.affliate_name"), F.col("b.lob_name")).alias("name"))


def partner_config_documents(config: DataFrame) -> DataFrame:
    """Each configuration row as a JSON document, ids as text, absent dates left out."""
    doc = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in GROUP],
                             *[c for c in config.columns if c not in GROUP and c != "name"]),
                    {"ignoreNullFields": "true"})
    return config.select(*GROUP, "name", doc.alias("config_json"))


def partner_records(settings: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The batches, resources and affiliates of a settings table that holds all three kinds of record."""
    def kind(name: str) -> DataFrame:
        return settings.where(F.col("record_type") == name)

    batches = kind("batch").select(
        F.col("record_id").alias("id"), "organization_id", F.col("affiliate_id").alias("affliate_id"), "lob_id",
        "organization_name", F.col("affiliate_name").alias("affliate_name"), "lob_name", "batch_start_date",
        "batch_schedule_time", "status")
    return batches, kind("resource"), kind("affiliate").select(F.col("record_id").alias("id"), "tenant_name")


def ready_batches(settings: DataFrame, organization: str | None = None, affiliate: str | None = None,
                  lob: str | None = None) -> DataFrame:
    """Every batch with its number of resource records, and whether it can be set up.

    That takes a resource and a registered affiliate; with names given, only
    the batches that carry them take part.
    """
    batches, resources, affiliates = partner_records(settings)
    counts = resources.groupBy(F.col("batch_id").alias("id")).agg(F.count(F.lit(1)).alias("resource_count"))
    registered = affiliates.select(F.col("id").alias("affliate_id")).distinct().withColumn("registered", F.lit(True))
    wanted = F.lit(True)
    for column, name in (("organization_name", organization), ("affliate_name", affiliate), ("lob_name", lob)):
        if name is not None:
            wanted = wanted & F.col(column).eqNullSafe(F.lit(name))
    ready = F.col("resource_count").isNotNull() & F.col("registered").isNotNull() & wanted
    return (batches.join(counts, "id", "left").join(registered, "affliate_id", "left")
            .select(F.col("id").alias("batch_id"), F.col("status").alias("previous_status"),
                    F.coalesce("resource_count", F.lit(0)).cast("bigint").alias("resource_count"), ready.alias("configured")))


def set_up_batches(settings: DataFrame, path: str, organization: str | None = None, affiliate: str | None = None,
                   lob: str | None = None) -> DataFrame:
    """Write the configuration of every batch that is ready, and move its status to pending, then to completed.

    ``path/settings`` is the partner table and ``path/configurations`` holds
    one row per batch that is set up.  The table is replaced when set-up
    begins, with the batches pending, and again after the configurations are
    written, so readers never see a completed batch without one.  Batches that
    are not ready stay as they are.
    """
    spark = settings.sparkSession
    batches = spark.read.parquet(write_stage(ready_batches(settings, organization, affiliate, lob), f"{path}/ready", "batches"))
    chosen = batches.where("configured").select(F.col("batch_id").alias("record_id"), F.lit("batch").alias("record_type"),
                                                F.lit(True).alias("_chosen"))

    def with_status(status: str) -> DataFrame:
        return (settings.join(chosen, ["record_id", "record_type"], "left")
                .withColumn("status", F.when(F.col("_chosen"), status).otherwise(F.col("status")))
                .select(*settings.columns))

    next_state(with_status("pending"), f"{path}/settings")
    joined = join_partner_config(*partner_records(settings))
    ready = chosen.select(F.col("record_id").alias("batch_id"))
    next_state(partner_config_documents(rollup_partner_config(joined.join(ready, "batch_id", "left_semi"))),
               f"{path}/configurations")
    after = next_state(with_status("completed"), f"{path}/settings").where("record_type = 'batch'")
    return batches.join(after.select(F.col("record_id").alias("batch_id"), "status"), "batch_id")


def partner_config_rollup_job(spark, folder: str) -> DataFrame:
    """Configuration rows of the folder's partner settings."""
    return rollup_partner_config(join_partner_config(*partner_records(read_table(spark, folder, "partner_settings"))))


def partner_batch_setup_job(spark, folder: str, path: str | None = None) -> DataFrame:
    """Set up all batches of the folder's partner settings; their tables go to ``path`` (a new folder if not given)."""
    return set_up_batches(read_table(spark, folder, "partner_settings"), path or work_dir(spark, "partners"))
