"""Incremental versions of the batch jobs: price list, patients, rate documents, members, directory.

Each job has a *run* function, which processes what has landed since its
last run (an ``availableNow`` streaming query with its own checkpoint), and
a *current* function, which reads the result so far.  Once every landed file
has been processed the current result equals the batch job over the same
rows, whatever the batch boundaries, stops and restarts, and replays.

All jobs keep their folders under one ``root``: ``checkpoint`` (stream
progress), ``out`` (per-batch outputs), ``state`` (job-kept state, where
needed) and ``archive`` (processed source files, where archived).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payerlake.functions.text import trimmed
from payerlake.operators.lookup import bounded_broadcast, listed_codes
from payerlake.operators.ordered import gapless_reach, running_last_position
from payerlake.plans.claims import CLAIM_COLUMNS, allowed_amounts
from payerlake.plans.directory import (PRACTITIONER_FIELDS, clean_feed, match_summary,
                                       practitioner_decisions, practitioner_keys, DEFAULT_PARTNER)
from payerlake.plans.eligibility import DEFAULT_ORG_ID, eligibility_members
from payerlake.plans.feeds import DEFAULT_TENANT, PATIENT_FEED_COLUMNS, patient_load
from payerlake.plans.rates import negotiated_rates
from payerlake.sources.files import LATIN_1, read_csv_folder, read_delimited, read_layout
from payerlake.streaming.incremental import (BATCH, FILES_PER_BATCH, last_committed_batch, latest_per_key,
                                             process_new_files, process_new_rows, read_batches, read_state,
                                             write_batch)


def _schema_of(df: DataFrame):
    return df.schema


# ---------------------------------------------------------------- allowed amounts

def allowed_amounts_run(spark: SparkSession, landing: str, layout: str, codes: DataFrame,
                        root: str, max_files: int = FILES_PER_BATCH) -> None:
    """Price-list rows of every claims extract landed since the last run, one batch of files at a time.

    Each extract keeps its own as-of date from its name; processed extracts
    are archived.
    """
    # the layout and the allow-list are read once per run, not once per batch
    columns = read_layout(spark, layout)
    listed_path = f"{root}/allow-list/run={uuid.uuid4().hex}"
    listed_codes(codes).write.mode("errorifexists").parquet(listed_path)
    listed = spark.read.parquet(listed_path)

    def handle(paths: list[str], batch_id: int) -> None:
        claims = read_delimited(spark, paths, columns, sep="|", encoding=LATIN_1, quoted=False,
                                keep=CLAIM_COLUMNS, line_numbers=False)
        write_batch(allowed_amounts(claims, listed), f"{root}/out", batch_id)

    process_new_files(spark, landing, handle, f"{root}/checkpoint", max_files=max_files,
                      archive_dir=f"{root}/archive")


def allowed_amounts_current(spark: SparkSession, root: str, codes: DataFrame) -> DataFrame:
    """The price list so far: distinct rows over all batch outputs."""
    schema = _schema_of(allowed_amounts(spark.createDataFrame(
        [], ", ".join(["file_name string", *[f"{c} string" for c in CLAIM_COLUMNS]])), codes))
    return read_batches(spark, root, schema).drop(BATCH).distinct()


# ---------------------------------------------------------------- patients

def patient_intake_run(spark: SparkSession, landing: str, root: str, tenant: str = DEFAULT_TENANT,
                       max_files: int = FILES_PER_BATCH) -> None:
    """Patient rows of every CSV drop landed since the last run, oldest file first, each once.

    Processed drops are archived; resource ids are those a batch load gives.
    """
    def handle(paths: list[str], batch_id: int) -> None:
        feed = read_csv_folder(spark, paths, PATIENT_FEED_COLUMNS, multiline=True)
        write_batch(patient_load(feed, tenant), f"{root}/out", batch_id)

    process_new_files(spark, landing, handle, f"{root}/checkpoint", glob="*.csv",
                      max_files=max_files, archive_dir=f"{root}/archive")


def patient_intake_current(spark: SparkSession, root: str) -> DataFrame:
    """Patients loaded so far."""
    empty = spark.createDataFrame([], "file_name string, file_time timestamp, line_no bigint, "
                                  + ", ".join(f"{c} string" for c in PATIENT_FEED_COLUMNS))
    return read_batches(spark, root, patient_load(empty).schema).drop(BATCH)


# ---------------------------------------------------------------- negotiated rates

def negotiated_rates_run(spark: SparkSession, landing: str, item_schema, refs: DataFrame,
                         codes: DataFrame, root: str, max_files: int = FILES_PER_BATCH) -> None:
    """Rate documents of the rate-file items landed since the last run.

    Provider references and the allow-list are static side tables; each
    batch of items is resolved against the references of its own files
    only, so a batch does not aggregate the whole reference table.
    """
    def handle(items: DataFrame, batch_id: int) -> None:
        # only the references of the files this batch touches take part in the resolution
        files = bounded_broadcast(items.select("file_name").distinct())
        batch_refs = refs.join(files, "file_name", "left_semi")
        write_batch(negotiated_rates(items, batch_refs, codes), f"{root}/out", batch_id)

    process_new_rows(spark, landing, item_schema, handle, f"{root}/checkpoint", max_files=max_files)


def negotiated_rates_current(spark: SparkSession, root: str, item_schema, refs: DataFrame,
                             codes: DataFrame) -> DataFrame:
    """Rate documents built so far."""
    empty = spark.createDataFrame([], item_schema)
    return read_batches(spark, root, negotiated_rates(empty, refs, codes).schema).drop(BATCH)


# ---------------------------------------------------------------- eligibility

SEGMENT_SCHEMA = "file_name string, line_no bigint, segment string"
FRONTIER_SCHEMA = "file_name string, frontier bigint"


def settle_segments(lines: DataFrame, frontier: DataFrame,
                    materialize: Callable[[DataFrame], DataFrame] | None = None
                    ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fold the segment lines seen so far into complete transaction sets.

    ``frontier`` holds, per file, the line up to which every line has
    arrived and been settled.  It advances over the lines that now follow it
    without a gap; up to the new frontier everything is known, so every set
    there that reached its ``SE`` is complete and is emitted, and the lines
    of sets cut off by a later ``ST``, of envelope lines outside any set and
    of emitted sets are dropped.  Kept as pending are the lines of the set
    still open at the frontier and the lines beyond a gap.

    Returns (lines of the completed sets, pending lines, new frontier), all
    three read from one classification of the lines, which ``materialize``
    (for example ``DataFrame.checkpoint``) computes once.  The
    frontier advance and the set anchoring work in bounded blocks of line
    positions, and the per-file steps are aggregates, so a very large file
    arriving in one batch is still spread over many tasks.
    """
    sid = F.split(F.regexp_replace(trimmed("segment"), "~$", ""), r"\*", -1)[0]
    marked = (lines.join(frontier, "file_name", "left")
              .withColumn("frontier", F.coalesce("frontier", F.lit(0)).cast("bigint"))
              .withColumn("_sid", sid))
    reach = gapless_reach(marked, ["file_name"], "line_no", "frontier")
    marked = (marked.join(reach, "file_name", "left")
              .withColumn("_new_frontier", F.greatest("frontier", F.coalesce("reach", "frontier"))))
    known = marked.where(F.col("line_no") <= F.col("_new_frontier"))
    beyond = marked.where(F.col("line_no") > F.col("_new_frontier"))
    anchored = running_last_position(known, ["file_name"], "line_no", {"_st": F.col("_sid") == "ST"})
    per_set = anchored.where(F.col("_st").isNotNull()).groupBy("file_name", "_st").agg(
        F.min(F.when(F.col("_sid") == "SE", F.col("line_no"))).alias("_se"))
    last_set = per_set.groupBy("file_name").agg(F.max("_st").alias("_last_st"))
    per_set = per_set.join(last_set, "file_name").withColumn("_last", F.col("_st") == F.col("_last_st"))
    sets = anchored.join(per_set.drop("_last_st"), ["file_name", "_st"], "left")
    fate = (F.when(F.col("_se").isNotNull() & (F.col("line_no") <= F.col("_se")), F.lit("emit"))
            .when(F.col("_st").isNotNull() & F.col("_se").isNull() & F.col("_last"), F.lit("pending"))
            .otherwise(F.lit("drop")))
    classified = (sets.select("file_name", "line_no", "segment", "_new_frontier", fate.alias("_fate"))
                  .unionByName(beyond.select("file_name", "line_no", "segment", "_new_frontier",
                                             F.lit("pending").alias("_fate"))))
    if materialize is not None:
        classified = materialize(classified)
    columns = ["file_name", "line_no", "segment"]
    emitted = classified.where(F.col("_fate") == "emit").select(*columns)
    pending = classified.where(F.col("_fate") == "pending").select(*columns)
    new_frontier = (classified.groupBy("file_name").agg(F.max("_new_frontier").alias("frontier"))
                    .unionByName(frontier).groupBy("file_name")
                    .agg(F.max("frontier").cast("bigint").alias("frontier")))
    return emitted, pending, new_frontier


def eligibility_run(spark: SparkSession, landing: str, root: str, org_id: int = DEFAULT_ORG_ID,
                    network_codes: Mapping[str, str] | None = None, max_files: int = FILES_PER_BATCH) -> None:
    """Member rows of the transaction sets completed by the segment lines landed since the last run.

    Pending lines and per-file frontiers are kept as state between batches;
    a batch reads the state of the batch before it, so a replay starts from
    the same state and rewrites the same output.
    """
    state = f"{root}/state"

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen = read_state(spark, f"{state}/lines", batch_id - 1, SEGMENT_SCHEMA)
        frontier = read_state(spark, f"{state}/frontier", batch_id - 1, FRONTIER_SCHEMA)
        lines = batch.select("file_name", "line_no", "segment").unionByName(seen)
        lines = lines.dropDuplicates(["file_name", "line_no"])
        emitted, pending, new_frontier = settle_segments(lines, frontier,
                                                         materialize=lambda df: df.checkpoint())
        write_batch(eligibility_members(emitted, org_id, network_codes), f"{root}/out", batch_id)
        write_batch(new_frontier, f"{state}/frontier", batch_id)
        write_batch(pending, f"{state}/lines", batch_id)

    process_new_rows(spark, landing, SEGMENT_SCHEMA, handle, f"{root}/checkpoint", max_files=max_files)


def eligibility_current(spark: SparkSession, root: str, org_id: int = DEFAULT_ORG_ID,
                        network_codes: Mapping[str, str] | None = None) -> DataFrame:
    """Member rows of all transaction sets that are complete in the lines seen so far.

    Sets behind a line that has not arrived, and may never, are folded here from the pending lines.
    """
    pending = read_state(spark, f"{root}/state/lines", last_committed_batch(spark, f"{root}/checkpoint"), SEGMENT_SCHEMA)
    waiting = eligibility_members(pending, org_id, network_codes)
    return read_batches(spark, root, waiting.schema).drop(BATCH).unionByName(waiting)


# ---------------------------------------------------------------- provider directory

def directory_run(spark: SparkSession, landing: str, feed_schema, entries: DataFrame, root: str,
                  partner: str = DEFAULT_PARTNER, max_files: int = FILES_PER_BATCH) -> None:
    """Practitioner decisions for the NPIs whose first feed row changed with the drops landed since the last run.

    The first row per NPI in (file_name, line_no) order is kept by a
    streaming aggregation, so a drop that arrives late with an earlier name
    or line still wins.  The existing-practitioner summary is computed once
    per run and written to a new folder under ``root``.
    """
    summary_path = f"{root}/summary/run={uuid.uuid4().hex}"
    match_summary(practitioner_keys(entries, partner)).write.mode("errorifexists").parquet(summary_path)
    summary = spark.read.parquet(summary_path)
    rows = (spark.readStream.schema(feed_schema).option("maxFilesPerTrigger", max_files).option("maxFileAge", "100000d")
            .parquet(landing))
    df = clean_feed(rows).withColumn("npi", F.col("prov_npi"))
    first = df.groupBy("npi").agg(
        F.min(F.struct("file_name", "line_no", *PRACTITIONER_FIELDS)).alias("r"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        flat = batch.select("npi", "r.*")
        write_batch(practitioner_decisions(flat, summary), f"{root}/out", batch_id)

    query = (first.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def directory_current(spark: SparkSession, root: str, feed_schema) -> DataFrame:
    """Current decision per NPI: the one from the newest batch that updated it."""
    empty = spark.createDataFrame([], feed_schema)
    first = clean_feed(empty).withColumn("npi", F.col("prov_npi")).select(
        "npi", "file_name", "line_no", *PRACTITIONER_FIELDS)
    schema = practitioner_decisions(first, match_summary(spark.createDataFrame(
        [], "key string, entry_id string, tagged boolean"))).schema
    return latest_per_key(read_batches(spark, root, schema), ["npi"])
