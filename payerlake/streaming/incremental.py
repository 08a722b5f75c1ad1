"""Building blocks of the incremental jobs: file streams, idempotent batch outputs, versioned state.

Every incremental job is a Structured Streaming query run with
``trigger(availableNow=True)``: it processes whatever has landed since the
last run and stops, so a scheduler can start it hourly or on file arrival.
The checkpoint folder records which files each micro-batch took, so a
restarted job resumes after the last committed batch and a batch that
failed half-way is replayed with the same files and the same batch id.

Outputs are written per batch into ``<sink>/batch_id=<n>`` with overwrite,
so a replayed batch replaces its own earlier attempt instead of adding to
it.  The current result is the union of the committed batches' folders.  Jobs that keep
state of their own (open transaction sets) write it per batch too, as
``<state>/batch_id=<n>``, and each batch reads the state its predecessor
wrote; a replay therefore starts from the same state.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from payerlake.sinks.versions import read_if_there
from payerlake.sources.files import archive_file

BATCH = "batch_id"

# Columns of Spark's binary-file source; only ``path`` is selected, so contents are not read.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Files taken by one micro-batch; each batch costs several Spark jobs whatever its size.
FILES_PER_BATCH = 1000


def batch_path(folder: str, batch_id: int) -> str:
    """Folder of one batch's output or state."""
    return f"{folder}/{BATCH}={batch_id}"


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one batch's rows idempotently: a replay of the batch overwrites its own folder."""
    df.write.mode("overwrite").parquet(batch_path(folder, batch_id))


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The outputs of all committed batches of the job under ``root``, with their ``batch_id``.

    A batch that wrote its output but was not committed will run again, so it is not read yet.
    """
    rows = read_if_there(spark, f"{root}/out", StructType([*schema.fields]).add(BATCH, "long"))
    return rows.where(F.col(BATCH) <= last_committed_batch(spark, f"{root}/checkpoint"))


def read_state(spark: SparkSession, folder: str, batch_id: int, schema: StructType) -> DataFrame:
    """State written by batch ``batch_id``; empty before the first batch, an error when it is missing later."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(batch_path(folder, batch_id))


def last_committed_batch(spark: SparkSession, checkpoint: str) -> int:
    """Id of the newest batch in the checkpoint's commit log, or -1 when none committed."""
    try:
        log = spark.read.format("binaryFile").load(f"{checkpoint}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return -1
    newest = log.select(F.max(F.element_at(F.split("path", "/"), -1).try_cast("long"))).first()[0]
    return -1 if newest is None else newest


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def archive_taken(spark: SparkSession, archive: str, checkpoint: str) -> None:
    """Move the files of all committed batches to ``archive``; those moved before are left alone.

    ``archive/taken`` lists the files of each batch, and ``archive/done`` the
    last batch whose files were all moved.  A stop in between is made good by
    the next call.
    """
    done = read_if_there(spark, f"{archive}/done", "last long").agg(F.max("last")).first()[0]
    done = -1 if done is None else done
    committed = last_committed_batch(spark, checkpoint)
    if committed <= done:
        return
    taken = (read_if_there(spark, f"{archive}/taken", f"path string, {BATCH} long")
             .where((F.col(BATCH) > done) & (F.col(BATCH) <= committed)))
    for row in taken.toLocalIterator():
        archive_file(spark, row["path"], f"{archive}/files/{BATCH}={row[BATCH]}")
    spark.createDataFrame([(committed,)], "last long").coalesce(1).write.mode("append").parquet(f"{archive}/done")


def process_new_files(spark: SparkSession, source: str, handle: Callable[[list[str], int], None],
                      checkpoint: str, glob: str | None = None, max_files: int = FILES_PER_BATCH,
                      archive_dir: str | None = None, max_file_age: str = "100000d") -> None:
    """Hand every file landed under ``source`` since the last run to ``handle(paths, batch_id)``.

    The stream lists files only (no content is read); each micro-batch takes
    up to ``max_files`` files, oldest first, and ``handle`` reads them with a
    batch reader.  The file list of a batch is bounded by ``max_files`` and is
    what reaches the driver.  With ``archive_dir`` every processed file is
    moved there before the run ends, after its batch is committed.  Files are taken by modification
    time; ``max_file_age`` is how much older than the newest seen file a late
    drop may be and still be taken.  Files of no bytes are not taken.
    """
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
              .option("maxFilesPerTrigger", max_files)
              .option("maxFileAge", max_file_age))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    listing = reader.load(source).select("path")
    if archive_dir:
        archive_taken(spark, archive_dir, checkpoint)

    def run(batch: DataFrame, batch_id: int) -> None:
        paths = [r["path"] for r in batch.collect()]
        if paths:
            if archive_dir:
                write_batch(spark.createDataFrame([(path,) for path in paths], "path string").coalesce(1),
                            f"{archive_dir}/taken", batch_id)
            handle(paths, batch_id)

    query = (listing.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    _run(query)
    if archive_dir:
        archive_taken(spark, archive_dir, checkpoint)


def process_new_rows(spark: SparkSession, source: str, schema: StructType,
                     handle: Callable[[DataFrame, int], None], checkpoint: str,
                     max_files: int = FILES_PER_BATCH, fmt: str = "parquet") -> None:
    """Hand the rows of files landed under ``source`` to ``handle(rows, batch_id)``, batch by batch."""
    reader = (spark.readStream.schema(schema).format(fmt)
              .option("maxFilesPerTrigger", max_files)
              .option("maxFileAge", "100000d"))  # files that land late with old timestamps are taken too
    query = (reader.load(source).writeStream.foreachBatch(handle)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    _run(query)


def latest_per_key(batches: DataFrame, key: Sequence[str]) -> DataFrame:
    """For update-mode outputs: per key, the row of the newest batch."""
    others = [c for c in batches.columns if c not in (*key, BATCH)]
    newest = batches.groupBy(*key).agg(F.max_by(F.struct(*others), F.col(BATCH)).alias("_r"))
    return newest.select(*key, *[F.col(f"_r.{c}").alias(c) for c in others])
