"""Writers for job outputs: per-run stages and bulk files for a search index."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_stage(df: DataFrame, path: str, run_id: str, fmt: str = "parquet") -> str:
    """Write one run's stage output under ``path/run_id=<run_id>``; a rerun replaces its own run only.

    CSV stages get a header row.  Returns the folder written.
    """
    target = f"{path}/run_id={run_id}"
    writer = df.write.mode("overwrite")
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.format(fmt).save(target)
    return target


def write_bulk_lines(df: DataFrame, path: str, max_records: int = 500,
                     action: str = "action_json", document: str = "document_json") -> None:
    """Write search-index bulk-load files: each row's action line followed by its document line, if it has one.

    ``max_records`` rows (twice as many lines) go to one file at most, so a
    loader can send each file as one bulk request.
    """
    lines = df.select(F.concat_ws("\n", F.col(action), F.col(document)).alias("value"))
    lines.write.mode("errorifexists").option("maxRecordsPerFile", max_records).text(path)
