"""Shared helpers of the corpus operators: intermediate tables and row keys."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payerlake.session import ensure_checkpoint_dir


def shared_folder(spark: SparkSession, name: str) -> str:
    """URI of a new folder for one run's files in the checkpoint folder all executors share."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


# Folders of the tables that ``written`` made in this process and that are still there.
_FOLDERS: list[str] = []


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Costly columns are then computed once, and a lost executor costs its
    running tasks only.
    """
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    _FOLDERS.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tables_written(name: str = "") -> list[str]:
    """Folders of the tables of ``written`` that are still there, oldest first; only those called ``name`` if given."""
    return [folder for folder in _FOLDERS if not name or folder.rsplit("/", 1)[-1].rsplit("-", 1)[0] == name]


def remove_written(spark: SparkSession, folders: list[str]) -> None:
    """Remove tables that ``written`` made, once everything computed from them is written itself."""
    for folder in folders:
        _FOLDERS.remove(folder)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


# Thai, Lao, Burmese, Khmer, Japanese and Chinese letters: their words are not parted by spaces.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf"
                      "\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def spaced(text: str) -> str:
    """``text`` with each letter of a script without spaces set apart, so that it counts as a word."""
    return text if text.isascii() else UNSPACED.sub(r" \g<0> ", text)


def text_or_empty(column: str = "text") -> Column:
    """The text column with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))
