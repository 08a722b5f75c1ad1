"""The corpus pipeline: raw documents to sampled token sequences, in written stages.

Each stage works on all documents that the one before it kept.  All but the
last return the columns of ``documents``.  A stage's result is written before
the next one starts.

Null texts count as empty.  Empty texts fail the quality rules, equal rows are
near duplicates of each other, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from payerlake.llm import decontamination, near_duplicates, pieces, pseudonyms, quality_rules
from payerlake.llm.work import remove_written, shared_folder, tables_written
from payerlake.sources.tables import read_table


def good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the weighed quality rules reject."""
    return quality_rules.keep_good(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    # The documents are written by now, so the rows they were chosen from are not needed any more.
    remove_written(spark, tables_written(quality_rules.MEASURED_ROWS))
    return near_duplicates.drop_duplicates(docs)


def without_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that hold items of the table ``benchmark``."""
    return decontamination.drop_leaking(docs, read_table(spark, folder, "benchmark"))


def without_personal_values(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal numbers, dates and addresses by pseudonyms."""
    return pseudonyms.pseudonymise(docs, pseudonyms.session_key(spark))


def as_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Encode each document in two sampled segmentations."""
    return pieces.encode_samples(docs, pieces.default_model())


STAGES = [
    ("quality rules", good_texts),
    ("near duplicates", one_of_each),
    ("benchmark decontamination", without_test_items),
    ("personal values", without_personal_values),
    ("sampled pieces", as_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents`` of a data folder."""
    docs = read_table(spark, folder, "documents")
    run_folder = shared_folder(spark, "corpus")
    for name, stage in STAGES:
        path = f"{run_folder}/{name.replace(' ', '-')}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
