"""License scans: find license phrases and notices in documents by diagonal voting.

Every document's rolling word pairs are joined to the positions of the same
pairs in the license templates.  A template that stands in a text produces
matches of one offset (text position minus template position): a diagonal.
Matches are counted per diagonal, neighbouring diagonals of one template are
merged into spans, so that a notice with a word added or left out is still
one span, and a span counts when enough of the template's words stand in it.

The text is read once.  Only matched pairs are shuffled, and they are counted
before the shuffle, so a hot source or a very long text adds no large group.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payerlake.llm.work import text_or_empty
from payerlake.sources.tables import read_table

# A word: a run of digits, lower-case a-z and any character beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Templates are sent to every task; more words than this are refused.
MAX_TEMPLATE_WORDS = 100_000


class Template(NamedTuple):
    """License wording: a ``phrase`` must stand word for word, a notice may differ in places."""

    label: str
    text: str
    phrase: bool = False


PHRASES = (
    Template("cc-by", "cc by", True),
    Template("gpl", "general public license", True),
    Template("reserved", "all rights reserved", True),
)

NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("apache-2.0", "you may not use this file except in compliance with the license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification"),
    Template("cc-by-nc", "licensed under cc by nc 4 0"),
    Template("cc-by-sa", "licensed under cc by sa 4 0"),
    Template("gpl-3", "licensed under the gnu general public license version 3"),
    Template("mit", "released under the mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
)


def words(text: Column) -> Column:
    """The words of a text after A-Z are lower-cased."""
    return F.regexp_extract_all(F.translate(text, UPPER, UPPER.lower()), F.lit(WORD), F.lit(0))


def template_pairs(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """One row per template and word pair: its position, its two words and the template's size."""
    rows = []
    for number, template in enumerate(templates):
        parts = template.text.split()
        if len(parts) < 2:
            raise ValueError(f"a template needs two words at least: {template.text!r}")
        rows += [(number, template.label, template.phrase, len(parts), at, parts[at], parts[at + 1])
                 for at in range(len(parts) - 1)]
    if len(rows) > MAX_TEMPLATE_WORDS:
        raise ValueError(f"templates hold {len(rows)} word pairs; at most {MAX_TEMPLATE_WORDS} are allowed")
    return (spark.createDataFrame(rows, "template int, label string, phrase boolean, size int, "
                                        "at int, first string, second string")
            .withColumn("pair", F.xxhash64("first", "second")))


def license_spans(docs: DataFrame, templates: Sequence[Template] = PHRASES + NOTICES,
                  coverage: float = 0.9, max_gap: int = 4) -> DataFrame:
    """Every license span of every document, and one row without a label per document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    ``row`` (a number for each input row, so repeated ids stay apart),
    ``doc_id``, ``n_words``, ``label``, ``phrase``, ``start``, ``end`` (words
    from 0, end exclusive) and ``coverage``, the share of the template's words
    found.  A phrase needs all of them on one diagonal.  Spans of a notice
    whose diagonals differ by up to ``max_gap`` words, and follow each other as
    closely, are merged.  The row without a label holds ``n_words``; null and
    empty texts have 0 words and only that row.
    """
    tokens = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                         words(text_or_empty()).alias("words"))
    # The last word pairs with null: that row matches nothing and stands for the document.
    pairs = (tokens.select("row", "doc_id", F.size("words").alias("n_words"), F.posexplode_outer(
                 F.arrays_zip(F.col("words").alias("a"), F.slice("words", 2, F.size("words")).alias("b"))))
             .select("row", "doc_id", "n_words", "pos", F.col("col.a").alias("a"), F.col("col.b").alias("b"))
             .withColumn("pair", F.when(F.col("b").isNotNull(), F.xxhash64("a", "b"))))
    known = F.broadcast(template_pairs(docs.sparkSession, templates))
    matches = (pairs.join(known, "pair", "left")
               .where(F.col("b").isNull() | ((F.col("a") == F.col("first")) & (F.col("b") == F.col("second")))))
    diagonals = (matches.groupBy("row", "doc_id", "n_words", "template", "label", "phrase", "size",
                                 (F.col("pos") - F.col("at")).alias("diagonal"))
                 .agg(F.min("pos").alias("start"), (F.max("pos") + 2).alias("end"),
                      F.collect_set("at").alias("found")))
    # A phrase is cut where its diagonal is; a notice where the next diagonal is too far away.
    in_order = Window.partitionBy("row", "template").orderBy("start", "diagonal")
    cut = (F.col("phrase") | F.lag("end").over(in_order).isNull()
           | (F.col("start") - F.lag("end").over(in_order) > max_gap)
           | (F.abs(F.col("diagonal") - F.lag("diagonal").over(in_order)) > max_gap))
    merged = (diagonals.withColumn("span", F.sum(F.when(cut, 1).otherwise(0)).over(in_order))
              .groupBy("row", "doc_id", "n_words", "template", "label", "phrase", "size", "span")
              .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                   F.array_distinct(F.flatten(F.collect_list("found"))).alias("found")))
    # Words of the template that stand in the span: both words of each pair found.
    covered = F.size(F.array_union("found", F.transform("found", lambda at: at + 1))) / F.col("size")
    return (merged.withColumn("coverage", F.when(F.col("label").isNotNull(), covered))
            .where(F.col("label").isNull() | (F.col("coverage") >= F.when(F.col("phrase"), 1.0).otherwise(coverage)))
            .select("row", "doc_id", "n_words", "label", "phrase",
                    F.when(F.col("label").isNotNull(), F.col("start")).alias("start"),
                    F.when(F.col("label").isNotNull(), F.col("end")).alias("end"), "coverage"))


def license_summary(docs: DataFrame) -> DataFrame:
    """One row per document: how often the base phrases stand in it, where, and every license found.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` are about the
    base phrases; ``labels`` adds the licenses whose notices were found.
    ``score`` is the best span's coverage, 0 without a span.
    """
    base = F.col("phrase")
    listed = lambda labels: F.array_join(F.array_sort(F.collect_set(labels)), ",")
    return (license_spans(docs).groupBy("row", "doc_id")
            .agg(F.max("n_words").cast("long").alias("n_words"),
                 F.count_if(base).alias("n_base"),
                 F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
                 F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
                 listed(F.when(base, F.col("label"))).alias("base_labels"),
                 listed(F.col("label")).alias("labels"),
                 F.coalesce(F.max("coverage"), F.lit(0.0)).alias("score"))
            .drop("row"))


def license_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    """License summary of every row of ``documents``."""
    return license_summary(read_table(spark, folder, "documents"))
