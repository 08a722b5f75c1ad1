"""Quality scores by nearest-neighbour voting among labelled documents.

A bounded number of labelled documents is turned into latent-semantic vectors:
counts of character trigrams and signs of repetition, reduced by a truncated
singular value decomposition.  The vectors go to every task, which computes
the exact cosines of its documents with all of them, block by block, and lets
the nearest vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payerlake.llm.work import text_or_empty
from payerlake.sources.tables import read_table

# Labelled documents the vectors are learnt from, picked by a hash of their id.
MAX_LABELLED = 4000

TRIGRAMS = 2048
REPEAT_STEPS = 8
FEATURES = TRIGRAMS + REPEAT_STEPS
DIMENSIONS = 64
NEIGHBOURS = 15
BLOCK = 256  # documents whose cosines are computed at once


def text_features(text: str | None) -> np.ndarray:
    """Unit vector of log trigram counts, followed by how much of the text repeats itself.

    All of the text counts.  Null and empty texts are all zeros.
    """
    out = np.zeros(FEATURES, np.float32)
    codes = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8).astype(np.uint32)
    if not codes.size:
        return out
    codes = np.pad(codes, (1, max(1, 3 - codes.size)), constant_values=32)
    grams = (codes[:-2] * np.uint32(961) + codes[1:-1] * np.uint32(31) + codes[2:]) * np.uint32(2654435761)
    counts = np.log1p(np.bincount(grams >> np.uint32(21), minlength=TRIGRAMS).astype(np.float32))
    out[:TRIGRAMS] = counts / np.linalg.norm(counts)
    # A window of 24 bytes that was seen before marks repetition; the table has 8 slots for each window.
    size = grams.size - 21
    if size > 0:
        window = grams[:size].copy()
        for shift in range(3, 22, 3):
            window = window * np.uint32(40503) + grams[shift:shift + size]
        slots = max(8, int(size * 8).bit_length())
        seen = np.zeros(1 << slots, bool)
        seen[(window * np.uint32(2654435761)) >> np.uint32(32 - slots) if slots < 32 else window] = True
        repeated = 1 - np.count_nonzero(seen) / size
        out[TRIGRAMS:] = 0.4 * (repeated > np.linspace(0.15, 0.5, REPEAT_STEPS))
    return out


class Voters(NamedTuple):
    """Labelled vectors and the projection that makes vectors of other texts."""

    mean: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """Share of label 1 among each text's nearest labelled documents, weighted by similarity; 0.5 without any."""
        if not self.labels.size:
            return np.full(len(texts), 0.5)
        own = _unit((np.stack([text_features(text) for text in texts]) - self.mean) @ self.projection)
        near = own @ self.vectors.T
        k = min(NEIGHBOURS, len(self.labels))
        nearest = np.argpartition(-near, k - 1, axis=1)[:, :k]
        weight = np.exp(8 * np.take_along_axis(near, nearest, axis=1).astype(np.float64))
        return (weight * self.labels[nearest]).sum(axis=1) / weight.sum(axis=1)


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-9)


def fit_voters(features: np.ndarray, labels: np.ndarray) -> Voters:
    """Latent-semantic vectors of labelled feature rows, by a randomised decomposition."""
    if not labels.size:
        return Voters(np.zeros(FEATURES), np.zeros((FEATURES, 0)), np.zeros((0, 0)), labels)
    mean = features.mean(axis=0)
    centred = features - mean
    size = min(DIMENSIONS, *centred.shape)
    basis = np.random.default_rng(0).standard_normal((centred.shape[1], size + 16)).astype(np.float32)
    for _ in range(4):
        basis, _ = np.linalg.qr(centred.T @ (centred @ basis))
    _, _, right = np.linalg.svd(centred @ basis, full_matrices=False)
    projection = (basis @ right.T[:, :size]).astype(np.float32)
    return Voters(mean, projection, _unit(centred @ projection), labels)


def labelled_features(docs: DataFrame, labels: DataFrame, usable: Column, limit: int = MAX_LABELLED) -> tuple:
    """Feature rows and labels of up to ``limit`` labelled documents for which ``usable`` holds."""
    chosen = (labels.where(usable & F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
              .select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))

    def to_features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [text_features(text).astype(np.float16).tobytes() for text in batch["text"]]
            yield pd.DataFrame({"quality": batch["quality"], "features": rows})

    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
            .mapInPandas(to_features, "quality int, features binary").collect())
    features = np.array([np.frombuffer(row["features"], np.float16) for row in rows], np.float32).reshape(-1, FEATURES)
    return features, np.array([row["quality"] for row in rows], float)


def quality_scores(docs: DataFrame, voters: Voters) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs``; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(voters)

    def score(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            blocks = [shared.value.scores(batch.iloc[at:at + BLOCK].tolist()) for at in range(0, len(batch), BLOCK)]
            yield pd.Series(np.concatenate(blocks) if blocks else np.zeros(0))

    return docs.select("doc_id", F.pandas_udf(score, "double")(text_or_empty()).alias("score"))


def held_out_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Scores of all documents, learnt without those whose crc32 of the id leaves 2 when divided by 4."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    voters = fit_voters(*labelled_features(docs, labels, ~held_out))
    return (quality_scores(docs, voters)
            .select("doc_id", held_out.alias("held_out"), "score",
                    F.when(F.col("score") >= 0.7, 1).otherwise(0).alias("predicted")))


def held_out_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every row of ``documents``, learnt from ``labels``."""
    return held_out_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
