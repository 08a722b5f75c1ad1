"""Quality rules under weak supervision: rules vote or abstain, and their votes are weighed.

Each rule looks at one symptom of a text and votes good, bad, or abstains.
Expectation-maximisation estimates, from the votes of the whole corpus and
without labels, how often each rule votes each way on good and on bad texts.
A text's posterior probability of being good then decides, instead of a
filter that every rule must pass: a weak sign alone rejects nothing.

The estimate needs only the number of texts per pattern of votes, of which
there are 3 to the power of the number of rules at most, whatever the size of
the corpus.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payerlake.llm.work import written
from payerlake.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOL = re.compile(r"[#*$%&|<>]")
# Words that hold neither letter nor digit.
BARE_WORD = re.compile(r"(?<![^\x20\x09-\x0D])[^\w\x20\x09-\x0D]+(?![^\x20\x09-\x0D])")

MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_lines long, n_short_words long, n_bare_words long, n_upper long")

# Name of the table of measured rows that ``keep_good`` reads from.
MEASURED_ROWS = "measured-rows"

# Posterior probability of being good from which a text is kept.
KEEP_FROM = 0.5


def measure_text(text: str | None) -> tuple[int, ...]:
    """The ``MEASURES`` of one text; all 0 for null and for a text without words."""
    text = text or ""
    words = WORD.findall(text)
    size = len(words)
    repeated = 0
    if size > 3:
        windows = list(zip(words, words[1:], words[2:]))
        counts = Counter(windows)
        if len(counts) < len(windows):
            often = np.fromiter(map(counts.__getitem__, windows), np.int64, len(windows)) > 1
            inside = np.zeros(size, bool)
            for shift in range(3):
                inside[shift:shift + len(windows)] |= often
            repeated = int(inside.sum())
    lines = [line for line in text.split("\n") if WORD.search(line)]
    lengths = np.fromiter(map(len, words), np.int64, size)
    bare = BARE_WORD.findall(text)
    short = int((lengths <= 3).sum()) - sum(len(word) <= 3 for word in bare)
    return (size, int(lengths.sum()), len(SYMBOL.findall(text)), len(lines) - len(set(lines)), repeated,
            len(lines), short, len(bare), sum(map(str.isupper, words)))


def _measure_batch(texts: pd.Series) -> pd.DataFrame:
    names = [field.split()[0] for field in MEASURES.split(", ")]
    return pd.DataFrame(list(map(measure_text, texts)), columns=names, dtype="int64")


def measures(text: str) -> Column:
    """Struct of the ``MEASURES`` of a text column."""
    return F.pandas_udf(_measure_batch, MEASURES)(F.col(text))


def _vote(value: Column, good: Column, bad: Column) -> Column:
    """1 for good, 2 for bad, 0 to abstain; a null value abstains."""
    return F.when(value.isNotNull() & bad, 2).when(value.isNotNull() & good, 1).otherwise(0)


def rule_votes() -> list[Column]:
    """The rules' votes on a row whose column ``measured`` has the ``MEASURES``."""
    def share(part: str, whole: str) -> Column:
        count = F.col("measured")[whole]
        return F.col("measured")[part] / F.when(count > 0, count)

    def low(value: Column, good: float, bad: float) -> Column:
        return _vote(value, value <= good, value >= bad)

    worded = F.col("measured")["n_words"] - F.col("measured")["n_bare_words"]
    short = F.col("measured")["n_short_words"] / F.when(worded > 0, worded)
    return [
        low(share("n_symbols", "n_words"), 0.1, 0.3),
        low(share("n_repeat_words", "n_words"), 0.15, 0.4),
        low(share("n_dup_lines", "n_lines"), 0.1, 0.5),
        low(share("n_upper", "n_words"), 0.1, 0.4),
        low(share("n_bare_words", "n_words"), 0.05, 0.2),
        _vote(short, short >= 0.15, short < 0.05),
    ]


def fit_votes(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Posterior probability of being good for each pattern of votes, given its number of texts.

    The start assumes that a bad vote is rare on good texts.  The same
    assumption, with the weight of a hundredth of the corpus, keeps the two
    classes from changing places.  Without texts the result is empty.
    """
    if not patterns:
        return {}
    votes = np.array(list(patterns))
    weight = np.array(list(patterns.values()), float)
    shown = np.stack([votes == kind for kind in range(3)], axis=2).astype(float)  # pattern, rule, kind of vote
    expected = np.array([[0.24, 0.75, 0.01], [0.3, 0.4, 0.3]])  # good and bad texts: abstain, good, bad
    rates = np.repeat(expected[:, None, :], votes.shape[1], axis=1)
    good_share = 0.8
    for _ in range(rounds):
        log_odds = (np.log(good_share) - np.log1p(-good_share)
                    + (shown * (np.log(rates[0]) - np.log(rates[1]))).sum(axis=(1, 2)))
        good = 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))
        prior = 0.01 * weight.sum()
        for side, part in enumerate((good, 1 - good)):
            counts = np.einsum("p,prk->rk", weight * part, shown) + prior * expected[side]
            rates[side] = counts / counts.sum(axis=1, keepdims=True)
        good_share = float((weight @ good + 0.8 * prior) / (weight.sum() + prior))
    return {tuple(map(int, pattern)): float(p) for pattern, p in zip(votes, good)}


def with_quality(measured: DataFrame) -> DataFrame:
    """Add ``quality``, the probability of being good (0 to 1), to rows that have ``measured``.

    The rows are read twice, so ``measured`` should come from a written table.
    A text without words gets the posterior of one on which every rule abstains.
    """
    votes = rule_votes()
    pattern = sum((vote * 3 ** at for at, vote in enumerate(votes)), F.lit(0))
    voted = measured.withColumn("_pattern", pattern)
    counts = {tuple(row["_pattern"] // 3 ** at % 3 for at in range(len(votes))): row["count"]
              for row in voted.groupBy("_pattern").count().collect()}
    posterior = measured.sparkSession.createDataFrame(
        [(sum(vote * 3 ** at for at, vote in enumerate(seen)), p) for seen, p in fit_votes(counts).items()],
        "_pattern int, quality double")
    return voted.drop("quality").join(F.broadcast(posterior), "_pattern", "left").drop("_pattern")


def with_verdict(judged: DataFrame) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to rows that have ``measured`` and ``quality``.

    ``base_failed`` is true below 50 words, or when over half of the words
    stand in repeated three-word windows; such a text is never kept.
    """
    seen = F.col("measured")
    failed = (seen["n_words"] < 50) | (100 * seen["n_repeat_words"] > 50 * seen["n_words"])
    return judged.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("quality") >= KEEP_FROM))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the rules keep, with their own columns only.

    Texts are measured once: the rows are written with their measures before
    the votes are weighed.
    """
    held = docs.select(F.struct("*").alias("row"), measures("text").alias("measured"))
    return with_verdict(with_quality(written(held, MEASURED_ROWS))).where("kept").select("row.*")


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Measures, base rule and verdict for every row of ``docs`` (``doc_id`` and ``text``)."""
    measured = written(docs.select("doc_id", measures("text").alias("measured")), "quality")
    return with_verdict(with_quality(measured)).select(
        "doc_id", "measured.n_words", "measured.word_chars", "measured.n_symbols", "measured.n_dup_lines",
        "measured.n_repeat_words", "base_failed", "kept", "quality")


def quality_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality verdict on every row of ``documents``."""
    return quality_verdicts(read_table(spark, folder, "documents"))
