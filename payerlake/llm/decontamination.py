"""Benchmark decontamination: find test items inside training texts.

The test items form a small BM25 inverted index with block maxima, which every
task holds.  Each passage of each text queries it.  Upper bounds by block
dismiss most passages; the rest run block-max WAND, which skips items that
cannot reach the threshold and returns all that do.  An item then counts as
leaked when the passage holds enough of its question and of its answer, most of
its whole text, or nearly all of its question, whatever follows it there.

Scores are relative to an item's score against itself, so one threshold fits
short and long items.  All words of all texts are searched.
"""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payerlake.llm.work import spaced
from payerlake.sources.tables import read_table

WORD = re.compile(r"\w+")
K1, B = 1.2, 0.75
LEAST_SCORE = 0.6
LEAST_OVERLAP = 0.6
GRAM = 3  # words compared in a row when question and answer are verified
MOST_OVERLAP = 0.8  # of the whole item, which then needs no overlap of its answer
QUESTION_OVERLAP = 0.9  # of the question, which then needs no answer
ITEM_BLOCK = 4
SLICE = 256  # segments searched at once; bounds the memory of very long texts

# The index travels to every task; more items than this are refused.
MAX_ITEMS = 100_000

LEAKS = "array<struct<item_id:long,score:double,question:double,answer:double,first_word:long>>"


def words_of(text: str) -> list[str]:
    """Lower-case words; letters of scripts without spaces, such as Chinese, are words of their own."""
    return WORD.findall(spaced(text.lower()))


def question_and_answer(text: str) -> tuple[list[str], list[str]]:
    """The words of an item's question and answer: its last sentence answers the rest."""
    sentences = [words for part in re.split(r"(?<=[.?!])\s+|(?<=[。？！])|\n", text) if (words := words_of(part))]
    if len(sentences) < 2:
        return (sentences[0] if sentences else []), []
    return [word for words in sentences[:-1] for word in words], sentences[-1]


def _grams(words: list[str], size: int) -> set[tuple[str, ...]]:
    return set(zip(*(words[at:] for at in range(size))))


class ItemIndex:
    """BM25 postings of test items, with the largest impact of each word in each block of items."""

    def __init__(self, items: list[tuple[int, str | None]]):
        """``items`` are (id, text); items without words are left out."""
        parts = [(number, *question_and_answer(text or "")) for number, text in items]
        parts = [one for one in parts if one[1]]
        self.ids = [one[0] for one in parts]
        self.questions, self.answers = [one[1] for one in parts], [one[2] for one in parts]
        sizes = [len(question) + len(answer) for _, question, answer in parts]
        self.segment = max(sizes, default=1)  # two segments hold any item that starts in the first
        found: dict[str, dict[int, int]] = defaultdict(dict)
        for at, (_, question, answer) in enumerate(parts):
            for word in question + answer:
                found[word][at] = found[word].get(at, 0) + 1
        own, mean = np.zeros(len(parts)), np.mean(sizes) if sizes else 1.0
        impacts = {}
        for word, counts in found.items():
            rarity = np.log(1 + (len(parts) - len(counts) + 0.5) / (len(counts) + 0.5))
            impacts[word] = {at: rarity * count * (K1 + 1) / (count + K1 * (1 - B + B * sizes[at] / mean))
                             for at, count in counts.items()}
            for at, impact in impacts[word].items():
                own[at] += impact
        self.words = {word: number for number, word in enumerate(impacts)}
        self.postings = [[(at, impact / own[at]) for at, impact in sorted(one.items())] for one in impacts.values()]
        self.maxima = []
        for one in self.postings:
            most: dict[int, float] = defaultdict(float)
            for at, impact in one:
                most[at // ITEM_BLOCK] = max(most[at // ITEM_BLOCK], impact)
            self.maxima.append(most)
        self.blocks = -(-len(parts) // ITEM_BLOCK)
        self.starts = np.cumsum([0, *map(len, self.maxima)])
        self.block = np.array([block for most in self.maxima for block in most], np.int64)
        self.most = np.array([impact for most in self.maxima for impact in most.values()])

    def leaks(self, text: str | None) -> list[tuple[int, float, float, float, int]]:
        """Items in ``text``: id, score, overlap of question and answer, and the passage's first word."""
        words = words_of(text or "")
        if not words or not self.ids:
            return []
        codes = np.fromiter(map(self.words.get, words, repeat(-1)), np.int64, len(words))
        best: dict[int, tuple] = {}
        step = self.segment
        for start in range(0, len(words), SLICE * step):
            part = codes[start:start + (SLICE + 1) * step]
            for segment in np.flatnonzero(self._bounds(part) >= LEAST_SCORE):
                first = start + int(segment) * step
                terms = set(codes[first:first + 2 * step].tolist()) - {-1}
                for at, score in self.search(terms):
                    passage = words[first:first + 2 * step]
                    question, answer = _overlap(self.questions[at], passage), _overlap(self.answers[at], passage)
                    if self._leaked(at, question, answer, passage) and (at not in best or score > best[at][1]):
                        best[at] = (self.ids[at], score, question, answer, first)
        return list(best.values())

    def _leaked(self, at: int, question: float, answer: float, passage: list[str]) -> bool:
        """Whether a passage with these overlaps holds enough of an item."""
        return (min(question, answer) >= LEAST_OVERLAP or question >= QUESTION_OVERLAP
                or _overlap(self.questions[at] + self.answers[at], passage) >= MOST_OVERLAP)

    def _bounds(self, codes: np.ndarray) -> np.ndarray:
        """For each segment, the highest score that an item could have in it and the next together."""
        segments = -(-len(codes) // self.segment)
        known = np.flatnonzero(codes >= 0)
        own = known // self.segment * len(self.words) + codes[known]
        pairs = np.unique(np.concatenate([own, own[known >= self.segment] - len(self.words)]))
        segment, word = np.divmod(pairs, max(1, len(self.words)))
        counts = self.starts[word + 1] - self.starts[word]
        places = np.repeat(self.starts[word] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        sums = np.bincount(np.repeat(segment, counts) * self.blocks + self.block[places], self.most[places],
                           segments * self.blocks).reshape(segments, self.blocks)
        return sums.max(axis=1)

    def search(self, terms: set[int], least: float = LEAST_SCORE) -> list[tuple[int, float]]:
        """All items that score at least ``least`` for a set of words, by block-max WAND."""
        cursors = [[self.postings[term][0][0], 0, term, max(self.maxima[term].values())] for term in terms]
        found = []
        while cursors:
            cursors.sort()
            bound, pivot = 0.0, None
            for place, cursor in enumerate(cursors):
                bound += cursor[3]
                if bound >= least:
                    pivot = cursor[0]
                    break
            if pivot is None:
                break
            while place + 1 < len(cursors) and cursors[place + 1][0] == pivot:
                place += 1
            block = pivot // ITEM_BLOCK
            if sum(self.maxima[cursor[2]].get(block, 0.0) for cursor in cursors[:place + 1]) < least:
                # No item up to the end of this block, or to the next cursor, can reach the threshold.
                target = (block + 1) * ITEM_BLOCK
                if place + 1 < len(cursors):
                    target = min(target, cursors[place + 1][0])
            elif cursors[0][0] == pivot:
                score = sum(self.postings[term][at][1] for _, at, term, _ in cursors[:place + 1])
                if score >= least:
                    found.append((pivot, score))
                target = pivot + 1
            else:
                target = pivot
            cursors = [cursor for cursor in cursors if self._advance(cursor, target)]
        return found

    def _advance(self, cursor: list, target: int) -> bool:
        """Move a cursor to the first posting from ``target`` on; false when there is none."""
        postings = self.postings[cursor[2]]
        while cursor[0] < target:
            cursor[1] += 1
            if cursor[1] == len(postings):
                return False
            cursor[0] = postings[cursor[1]][0]
        return True


def _overlap(wanted: list[str], passage: list[str]) -> float:
    """Share of the wanted words' runs of ``GRAM`` words, or of all if fewer, that stand in a passage."""
    size = min(GRAM, len(wanted))
    grams = _grams(wanted, size) if size else ()
    return len(grams & _grams(passage, size)) / len(grams) if grams else 1.0


def leaked_items(text: Column, items: DataFrame) -> Column:
    """Array of the test items found in a text column.

    ``items`` has ``item_id`` and ``text``; rows without an id or words are
    ignored.  Raises when there are more than ``MAX_ITEMS``.
    """
    rows = (items.where(F.col("item_id").isNotNull()).select("item_id", "text").distinct()
            .limit(MAX_ITEMS + 1).collect())
    if len(rows) > MAX_ITEMS:
        raise ValueError(f"more than {MAX_ITEMS} test items")
    index = items.sparkSession.sparkContext.broadcast(ItemIndex(sorted(map(tuple, rows), key=str)))

    def find(texts: pd.Series) -> pd.Series:
        names = ("item_id", "score", "question", "answer", "first_word")
        return pd.Series([[dict(zip(names, leak)) for leak in index.value.leaks(one)] for one in texts], dtype=object)

    return F.pandas_udf(find, LEAKS)(text)


def find_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document and test item found in it; texts without one give no row."""
    return (docs.select("doc_id", F.explode(leaked_items(F.col("text"), items)).alias("leak"))
            .select("doc_id", "leak.*"))


def drop_leaking(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The rows of ``docs`` in which no test item was found."""
    return docs.where(F.size(leaked_items(F.col("text"), items)) == 0)


def find_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Items of ``benchmark`` found in ``documents``."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
