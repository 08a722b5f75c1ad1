"""Collocations against a brute-force count on texts made up for the tests."""

import re
from collections import Counter

import numpy as np
import pytest

from payerlake.llm import collocations


def brute_force(rows, least=10, covered=50, best=2000):
    """The contract of ``find_collocations``, counted in plain dictionaries."""
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts.setdefault(lang, Counter()).update(
                    tuple(words[at:at + size]) for at in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        kept = []
        longer = [p for p in f if len(p) == 3 and f[p] >= least]
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least:
                continue
            if len(phrase) == 2 and any(phrase in (p[:2], p[1:]) and 100 * f[p] >= covered * a for p in longer):
                continue
            score, k = min((1_000_000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase)))
            kept.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:best], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(found)


def made_up_rows():
    random = np.random.default_rng(4)
    words = np.array(["new", "York", "city", "the", "of", "é", "x\x00y", "A", "ab-c", " "])
    rows = [(lang, " ".join(random.choice(words, 60, p=[.2, .2, .1, .1, .1, .1, .05, .05, .05, .05])))
            for lang in ("en", "de", None, "") for _ in range(30)]
    rows += [("en", "a\tb. a b,a  b\r\na b!" * 9), ("en", "a a a a " * 20), ("en", None), ("fr", ""), ("fr", ". ,\n"),
             ("fr", "only few words")]
    return rows + rows[:5]


@pytest.mark.parametrize("limits", [{}, {"MAX_COUNTED": 40, "MAX_MERGED": 60, "SHARD_BYTES": 500}])
def test_collocations_match_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(collocations, name, value)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*row, 1) for row in rows], "lang string, text string, count int").repartition(3)
    for options in ({}, {"least": 2, "best": 7}):
        found = collocations.find_collocations(docs, **options)
        assert sorted(map(tuple, found.collect())) == brute_force(rows, **options)


def test_blocks_of_a_long_text_hold_the_same_pieces():
    text = b"One two, three. four\tfive six seven eight\n nine;" * 5
    whole, = collocations.word_blocks(text)
    blocks = list(collocations.word_blocks(text, 12))
    assert len(blocks) > 5
    assert [w for block in blocks for w in block if w != b"\n"] == [w for w in whole if w != b"\n"]
    assert all(block[-2:] == [b"\n", b"\n"] for block in blocks)


def test_no_collocations_without_texts(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert collocations.find_collocations(empty).count() == 0
    assert collocations.find_collocations(spark.createDataFrame([(None, None)], empty.schema)).count() == 0


def test_scores_of_very_large_counts_are_exact(spark):
    a, left, right = 123_456_789_012_345, 987_654_321_098_765, 123_456_789_012_347
    row = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    assert row.select(collocations._score(row.a, row.l, row.r)).first()[0] == 1_000_000 * a * a // (left * right)
