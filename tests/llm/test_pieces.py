"""Sampled segmentations against all segmentations of short texts."""

import os
import tracemalloc
from collections import Counter
from itertools import permutations

import numpy as np
import pytest

from payerlake.llm import pieces

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the piece model")


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary(pieces.default_model())


def all_segmentations(lattice, place=0):
    """Every way from a place to the end of its unit, as steps."""
    for step in range(lattice.steps[place], lattice.steps[place + 1]):
        if lattice.end[step] < 0:
            yield (step,)
        else:
            for rest in all_segmentations(lattice, lattice.end[step]):
                yield (step, *rest)


def test_every_piece_can_be_sampled(vocabulary):
    texts = [vocabulary.bytes[i].decode() for i in range(vocabulary.size)
             if vocabulary.bytes[i] and i not in vocabulary.byte_ids]
    parts = vocabulary.parts(texts)
    assert all(len(units) == 1 for units in parts)
    lattice = pieces.Lattice([units[0] for units in parts], vocabulary)
    whole = np.flatnonzero((lattice.end < 0) & np.isin(lattice.start, lattice.first))
    assert sorted(vocabulary.bytes[i].decode() for i in lattice.piece[whole] if i < vocabulary.size) == sorted(texts)


def test_pairs_are_drawn_without_replacement(vocabulary):
    lattice = pieces.Lattice([" the"], vocabulary)
    odds = {way: float(np.exp(lattice.log[list(way)].sum())) for way in all_segmentations(lattice)}
    assert sum(odds.values()) == pytest.approx(1)
    runs = 20_000
    samples = pieces.sample_segmentations(lattice, [np.array([0])] * runs, 2, list(range(runs)))
    drawn = Counter(tuple(tuple(steps.tolist()) for steps, _, _ in found) for found in samples)
    for first, second in permutations(odds, 2):
        expected = odds[first] * odds[second] / (1 - odds[first])
        assert drawn[first, second] / runs == pytest.approx(expected, abs=0.015)
    # Each sample weighted by 1 / inclusion stands for its share of all segmentations.
    for way, chance in odds.items():
        if chance > 0.02:
            weights = [np.exp(log) / inclusion for found in samples for steps, log, inclusion in found
                       if tuple(steps.tolist()) == way]
            assert sum(weights) / runs == pytest.approx(chance, rel=0.1)


def test_few_segmentations_are_all_returned(vocabulary):
    lattice = pieces.Lattice([" th"], vocabulary)
    ways = set(all_segmentations(lattice))
    found, = pieces.sample_segmentations(lattice, [np.array([0])], len(ways) + 3, [5])
    assert {tuple(steps.tolist()) for steps, _, _ in found} == ways
    assert all(inclusion == 1 for _, _, inclusion in found)


def test_samples_do_not_depend_on_the_block(vocabulary):
    rows = [(n, f"Text number {n} in some block, {'a' * n}{'-' * 3 * n}") for n in range(40)]
    together = pieces.encode_block(rows, vocabulary, 3)
    alone = [pieces.encode_block([row], vocabulary, 3) for row in rows]
    assert [list(ids) for ids in together["ids"]] == [list(ids) for one in alone for ids in one["ids"]]
    long = pieces.encode_block([(1, "ab" * 20_000 + " " * 5000)], vocabulary, 2)
    assert [vocabulary.decode(ids) for ids in long["ids"]] == ["ab" * 20_000 + " " * 5000] * 2


def test_memory_of_texts_without_repeated_words(vocabulary):
    # made-up words of random letters
    letters = np.random.default_rng(1).integers(97, 123, (150_000, 7), dtype=np.uint8)
    words = [bytes(word).decode() for word in letters]
    rows = [(at, " ".join(words[at:at + 500])) for at in range(0, len(words), 500)]
    tracemalloc.start()
    encoded = sum(len(pieces.encode_block(block, vocabulary, 2)) for block in pieces._blocks(rows))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert encoded == 2 * len(rows)
    assert peak < 150_000_000
