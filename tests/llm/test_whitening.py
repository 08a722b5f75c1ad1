"""Whitening against plain linear algebra on vectors made up for the tests."""

import math

import numpy as np
import pytest

from payerlake.llm import whitening


@pytest.mark.parametrize("values", [
    [9.0, 5, 4, 3, 2, 1, 0.5, 0.1],
    [7.0, 7, 7, 3, 3, 3, 3, 1e-3],
    [1e9, 1e3, 1, 1e-2, 0, 0, 0, 0],
    list(np.linspace(1, 2, 90)),
])
def test_components_match_a_full_decomposition(values):
    random = np.random.default_rng(len(values))
    turn, _ = np.linalg.qr(random.standard_normal((len(values), len(values))))
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    for shift in (0.3, 2.5, 6.0):
        assert whitening.values_above(matrix, shift) == sum(v > shift for v in values)
    for count in (1, 4, 50):
        found, vectors = whitening.largest_components(matrix, count)
        expected = np.array(sorted((v for v in values if v > 1e-4), reverse=True)[:count])
        assert len(found) >= len(expected) and np.allclose(found[:len(expected)], expected, rtol=1e-6, atol=1e-12 * max(values))
        assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-9)
        assert np.linalg.norm(matrix @ vectors - vectors * found) < 1e-11 * max(values)


def brute_force(vectors):
    """Fit list, covariance and deviations of the vectors that count, in numpy and whole numbers."""
    used = {key: [math.floor(64 * c) + 1_000_000 for c in vector] for key, vector in vectors}
    fit = np.array(sorted({tuple(x) for x in used.values()}), float)
    centred = fit - fit.mean(axis=0)
    n, sums = len(fit), [sum(map(int, column)) for column in fit.T]
    deviation = {key: sum((n * v - s) ** 2 for v, s in zip(x, sums)) for key, x in used.items()}
    return used, fit.mean(axis=0), centred.T @ centred / n, n, deviation


def test_whitened_vectors(spark):
    random = np.random.default_rng(3)
    base = (random.standard_normal((200, 5)) * [3, 2, 1, .5, .2]).tolist()
    good = [(key, vector) for key, vector in enumerate(base + base[:20])] + [(900, base[0])]
    bad = [(901, None), (902, [1.0, None, 1.0, 1.0, 1.0]), (903, [math.nan] * 5), (904, [math.inf] * 5), (905, []),
           (906, [1.0, 2.0])]
    table = spark.createDataFrame([(*row, 1.0) for row in good + bad], "vec_id long, embedding array<double>, x double")
    rows = whitening.whiten(table, 3).collect()
    used, mean, covariance, n, deviation = brute_force(good)
    values, vectors = np.linalg.eigh(covariance)
    assert len(rows) == 3 * len(good) and {r["n"] for r in rows} == {n}
    signs = {}
    for row in rows:
        place = -row["component"]
        expected = (np.array(used[row["vec_id"]]) - mean) @ vectors[:, place] / math.sqrt(values[place])
        sign = signs.setdefault(place, 1 if expected * row["whitened"] > 0 else -1)
        assert row["whitened"] == pytest.approx(sign * expected, abs=1e-9)
        assert row["deviation"] == deviation[row["vec_id"]]
        assert row["explained"] == pytest.approx(values[place] / np.trace(covariance))
        assert row["identity_error"] < 1e-9


def test_sums_stay_exact_for_large_entries(spark):
    vectors = [(1, [1e9, 3.0]), (2, [-1e9, 5.5]), (3, [7e8, 1.0])]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    _, _, covariance, n, deviation = brute_force(vectors)
    fitted = whitening.fit_components(table.select(whitening.steps("embedding").alias("x")), 2)
    assert fitted.n == n and fitted.values[0] == pytest.approx(np.linalg.eigvalsh(covariance)[-1])
    found = {r["vec_id"]: r["deviation"] for r in whitening.whiten(table).collect()}
    assert found == {key: value if value < 1 << 63 else None for key, value in deviation.items()}


def test_vectors_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")
    for table in (same, same.limit(0)):
        assert whitening.whiten(table).collect() == []
