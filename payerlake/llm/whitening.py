"""Embedding whitening: vectors projected on the main components of their covariance, each at variance 1.

The covariance is summed in Spark, in whole numbers and over each different
vector once.  Its largest eigenvalues and their vectors are then found by
contour integration (the FEAST method): shifted complex systems, solved at
points around an interval of eigenvalues, project a random subspace onto that
interval, and Rayleigh-Ritz takes the components out of it.  How many there
must be is known beforehand from the inertia of the shifted covariance, so
none can be missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payerlake.llm.work import written
from payerlake.sources.tables import read_table

STEPS_PER_UNIT = 64  # entries are rounded down to this part of 1
LARGEST = float(1 << 40)  # entries from here on are taken as not finite

NODES = 8  # points on the upper half of each contour
IN_ONE_INTERVAL = 32  # eigenvalues above which an interval is halved
EXACT = 2.0 ** 53  # whole numbers below this are exact as double


class Components(NamedTuple):
    """Unit eigenvectors (columns) by falling eigenvalue, each eigenvalue's share of all, and the fitted vectors' sums."""

    vectors: np.ndarray
    values: np.ndarray
    explained: np.ndarray
    identity_error: float
    n: int
    sums: np.ndarray


def steps(embedding: str) -> Column:
    """The vector's entries in whole steps; null when it is null, empty or holds an entry that is not finite."""
    usable = (F.size(embedding) > 0) & F.forall(embedding, lambda c: F.coalesce(F.abs(c) < LARGEST, F.lit(False)))
    return F.when(usable, F.transform(embedding, lambda c: F.floor(c.cast("double") * STEPS_PER_UNIT)))


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the products of all pairs of entries, by vector size; entry 0 is a constant 1."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        lengths = batch["x"].value_lengths().to_numpy(zero_copy_only=False)
        for size in map(int, np.unique(lengths)):
            rows = _matrix(batch["x"].filter(pa.array(lengths == size)))
            rows = np.hstack([np.ones((len(rows), 1), np.int64), rows])
            exact = float(np.abs(rows).max()) ** 2 * len(rows) < EXACT
            rows = rows.astype(np.float64 if exact else object)
            product = rows.T @ rows
            totals[size] = totals.get(size, 0) + (product.astype(np.int64) if exact else product).astype(object)
    for size, total in totals.items():
        first, second = np.triu_indices(size + 1)
        yield pa.record_batch([pa.array(np.full(first.size, size), pa.int32()), pa.array(first, pa.int32()),
                               pa.array(second, pa.int32()),
                               pa.array([Decimal(int(v)) for v in total[first, second]], pa.decimal128(38, 0))],
                              ["size", "i", "j", "total"])


def values_above(matrix: np.ndarray, shift: float) -> int:
    """Number of eigenvalues above ``shift``: the positive pivots of the shifted matrix (its inertia).

    Pivots are picked as the largest entry left, as single diagonal entries or
    as blocks of two, which always have one positive and one negative value.
    """
    rest = matrix - shift * np.eye(len(matrix))
    above = 0
    while len(rest):
        i, j = np.unravel_index(np.argmax(np.abs(rest)), rest.shape)
        k = int(np.argmax(np.abs(np.diag(rest))))
        if rest[i, j] == 0:
            break
        pivot = [k] if abs(rest[k, k]) >= 0.64 * abs(rest[i, j]) else [i, j]
        above += 1 if len(pivot) == 2 else int(rest[k, k] > 0)
        others = np.setdiff1d(np.arange(len(rest)), pivot)
        side = rest[np.ix_(others, pivot)]
        rest = rest[np.ix_(others, others)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
        rest = (rest + rest.T) / 2
    return above


def components_between(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high`` and their unit vectors, by contour integration."""
    size = len(matrix)
    angles, weights = np.polynomial.legendre.leggauss(NODES)
    turns = np.exp(0.5j * np.pi * (angles + 1))
    middle, radius = (low + high) / 2, (high - low) / 2
    shifted = [(middle + radius * turn) * np.eye(size) - matrix for turn in turns]
    basis = np.random.default_rng(0).standard_normal((size, min(size, 2 * count + 8)))
    best, scale = np.inf, max(abs(low), abs(high))
    for _ in range(60):
        projected = sum(weight * radius * (turn * np.linalg.solve(system, basis)).real
                        for weight, turn, system in zip(weights, turns, shifted)) / 2
        basis, _ = np.linalg.qr(projected)
        values, inner = np.linalg.eigh(basis.T @ matrix @ basis)
        basis = basis @ inner
        inside = np.flatnonzero((values > low) & (values <= high))
        found = basis[:, inside]
        error = np.linalg.norm(matrix @ found - found * values[inside]) / scale if len(inside) == count else np.inf
        # Rounding ends the gain in precision; only then are the vectors as exact as they can be.
        if error < 1e-12 and error >= best / 2:
            return values[inside], found
        best = min(best, error)
    raise ArithmeticError(f"{count} eigenvalues lie between {low} and {high}, but {len(inside)} were found")


def largest_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``count`` largest eigenvalues of a covariance, falling, and their unit vectors.

    Eigenvalues that are 0 but for rounding are left out.
    """
    high = float(np.abs(matrix).sum(axis=1).max()) * 1.01
    low = high * len(matrix) * 1e-14
    count = min(count, values_above(matrix, low)) if high > 0 else 0
    if not count:
        return np.zeros(0), np.zeros((len(matrix), 0))
    # A bound with ``count`` eigenvalues above it; equal ones at the bound are all taken in.
    out = high
    while values_above(matrix, low) > count and out - low > 1e-10 * high:
        middle = (low + out) / 2
        low, out = (middle, out) if values_above(matrix, middle) >= count else (low, middle)
    found = []
    intervals = [(low, high)]
    while intervals:
        start, stop = intervals.pop()
        inside = values_above(matrix, start) - values_above(matrix, stop)
        if inside > IN_ONE_INTERVAL and stop - start > 1e-6 * high:
            intervals += [(start, (start + stop) / 2), ((start + stop) / 2, stop)]
        elif inside:
            found.append(components_between(matrix, start, stop, inside))
    values, vectors = np.concatenate([v for v, _ in found]), np.hstack([v for _, v in found])
    order = np.argsort(-values, kind="stable")[:count]
    vectors = vectors[:, order]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))])
    return values[order], vectors * signs


def fit_components(vectors: DataFrame, count: int) -> Components | None:
    """Components of the different vectors in column ``x`` (whole numbers); None without any.

    When sizes differ, the vectors of the commonest size count.
    """
    products = vectors.select("x").where("x is not null").distinct().mapInArrow(
        _products, "size int, i int, j int, total decimal(38,0)")
    sums = written(products.groupBy("size", "i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total")), "products")
    commonest = sums.where("i = 0 and j = 0").orderBy(F.desc("total"), "size").first()
    if commonest is None:
        return None
    size, n = commonest["size"], int(commonest["total"])
    total = np.zeros((size + 1, size + 1), object)
    for row in sums.where(F.col("size") == size).collect():
        total[row["i"], row["j"]] = total[row["j"], row["i"]] = int(row["total"])
    # The whole numbers n * sum(x*y) - sum(x) * sum(y) are n² times the centred covariance, without any rounding.
    scaled = n * total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:])
    covariance = np.array([[value / (n * n) for value in row] for row in scaled], float)
    values, found = largest_components(covariance, count)
    white = found / np.sqrt(values)
    error = float(np.abs(white.T @ covariance @ white - np.eye(len(values))).max(initial=0))
    return Components(found, values, values / max(np.trace(covariance), 1e-300), error, n, total[0, 1:])


def _whiten(batches: Iterable[pa.RecordBatch], fitted: Components) -> Iterator[pa.RecordBatch]:
    white = fitted.vectors / np.sqrt(fitted.values)
    mean = np.array([value / fitted.n for value in fitted.sums], float)
    most = max(map(abs, fitted.sums))
    for batch in batches:
        rows = _matrix(batch["x"])
        largest = fitted.n * int(np.abs(rows).max(initial=0)) + most
        exact = largest ** 2 * rows.shape[1] < 1 << 63
        apart = (rows if exact else rows.astype(object)) * fitted.n - (fitted.sums.astype(np.int64) if exact else fitted.sums)
        deviation = [int(v) if v < 1 << 63 else None for v in (apart * apart).sum(axis=1)]
        projected = (rows - mean) @ white
        whitened = pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * white.shape[1], projected.ravel())
        yield pa.record_batch([batch["vec_id"], pa.array(deviation, pa.int64()), whitened],
                              ["vec_id", "deviation", "whitened"])


def whiten(embeddings: DataFrame, count: int = 16) -> DataFrame:
    """Each vector of ``embeddings`` (``vec_id``, ``embedding``) on up to ``count`` components, one row per component.

    Entries are first rounded down to steps of 1/64.  The components are those
    of the covariance of all different vectors, numbered from 1.  ``n`` is the
    number of these vectors, ``deviation`` the sum of squares of n times the
    vector's distance from their mean (null beyond 64 bits), ``whitened`` the
    vector's place on the component, ``explained`` the component's share of
    all variance, and ``identity_error`` how far the covariance of the
    whitened vectors is from the identity.

    Vectors that are null, empty, of another size than most, or hold null or
    non-finite entries have no rows.  Repeated rows have rows of their own.
    Directions without any variance are no components, so a table of equal
    vectors gives no rows, like an empty one.  Other columns are ignored.
    """
    schema = f"vec_id {embeddings.schema['vec_id'].dataType.simpleString()}, deviation long, whitened array<double>"
    vectors = embeddings.select("vec_id", steps("embedding").alias("x"))
    fitted = fit_components(vectors, count)
    if fitted is None or not fitted.values.size:
        rows = embeddings.sparkSession.createDataFrame([], schema)
        fitted = Components(np.zeros((0, 0)), np.zeros(0), np.zeros(1), 0.0, 0, np.zeros(0))
    else:
        rows = vectors.where(F.size("x") == len(fitted.sums)).mapInArrow(lambda batches: _whiten(batches, fitted), schema)
    return (rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"), "deviation",
                    "whitened", F.get(F.array(*map(F.lit, fitted.explained.tolist())), "at").alias("explained"),
                    F.lit(fitted.identity_error).alias("identity_error")))


def whiten_job(spark: SparkSession, folder: str) -> DataFrame:
    """The table ``embeddings`` whitened on 16 components."""
    return whiten(read_table(spark, folder, "embeddings"))
