"""Whitened embeddings: leading eigenvectors of the covariance by spectrum slicing.

The number of positive pivots in the LDLᵀ factors of ``V - s I`` is the number of
eigenvalues of ``V`` over ``s``. Bisection with these counts isolates each leading
eigenvalue. Rayleigh quotient iteration then converges to its eigenvector, and the
counts around the value found certify its number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from galeforce.llm.common import map_arrow, stored
from galeforce.llm.vectors import as_matrix, usable_vectors

#: Components become whole numbers: ``floor(STEPS * c) + SHIFT``.
STEPS = 64
SHIFT = 1_000_000
#: Components from this size on can't become whole numbers safely.
LARGEST = 1e12
#: Sums of squares that surely fit a long.
SAFE = 9e18


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and squared off-diagonal of a tridiagonal matrix with the same eigenvalues."""
    a = matrix.copy()
    for k in range(len(a) - 2):
        mirror = a[k + 1:, k].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        size = np.linalg.norm(mirror)
        if size:
            mirror /= size
            a[k + 1:, k:] -= 2 * np.outer(mirror, mirror @ a[k + 1:, k:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ mirror, mirror)
    return a.diagonal().copy(), a.diagonal(1) ** 2


def count_above(diagonal: np.ndarray, squares: np.ndarray, shift: float, tiny: float) -> int:
    """Eigenvalues over ``shift``: the positive pivots of the LDLᵀ factors of the shifted matrix."""
    positive, pivot = 0, 1.0
    for own, beside in zip((diagonal - shift).tolist(), [0.0, *squares.tolist()]):
        pivot = own - beside / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        positive += pivot > 0
    return positive


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues over rounding error, falling, and their unit vectors as rows.

    Vectors of equal eigenvalues are any orthonormal basis.
    """
    d = len(matrix)
    scale = float(np.abs(matrix).sum(1).max()) if d else 0.0
    values, found = np.zeros(0), np.zeros((0, d))
    if not scale:
        return values, found
    close = 4 * d * np.finfo(float).eps * scale
    diagonal, squares = tridiagonal(matrix)
    rng = np.random.default_rng(7)

    def above(shift: float) -> int:
        return count_above(diagonal, squares, shift, np.finfo(float).tiny * 1e30 + close * 1e-6)

    for number in range(1, min(most, d, above(close)) + 1):
        low, high = 0.0, 1.01 * scale
        while True:
            isolated = above(low) == number and above(high) == number - 1
            if isolated or high - low < close:
                value, vector = rayleigh_iteration(matrix, (low + high) / 2, found, close, rng)
                if above(value - close) >= number > above(value + close) or high - low < close / 1000:
                    break
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) >= number else (low, middle)
        values, found = np.append(values, value), np.vstack([found, vector])
    return values, found


def rayleigh_iteration(matrix: np.ndarray, shift: float, found: np.ndarray, close: float,
                       rng: np.random.Generator) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its unit vector, orthogonal to those in ``found``."""
    vector = rng.normal(size=len(matrix))
    for step in range(40):
        try:
            vector = np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            shift += close / 100
            continue
        for _ in range(2):
            vector -= found.T @ (found @ vector)
            vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if step > 3 and np.linalg.norm(matrix @ vector - value * vector) < close / 4:
            break
        if step > 1:  # the first steps draw the vector to the middle of the interval
            shift = value
    return value, vector


class Whitening(NamedTuple):
    """Count and sums of the fitted rows, eigenvalues, their vectors, and the covariance's trace."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray
    trace: float

    def scaled(self, x: np.ndarray) -> np.ndarray:
        """``n * x`` less the sums: the distance from the mean in whole numbers, n times as large."""
        return self.n * x - self.sums

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.scaled(x) / self.n @ self.vectors.T / np.sqrt(self.values)


def products(rows: DataFrame, prepare: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Sum over all rows of the outer product of each prepared row with itself.

    Each task sends one triangle of sums, and Spark adds them up.
    """
    upper = np.triu_indices(width)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            if batch.num_rows:
                ready = prepare(as_matrix(batch.column(0)))
                total += ready.T @ ready
        yield pa.RecordBatch.from_arrays([*(pa.array(x.astype(np.int32)) for x in upper), pa.array(total[upper])],
                                         names=["i", "j", "value"])

    cells = map_arrow(rows, multiply, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value")).toArrow()
    i, j, value = (column.to_numpy() for column in cells.columns)
    out = np.zeros((width, width))
    out[i, j] = out[j, i] = value
    return out


def fit_whitening(grid: DataFrame, most: int) -> Whitening | None:
    """Fit to the distinct rows of ``grid``, one column of whole-number vectors; None without rows."""
    sums = grid.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.count("x").alias("n"), F.sum("x").alias("s"))
    rows = sums.orderBy("at").collect()  # one for each dimension
    if not rows:
        return None
    start = Whitening(rows[0].n, np.array([r.s for r in rows], np.int64), np.ones(1), np.zeros((1, len(rows))), 0.0)
    covariance = products(grid, lambda x: start.scaled(x) / start.n, len(rows)) / start.n
    return start._replace(trace=float(covariance.trace()), **dict(zip(("values", "vectors"), leading_eigenpairs(covariance, most))))


def squared_lengths(scaled: np.ndarray) -> list[int | None]:
    """Exact sums of squares; None where one exceeds a long."""
    rough = (scaled.astype(float) ** 2).sum(1)
    if not len(rough) or rough.max() < SAFE:
        return (scaled ** 2).sum(1).tolist()
    exact = [sum(int(x) ** 2 for x in row) for row in scaled]
    return [x if x < 1 << 63 else None for x in exact]


def whitened_vectors(table: DataFrame, components: int = 16, column: str = "embedding") -> DataFrame:
    """Project every vector on the leading components, each scaled to variance 1.

    ``table`` has ``vec_id`` and the vectors. Their components are first rounded
    down to multiples of 1/64, as ``floor(64 c) + 1,000,000``. The model is fitted
    to the distinct vectors, so that copies have no weight. Rows without a usable
    vector are left out, repeated rows are projected each. There are fewer
    components where the covariance has a lower rank, and no rows if all vectors
    are equal.

    Returns for each row and component: ``vec_id``, ``component`` (from 1),
    ``n`` (fitted vectors), ``deviation`` (squared distance from the mean times
    n squared, exact; NULL beyond a long), ``whitened``, ``explained`` (the
    component's share of the variance) and ``identity_error`` (how far the
    covariance of the whitened vectors is from the identity).
    """
    vectors = usable_vectors(table, column, LARGEST)
    grid = vectors.select("vec_id", F.transform("vector", lambda c: F.floor(STEPS * c) + SHIFT).alias("x"))
    fitted = stored(grid.select("x").distinct(), "distinct-vectors")
    model = fit_whitening(fitted, components)
    k = len(model.values) if model else 0
    error = float(np.abs(products(fitted, model.whiten, k) / model.n - np.eye(k)).max()) if k else 0.0

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not k or not batch.num_rows:
                continue
            x, rows = as_matrix(batch.column(1)), batch.num_rows
            row = np.repeat(np.arange(rows), k)
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(pa.array(row)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows)),
                pa.array(np.full(rows * k, model.n)), pa.array(squared_lengths(model.scaled(x)), pa.int64()).take(pa.array(row)),
                pa.array(model.whiten(x).ravel()), pa.array(np.tile(model.values / model.trace, rows)),
                pa.array(np.full(rows * k, error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return map_arrow(grid, project, "vec_id long, component int, n long, deviation long, whitened double, "
                                    "explained double, identity_error double")
