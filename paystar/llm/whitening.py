"""Whitening of embeddings along their leading principal components.

The leading eigenvalues of the covariance are found by slicing its spectrum. How many
eigenvalues exceed a number is the number of positive pivots when that multiple of the
identity is subtracted and the result factored as L D Lᵀ. Halving intervals by these
counts isolates each eigenvalue; Rayleigh quotient iteration then converges to it, and
counts just beside the value found prove which number it has.

The covariance has one row and column for each dimension and is the only thing that
leaves the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paystar.llm import vectors
from paystar.llm.storage import stored

PIVOT_RATIO = (1 + 17 ** 0.5) / 8  # the least growth of the factors, by Bunch and Kaufman
ITERATIONS = 12


def count_above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``bound``."""
    rest = matrix - bound * np.eye(len(matrix))
    positive = 0

    def swap(i: int, j: int) -> None:
        rest[[i, j]] = rest[[j, i]]
        rest[:, [i, j]] = rest[:, [j, i]]

    while len(rest):
        size, first = 1, abs(rest[0, 0])
        if len(rest) > 1:
            row = int(np.argmax(np.abs(rest[1:, 0]))) + 1
            beside = abs(rest[row, 0])
            if first < PIVOT_RATIO * beside:
                largest = np.abs(np.delete(rest[row], row)).max()
                if first * largest < PIVOT_RATIO * beside ** 2:
                    if abs(rest[row, row]) >= PIVOT_RATIO * largest:
                        swap(0, row)
                    else:
                        swap(1, row)
                        size = 2
        pivot, column = rest[:size, :size], rest[size:, :size]
        if size == 2:
            positive += 1  # such a block has one eigenvalue of either sign
            rest = rest[2:, 2:] - column @ np.linalg.solve(pivot, column.T)
        else:
            positive += int(pivot[0, 0] > 0)
            rest = rest[1:, 1:] - (column @ column.T / pivot[0, 0] if pivot[0, 0] else 0)
    return positive


def _iterate(matrix: np.ndarray, shift: float, found: np.ndarray, error: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its vector, at right angles to those in ``found``."""
    identity = np.eye(len(matrix))
    vector = np.random.default_rng(len(found)).standard_normal(len(matrix))
    for step in range(ITERATIONS):
        try:
            vector = np.linalg.solve(matrix - shift * identity, vector)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last bit
            vector = np.linalg.solve(matrix - (shift + error) * identity, vector)
        for _ in range(2):
            vector = vector - found.T @ (found @ vector)
            vector /= np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if step > 1:  # the first steps keep the shift, to settle on the value next to it
            if np.linalg.norm(matrix @ vector - value * vector) <= error:
                break
            shift = value
    return value, vector


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance, falling, and their unit vectors as rows.

    Eigenvalues that are zero to working precision are left out.
    """
    largest = float(np.abs(matrix).sum(1).max(initial=0))
    error = largest * len(matrix) * np.finfo(float).eps
    values, found = [], np.zeros((0, len(matrix)))
    above = {largest + error: 0, error: count_above(matrix, error) if largest else 0}
    for number in range(1, min(count, above[error]) + 1):
        while True:
            low = max(bound for bound, n in above.items() if n >= number)
            high = min(bound for bound, n in above.items() if n < number)
            middle = (low + high) / 2
            if above[low] == number and above[high] == number - 1 or high - low <= 2 * error:
                value, vector = _iterate(matrix, middle, found, error)
                if high - low <= 2 * error or (count_above(matrix, value - 2 * error) >= number
                                               > count_above(matrix, value + 2 * error)):
                    break
            above[middle] = count_above(matrix, middle)
        values.append(value)
        found = np.vstack([found, vector])
    return np.array(values), found


@dataclass(frozen=True)
class Whitening:
    """``(n * x - sums) / n`` projected on ``components`` and divided by the square roots of
    ``eigenvalues`` has variance one along each component and no covariance. ``variance`` is
    that of all dimensions together; ``identity_error`` how far the covariance of the
    whitened vectors is from the identity at most."""
    n: int
    sums: np.ndarray
    variance: float
    eigenvalues: np.ndarray
    components: np.ndarray
    identity_error: float = 0.0

    def apply(self, rows: np.ndarray) -> np.ndarray:
        centred = (self.n * rows - self.sums) / self.n
        return centred @ self.components.T / np.sqrt(self.eigenvalues)


def _summed(whole: DataFrame, values: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of what ``values`` makes of a matrix of them (one flat array a task)."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = values(vectors.matrix_of(batch))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    found = (whole.select("vector").mapInArrow(add, f"place long, value {kind}")
             .groupBy("place").agg(F.sum("value").alias("value")).orderBy("place").toArrow())
    return found["value"].to_numpy()


def fit(whole: DataFrame, count: int = 4) -> Whitening | None:
    """Fit on the stored, distinct vectors of :func:`paystar.llm.vectors.whole_vectors`.

    Each scan returns sums alone. None if there are no vectors. Fewer than ``count``
    components are returned where the vectors vary in fewer directions.
    """
    sums = _summed(whole, lambda rows: np.append(rows.sum(0), len(rows)), "long")
    if not len(sums):
        return None
    n, sums = int(sums[-1]), sums[:-1]

    def products(rows: np.ndarray) -> np.ndarray:
        centred = (n * rows - sums) / n
        return (centred.T @ centred).ravel()

    covariance = _summed(whole, products, "double").reshape(len(sums), -1) / n
    covariance = (covariance + covariance.T) / 2
    fitted = Whitening(n, sums, float(np.trace(covariance)), *leading_components(covariance, count))
    if not len(fitted.eigenvalues):
        return fitted

    def whitened_products(rows: np.ndarray) -> np.ndarray:
        white = fitted.apply(rows)
        return (white.T @ white).ravel()

    white = _summed(whole, whitened_products, "double").reshape(len(fitted.eigenvalues), -1) / n
    error = float(np.abs(white - np.eye(len(white))).max())
    return Whitening(n, sums, fitted.variance, fitted.eigenvalues, fitted.components, error)


def whiten(spark: SparkSession, table: DataFrame, count: int = 4, scale: int = 256,
           id_column: str = "vec_id", vector_column: str = "embedding") -> tuple[DataFrame, Whitening | None]:
    """Every usable vector whitened along the ``count`` leading components, and the fit.

    Components x become floor(``scale`` * x). The fit counts equal vectors once. The rows
    are the id, ``deviation`` (the squared length of n * x - sums, exact while it fits a
    long) and ``whitened``, an array with one number for each component. Repeated rows and
    null ids are kept; see :func:`paystar.llm.vectors.whole_vectors` for rows left out. An
    empty table gives no rows and no fit; equal vectors alone have no components, so their
    arrays are empty.
    """
    whole = vectors.whole_vectors(table.select(id_column, vector_column), id_column, vector_column, scale)
    whole = stored(spark, whole, "whole-vectors")
    fitted = fit(stored(spark, whole.select("vector").distinct(), "distinct-vectors"), count)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if fitted and batch.num_rows:
                rows = vectors.matrix_of(batch)
                white = fitted.apply(rows)
                ends = np.arange(len(rows) + 1, dtype=np.int32) * white.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id"), pa.array(((fitted.n * rows - fitted.sums) ** 2).sum(1)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))],
                    [id_column, "deviation", "whitened"])

    return whole.mapInArrow(add, f"`{id_column}` long, deviation long, whitened array<double>"), fitted
