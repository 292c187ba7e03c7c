"""Whitening of vectors: centred, turned to their principal components and scaled to unit variance.

Spark sums over the vectors (each task hands on one small matrix); the matrix itself has the size of a vector squared,
however many there are, and is taken apart on the driver:

1. *Householder* reflections make the covariance tridiagonal.
2. *Sturm counts* tell how many eigenvalues lie below a number; bisection by them finds the leading ones.
3. *Inverse iteration* gives their vectors. Eigenvalues close together would give the same one, so the vectors of such a
   cluster are kept orthogonal in every step.

The components then go to all tasks, which project their vectors without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEPS = 5  # of inverse iteration; each multiplies the accuracy by many digits
CLUSTER = 1e-3  # eigenvalues closer than this part of the largest are kept apart
LEAST = 1e-11  # variance, as a part of the largest, below which a component is rounding noise


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of ``Q.T @ matrix @ Q`` for a symmetric matrix, and the reflections that make up Q:
    row k is the unit vector of the k-th."""
    a, n = matrix.astype(float), len(matrix)
    reflections = np.zeros((max(n - 2, 0), n))
    for k in range(n - 2):
        v = reflections[k]
        v[k + 1 :] = a[k + 1 :, k]
        v[k + 1] += np.copysign(np.linalg.norm(v), v[k + 1])
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v /= length
        w = a @ v
        w -= (v @ w) * v
        a -= 2 * (np.outer(v, w) + np.outer(w, v))
    return np.diag(a).copy(), np.diag(a, 1).copy(), reflections


def count_below(diagonal: np.ndarray, off: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Number of eigenvalues of a tridiagonal matrix below each ``x``: the negative pivots of the matrix less x (Sturm)."""
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    count, pivot = np.zeros(len(x), int), np.ones(len(x))
    for d, b in zip(diagonal, np.r_[0.0, off]):
        pivot = d - x - b * b / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        count += pivot < 0
    return count


def leading_eigenvalues(diagonal: np.ndarray, off: np.ndarray, count: int) -> np.ndarray:
    """The largest ``count`` eigenvalues of a tridiagonal matrix, falling, by bisection."""
    n = len(diagonal)
    reach = np.abs(np.r_[0.0, off]) + np.abs(np.r_[off, 0.0])
    low, high = np.full(count, (diagonal - reach).min()), np.full(count, (diagonal + reach).max())
    wanted = n - 1 - np.arange(count)  # eigenvalues below the one that is sought
    high += np.abs(high) * 1e-15
    while True:
        middle = (low + high) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        above = count_below(diagonal, off, middle) > wanted
        low, high = np.where(above, low, middle), np.where(above, middle, high)


def solve_shifted(diagonal: np.ndarray, off: np.ndarray, shifts: np.ndarray, right: np.ndarray, tiny: float) -> np.ndarray:
    """Solutions of (matrix - shift) x = right for each shift and row of ``right``, by elimination with row exchanges.
    A pivot of zero, as an exact eigenvalue gives, counts as ``tiny``."""
    n, x = len(diagonal), right.copy()
    main, upper, third = (np.zeros((n, len(shifts))) for _ in range(3))
    here, after, beyond = diagonal[0] - shifts, np.full(len(shifts), off[0] if n > 1 else 0.0), np.zeros(len(shifts))
    for i in range(n - 1):
        below, next_main = off[i], diagonal[i + 1] - shifts
        next_after = np.full(len(shifts), off[i + 1] if i + 2 < n else 0.0)
        swap = np.abs(here) < abs(below)
        main[i] = np.where(swap, below, np.where(here == 0, tiny, here))
        upper[i], third[i] = np.where(swap, next_main, after), np.where(swap, next_after, beyond)
        factor = np.where(swap, here, below) / main[i]
        top, bottom = np.where(swap, x[:, i + 1], x[:, i]), np.where(swap, x[:, i], x[:, i + 1])
        x[:, i], x[:, i + 1] = top, bottom - factor * top
        here = np.where(swap, after, next_main) - factor * upper[i]
        after = np.where(swap, beyond, next_after) - factor * third[i]
        beyond = np.zeros(len(shifts))
    main[n - 1] = np.where(np.abs(here) < tiny, tiny, here)
    for i in range(n - 1, -1, -1):
        x[:, i] = (x[:, i] - (upper[i] * x[:, i + 1] if i + 1 < n else 0) - (third[i] * x[:, i + 2] if i + 2 < n else 0)) / main[i]
    return x


def tridiagonal_vectors(diagonal: np.ndarray, off: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors of a tridiagonal matrix for its eigenvalues ``values`` (falling), one a row."""
    scale = max(np.abs(diagonal).max(), np.abs(off).max(initial=0.0)) or 1.0
    x = np.random.default_rng(0).standard_normal((len(values), len(diagonal)))
    first = np.zeros(len(values), int)  # of each one's cluster
    for k in range(1, len(values)):
        first[k] = first[k - 1] if values[k - 1] - values[k] <= CLUSTER * scale else k
    for _ in range(STEPS):
        x = solve_shifted(diagonal, off, values, x, scale * np.finfo(float).eps)
        x /= np.abs(x).max(axis=1, keepdims=True)
        for k, start in enumerate(first):
            for _ in range(3):  # later passes take away what the rounding of the first one left
                x[k] -= (x[start:k] @ x[k]) @ x[start:k]
                x[k] /= np.linalg.norm(x[k])
    return x


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``count`` eigenvalues of a symmetric matrix, falling, and their unit vectors, one a row, each with its
    largest entry positive."""
    diagonal, off, reflections = tridiagonal(matrix)
    values = leading_eigenvalues(diagonal, off, min(count, len(matrix)))
    vectors = tridiagonal_vectors(diagonal, off, values)
    for v in reflections[::-1]:
        vectors -= 2 * np.outer(vectors @ v, v)
    largest = np.take_along_axis(vectors, np.abs(vectors).argmax(axis=1)[:, None], axis=1)
    return values, vectors * np.sign(largest)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _summed(rows: DataFrame, shape: tuple[int, ...], of: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """Sum over all vectors of what ``of`` makes of a batch of them; each task sends on one array of ``shape``."""
    width, kind = shape[-1], "long" if len(shape) == 1 else "double"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for b in batches:
            if b.num_rows:
                total = total + of(b.column(0))
        if not isinstance(total, int):
            lines = np.atleast_2d(total)
            yield pa.RecordBatch.from_arrays([pa.array(range(len(lines)), pa.int32()), pa.array(lines.tolist())], names=["line", "parts"])

    parts = rows.mapInArrow(run, f"line int, parts array<{kind}>").select("line", F.posexplode("parts").alias("at", "part"))
    result = np.zeros(shape, np.int64 if kind == "long" else float)
    sums = parts.groupBy("line", "at").agg(F.sum("part").alias("part")).toArrow().to_pydict()
    result.reshape(-1, width)[sums["line"], sums["at"]] = sums["part"]
    return result


@dataclass
class Whitening:
    """What whitens a vector: the number and sums of the vectors it was fitted to, the components and their variances."""

    count: int
    sums: np.ndarray
    trace: float = 0.0
    variances: np.ndarray = None
    components: np.ndarray = None

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """Vectors less the mean. Whole parts are taken away as integers, so that large entries lose no digits."""
        whole = self.sums // self.count
        return (vectors - whole).astype(float) - (self.sums - whole * self.count) / self.count

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return self.centred(vectors) @ (self.components / np.sqrt(self.variances)[:, None]).T

    def deviations(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum over dimensions of (count * entry - sum) ** 2, exact, and whether that is too large for a long."""
        whole = self.sums // self.count
        apart = (vectors - whole) * self.count - (self.sums - whole * self.count)  # exact, or known to be too large
        rough = ((self.centred(vectors) * self.count) ** 2).sum(axis=1)
        return (apart**2).sum(axis=1), rough >= 2.0**63 * (1 - 1e-9)


def fit(rows: DataFrame, size: int, count: int) -> Whitening:
    """The whitening to the leading ``count`` components of ``rows``, one column of vectors of ``size`` longs.

    Components without variance, as all are for one vector only, are left out.
    """
    totals = _summed(rows, (size + 1,), lambda c: np.r_[len(c), _matrix(c, size).sum(axis=0)])
    model = Whitening(int(totals[0]), totals[1:])
    if not model.count:
        return model
    spread = _summed(rows, (size, size), lambda c: (lambda z: z.T @ z)(model.centred(_matrix(c, size)))) / model.count
    values, vectors = leading_components((spread + spread.T) / 2, count)
    real = values > max(LEAST * values[0], 0.0)
    model.trace, model.variances, model.components = float(np.trace(spread)), values[real], vectors[real]
    return model


def identity_error(rows: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, in its worst entry."""
    size, count = len(model.sums), len(model.variances)
    white = lambda c: model.project(_matrix(c, size))
    mean = _summed(rows, (1, count), lambda c: white(c).sum(axis=0)[None])[0] / model.count
    spread = _summed(rows, (count, count), lambda c: (lambda z: z.T @ z)(white(c) - mean)) / model.count
    return float(np.abs(spread - np.eye(count)).max())


def usable(vector: str):
    """Whether a vector is there and has only finite numbers."""
    return F.col(vector).isNotNull() & F.forall(F.col(vector), lambda c: c.isNotNull() & ~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")))


def whiten(vectors: DataFrame, vector_col: str, id_col: str, count: int = 32) -> DataFrame:
    """One row per vector and component: the id, ``component`` (from 1, the largest variance first), ``n`` (vectors
    fitted), ``deviation``, ``whitened``, ``explained`` (the component's part of all variance) and ``identity_error``.

    ``vector_col`` holds arrays of longs, such as fixed-point numbers: their sums are exact, and so is ``deviation``,
    the sum over dimensions of (n * entry - sum) ** 2; it is null where it exceeds a long. Null vectors and vectors with
    null entries are left out; so are those of another length than most. There are fewer components than ``count``
    where the vectors vary in fewer directions, and no rows where they don't vary. Repeated rows count and come back
    repeated. Other columns are not read.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).filter(F.col("vector").isNotNull() & F.forall("vector", lambda c: c.isNotNull()))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = usual["size"] if usual else 0
    rows = rows.filter(F.size("vector") == size)
    kind = rows.schema["id"].dataType.simpleString()
    result = f"{id_col} {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    model = fit(rows.select("vector"), size, count) if size else Whitening(0, np.zeros(0))
    found = 0 if model.components is None else len(model.components)
    if not found:
        return vectors.sparkSession.createDataFrame([], result)
    error = identity_error(rows.select("vector"), model)
    sent = vectors.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            model, x = sent.value, _matrix(b.column(1), size)
            deviation, too_large = model.deviations(x)
            of = np.repeat(np.arange(len(x)), found)
            yield pa.RecordBatch.from_arrays(
                [
                    b.column(0).take(pa.array(of)),
                    pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(of), model.count)),
                    pa.array(deviation[of], mask=too_large[of]),
                    pa.array(model.project(x).ravel()),
                    pa.array(np.tile(model.variances / model.trace, len(x))),
                    pa.array(np.full(len(of), error)),
                ],
                names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return rows.mapInArrow(run, result)
