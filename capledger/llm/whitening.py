"""Embedding whitening: rotate and scale vectors so that their leading components are uncorrelated with variance one.

The covariance is summed up in the tasks that hold the vectors; only one
matrix of the vectors' dimension reaches the driver. There it is reduced to
three diagonals by Householder reflections, its leading eigenvalues are
found by bisection with Sturm counts, and their vectors by inverse iteration.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
#: A component whose eigenvalue is below this share of the largest is rounding noise and can't be scaled to one.
LEAST_SHARE = 1e-11
#: Entries beyond this many steps of 1/64 are taken as this many, so that sums stay within a long.
MOST_STEPS = float(1 << 40)
#: Eigenvalues closer than this share of the largest need their vectors kept orthogonal.
CLUSTER_SHARE = 1e-3


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal ``a``, off-diagonal ``b`` and orthogonal ``q`` with ``q.T @ matrix @ q`` having only those diagonals."""
    t = matrix.astype(float).copy()
    d = len(t)
    q = np.eye(d)
    for k in range(d - 2):
        v = t[k + 1:, k].copy()
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        t[k + 1:, k:] -= 2 * np.outer(v, v @ t[k + 1:, k:])
        t[k:, k + 1:] -= 2 * np.outer(t[k:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(t).copy(), np.diag(t, -1).copy(), q


def leading_eigenvalues(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues in falling order, by bisection on how many lie below a value."""
    radius = np.r_[np.abs(b), 0] + np.r_[0, np.abs(b)]
    tiny = np.finfo(float).tiny ** 0.5
    wanted = len(a) - np.arange(count)  # the eigenvalue of this rank, counted from below
    low = np.full(count, (a - radius).min())
    high = np.full(count, (a + radius).max())
    squares = np.r_[0, b ** 2]
    for _ in range(60):  # until the range is narrower than rounding errors of the matrix
        middle = low + (high - low) / 2
        below, pivot = np.zeros(count, int), np.ones(count)
        for diagonal, square in zip(a, squares, strict=True):
            pivot = diagonal - middle - square / pivot
            pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
            below += pivot < 0
        low, high = np.where(below < wanted, middle, low), np.where(below < wanted, high, middle)
    return low + (high - low) / 2


def _solved(a: np.ndarray, b: np.ndarray, shifts: np.ndarray, right: np.ndarray, least: float) -> np.ndarray:
    """Solutions of ``(T - shift) x = right`` for all shifts at once (one column each), by elimination with row swaps."""
    d, k = right.shape
    x = right.copy()
    first, second, third = (np.zeros((d, k)) for _ in range(3))  # the diagonal and two above it after elimination
    here, above = a[0] - shifts, np.full(k, b[0] if d > 1 else 0.0)
    for i in range(d - 1):
        under, next_here = np.full(k, b[i]), a[i + 1] - shifts
        next_above = np.full(k, b[i + 1] if i + 2 < d else 0.0)
        swap = np.abs(under) > np.abs(here)
        first[i] = np.where(swap, under, here)
        second[i] = np.where(swap, next_here, above)
        third[i] = np.where(swap, next_above, 0)
        first[i] = np.where(np.abs(first[i]) < least, least, first[i])
        factor = np.where(swap, here, under) / first[i]
        x[i], x[i + 1] = np.where(swap, x[i + 1], x[i]), np.where(swap, x[i], x[i + 1])
        x[i + 1] -= factor * x[i]
        here = np.where(swap, above, next_here) - factor * second[i]
        above = np.where(swap, 0, next_above) - factor * third[i]
    first[d - 1] = np.where(np.abs(here) < least, least, here)
    for i in range(d - 1, -1, -1):
        if i + 1 < d:
            x[i] -= second[i] * x[i + 1]
        if i + 2 < d:
            x[i] -= third[i] * x[i + 2]
        x[i] /= first[i]
    return x


def eigenvectors(a: np.ndarray, b: np.ndarray, values: np.ndarray, steps: int = 5) -> np.ndarray:
    """Unit eigenvectors as columns, by inverse iteration; those of close eigenvalues are kept orthogonal."""
    scale = max(np.abs(a).max(), np.abs(b).max(initial=0.0))
    least = np.finfo(float).eps * scale
    # Each vector starts elsewhere, so that those of equal eigenvalues span all of their space.
    x = np.random.default_rng(0).standard_normal((len(a), len(values)))
    near = values[:, None] - values < CLUSTER_SHARE * scale
    for _ in range(steps):
        x = _solved(a, b, values, x / np.linalg.norm(x, axis=0), least)
        x /= np.linalg.norm(x, axis=0)
        for i in range(len(values)):
            others = x[:, :i][:, near[:i, i]]
            for _ in range(2):
                x[:, i] -= others @ (others.T @ x[:, i])
                x[:, i] /= np.linalg.norm(x[:, i])
    return x


def principal_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues in falling order and their unit vectors as columns; noise is left out."""
    a, b, q = tridiagonal(covariance)
    values = leading_eigenvalues(a, b, min(count, len(a)))
    values = values[values > LEAST_SHARE * max(values[0], 0)]
    return (values, q @ eigenvectors(a, b, values)) if len(values) else (values, np.zeros((len(a), 0)))


def _matrix(column: pa.Array, dimension: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)


def _second_moment(vectors: DataFrame, dimension: int, project: Callable[[np.ndarray], np.ndarray], n: int) -> np.ndarray:
    """The mean of ``y.T @ y`` over all rows ``y`` of the projected vectors, summed within tasks and then row by row."""
    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            y = project(_matrix(batch.column("x"), dimension))
            total = total + y.T @ y
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))],
                                             ["i", "products"])

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, products in zip(batch.column("i").to_pylist(), batch.column("products"), strict=True):
                sums[i] = sums.get(i, 0) + products.values.to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tolist() for s in sums.values()], pa.list_(pa.float64()))],
                                         ["i", "products"])

    schema = "i int, products array<double>"
    rows = vectors.select("x").mapInArrow(partial, schema).repartition("i").mapInArrow(added, schema).collect()
    return np.array([r["products"] for r in sorted(rows, key=lambda r: r["i"])]) / n


def whitened(embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
             components: int = COMPONENTS) -> DataFrame:
    """One row for each vector and leading component.

    Entries are taken in steps of 1/64, as the integers ``floor(64 * entry) +
    1000000``. Returns the id, ``component`` (from 1, by falling variance),
    ``n`` (vectors in all), ``deviation`` (the sum of ``(n * x - sum)**2`` over
    the dimensions, exact; null where a long can't hold it), ``whitened``,
    ``explained`` (the component's share of the whole variance) and
    ``identity_error`` (how far the covariance of the result is from the
    identity, at most).

    Vectors that are null or hold null or non-finite entries are left out, and
    so are those with another length than most have (the longer one, if two
    are as frequent). Components without variance have no rows, so copies of
    a single vector, and an empty table, give an empty result. Repeated rows
    count as often as they stand there. Other columns are left out.
    """
    finite = F.forall(vector_col, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    x = F.transform(vector_col, lambda c: F.floor(
        F.greatest(F.least(c.cast("double") * 64, F.lit(MOST_STEPS)), F.lit(-MOST_STEPS))).cast("long") + 1000000)
    vectors = embeddings.where(F.col(vector_col).isNotNull() & F.coalesce(finite, F.lit(False))).select(
        F.col(id_col).alias("id"), x.alias("x"))
    kind = vectors.schema["id"].dataType.simpleString()
    schema = (f"`{id_col}` {kind}, component int, n long, deviation long, whitened double, explained double, "
              "identity_error double")
    usual = vectors.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if usual is None or usual["d"] == 0:
        return embeddings.sparkSession.createDataFrame([], schema)
    d, n = usual["d"], usual["count"]
    vectors = vectors.where(F.size("x") == d)

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(d, np.int64)
        for batch in batches:
            total += _matrix(batch.column("x"), d).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(range(d), pa.int32()), pa.array(total)], ["i", "total"])

    sums = vectors.select("x").mapInArrow(summed, "i int, total long").groupBy("i").agg(F.sum("total").alias("total")).collect()
    total = np.array([r["total"] for r in sorted(sums, key=lambda r: r["i"])])
    whole, rest = total // n, total % n

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - rest / n

    covariance = _second_moment(vectors, d, centred, n)
    values, axes = principal_components(covariance, components)
    k = len(values)
    if not k:
        return embeddings.sparkSession.createDataFrame([], schema)
    scaled = axes / np.sqrt(values)
    error = float(np.abs(_second_moment(vectors, d, lambda x: centred(x) @ scaled, n) - np.eye(k)).max())
    explained = values / np.trace(covariance)

    def rotate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), d)
            apart = n * (x - whole) - rest
            held = ((n * centred(x)) ** 2).sum(1) < 2.0 ** 63 * 0.999
            rows = np.repeat(np.arange(len(x)), k)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows)), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(rows), n, np.int64)), pa.array((apart ** 2).sum(1)[rows], mask=~held[rows]),
                 pa.array((centred(x) @ scaled).ravel()), pa.array(np.tile(explained, len(x))),
                 pa.array(np.full(len(rows), error))],
                [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(rotate, schema)
