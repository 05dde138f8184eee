"""Whitening of embedding vectors by their leading principal components.

Vectors are rounded down to whole numbers (1/256 of a unit), and each distinct
one counts once in the fit. Spark adds up their sums and then the products of
the centred entries. The covariance matrix, whose size depends only on the
vectors' length, is made tridiagonal by Householder reflections; Sturm counts
bisect its leading eigenvalues, and inverse iteration finds their vectors. The
components are sent to all tasks, which project every vector on them.

Vectors that are null or hold null, NaN or infinite entries are left out.
Shorter vectors than the longest are read as if zeros followed. Components
without variance are left out, so equal vectors or an empty table have none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.session import new_run_dir

#: Whole steps in a unit of a vector's entries.
STEPS = 256


@dataclass(frozen=True)
class Whitening:
    """Fitted on ``count`` distinct vectors with the given ``sums`` of their entries.

    ``components`` has a column for each component, scaled to give unit
    variance; ``explained`` are the shares of the whole variance.
    ``identity_error`` is the largest deviation of the whitened vectors'
    covariance from the identity matrix.
    """

    count: int
    sums: tuple[int, ...]
    components: np.ndarray
    explained: tuple[float, ...]
    identity_error: float = 0.0

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return _centred(vectors, self.count, self.sums) @ self.components


def steps_column(vector: Column) -> Column:
    """``array<bigint>`` of a vector's entries in whole steps; null for a vector to leave out."""
    entries = F.transform(vector, lambda c: c.cast("double"))
    usable = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(usable, F.transform(entries, lambda c: F.floor(c * STEPS)))


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of whole numbers, filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy()
    if (sizes == width).all():
        return values.reshape(-1, width)
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = values
    return out


def _centred(vectors: np.ndarray, count: int, sums: tuple[int, ...]) -> np.ndarray:
    return vectors - np.array([s / count for s in sums])


def _exact(values: np.ndarray, limit: int) -> np.ndarray:
    """The numbers as Python's, which don't overflow, where 64 bits could."""
    return values if not values.size or max(-int(values.min()), int(values.max())) < limit else values.astype(object)


def _sums(vectors: DataFrame, width: int) -> tuple[int, ...]:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, object)
        for batch in batches:
            rows = _matrix(batch["x"], width)
            total += _exact(rows, 2**62 // max(1, len(rows))).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array([Decimal(int(t)) for t in total], pa.decimal128(38, 0))], ["place", "total"])

    added = vectors.mapInArrow(add, "place int, total decimal(38,0)").groupBy("place").agg(F.sum("total").alias("total"))
    return tuple(int(row["total"]) for row in added.orderBy("place").collect())


def _covariance(vectors: DataFrame, width: int, size: int, count: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Covariance of ``size`` centred features of all vectors; tasks' products are added up row by row."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            rows = centred(_matrix(batch["x"], width))
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(total), pa.list_(pa.float64()))], ["place", "products"])

    products = vectors.mapInArrow(multiply, "place int, products array<double>")
    added = products.groupBy("place").agg(F.array(*[F.sum(F.get("products", F.lit(j))) for j in range(size)]).alias("products"))
    return np.array([row["products"] for row in added.orderBy("place").collect()]).reshape(size, size) / count


def fit(vectors: DataFrame, vector: str, components: int = 4) -> Whitening:
    """Fit the leading components on the distinct vectors of a column."""
    spark = vectors.sparkSession
    folder = new_run_dir(spark, "whitening")
    vectors.select(steps_column(F.col(vector)).alias("x")).where("x is not null").distinct().write.parquet(folder)
    distinct = spark.read.parquet(folder)
    count, width = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("x")), F.lit(0))).first()
    if not count or not width:
        return Whitening(count, (0,) * width, np.zeros((width, 0)), ())
    sums = _sums(distinct, width)
    covariance = _covariance(distinct, width, width, count, lambda rows: _centred(rows, count, sums))
    if not covariance.any():
        return Whitening(count, sums, np.zeros((width, 0)), ())
    values, directions = leading_eigenpairs(covariance, min(components, width))
    some = values > width * np.finfo(float).eps * np.trace(covariance)
    values, directions = values[some], directions[:, some]
    model = Whitening(count, sums, directions / np.sqrt(values), tuple((values / np.trace(covariance)).tolist()))
    if not len(values):
        return model
    error = np.abs(_covariance(distinct, width, len(values), count, model.whiten) - np.eye(len(values))).max()
    return Whitening(count, sums, model.components, model.explained, float(error))


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of Q'AQ for a symmetric matrix A, and Q, by Householder reflections."""
    a, n = matrix.copy(), len(matrix)
    q = np.eye(n)
    for k in range(n - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size == 0:
            continue
        v /= size
        a[k + 1 :] -= 2 * np.outer(v, v @ a[k + 1 :])
        a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
        q[:, k + 1 :] -= 2 * np.outer(q[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), q


def _below(diagonal: np.ndarray, squares: np.ndarray, points: np.ndarray, least: float) -> np.ndarray:
    """Number of eigenvalues below each point: the negative terms of its Sturm sequence."""
    term, count = np.ones_like(points), np.zeros(len(points), int)
    for d, square in zip(diagonal, np.concatenate([[0.0], squares]), strict=True):
        term = d - points - square / term
        term = np.where(np.abs(term) < least, -least, term)
        count += term < 0
    return count


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues of a symmetric matrix, falling, and their unit vectors as columns.

    The matrix must hold an entry other than 0.
    """
    diagonal, beside, q = tridiagonal(matrix)
    n = len(diagonal)
    radius = np.abs(np.concatenate([beside, [0.0]])) + np.abs(np.concatenate([[0.0], beside]))
    scale = max(float((np.abs(diagonal) + radius).max()), np.finfo(float).tiny)
    low, high = np.full(count, -scale), np.full(count, scale * (1 + 1e-12))
    wanted = n - np.arange(count)  # so many eigenvalues lie at or below the one looked for
    while True:
        middle = (low + high) / 2
        if ((middle <= low) | (middle >= high)).all():
            break
        enough = _below(diagonal, beside**2, middle, scale * 1e-300 + np.finfo(float).tiny) >= wanted
        high, low = np.where(enough, middle, high), np.where(enough, low, middle)
    values = (low + high) / 2
    system = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    vectors = np.zeros((n, count))
    start = np.random.default_rng(0).standard_normal((n, count))
    for k in range(count):
        # Vectors of eigenvalues close to this one are kept out, or the iteration would find them again.
        close = vectors[:, :k][:, values[:k] - values[k] <= 1e-3 * scale]
        shifted = system - (values[k] + 8 * (k + 1) * np.finfo(float).eps * scale) * np.eye(n)
        v = start[:, k]
        for _ in range(5):
            v = np.linalg.solve(shifted, v)
            for _ in range(2):
                v = v - close @ (close.T @ v)
            v /= np.linalg.norm(v)
        vectors[:, k] = v
    return values, q @ vectors


def whiten(vectors: DataFrame, vector: str, model: Whitening) -> DataFrame:
    """The usable rows with the columns ``whitened``, an array with a number for
    each component, and ``deviation``, the squared distance of count * x from the
    sums of all vectors x in whole steps (null beyond 64 bits)."""
    shared = vectors.sparkSession.sparkContext.broadcast(model)  # bounded by the vectors' length
    width = len(model.sums)

    @F.arrow_udf("struct<whitened:array<double>,deviation:long>")
    def project(rows: pa.Array) -> pa.Array:
        fitted = shared.value
        x = _matrix(rows, width)
        sums = np.array(fitted.sums, object)
        limit = int((2**62 // max(1, width)) ** 0.5) // 2
        small = not x.size or max(map(abs, [int(x.min()) * fitted.count, int(x.max()) * fitted.count, *fitted.sums])) < limit
        apart = x * fitted.count - sums.astype(np.int64) if small else x.astype(object) * fitted.count - sums
        deviation = [d if d < 2**63 else None for d in (apart * apart).sum(axis=1).tolist()]
        whitened = fitted.whiten(x) if width else np.zeros((len(x), 0))
        return pa.StructArray.from_arrays([pa.array(list(whitened), pa.list_(pa.float64())), pa.array(deviation, pa.int64())], ["whitened", "deviation"])

    found = project.asNondeterministic()(steps_column(F.col(vector)))
    usable = vectors.where(steps_column(F.col(vector)).isNotNull())
    return usable.withColumn("_found", found).withColumns({"whitened": F.col("_found.whitened"), "deviation": F.col("_found.deviation")}).drop("_found")
