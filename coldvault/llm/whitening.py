"""Whitening of embeddings along their principal components.

The covariance is summed up by the executors in whole numbers, without rounding.
Its eigenvectors are found in float32 first and then corrected by the iteration of
Ogita and Aishima: matrix products in higher precision measure how far the vectors
are from being orthonormal and from diagonalising the covariance, and each round
squares the remaining error.  Eigenvalues too close to be told apart by that step
form clusters; the covariance is projected on each cluster and solved anew there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldvault.llm.nearest import integers
from coldvault.llm.tables import read_table, staged

# Tasks that add up the partial sums of all others, and rows that reach the driver for one matrix.
ADDERS = 16
ROUNDS = 12
High = np.longdouble


def _summed(rows: DataFrame, width: int, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of ``of``, which maps vectors to ``width`` whole numbers.

    Each task adds up its own rows, a few tasks add up those sums, and one row of
    ``width`` numbers from each of them reaches the driver.
    """
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _row(sum((of(_matrix(b.column(0))) for b in batches if len(b)), np.zeros(width, np.int64)))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _row(sum((_matrix(b.column(0)).sum(0) for b in batches if len(b)), np.zeros(width, np.int64)))

    parts = rows.select("v").mapInArrow(each, "v array<long>").repartition(ADDERS).mapInArrow(add, "v array<long>")
    return np.sum([r["v"] for r in parts.collect()], 0, dtype=np.int64)


def _matrix(vectors: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _row(numbers: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"v": pa.array([numbers], pa.list_(pa.int64()))})


def _gram(z: np.ndarray) -> np.ndarray:
    """Z'Z in whole numbers; doubles hold it exactly up to 2**53 and multiply much faster."""
    if float(np.abs(z).max(initial=0)) ** 2 * len(z) < 2**53:
        z = z.astype(float)
    return (z.T @ z).astype(np.int64)


def covariance(rows: DataFrame, n: int, sums: np.ndarray) -> np.ndarray:
    """The covariance of ``v`` with divisor ``n``, in higher precision.

    Vectors are centred at the whole number nearest to each mean before they are
    multiplied, so the products stay small and their sums exact.
    """
    middle = np.array([round(int(s) / n) for s in sums], np.int64)
    d = len(sums)
    squares = _summed(rows, d * d, lambda v: _gram(v - middle).ravel()).reshape(d, d)
    rest = (sums - n * middle).astype(High) / n
    return squares.astype(High) / n - np.outer(rest, rest)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` in higher precision, from products of doubles that are exact.

    Both factors are cut into slices of so few bits that no sum of their
    products is rounded.
    """
    bits = (52 - int(np.ceil(np.log2(max(a.shape[1], 2))))) // 2

    def slices(m: np.ndarray, axis: int) -> list[np.ndarray]:
        peak = np.maximum(np.abs(m).max(axis, keepdims=True), np.finfo(float).tiny).astype(float)
        scale = np.exp2(np.ceil(np.log2(peak))).astype(High)
        out = []
        for i in range(1, 5):
            step = scale * High(2.0) ** (-bits * i)
            part = np.round(m / step) * step
            out.append(part.astype(float))
            m = m - part
        return out

    left, right = slices(a, 1), slices(b, 0)
    pairs = [(i, j) for i in range(4) for j in range(4 - i)]
    return sum((left[i] @ right[j]).astype(High) for i, j in reversed(pairs))


def _clusters(values: np.ndarray, gap: float) -> list[np.ndarray]:
    """Runs of at least two eigenvalues, each within ``gap`` of the next one."""
    order = np.argsort(values)
    runs = np.split(order, np.flatnonzero(np.diff(values[order]) > gap) + 1)
    return [run for run in runs if len(run) > 1]


def principal_axes(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix in falling order, and unit eigenvectors as columns, to double precision."""
    d = len(matrix)
    size = np.abs(matrix).max(initial=0)
    if not size:
        return np.zeros(d), np.eye(d)
    a = matrix.astype(High) / size
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(High)
    one = np.eye(d)
    error = np.inf
    for _ in range(ROUNDS):
        loose = one - _product(x.T, x)
        turned = _product(x.T, _product(a, x))
        values = np.diag(turned) / (1 - np.diag(loose))
        off = turned - np.diag(values)
        gap = 2 * float(np.linalg.norm(off.astype(float)) + np.linalg.norm(loose.astype(float)))
        for run in _clusters(values, gap):
            # Shifted by their mean, close eigenvalues differ by much again.
            inner = turned[np.ix_(run, run)] + values[run].mean() * (loose[np.ix_(run, run)] - np.eye(len(run)))
            inner = (inner + inner.T) / 2
            peak = np.abs(inner).max()
            if peak > 1e-25:
                x[:, run] = _product(x[:, run], np.linalg.eigh((inner / peak).astype(float))[1].astype(High))
        if len(_clusters(values, gap)):
            loose = one - _product(x.T, x)
            turned = _product(x.T, _product(a, x))
            values = np.diag(turned) / (1 - np.diag(loose))
        apart = values[None, :] - values[:, None]
        # Equal eigenvalues have no preferred axes; their vectors only need to be orthonormal.
        told = np.abs(apart) > 1e-22
        step = np.where(told, (turned + values[None, :] * loose) / np.where(told, apart, 1), loose / 2)
        step[np.diag_indices(d)] = np.diag(loose) / 2
        # A step above one half cannot come from a small error: such a pair is still a cluster.
        step = np.where(np.abs(step) > 0.5, loose / 2, step)
        x = x + _product(x, step)
        last, error = error, float(np.abs(step).max())
        if error < 1e-18 or (error < 1e-15 and error >= last / 4):
            break
    # Rounding turns the axes of nearly equal eigenvalues by more than a small step; this makes them orthonormal again.
    for _ in range(ROUNDS):
        loose = one - _product(x.T, x)
        x = x + _product(x, loose / 2)
        if np.abs(loose).max() < 1e-15:
            break
    order = np.argsort(-values, kind="stable")
    return (values[order] * size).astype(float), x[:, order].astype(float)


def whiten(rows: DataFrame, components: int = 8) -> DataFrame:
    """Each vector's coordinates on the leading principal components, scaled to unit variance.

    ``rows`` has ``vec_id`` and ``v`` (whole numbers of one length).  Every row is
    part of the fit and of the result, repeated rows and ids as often as they are
    stored; other columns are left out, as are rows whose ``v`` is null, holds a null
    or has another length than most.  Components without variance have no coordinate and
    are not returned; an empty table gives an empty result.

    Returns per row and component ``vec_id``, ``component`` (from 1, by falling
    variance), ``n`` (vectors in the fit), ``deviation`` (sum over dimensions of
    the square of n times the distance from the mean, exact), ``whitened``,
    ``explained`` (share of the total variance) and ``identity_error`` (largest
    entry by which the covariance of ``whitened`` differs from the identity).
    """
    spark = rows.sparkSession
    schema = "vec_id long, deviation long, whitened array<double>"
    whole = F.coalesce(F.forall("v", lambda x: x.isNotNull()), F.lit(False))
    rows = rows.where(whole & (F.size("v") > 0)).select(F.col("vec_id").cast("long"), "v")
    lengths = rows.groupBy(F.size("v").alias("d")).count().orderBy(F.desc("count"), "d").limit(1).collect()
    d = lengths[0]["d"] if lengths else 0
    n = lengths[0]["count"] if lengths else 0
    rows = rows.where(F.size("v") == d)
    axes, values, total = np.zeros((d, 0)), np.zeros(0), 1.0
    sums = np.zeros(d, np.int64)
    if d:
        sums = _summed(rows, d, lambda v: v.sum(0))
        matrix = covariance(rows, n, sums)
        total = float(np.trace(matrix))
        values, axes = principal_axes(matrix)
        kept = np.flatnonzero(values > 1e-14 * total)[:components]
        values, axes = values[kept], axes[:, kept]
    scaled = axes / np.sqrt(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                far = n * _matrix(b.column("v")) - sums
                yield pa.RecordBatch.from_pydict({
                    "vec_id": b.column("vec_id"), "deviation": pa.array((far**2).sum(1)),
                    "whitened": pa.array(list(far / n @ scaled), pa.list_(pa.float64()))})

    if not len(values):
        return spark.createDataFrame([], _RESULT)
    projected = staged(rows.mapInArrow(project, schema), "whitened")
    spread = [
        F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - float(i == j))
        for i in range(len(values)) for j in range(i + 1)
    ]
    error = projected.agg(F.array_max(F.array(*spread))).first()[0]
    share = F.lit([float(v) / total for v in values])
    return projected.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(share, F.col("at") + 1).alias("explained"), F.lit(float(error)).alias("identity_error"))


_RESULT = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")


def whitened_embeddings(spark: SparkSession, folder: str, components: int = 8, scale: int = 1024, offset: int = 100_000) -> DataFrame:
    """The leading principal coordinates of every embedding, from components taken as whole numbers."""
    rows = integers(read_table(spark, folder, "embeddings"), scale)
    return whiten(rows.withColumn("v", F.transform("v", lambda x: x + offset)), components)
