"""Embeddings whitened by their leading principal components.

The components come from Chebyshev-filtered subspace iteration. One pass over the vectors multiplies a
small block of directions by the covariance matrix, which is never built. A polynomial of such products
damps the part of the spectrum that is not wanted; the block is then made orthogonal (QR) and turned to
the best directions within it (Rayleigh-Ritz), until the leading ones are eigenvectors to rounding error.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pathlens.sources.store import checkpointed
from pathlens.sources.tables import table_path

#: Relative size of a residual that certifies an eigenvector.
PRECISION = 1e-13


class Spectrum(NamedTuple):
    """Leading eigenvectors (columns) of a covariance matrix, their eigenvalues, and its trace."""

    vectors: np.ndarray
    values: np.ndarray
    trace: float


def _integers(vector: Column, scale: int) -> Column:
    """``floor(scale * c)`` of every entry; NULL for a vector that is NULL or has an unusable entry."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(F.lit(float(scale)) * c.cast("double"))))


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _sums(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows and sum per dimension of one task's vectors."""
    n, total = 0, np.zeros(size, np.int64)
    for batch in batches:
        n += batch.num_rows
        total += _matrix(batch.column(0), size).sum(axis=0)
    yield pa.record_batch([np.arange(size, dtype=np.int32), np.full(size, n), total], names=["dim", "n", "total"])


def _products(mean: np.ndarray, block: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's share of XᵀX times ``block`` and, as the last column, of the diagonal of XᵀX; X is centred."""
    total = np.zeros((len(mean), block.shape[1] + 1))
    for batch in batches:
        x = _matrix(batch.column(0), len(mean)) - mean
        total[:, :-1] += x.T @ (x @ block)
        total[:, -1] += np.einsum("ij,ij->j", x, x)
    names = [f"c{k}" for k in range(total.shape[1])]
    yield pa.record_batch([np.arange(len(mean), dtype=np.int32), *total.T.copy()], names=["dim", *names])


def _covariance_product(fit: DataFrame, n: int, mean: np.ndarray, block: np.ndarray) -> tuple[np.ndarray, float]:
    """The covariance matrix times ``block``, and its trace, in one pass. The driver gets one row per dimension."""
    names = [f"c{k}" for k in range(block.shape[1] + 1)]
    parts = fit.mapInArrow(partial(_products, mean, block), ", ".join(["dim int", *(f"{c} double" for c in names)]))
    rows = parts.groupBy("dim").agg(*(F.sum(c).alias(c) for c in names)).toArrow().sort_by("dim")
    out = np.column_stack([rows.column(c).to_numpy() for c in names]) / n
    return out[:, :-1], float(out[:, -1].sum())


def leading_spectrum(
    product: Callable[[np.ndarray], tuple[np.ndarray, float]],
    size: int, count: int, block: int = 32, degree: int = 8, max_passes: int = 1000,
) -> Spectrum:
    """The ``count`` leading eigenpairs of a positive matrix known only by its products.

    ``product`` takes a matrix of ``size`` rows and returns the product and the trace. A polynomial of
    ``degree`` products is applied between two Rayleigh-Ritz steps on ``block`` directions.
    """
    rng = np.random.default_rng(0)
    q = np.linalg.qr(rng.standard_normal((size, min(size, block))))[0]
    low, passes = 0.0, 0
    while passes < max_passes:
        vq, trace = product(q)
        passes += 1
        values, turn = np.linalg.eigh((q.T @ vq + vq.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, vq = q @ turn, vq @ turn
        count = min(count, len(values))
        residuals = np.linalg.norm(vq[:, :count] - q[:, :count] * values[:count], axis=0)
        if residuals.max() <= PRECISION * max(values[0], trace / size):
            return Spectrum(q[:, :count], values[:count], trace)
        # On [low, high] the Chebyshev polynomial stays within 1; above, it grows with its degree.
        high = max(values[-1], low + 1e-6 * values[0])
        centre, radius = (high + low) / 2, (high - low) / 2
        before, now = q, (vq - centre * q) / radius
        path = [(q[:, -1], vq[:, -1])]
        for _ in range(degree - 1):
            ahead = product(now)[0]
            passes += 1
            path.append((now[:, -1], ahead[:, -1]))
            before, now = now, 2 * (ahead - centre * now) / radius - before
            size_now = np.linalg.norm(now, axis=0)
            before, now = before / size_now, now / size_now
        low = max(low, _lower_edge(path))
        q = np.linalg.qr(now)[0]
    raise RuntimeError(f"no certified components within {max_passes} passes")


def _lower_edge(path: list[tuple[np.ndarray, np.ndarray]]) -> float:
    """A little less than the least eigenvalue seen along one direction's products.

    Only the speed depends on it: a polynomial that starts at the true lower edge grows much faster above.
    """
    steps, products = (np.column_stack(x) for x in zip(*path))
    length = np.linalg.norm(steps, axis=0)
    u, s, vt = np.linalg.svd(steps / length, full_matrices=False)
    kept = s > 1e-6 * s[0]
    basis = u[:, kept]
    moved = (products / length) @ (vt[kept].T / s[kept])
    least = np.linalg.eigvalsh((basis.T @ moved + moved.T @ basis) / 2)[0]
    return 0.95 * max(least, 0.0)


def _whiten(
    n: int, sums: np.ndarray, found: Spectrum, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Each vector's row per component."""
    directions, count = found.vectors / np.sqrt(found.values), len(found.values)
    for batch in batches:
        x = _matrix(batch.column(1), len(sums))
        apart = n * x - sums
        rough = (apart.astype(float) ** 2).sum(axis=1)
        deviation = pa.array((apart * apart).sum(axis=1), mask=rough >= 2.0**63)
        each = np.repeat(np.arange(len(x)), count)
        yield pa.record_batch([
            batch.column(0).take(pa.array(each)), np.tile(np.arange(1, count + 1, dtype=np.int32), len(x)),
            deviation.take(pa.array(each)), ((x - sums / n) @ directions).ravel(),
            np.tile(found.values / found.trace, len(x)),
        ], names=["id", "component", "deviation", "whitened", "explained"])


def whiten(
    rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", count: int = 4, scale: int = 256
) -> DataFrame:
    """``rows`` projected on the ``count`` leading components of their vectors, each with unit variance.

    An entry c counts as the integer floor(``scale`` * c). Mean and covariance are those of the distinct
    integer vectors, so copies carry no weight. Columns, one row per vector and component: ``id_col``,
    ``component`` (from 1, by falling variance), ``n`` (distinct vectors), ``deviation`` (squared distance
    of n times the vector from the sum of all, NULL beyond a long), ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error`` (how far the covariance of ``whitened`` is
    from the identity matrix).

    Left out are vectors that are NULL, empty or hold a NULL, NaN or infinite entry, and those whose length
    is not the commonest one (of equally common ones the largest). Components without variance are left out
    too, so a table without two different vectors gives an empty result. Other columns are not read.
    """
    spark = rows.sparkSession
    vectors = rows.select(F.col(id_col).alias("id"), _integers(F.col(vector_col), scale).alias("x"))
    id_type = vectors.schema["id"].dataType.simpleString()
    names = [id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"]
    kinds = [id_type, "int", "long", "long", "double", "double", "double"]
    lengths = vectors.where("size(x) > 0").groupBy(F.size("x").alias("size")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("size")).first()
    nothing = spark.createDataFrame([], ", ".join(f"`{a}` {b}" for a, b in zip(names, kinds)))
    if common is None:
        return nothing
    size = common["size"]
    vectors = vectors.where(F.size("x") == size)
    fit = checkpointed(vectors.select("x").distinct())
    parts = fit.mapInArrow(partial(_sums, size), "dim int, n long, total long")
    total = parts.groupBy("dim").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).toArrow().sort_by("dim")
    n, sums = total.column("n")[0].as_py(), total.column("total").to_numpy()
    product = partial(_covariance_product, fit, n, sums / n)
    found = leading_spectrum(product, size, count)
    some = found.values > 1e-12 * max(found.trace, 1e-300)
    if not some.any():
        return nothing
    found = Spectrum(found.vectors[:, some], found.values[some], found.trace)
    directions = found.vectors / np.sqrt(found.values)
    error = np.abs(directions.T @ product(directions)[0] - np.eye(len(found.values))).max()
    out = vectors.mapInArrow(
        partial(_whiten, n, sums, found),
        f"id {id_type}, component int, deviation long, whitened double, explained double",
    )
    return out.select(
        F.col("id").alias(id_col), "component", F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        "explained", F.lit(float(error)).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings on their four leading components."""
    return whiten(spark.read.parquet(table_path(source_dir, "embeddings")))
