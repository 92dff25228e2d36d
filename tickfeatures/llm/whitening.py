"""Whitening of embeddings: uncorrelated components of equal variance.

Entries are first put on a grid of whole numbers, so that counts and sums over
any number of rows are exact and come out the same in whatever order tasks
finish.  Spark sums the vectors, then the products of the centred vectors; what
reaches the driver is one matrix of the vectors' dimension.

Its principal components come from spectral divide and conquer.  The polar
factor of the covariance minus a shift has the eigenvalue 1 for components with
more variance than the shift and -1 for the others, which gives a projector on
each of the two invariant subspaces; these are split in turn until one component
is left.  The polar factor is found by a dynamically weighted Halley iteration
that uses only QR decompositions (QDWH).  The components then travel to all tasks,
which project their rows.

Vectors that are null, that have a null or non-finite entry or one beyond
2**40, or that differ in length from most others, are left out.  Components
without variance are left out too, so fewer vectors than dimensions give fewer
components, and equal vectors or an empty table an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32
STEPS = 64
ORIGIN = 0
LARGEST = 2.0**40


class Whitening(NamedTuple):
    """A fitted whitening: ``near`` is the mean rounded to the grid and ``rest`` the sum of what vectors exceed it by."""

    count: int
    near: np.ndarray
    rest: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a symmetric matrix, by the QDWH iteration."""
    size = len(a)
    x = a / np.linalg.norm(a)
    least = np.finfo(float).eps  # a lower bound of the singular values; a smaller one is not resolved
    for _ in range(20):
        square = least**2
        root = (4 * (1 - square) / square**2) ** (1 / 3)
        wide = np.sqrt(1 + root)
        p = wide + np.sqrt(max(0.0, 8 - 4 * root + 8 * (2 - square) / (square * wide))) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(size)]))[0]
        following = q / r * x + (p - q / r) / np.sqrt(r) * basis[:size] @ basis[size:].T
        following = (following + following.T) / 2
        least = min(1.0, least * (p + q * square) / (1 + r * square))
        change, x = np.linalg.norm(following - x), following
        if change < 1e-10 and 1 - least < 1e-15:
            break
    return x


def divide(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal bases of two invariant subspaces of a symmetric matrix with different eigenvalues."""
    size = len(a)
    mean = np.trace(a) / size
    deviation = np.linalg.norm(a - mean * np.eye(size)) / np.sqrt(size)
    middle = np.sort(a.diagonal())[(size - 1) // 2 : size // 2 + 1].mean()
    random = np.random.default_rng(size)
    start = random.standard_normal((size, size))
    # A shift close to an eigenvalue, or outside of all, gives no projector; then another is tried.
    for shift in [middle, mean, *(mean + deviation * random.uniform(-1, 1, 100))]:
        shifted = a - shift * np.eye(size)
        if not shifted.any():
            continue
        projector = (polar_factor(shifted) + np.eye(size)) / 2
        rank = round(np.trace(projector))
        if 0 < rank < size and np.linalg.norm(projector @ projector - projector) < 1e-9:
            upper = np.linalg.qr(projector @ start[:, :rank])[0]
            upper = projector @ upper
            lower = start[:, rank:] - projector @ start[:, rank:]
            basis = np.linalg.qr(np.hstack([upper, lower]))[0]
            return basis[:, :rank], basis[:, rank:]
    raise ArithmeticError("no shift divides the spectrum")


def spectrum(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues in falling order and unit eigenvectors, as columns, of a symmetric matrix."""
    smallest = 4 * np.finfo(float).eps * np.linalg.norm(a)
    left, done = [np.eye(len(a))], []
    while left:
        basis = left.pop()
        inner = basis.T @ a @ basis
        inner = (inner + inner.T) / 2
        # Eigenvalues that are equal to working precision: any basis of their subspace will do.
        if len(inner) == 1 or np.linalg.norm(inner - inner.diagonal().mean() * np.eye(len(inner))) <= smallest * len(inner):
            done.append(basis)
        else:
            left += [basis @ part for part in divide(inner)]
    vectors = np.hstack(done)
    values = np.einsum("ij,ij->j", vectors, a @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def on_grid(column: pa.Array, size: int, steps: int, origin: int) -> tuple[np.ndarray, np.ndarray]:
    """The rows with a usable vector, and these as ``floor(steps * entry) + origin``."""
    lengths = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(lengths == size)
    entries = column.take(pa.array(rows)).flatten().cast(pa.float64()).fill_null(np.nan)
    entries = entries.to_numpy(zero_copy_only=False).reshape(-1, size)
    usable = (np.abs(entries) <= LARGEST).all(axis=1)
    return rows[usable], np.floor(steps * entries[usable]).astype(np.int64) + origin


def _summed(vectors: DataFrame, kind: str, add: Callable[[pa.Array], np.ndarray | None]) -> np.ndarray | None:
    """The sum over all batches of the matrices that ``add`` makes of them, row by row of the matrix."""
    dtype = np.int64 if kind == "bigint" else np.float64

    def rows(matrix: dict[int, np.ndarray]) -> pa.RecordBatch:
        values = pa.array([matrix[i] for i in sorted(matrix)], pa.list_(pa.from_numpy_dtype(dtype)))
        return pa.RecordBatch.from_arrays([pa.array(sorted(matrix), pa.int32()), values], ["row", "entries"])

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            more = add(batch["vector"])
            total = more if total is None else total + more
        if total is not None:
            yield rows(dict(enumerate(total)))

    def of_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, entries in zip(batch["row"].to_pylist(), batch["entries"]):
                total[row] = total.get(row, 0) + entries.values.to_numpy(zero_copy_only=False)
        if total:
            yield rows(total)

    schema = f"row int, entries array<{kind}>"
    found = vectors.mapInArrow(of_task, schema).repartition("row").mapInArrow(of_all, schema).collect()
    return np.array([r.entries for r in sorted(found)], dtype) if found else None


def fit(vectors: DataFrame, vector: str, components: int = COMPONENTS, steps: int = STEPS, origin: int = ORIGIN) -> Whitening | None:
    """The whitening of all usable vectors; ``None`` if there are none."""
    vectors = vectors.select(F.col(vector).alias("vector"))
    common = vectors.where("vector is not null").groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None or common["size"] == 0:
        return None
    size = common["size"]

    def sums(column: pa.Array) -> np.ndarray:
        _, x = on_grid(column, size, steps, origin)
        return np.append(x.sum(axis=0), len(x))[None]

    *sum_of, count = _summed(vectors, "bigint", sums)[0].tolist()
    if not count:
        return None
    near = np.array([(2 * s + count) // (2 * count) for s in sum_of])
    rest = np.array([s - count * m for s, m in zip(sum_of, near.tolist())])

    def products(column: pa.Array) -> np.ndarray:
        _, x = on_grid(column, size, steps, origin)
        centred = (x - near).astype(float)
        return centred.T @ centred

    beside = rest / count
    covariance = _summed(vectors, "double", products) / count - np.outer(beside, beside)
    total = float(np.trace(covariance))
    if total <= 0:
        return Whitening(count, near, rest, np.zeros((size, 0)), np.zeros(0), total)
    values, basis = spectrum(covariance)
    some = min(components, int((values > size * np.finfo(float).eps * total).sum()))
    return Whitening(count, near, rest, basis[:, :some], values[:some], total)


def project(x: np.ndarray, model: Whitening) -> np.ndarray:
    """The whitened components of vectors on the grid."""
    return (x - model.near - model.rest / model.count) @ (model.components / np.sqrt(model.variances))


def squared_deviations(x: np.ndarray, model: Whitening) -> pa.Array:
    """Squared distance of ``count`` times each vector to the sum of all, exact; null beyond 64 bits."""
    far = model.count * (x - model.near).astype(float) - model.rest
    fits = (far**2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
    exact = model.count * (x - model.near) - model.rest
    return pa.array((exact**2).sum(axis=1), mask=~fits)


def identity_error(vectors: DataFrame, vector: str, model: Whitening, steps: int = STEPS, origin: int = ORIGIN) -> float:
    """The largest entry by which the covariance of the whitened vectors differs from the identity, measured on all of them."""
    size, some = model.components.shape

    def products(column: pa.Array) -> np.ndarray:
        white = project(on_grid(column, size, steps, origin)[1], model)
        return np.vstack([white.T @ white, white.sum(axis=0)])

    *second, first = _summed(vectors.select(F.col(vector).alias("vector")), "double", products) / model.count
    return float(np.abs(np.array(second) - np.outer(first, first) - np.eye(some)).max())


def whiten(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = COMPONENTS, steps: int = STEPS, origin: int = ORIGIN
) -> DataFrame:
    """``(key, component, n, deviation, whitened, explained, identity_error)`` for every usable vector and component.

    Components are numbered from 1 by falling variance.  ``n`` is the number of vectors, ``explained`` the component's
    part of the total variance.
    """
    schema = (
        f"`{key}` {dict(vectors.dtypes)[key]}, component int, n bigint, deviation bigint, whitened double, "
        "explained double, identity_error double"
    )
    model = fit(vectors, vector, components, steps, origin)
    if model is None or not len(model.variances):
        return vectors.sparkSession.createDataFrame([], schema)
    error = identity_error(vectors, vector, model, steps, origin)
    size, some = model.components.shape
    explained = model.variances / model.total

    def results(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, x = on_grid(batch["vector"], size, steps, origin)
            each = np.repeat(np.arange(len(rows)), some)
            yield pa.RecordBatch.from_arrays(
                [
                    batch["key"].take(pa.array(rows[each])),
                    pa.array(np.tile(np.arange(1, some + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(each), model.count)),
                    squared_deviations(x, model).take(pa.array(each)),
                    pa.array(project(x, model).ravel()),
                    pa.array(np.tile(explained, len(rows))),
                    pa.array(np.full(len(each), error)),
                ],
                [key, "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector")).mapInArrow(results, schema)
