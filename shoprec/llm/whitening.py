"""Whitening of embeddings: uncorrelated components of unit variance.

Spark sums the vectors and then their centred products; what reaches the driver
is one matrix whose size depends on the dimensions alone.  A pivoted Cholesky
factor of it is rotated by one-sided Jacobi steps until its columns are
orthogonal: their squared norms are the eigenvalues and the columns themselves,
scaled to length 1, the components.  The matrix is never squared or inverted,
so small eigenvalues keep their digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_SWEEPS = 60


@dataclass(frozen=True)
class Moments:
    """Number of vectors, their sums by dimension (exact for whole numbers) and their covariance (divisor: the number)."""

    n: int
    sums: list
    covariance: np.ndarray


@dataclass(frozen=True)
class Whitening:
    """``components`` has a unit vector per column, by falling eigenvalue."""

    mean: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray  # share of the total variance


def finite(vector: Column) -> Column:
    """Whether a vector exists and all its entries are finite numbers."""
    good = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, good), F.lit(False))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), dims)


def moments(vectors: DataFrame, column: str) -> Moments:
    """Sums and covariance of all finite vectors.

    If lengths differ, the most frequent one counts (the greater of equally
    frequent ones) and other vectors are left out.
    """
    own = vectors.filter(finite(F.col(column))).select(F.col(column).alias("v"))
    lengths = own.groupBy(F.size("v").alias("dims")).agg(F.count("*").alias("n")).filter("dims > 0")
    most = lengths.orderBy(F.desc("n"), F.desc("dims")).first()
    if most is None:
        return Moments(0, [], np.zeros((0, 0)))
    dims, n = most["dims"], most["n"]
    own = own.filter(F.size("v") == dims)
    entry = own.schema["v"].dataType.elementType.simpleString()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = _matrix(batch.column(0), dims).sum(axis=0)
            yield pa.record_batch([pa.array(np.arange(dims, dtype=np.int32)), pa.array(sums)], names=["i", "s"])

    total = own.mapInArrow(add, f"i int, s {'long' if entry in ('int', 'bigint') else 'double'}") \
        .groupBy("i").agg(F.sum("s").alias("s")).orderBy("i").collect()
    sums = [r["s"] for r in total]
    mean = np.array([s / n for s in sums])
    upper = np.triu_indices(dims)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((dims, dims))
        for batch in batches:
            centred = _matrix(batch.column(0), dims) - mean
            held += centred.T @ centred
        at = [pa.array(x.astype(np.int32)) for x in upper]
        yield pa.record_batch([*at, pa.array(held[upper])], names=["i", "j", "s"])

    covariance = np.zeros((dims, dims))
    for r in own.mapInArrow(spread, "i int, j int, s double").groupBy("i", "j").agg(F.sum("s").alias("s")).collect():
        covariance[r["i"], r["j"]] = covariance[r["j"], r["i"]] = r["s"] / n
    return Moments(n, sums, covariance)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """Factor L (dimensions x rank) with L L' = ``matrix``; rows stay in place, columns follow the pivots.

    A positive semi-definite matrix of lower rank gives fewer columns.
    """
    left = np.diag(matrix).copy()
    least = len(matrix) * np.finfo(float).eps * left.max(initial=0.0)
    factor = np.zeros((len(matrix), 0))
    while factor.shape[1] < len(matrix) and left.max() > least:
        pivot = int(left.argmax())
        column = (matrix[:, pivot] - factor @ factor[pivot]) / np.sqrt(left[pivot])
        column[left == 0] = 0.0  # rows that were pivots before
        factor = np.column_stack([factor, column])
        left = np.maximum(left - column * column, 0.0)
        left[pivot] = 0.0
    return factor


def jacobi_columns(factor: np.ndarray) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; longest column first.

    Each step rotates disjoint pairs, as in a tournament in which every column
    meets every other once a sweep.
    """
    work = factor.copy()
    if work.shape[1] % 2:
        work = np.column_stack([work, np.zeros(len(work))])
    seats = np.arange(work.shape[1])
    for _ in range(MAX_SWEEPS):
        largest = 0.0
        for _ in range(len(seats) - 1):
            p, q = seats[:len(seats) // 2], seats[len(seats) // 2:][::-1]
            a, b = work[:, p], work[:, q]
            aa, bb, ab = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            turn = np.abs(ab) > 1e-15 * np.sqrt(aa * bb)
            largest = max(largest, float((np.abs(ab[turn]) / np.sqrt(aa * bb)[turn]).max(initial=0.0)))
            slope = (bb - aa) / np.where(turn, 2 * ab, 1.0)
            tangent = np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.sqrt(1 + slope * slope))
            tangent = np.where(turn, tangent, 0.0)
            cosine = 1 / np.sqrt(1 + tangent * tangent)
            sine = cosine * tangent
            work[:, p], work[:, q] = cosine * a - sine * b, sine * a + cosine * b
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if largest < 1e-14:
            break
    work = work[:, np.argsort(-(work * work).sum(axis=0), kind="stable")]
    return work[:, :factor.shape[1]]


def fit(found: Moments, components: int) -> Whitening:
    """The strongest ``components`` directions; fewer if the vectors span fewer dimensions."""
    rotated = jacobi_columns(pivoted_cholesky(found.covariance))
    values = (rotated * rotated).sum(axis=0)
    kept = np.flatnonzero(values > 0)[:components]
    total = float(np.trace(found.covariance))
    return Whitening(np.array([s / found.n for s in found.sums]), rotated[:, kept] / np.sqrt(values[kept]), values[kept],
                     values[kept] / total if total else values[kept])


def fitting(vectors: DataFrame, column: str, found: Moments) -> DataFrame:
    """The rows whose vector took part in ``found``: finite and of its length."""
    return vectors.filter(finite(F.col(column)) & (F.size(column) == len(found.sums)))


def whitened(vector: Column, model: Whitening) -> Column:
    """array<double>: the centred vector on every component, in standard deviations.  Takes the rows of :func:`fitting`."""
    dims, scaled = len(model.mean), model.components / np.sqrt(model.eigenvalues)

    def project(vectors: pa.Array) -> pa.Array:
        out = (_matrix(vectors, dims) - model.mean) @ scaled
        ends = np.arange(len(vectors) + 1, dtype=np.int32) * scaled.shape[1]
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(out.ravel()))

    return F.arrow_udf(project, "array<double>")(vector)


def squared_deviation(vector: Column, found: Moments) -> Column:
    """Sum over dimensions of (n * entry - sum) squared, exact, of whole-number vectors; null beyond 64 bits.

    Takes the rows of :func:`fitting`.
    """
    n, sums = found.n, found.sums

    def measure(vectors: pa.Array) -> pa.Array:
        rows = _matrix(vectors, len(sums))
        centred = n * np.abs(rows - np.array(sums) / max(n, 1)).max(initial=0.0) + 1
        fits = len(sums) * centred**2 < 2.0**62 and n * float(np.abs(rows).max(initial=0)) < 2.0**62
        kind = np.int64 if fits else object  # Python's own integers have no limit
        apart = n * rows.astype(kind) - np.array(sums, dtype=kind)
        return pa.array([int(x) if x < 2**63 else None for x in (apart * apart).sum(axis=1)], pa.int64())

    return F.arrow_udf(measure, "long")(vector)
