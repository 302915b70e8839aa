"""Whitening of embeddings: uncorrelated components of variance 1, the strongest first.

Vectors are in fixed point, as whole numbers (:func:`fixed_point`), so their sums
are exact and don't depend on how rows are spread over tasks.  Products are
taken only after a whole number next to the mean is subtracted, which keeps
small variances exact beside large means.

Rows whose vector is null, or has a null, infinite or undefined entry, are left
out, and so are vectors without the most common length (the longer, if two are
as common).  Repeated rows count and are returned each time.  Directions in
which nothing varies have no component, so equal vectors, and an empty table,
give no components and empty arrays.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fixed_point(vector: Column, scale: float) -> Column:
    """``vector`` in whole multiples of 1 / ``scale``, rounded down; null if an entry isn't a finite number."""
    fine = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))
    entries = vector.cast("array<double>")
    return F.when(F.forall(entries, fine), F.transform(entries, lambda c: F.floor(c * scale)))


def _matrix(column: pa.ListArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The lists of this length as rows, and which of all rows they are."""
    mine = np.diff(column.offsets.to_numpy()) == length
    values = column.filter(pa.array(mine)).flatten().to_numpy(zero_copy_only=False)
    return values.reshape(-1, length), mine


def vector_sums(rows: DataFrame) -> tuple[int, list[int]]:
    """How many vectors have the most common length, and the exact sum of each of their entries."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            column = batch.column(0)
            for length in np.unique(np.diff(column.offsets.to_numpy())):
                x, _ = _matrix(column, length)
                sums[length] = sums.get(length, 0) + np.append(len(x), x.sum(axis=0, dtype=np.int64))
        for length, total in sums.items():
            n = len(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, length, np.int64)), pa.array(np.arange(n)), pa.array(total.astype(np.int64))], ["length", "entry", "total"])

    parts = rows.mapInArrow(add, "length long, entry long, total long")
    totals = parts.groupBy("length", "entry").agg(F.sum("total").alias("total"))
    common = totals.where("entry = 0").orderBy(F.desc("total"), F.desc("length")).first()
    if common is None:
        return 0, []
    own = totals.where(F.col("length") == common["length"]).orderBy("entry").collect()
    return own[0]["total"], [r["total"] for r in own[1:]]


def scatter(rows: DataFrame, centre: np.ndarray) -> np.ndarray:
    """Sum over all vectors of the products of any two entries, each less its ``centre``."""
    d = len(centre)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d, d))
        for batch in batches:
            x = (_matrix(batch.column(0), d)[0] - centre).astype(np.float64)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(d * d)), pa.array(total.ravel())], ["cell", "total"])

    out = np.zeros(d * d)
    for r in rows.mapInArrow(add, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).collect():
        out[r["cell"]] = r["total"]
    return out.reshape(d, d)


def pivoted_cholesky(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(L, order) with L lower triangular and L @ L.T equal to ``v`` with rows and columns in ``order``.

    The largest variance left comes next, and columns end where none is left.
    """
    d = len(v)
    factor, order, left = np.zeros((d, d)), np.arange(d), np.diag(v).copy()
    least = d * np.finfo(float).eps * left.max(initial=0)
    for k in range(d):
        at = k + int(np.argmax(left[order[k:]]))
        if left[order[at]] <= least:
            return factor[:, :k], order
        order[[k, at]], factor[[k, at]] = order[[at, k]], factor[[at, k]]
        factor[k, k] = np.sqrt(left[order[k]])
        factor[k + 1 :, k] = (v[order[k + 1 :], order[k]] - factor[k + 1 :, :k] @ factor[k, :k]) / factor[k, k]
        left[order[k + 1 :]] -= factor[k + 1 :, k] ** 2
    return factor, order


def orthogonal_columns(a: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``a`` times a rotation that makes its columns orthogonal (one-sided Jacobi).

    In each step all columns are paired off, as in a tournament, so that every
    two of them meet once a sweep.
    """
    n = a.shape[1]
    a = np.hstack([a, np.zeros((len(a), n % 2))])
    seats = np.arange(n + n % 2)
    for _ in range(sweeps if n > 1 else 0):
        worst = 0.0
        for _ in range(len(seats) - 1):
            p, q = seats[: len(seats) // 2], seats[: len(seats) // 2 - 1 : -1]
            x, y = a[:, p], a[:, q]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            size = np.sqrt(xx * yy)
            turn = np.abs(xy) > 1e-16 * size
            worst = max(worst, float(np.max(np.abs(xy[turn]) / size[turn], initial=0)))
            slope = (yy - xx) / np.where(turn, 2 * xy, 1)
            t = np.where(turn, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(slope, 1)), 0)
            c = 1 / np.hypot(t, 1)
            a[:, p], a[:, q] = c * x - c * t * y, c * t * x + c * y
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
        if worst < 1e-15:
            break
    return a[:, :n]


@dataclass
class Whitening:
    """What :func:`fit_whitening` learns: exact ``sums`` of ``n`` vectors, and components as columns with their variances."""

    n: int
    sums: list[int]
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    def centre(self) -> tuple[np.ndarray, np.ndarray]:
        """The mean as whole numbers and the small rest."""
        whole = [round(s / self.n) for s in self.sums]
        return np.array(whole, dtype=np.int64), np.array([(s - self.n * w) / self.n for s, w in zip(self.sums, whole, strict=True)])

    def apply(self, rows: DataFrame, vector: str, components: int, out: str = "whitened") -> DataFrame:
        """``rows`` of the fitted length with an array ``out``: up to ``components`` values, the strongest component first."""
        if self.n == 0:
            return rows.where("false").withColumn(out, F.array().cast("array<double>"))
        schema = T.StructType([*rows.schema.fields, T.StructField(out, T.ArrayType(T.DoubleType()))])
        whole, rest = self.centre()
        weights = (self.components / np.sqrt(self.variances))[:, :components]

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = batch.schema.get_field_index(vector)
                x, mine = _matrix(batch.column(at), len(whole))
                y = (x - whole - rest) @ weights
                values = pa.ListArray.from_arrays(pa.array(np.arange(len(y) + 1) * y.shape[1], pa.int32()), pa.array(y.ravel()))
                kept = batch.filter(pa.array(mine))
                yield pa.RecordBatch.from_arrays([*kept.columns, values], [*kept.schema.names, out])

        return rows.where(F.col(vector).isNotNull()).mapInArrow(project, schema)


def covariance(rows: DataFrame, n: int, centre: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """Covariance, with divisor ``n``, of vectors whose mean is ``centre + rest``."""
    return scatter(rows, centre) / n - np.outer(rest, rest)


def fit_whitening(vectors: DataFrame) -> Whitening:
    """Learn from all rows of a one-column table of whole-number vectors.

    Tasks send one matrix each into the sum, whose size is the square of the
    vectors' length.  The covariance is factored by a pivoted Cholesky
    decomposition; the factor's columns, made orthogonal, point along the
    components, and their squared lengths are the variances.
    """
    rows = vectors.where(F.col(vectors.columns[0]).isNotNull())
    n, sums = vector_sums(rows)
    fit = Whitening(n, sums, np.zeros(0), np.zeros((len(sums), 0)), 0.0)
    if n == 0:
        return fit
    v = covariance(rows, n, *fit.centre())
    factor, order = pivoted_cholesky(v)
    columns = orthogonal_columns(factor)
    variances = (columns**2).sum(0)
    strongest = np.argsort(-variances, kind="stable")
    components = np.zeros_like(columns)
    components[order] = columns / np.sqrt(variances)
    return Whitening(n, sums, variances[strongest], components[:, strongest], float(np.trace(v)))
