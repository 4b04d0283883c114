"""Whiten embeddings: project them on their leading principal components, each scaled to unit variance.

Vectors become whole numbers, so sums and products over any number of rows are exact and don't depend on how rows are dealt
out to tasks. Copies would pull the components towards what is merely common, so they are fitted on distinct vectors.
"""

from __future__ import annotations

import decimal
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.characteristic import characteristic_polynomial, eigenvectors, largest_roots
from tillsight.sources.store import run_folder

_EXACT = pa.decimal128(38, 0)


def _whole(vector: Column, scale: int) -> Column:
    """floor(scale * entry) for each entry; null if the vector or an entry is missing or not finite."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))


def _matrices(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows of each length in a column of lists, and their vectors as a matrix."""
    offsets = vectors.offsets.to_numpy()
    values, lengths = vectors.values.to_numpy(), np.diff(offsets)
    for d in np.unique(lengths):
        rows = np.flatnonzero(lengths == d)
        yield rows, values[offsets[rows][:, None] + np.arange(d)]


def _products(x: np.ndarray) -> np.ndarray:
    """x.T @ x, exact: in doubles as long as they hold every sum, else in Python's integers."""
    size = int(np.abs(x.astype(float)).max(initial=0)) + 1
    if size * size * len(x) < 1 << 53:
        return (x.T.astype(float) @ x.astype(float)).astype(np.int64).astype(object)
    return x.T.astype(object) @ x.astype(object)


@dataclass
class Whitening:
    """Components fitted on n distinct vectors with these sums: weights are unit eigenvectors over root deviations."""

    n: int
    sums: np.ndarray
    weights: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """n * x - sums, exact."""
        largest = self.n * (int(np.abs(x.astype(float)).max(initial=0)) + 1) + max(map(abs, self.sums), default=0)
        small = largest * largest * max(1, len(self.sums)) < 1 << 63  # then the sum of squares fits a long as well
        kind = np.int64 if small else object
        return self.n * x.astype(kind) - self.sums.astype(kind)

    def whitened(self, centred: np.ndarray) -> np.ndarray:
        return (centred / self.n).astype(float) @ self.weights


def _sums(fitted: DataFrame) -> dict[int, list[tuple[int, int, int]]]:
    """For each vector length, (i, j, sum of x_i * x_j) over all rows, where entry 0 is 1; i <= j."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, x in _matrices(batch["x"]):
                x = np.hstack([np.ones((len(x), 1), np.int64), x])
                totals[x.shape[1]] = totals.get(x.shape[1], 0) + _products(x)
        for size, total in totals.items():
            i, j = np.triu_indices(size)
            exact = pa.array([decimal.Decimal(v) for v in total[i, j]], _EXACT)
            yield pa.RecordBatch.from_arrays([pa.array([size - 1] * len(i), pa.int32()), pa.array(i, pa.int32()), pa.array(j, pa.int32()), exact], ["d", "i", "j", "total"])

    parts = fitted.mapInArrow(add_up, "d int, i int, j int, total decimal(38,0)")
    found: dict[int, list[tuple[int, int, int]]] = {}
    for row in parts.groupBy("d", "i", "j").agg(F.sum("total").alias("total")).collect():
        found.setdefault(row.d, []).append((row.i, row.j, int(row.total)))
    return found


def fit(fitted: DataFrame, components: int) -> Whitening | None:
    """The whitening for distinct vectors x, arrays of longs; None without any.

    The driver holds a square matrix of the vectors' length, whatever the number of rows.
    """
    sums = _sums(fitted)
    if not sums:
        return None
    d = max(sums, key=lambda size: (max(total for i, j, total in sums[size] if j == 0), size))
    moments = np.zeros((d + 1, d + 1), object)
    for i, j, total in sums[d]:
        moments[i, j] = moments[j, i] = total
    n, s = moments[0, 0], moments[0, 1:]
    scatter = n * moments[1:, 1:] - np.outer(s, s)  # n * n times the covariance
    if not np.trace(scatter):
        return Whitening(n, s, np.zeros((d, 0)), np.zeros(0))
    roots, bits = largest_roots(characteristic_polynomial(fitted.sparkSession, scatter), components)
    variances = np.array([root / ((n * n) << bits) for root in roots])
    explained = np.array([root / (int(np.trace(scatter)) << bits) for root in roots])
    return Whitening(n, s, eigenvectors(scatter, roots, bits) / np.sqrt(variances), explained)


def _identity_error(fitted: DataFrame, model: Whitening) -> float:
    """The largest entry of the whitened vectors' covariance minus the identity, measured over all of them."""
    k = model.weights.shape[1]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k, k))
        for batch in batches:
            for _, x in _matrices(batch["x"]):
                if x.shape[1] == len(model.sums):
                    w = model.whitened(model.centred(x))
                    total += w.T @ w
        i, j = np.triu_indices(k)
        yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j], pa.float64())], ["i", "j", "total"])

    sums = fitted.mapInArrow(add_up, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total").alias("total")).collect()
    return max((abs(row.total / model.n - (row.i == row.j)) for row in sums), default=0.0)


def whiten(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """Rows vec_id, component, n, deviation, whitened, explained and identity_error, for each vector and component from 1.

    vectors: vec_id, embedding; other columns are ignored. Entries become floor(scale * entry). The components are those of
    the n distinct vectors, by falling variance; explained is a component's share of all variance. whitened is the
    vector's centred projection in standard deviations, deviation the exact sum over dimensions of (n * x - sum of x) squared.
    identity_error is the largest entry of the whitened vectors' covariance minus the identity.

    Missing vectors and those with missing or non-finite entries have no rows, nor have vectors of another length than
    most distinct ones. Repeated rows are kept. There are fewer components if fewer directions have any
    variance, so equal vectors alone give no rows.
    """
    spark = vectors.sparkSession
    whole = vectors.select(F.col("vec_id").cast("long"), _whole(F.col("embedding"), scale).alias("x")).where("x is not null")
    folder = run_folder(spark, "whitening")
    whole.select("x").distinct().write.parquet(folder)
    fitted = spark.read.parquet(folder)
    columns = "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
    model = fit(fitted, components)
    if model is None:
        return spark.createDataFrame([], columns)
    error, k = _identity_error(fitted, model), model.weights.shape[1]

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in _matrices(batch["x"]):
                if x.shape[1] == len(model.sums) and k:
                    centred = model.centred(x)
                    squares = (centred * centred).sum(1)
                    exact = pa.array([decimal.Decimal(int(v)) for v in squares], _EXACT)
                    m = len(rows)
                    each = pa.array(np.repeat(np.arange(m), k))
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch["vec_id"].take(pa.array(np.repeat(rows, k))),
                            pa.array(np.tile(np.arange(1, k + 1), m), pa.int32()),
                            pa.array(np.full(m * k, model.n), pa.int64()),
                            exact.take(each),
                            pa.array(model.whitened(centred).ravel()),
                            pa.array(np.tile(model.explained, m)),
                            pa.array(np.full(m * k, error)),
                        ],
                        ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
                    )

    return whole.mapInArrow(project, columns)
