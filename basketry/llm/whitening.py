"""Whiten embeddings along their leading principal components.

Every task adds up its share of the sums and of the centred products, Spark
adds up the shares, and the driver only meets one value per pair of dimensions.
Vectors are centred on the whole numbers nearest to the means before they are
multiplied, which keeps the products exact; the rest of the mean, below one
half, is taken off the covariance. The projection travels to the tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.functions import arrow_udf

from basketry.llm.eigen import leading_eigenvectors
from basketry.llm.vectors import as_matrix

#: Components with less than this share of the variance are rounding noise.
_LEAST_SHARE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """Fitted on ``n`` vectors with the per-dimension ``sums``.

    ``axes`` holds a unit vector per component as columns and ``variances`` the
    eigenvalues, falling; ``explained`` are their shares of the whole variance.
    ``identity_error`` is the largest absolute entry of the whitened vectors'
    covariance minus the identity, as measured on all vectors.
    """

    n: int
    sums: np.ndarray
    variances: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def project(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.sums / max(self.n, 1)) @ self.axes / np.sqrt(self.variances)


def _add_up(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of what ``measure`` gives for all batches, an array of fixed length."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + measure(as_matrix(batch.column(0)))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["entry", "value"])

    shares = vectors.mapInArrow(partial, f"entry long, value {kind}")
    rows = shares.groupBy("entry").agg(F.sum("value").alias("value")).collect()
    return np.array([r.value for r in sorted(rows, key=lambda r: r.entry)], dtype="int64" if kind == "long" else "float64")


def _products(vectors: np.ndarray) -> np.ndarray:
    """Sums of products of each two columns, the upper triangle row by row."""
    vectors = vectors.astype(np.float64)
    return (vectors.T @ vectors)[np.triu_indices(vectors.shape[1])]


def _square(triangle: np.ndarray, size: int) -> np.ndarray:
    square = np.zeros((size, size))
    square[np.triu_indices(size)] = triangle
    return square + np.triu(square, 1).T


def fit_whitening(vectors: DataFrame, components: int = 8) -> Whitening:
    """Fit on the one column of ``vectors``, equally long arrays of whole numbers.

    Covariances divide by the number of vectors. There are fewer components if
    the vectors vary in fewer directions, and none for an empty table or equal
    vectors. Products are exact up to a sum of 2^53. Null vectors are left out.
    """
    vectors = vectors.where(F.col(vectors.columns[0]).isNotNull())
    counted = _add_up(vectors, lambda x: np.r_[len(x), x.sum(axis=0)], "long")
    if not len(counted):
        return Whitening(0, counted, np.empty(0), np.empty((0, 0)), np.empty(0))
    n, sums = int(counted[0]), counted[1:]
    centre = np.rint(sums / n).astype(np.int64)
    rest = (sums - n * centre) / n
    products = _square(_add_up(vectors, lambda x: _products(x - centre), "double"), len(sums))
    covariance = products / n - np.outer(rest, rest)
    whole = np.trace(covariance)
    variances, axes = leading_eigenvectors(covariance, components)
    real = variances > _LEAST_SHARE * max(whole, 0)
    variances, axes = variances[real], axes[:, real]
    model = Whitening(n, sums, variances, axes, variances / whole if len(variances) else variances)
    if not len(variances):
        return model
    measured = _square(_add_up(vectors, lambda x: _products(model.project(x)), "double"), len(variances)) / n
    error = float(np.abs(measured - np.eye(len(variances))).max())
    return Whitening(n, sums, variances, axes, model.explained, error)


def whiten(vector: Column, model: Whitening) -> Column:
    """Struct of ``whitened`` (array of double, one per component) and ``deviation``.

    The deviation is the exact sum over dimensions of (n * x - sum)^2, null where
    it exceeds a long. Vectors must be as long as those fitted, and not null.
    """

    @arrow_udf("deviation long, whitened array<double>")
    def project(column: pa.Array) -> pa.Array:
        vectors = as_matrix(column)
        apart = model.n * vectors - model.sums
        fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-12)
        deviation = pa.array((apart * apart).sum(axis=1), mask=~fits)
        whitened = model.project(vectors)
        ends = np.arange(len(vectors) + 1, dtype=np.int32) * whitened.shape[1]
        whitened = pa.ListArray.from_arrays(pa.array(ends), pa.array(whitened.ravel()))
        return pa.StructArray.from_arrays([deviation, whitened], ["deviation", "whitened"])

    return project(vector)
