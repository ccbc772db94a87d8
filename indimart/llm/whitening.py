"""Whitens whole-number vectors: rotated onto their main directions, each with variance 1.

The components come from a shifted Cholesky QR. Each pass sums the Gram matrix of the
centred rows over the cluster, factors it and solves the rows against the triangular
factor, until they are orthonormal. The product of the factors is the R of the centred
rows, and its singular value decomposition gives the components. As the rows
themselves are centred and orthogonalised, small directions beside large ones keep
the precision that a covariance matrix would lose.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from indimart.storage import save

#: Rows that one matrix product takes.
BLOCK = 4096
#: The shift keeps every factorisation possible; more passes than these are never needed.
MAX_PASSES = 5
LARGEST_LONG = 2.0**63


def _matrix(rows: pa.Array) -> np.ndarray:
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _total(rows: DataFrame, kind: str, of: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``of(block)`` over all blocks of the column ``x``, flattened."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = of(_matrix(batch["x"].slice(start, BLOCK))).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    parts = rows.select("x").mapInArrow(partial, f"place long, value {kind}")
    sums = parts.groupBy("place").agg(F.sum("value").alias("value")).toArrow().sort_by("place")
    return sums["value"].to_numpy()


@dataclass
class Whitening:
    """The fitted transform."""

    n: int  # distinct vectors
    sums: np.ndarray  # by dimension
    directions: np.ndarray  # a column for each component
    deviations: np.ndarray  # standard deviation by component
    explained: np.ndarray  # share of the whole variance by component

    def offsets(self, x: np.ndarray) -> np.ndarray:
        """Exactly ``n`` times the distance from the mean."""
        return self.n * x - self.sums

    def whiten(self, x: np.ndarray) -> np.ndarray:
        return self.offsets(x) / self.n @ self.directions / self.deviations

    def squared_distances(self, x: np.ndarray) -> np.ma.MaskedArray:
        """Squared length of each row of ``offsets``; masked where no 64-bit integer holds it."""
        offsets = self.offsets(x)
        rough = (offsets.astype(float) ** 2).sum(axis=1)
        return np.ma.array((offsets**2).sum(axis=1), mask=rough >= LARGEST_LONG)


def fit(vectors: DataFrame, components: int = 16) -> tuple[Whitening, float]:
    """Fit on every distinct vector of ``x`` (array of longs, all of one length, without nulls).

    Returns the transform, with at most ``components`` components in order of falling
    variance, and its error: the largest entry by which the covariance of the whitened
    vectors differs from the identity. Directions without variance are no components,
    so equal vectors, or none, give a transform without any.
    """
    points = save(vectors.select("x").distinct(), "distinct-vectors")
    n = points.count()
    none = np.zeros((0, 0))
    if n == 0:
        return Whitening(0, none[0:0].ravel().astype(int), none, none.ravel(), none.ravel()), 0.0
    sums = _total(points, "long", lambda x: x.sum(axis=0))
    factors: list[np.ndarray] = []

    def gram(x: np.ndarray) -> np.ndarray:
        rows = ((n * x - sums) / n).T
        for factor in factors:
            rows = np.linalg.solve(factor.T, rows)
        return rows @ rows.T

    size = len(sums)
    product = np.eye(size)
    while True:
        products = _total(points, "double", gram).reshape(size, size)
        lengths, axes = np.linalg.eigh(products)
        if lengths[-1] <= 0 or lengths[0] > 0.5 and factors or len(factors) == MAX_PASSES:
            break
        shift = 11 * size * (size + 1) * np.finfo(float).eps * lengths[-1]
        factors.append(np.linalg.cholesky(products + shift * np.eye(size)).T)
        product = factors[-1] @ product
    # The rows left are orthonormal up to this root, which is zero where nothing varies.
    root = np.sqrt(np.clip(lengths, 0, None))[:, None] * axes.T
    _, scales, axes = np.linalg.svd(root @ product)
    kept = (scales > 10 * size * np.finfo(float).eps * scales[0])[:components].sum()
    axes = axes[:kept].T
    axes = axes * np.sign(axes[np.abs(axes).argmax(axis=0), np.arange(kept)])
    shares = scales[:kept] ** 2 / (scales**2).sum() if kept else np.zeros(0)
    found = Whitening(n, sums, axes, scales[:kept] / np.sqrt(n), shares)
    if not kept:
        return found, 0.0

    def covariance(x: np.ndarray) -> np.ndarray:
        rows = found.whiten(x)
        return rows.T @ rows / n

    error = np.abs(_total(points, "double", covariance).reshape(kept, kept) - np.eye(kept)).max()
    return found, float(error)


def whitened(vectors: DataFrame, found: Whitening) -> DataFrame:
    """Add to each row of ``vectors`` its ``whitened`` components and its ``deviation``.

    ``deviation`` is the exact sum over dimensions of (n * x - sum) squared, null where
    it does not fit a long.
    """

    @F.arrow_udf("struct<deviation: long, whitened: array<double>>")
    def of(rows: pa.Array) -> pa.Array:
        if not len(rows):
            return pa.array([], pa.struct([("deviation", pa.int64()), ("whitened", pa.list_(pa.float64()))]))
        x = _matrix(rows)
        far = found.squared_distances(x)
        size = found.directions.shape[1]
        ends = np.arange(len(x) + 1, dtype=np.int32) * size
        lists = pa.ListArray.from_arrays(ends, found.whiten(x).ravel())
        return pa.StructArray.from_arrays([pa.array(far.data, mask=np.ma.getmaskarray(far)), lists], ["deviation", "whitened"])

    return vectors.withColumn("_of", of("x")).select(*vectors.columns, "_of.deviation", "_of.whitened")
