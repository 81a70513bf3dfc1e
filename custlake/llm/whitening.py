"""Whitening of embeddings with exact covariances from squares alone.

Components become integers, so sums of squares are exact at any size.  Squared
centred values are summed for every dimension and for the sum of every pair of
dimensions; the variance of a sum less those of its parts is twice their covariance.
The covariance matrix that this gives is then taken apart into its eigenvectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlake.llm.common import usable, vectors as matrix, width
from custlake.session import stored

OFFSET = 1_000_000
LARGEST = 1 << 40


@dataclass
class Whitening:
    """Exact sums of the fitted vectors and the eigenvectors of their covariance."""

    count: int
    floors: np.ndarray      # each dimension's mean, rounded down
    rest: np.ndarray        # count * mean - count * floor, exact
    directions: np.ndarray  # a unit eigenvector in each column
    variances: np.ndarray
    trace: float

    def centred(self, points: np.ndarray) -> np.ndarray:
        """Points less the mean."""
        return (points - self.floors) - self.rest / self.count

    def apply(self, points: np.ndarray) -> np.ndarray:
        """Whitened components, NaN for those along which the fitted vectors do not vary."""
        flat = self.variances <= 1e-12 * self.trace
        return self.centred(points) @ self.directions / np.sqrt(np.where(flat, np.nan, self.variances))

    def deviations(self, points: np.ndarray) -> list[int]:
        """Each row's sum over the dimensions of (count * x - sum of x) squared, exact."""
        apart = exact(points - self.floors)
        n, constant = self.count, sum(r * r for r in self.rest.tolist())
        squares, products = (apart * apart).sum(axis=1), (apart * self.rest).sum(axis=1)
        return [n * n * a - 2 * n * b + constant for a, b in zip(squares.tolist(), products.tolist())]


def exact(numbers: np.ndarray) -> np.ndarray:
    """Whole numbers in a form in which sums of their squares cannot overflow."""
    return numbers.astype(object) if np.abs(numbers).max(initial=0) > 1 << 20 else numbers


def integers(rows: DataFrame, vector: str, scale: int, size: int):
    """A vector as whole numbers: floor(scale * component) + 1000000, in ``size`` dimensions."""
    filled = F.concat(F.col(vector).cast("array<double>"),
                      F.array_repeat(F.lit(0.0), F.lit(size) - F.size(vector)))
    return F.transform(filled, lambda c: F.floor(
        F.greatest(F.least(c * scale, F.lit(float(LARGEST))), F.lit(-float(LARGEST)))) + OFFSET)


def total(rows: DataFrame, cells: Callable[[np.ndarray], np.ndarray], kind: str) -> list:
    """Sums over all rows of what ``cells`` gives for a block of vectors, in its order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = None
        for batch in batches:
            if batch.num_rows:
                part = cells(matrix(batch["x"], np.int64))
                # Sums may pass 64 bits, which Python's own integers do not mind.
                part = part if kind == "double" else part.astype(object)
                whole = part if whole is None else whole + part
        if whole is not None:
            sums = pa.array(whole.tolist(), pa.float64()) if kind == "double" else \
                pa.array(list(map(str, whole.tolist())))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(whole))), sums], ["cell", "part"])

    parts = rows.mapInArrow(run, f"cell long, part {'double' if kind == 'double' else 'string'}")
    sums = parts.groupBy("cell").agg(F.sum(F.col("part").cast(kind)).alias("total")).collect()
    return [r.total for r in sorted(sums)]


def squares(floors: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Squares of centred values: of every dimension, then of the sum of every pair."""
    def cells(points: np.ndarray) -> np.ndarray:
        apart = exact(np.ascontiguousarray((points - floors).T))
        sums = [(apart ** 2).sum(axis=1)]
        sums += [((apart[k] + apart[k + 1:]) ** 2).sum(axis=1) for k in range(len(apart) - 1)]
        return np.concatenate(sums)

    return cells


def fit(distinct: DataFrame, components: int) -> Whitening | None:
    """The whitening of all rows of ``distinct``, each an integer vector ``x``; None without rows."""
    count = distinct.count()
    if not count:
        return None
    sums = [int(s) for s in total(distinct, lambda x: x.sum(axis=0), "decimal(38,0)")]
    floors = np.array([s // count for s in sums], np.int64)
    rest = [s % count for s in sums]
    size = len(sums)
    squared = [int(s) for s in total(distinct, squares(floors), "decimal(38,0)")]
    # count ** 2 times the variance of every dimension, and of the sum of every pair.
    own = [count * squared[k] - rest[k] ** 2 for k in range(size)]
    covariance, at = np.diag(np.array(own, float)), size
    for i in range(size):
        for j in range(i + 1, size):
            both = count * squared[at] - (rest[i] + rest[j]) ** 2
            covariance[i, j] = covariance[j, i] = (both - own[i] - own[j]) / 2
            at += 1
    values, directions = np.linalg.eigh(covariance / count ** 2)
    order = np.argsort(-values)[:components]
    return Whitening(count, floors, np.array(rest, np.int64), directions[:, order], values[order],
                     sum(own) / count ** 2)


def identity_error(distinct: DataFrame, model: Whitening) -> float | None:
    """How far the covariance of the whitened vectors is from the identity, at most.

    Components that do not vary are left out; None if no component varies.
    """
    def cells(points: np.ndarray) -> np.ndarray:
        z = np.nan_to_num(model.apply(points))
        return np.concatenate([z.sum(axis=0), (z.T @ z).ravel()])

    k = len(model.variances)
    sums = np.array(total(distinct, cells, "double")) / model.count
    mean, second = sums[:k], sums[k:].reshape(k, k)
    varies = model.variances > 1e-12 * model.trace
    error = np.abs(second - np.outer(mean, mean) - np.eye(k))[np.ix_(varies, varies)]
    return float(error.max()) if error.size else None


def whiten(rows: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 16,
           scale: int = 64) -> DataFrame:
    """The first ``components`` whitened components of every vector, one row for each.

    Each different vector counts once in the fit.  Returns ``key``, component (from 1),
    n (the vectors fitted), deviation (decimal), whitened, explained (the component's share of all
    variance) and identity_error.  Vectors that are null or hold null or non-finite
    numbers are left out; shorter ones end in zeros.  Rows may repeat or lack a key.  Along
    a component that does not vary, whitened is null.  Scaled numbers beyond 2**40 count as 2**40.
    """
    good = rows.where(usable(vector))
    points = good.select(F.col(key).alias("key"), integers(good, vector, scale, width(good, vector)).alias("x"))
    distinct = stored(points.select("x").distinct(), "vectors")
    model = fit(distinct, components)
    error = identity_error(distinct, model) if model else None
    kind = points.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch["x"], np.int64)
            z = model.apply(x)
            rows_, k = z.shape
            each = pa.array(np.repeat(np.arange(rows_), k))
            apart = pa.array(list(map(str, model.deviations(x))))
            yield pa.RecordBatch.from_arrays(
                [batch["key"].take(each), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), rows_)),
                 apart.take(each), pa.array(z.ravel(), from_pandas=True),
                 pa.array(np.tile(model.variances / (model.trace or 1), rows_))],
                ["key", "component", "deviation", "whitened", "explained"])

    found = points.mapInArrow(
        run, f"key {kind}, component int, deviation string, whitened double, explained double")
    return found.select(
        F.col("key").alias(key), "component", F.lit(model.count if model else 0).cast("long").alias("n"),
        F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened", "explained",
        F.lit(error).cast("double").alias("identity_error"))
