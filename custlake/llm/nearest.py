"""Approximate nearest neighbours by cosine, reading only as many dimensions as needed.

Vectors are dealt to lists around centroids, and a query visits its nearest lists.
A random rotation spreads distance evenly over the dimensions, so the distance over
a few column blocks foretells the whole one.  After each block a hypothesis test
gives up the candidates whose distance so far is too large for one of the nearest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlake.llm.common import sample_values, search_cells, usable, vectors as matrix, width


@dataclass
class Index:
    """Centroids of the lists, a rotation, and how to scan a list."""

    centroids: np.ndarray
    rotation: np.ndarray
    block: int = 16
    looseness: float = 1.4

    def widened(self, size: int) -> Index:
        """The same index for vectors with more dimensions, in which its lists are zero."""
        more = max(0, size - len(self.rotation))
        rotation = np.eye(len(self.rotation) + more)
        rotation[:len(self.rotation), :len(self.rotation)] = self.rotation
        return replace(self, centroids=np.pad(self.centroids, ((0, 0), (0, more))), rotation=rotation)

    def lists(self, points: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` nearest lists of each point."""
        return np.argsort(-(points @ self.centroids.T), axis=1, kind="stable")[:, :count]


def unit(points: np.ndarray) -> np.ndarray:
    """Vectors of length one in the same directions."""
    largest = np.abs(points).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    points = points / largest
    return points / np.sqrt((points * points).sum(axis=1, keepdims=True))


def build_index(rows: DataFrame, vector: str = "embedding", sample_rows: int = 10_000,
                lists: int = 64, seed: int = 1) -> Index | None:
    """Centroids by k-means over a sample of about ``sample_rows`` different usable vectors.

    None if there are no usable vectors.
    """
    rows = rows.where(usable(vector, nonzero=True)).select(F.col(vector).alias("vector"))
    sample = sample_values(rows, sample_rows, "vector").toArrow()
    sample = sample if sample.num_rows else rows.limit(lists).toArrow()
    if not sample.num_rows:
        return None
    points, rng = np.unique(unit(matrix(sample["vector"])), axis=0), np.random.default_rng(seed)
    centroids = points[rng.choice(len(points), min(lists, len(points)), replace=False)]
    for _ in range(10):
        nearest = np.argmax(points @ centroids.T, axis=1)
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(lengths > 1e-9, sums / np.maximum(lengths, 1e-9), centroids)
    size = points.shape[1]
    return Index(centroids, np.linalg.qr(rng.normal(size=(size, size)))[0])


def scan(index: Index, queries: np.ndarray, points: np.ndarray, k: int) -> list[np.ndarray]:
    """For each query the points that no test gave up; both are unit vectors."""
    q, x = queries @ index.rotation, points @ index.rotation
    size, first = x.shape[1], min(index.block, x.shape[1])
    found = []
    for at in range(0, len(q), 64):
        part = q[at:at + 64]
        apart = np.maximum((part[:, :first] ** 2).sum(axis=1)[:, None]
                           + (x[:, :first] ** 2).sum(axis=1) - 2 * part[:, :first] @ x[:, :first].T, 0)
        # A few candidates that start out near give a distance within which the nearest lie.
        count = min(4 * k, len(x))
        near = np.argpartition(apart, count - 1, axis=1)[:, :count]
        whole = 2 - 2 * np.einsum("qd,qnd->qn", part, x[near])
        radius = np.partition(whole, min(k, count) - 1, axis=1)[:, min(k, count) - 1] + 1e-9

        def limit(read: int) -> np.ndarray:
            slack = 1 + index.looseness * np.sqrt((1 - read / size) / read)
            return slack ** 2 * radius * read / size if read < size else radius

        row, column = np.nonzero(apart <= limit(first)[:, None] + 1e-9)
        so_far = apart[row, column]
        for start in range(first, size, index.block):
            end = min(size, start + index.block)
            gap = part[row, start:end] - x[column, start:end]
            so_far = so_far + np.einsum("nd,nd->n", gap, gap)
            kept = so_far <= limit(end)[row] + 1e-9
            row, column, so_far = row[kept], column[kept], so_far[kept]
        found += np.split(column, np.searchsorted(row, np.arange(1, len(part))))
    return found


def search_list(index: Index, k: int):
    """A search of one part of a list for :func:`search_cells`."""

    def search(query_ids, queries, ids, points):
        directions, targets = unit(points), unit(queries)
        found = []
        for own, target, left in zip(query_ids, targets, scan(index, targets, directions, k + 1)):
            left = left[ids[left] != own]
            scores = (directions[left] * target).sum(axis=1)
            top = np.lexsort((ids[left], -scores))[:k]
            found.append((np.full(len(top), own), ids[left][top], scores[top]))
        return [np.concatenate(x) for x in zip(*found)]

    return search


def nearest(rows: DataFrame, queries: DataFrame, index: Index | None, key: str = "vec_id",
            vector: str = "embedding", k: int = 5, probes: int = 48,
            cell_rows: int = 4096) -> DataFrame:
    """For each row of ``queries`` the ``k`` nearest other rows found, by cosine.

    Returns query_id, rank, vec_id and score, the cosine in double precision; ties go
    to the smaller vec_id.  Vectors that are null, zero or hold null or non-finite
    numbers take no part, nor do rows without a key; rows that share the query's key
    count as its own.  Shorter vectors end in zeros.  A query visits its ``probes`` nearest lists.  A list is cut
    into cells of about ``cell_rows``, so a crowded one has many.
    """
    kind = rows.schema[key].dataType.simpleString()
    index = index or Index(np.zeros((1, 1)), np.ones((1, 1)))
    size = max(len(index.rotation), width(rows, vector), width(queries, vector))
    index = index.widened(size)

    def dealt(side: DataFrame, count: int) -> DataFrame:
        side = side.where(usable(vector, nonzero=True) & F.col(key).isNotNull()).select(
            F.col(key).alias("id"), F.concat(F.col(vector).cast("array<double>"), F.array_repeat(
                F.lit(0.0), F.lit(size) - F.size(vector))).alias("vector"))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    lists = index.lists(unit(matrix(batch["vector"])), count)
                    yield pa.RecordBatch.from_arrays(
                        [*batch.columns, pa.array(lists.tolist(), pa.list_(pa.int64()))],
                        ["id", "vector", "lists"])

        return side.mapInArrow(run, f"id {kind}, vector array<double>, lists array<long>") \
            .select("id", "vector", F.explode("lists").alias("list"))

    points = dealt(rows, 1)
    sizes = dict(points.groupBy("list").count().collect())  # a number for each list
    parts = max(1, -(-queries.count() // cell_rows))
    cells = F.create_map(*[F.lit(int(x)) for n, c in (sizes or {0: 1}).items()
                           for x in (n, -(-c // cell_rows))])
    count = F.coalesce(cells[F.col("list").cast("int")], F.lit(0))
    part = F.pmod(F.xxhash64("id"), F.lit(parts))
    cell = F.xxhash64("list", "cut", "part")
    return search_cells(
        points.withColumn("cut", F.pmod(F.xxhash64("id"), count))
        .withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
        .withColumn("cell", cell),
        dealt(queries, probes).where(count > 0)
        .withColumn("cut", F.explode(F.sequence(F.lit(0).cast("long"), count.cast("long") - 1)))
        .withColumn("part", part.cast("long")).withColumn("cell", cell),
        search_list(index, k), kind, "double", k)
