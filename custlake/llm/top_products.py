"""Exact search for the largest inner products by reading sorted lists.

Every dimension of a block of vectors is a list sorted by value.  A query reads all
lists from their best ends, a stretch at a time.  What it has read of a vector, with
the best and the worst that the unread dimensions can still add, bounds its score.
Reading stops once no vector outside a small set can be among the best; the scores
of that set are then completed.  Queries read together, as the bounds of many are
then a few matrix products.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlake.llm.common import search_cells, usable


# Queries that read together. Each holds two bounds for every vector of the block.
TOGETHER = 64


class SortedLists:
    """The sorted lists of a block of integer vectors."""

    def __init__(self, points: np.ndarray):
        self.points = points
        self.lists = np.sort(points, axis=0)
        self.stopped = 8

    def bounds(self, queries: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
        """The lowest and highest scores that rows can have once ``end`` places of each list are read.

        Positive components read a list from its high end, negative ones from its low end.
        Unread values lie between the last one read and the other end of the list.
        """
        rising, falling = np.maximum(queries, 0), np.minimum(queries, 0)
        high, low = self.lists[-end], self.lists[end - 1]
        lowest = rising @ np.where(self.points >= high, self.points, self.lists[0]).T
        lowest += falling @ np.where(self.points <= low, self.points, self.lists[-1]).T
        highest = rising @ np.maximum(self.points, high).T
        highest += falling @ np.minimum(self.points, low).T
        return lowest, highest

    def best(self, queries: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
        """Marks for each query the rows that hold its ``k`` highest scores, with all ties.

        Rows marked in ``own`` are left out.
        """
        rows = len(self.points)
        # Queries stop at like depths, so the first look is where the last ones stopped.
        for sixteenths in range(self.stopped, 17):
            lowest, highest = self.bounds(queries, max(1, rows * sixteenths // 16))
            lowest[own] = -np.inf
            place = max(0, rows - k)
            left = (highest >= np.partition(lowest, place)[:, place, None]) & ~own
            if left.mean() <= max(k / rows, 1 / 8):
                break
        self.stopped = max(1, sixteenths - int(left.mean() < 1 / 64))
        return left


def search_block(k: int):
    """A search of one block for :func:`search_cells`."""

    def search(query_ids, queries, ids, points):
        lists = SortedLists(points)
        found = []
        for start in range(0, len(queries), TOGETHER):
            some = slice(start, start + TOGETHER)
            marks = lists.best(queries[some], query_ids[some, None] == ids, k)
            for own, query, mark in zip(query_ids[some], queries[some], marks):
                left = np.flatnonzero(mark)
                scores = (points[left] @ query).astype(np.int64)
                top = np.lexsort((ids[left], -scores))[:k]
                found.append((np.full(len(top), own), ids[left][top], scores[top]))
        return [np.concatenate(x) for x in zip(*found)]

    return search


def top_products(vectors: DataFrame, queries: DataFrame, key: str = "vec_id",
                 vector: str = "embedding", scale: int = 256, k: int = 5,
                 block_rows: int = 4096) -> DataFrame:
    """For each row of ``queries`` the ``k`` other rows with the largest inner product.

    Components x become floor(scale * x), so scores are exact integers.  Returns
    query_id, rank, vec_id and score (long); ties go to the smaller vec_id.  Vectors
    that are null or hold null or non-finite numbers take no part, nor do rows
    without a key; rows that share the query's key count as its own.  Shorter vectors
    end in zeros.  Queries and
    vectors meet in blocks of about ``block_rows`` of each.
    """
    def whole(rows: DataFrame) -> DataFrame:
        return rows.where(usable(vector) & F.col(key).isNotNull()).select(
            F.col(key).alias("id"),
            F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector"))

    blocks, parts = (max(1, -(-x.count() // block_rows)) for x in (vectors, queries))
    block = F.pmod(F.xxhash64("id"), F.lit(blocks))
    part = F.pmod(F.xxhash64("id"), F.lit(parts))
    return search_cells(
        whole(vectors).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
        .withColumn("cell", block * parts + F.col("part")),
        whole(queries).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        .withColumn("cell", F.col("block") * parts + part),
        search_block(k), vectors.schema[key].dataType.simpleString(), "long", k)
