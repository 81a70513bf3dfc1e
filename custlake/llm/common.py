"""Helpers shared by the text operators."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROOT = Path(__file__).resolve().parents[2]
# Rows of an Arrow batch. Texts may be megabytes long, so a batch holds few of them.
TEXTS_PER_BATCH = 256


def read_table(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    """One table of a tables folder.

    Local workers are told where this package lies, in case it is not installed.
    """
    paths = spark.sparkContext.environment
    if str(ROOT) not in paths.get("PYTHONPATH", ""):
        paths["PYTHONPATH"] = os.pathsep.join(filter(None, [str(ROOT), paths.get("PYTHONPATH")]))
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{table}.parquet")


def small_batches(spark: SparkSession) -> None:
    """Send texts to Python workers in small batches, whatever their length."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def byte_texts(column) -> list[bytes]:
    """The UTF-8 bytes of a text column; null counts as the empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def vectors(column, kind: type = np.float64) -> np.ndarray:
    """A column of lists of numbers as a matrix; shorter lists end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False).astype(np.int64)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(kind)
    size = int(sizes.max(initial=0))
    if len(flat) == len(sizes) * size:
        return flat.reshape(len(sizes), size)
    filled = np.zeros((len(sizes), size), kind)
    filled[np.arange(size) < sizes[:, None]] = flat
    return filled


def width(rows: DataFrame, vector: str) -> int:
    """The length of the longest vector."""
    return rows.agg(F.max(F.size(vector))).first()[0] or 0


def sorted_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Split a stream of batches sorted by ``key`` into one table for each key."""
    kept: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        table = pa.Table.from_batches([batch])
        for start, end in zip(cuts, cuts[1:]):
            if kept and keys[start] != last:
                yield pa.concat_tables(kept)
                kept = []
            kept.append(table.slice(start, end - start))
            last = keys[start]
    if kept:
        yield pa.concat_tables(kept)


def usable(vector: str, nonzero: bool = False):
    """Whether a vector is not null and holds finite numbers only, not all zero if so asked."""
    good = F.col(vector).isNotNull() & F.forall(vector, lambda x: F.coalesce(
        F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return good & F.exists(vector, lambda x: x != 0) if nonzero else good


def sample_values(rows: DataFrame, count: int, value: str, seed: int = 42) -> DataFrame:
    """About ``count`` different rows, chosen by a hash of ``value``.

    However often a row repeats, it is taken once at most.
    """
    mark = F.xxhash64(value, F.lit(seed))
    different = rows.select(F.approx_count_distinct(mark, 0.02)).first()[0]
    share = min(1.0, count / max(different, 1))
    return rows.where(F.pmod(mark, F.lit(1_000_000)) < int(share * 1_000_000)).distinct()


def search_cells(points: DataFrame, queries: DataFrame, search: Callable, kind: str,
                 score: str, k: int) -> DataFrame:
    """The ``k`` best points of each query, from cells in which both meet.

    Both sides have cell, id and vector.  ``search`` takes a cell's query ids and
    vectors, then its points' ids and vectors, and returns arrays of query ids, point
    ids and scores: at least the best ``k`` of each query in the cell.  Returns
    query_id, rank, vec_id and score, the highest first, ties to the smaller vec_id.
    """
    rows = points.select("cell", F.lit(False).alias("asks"), "id", "vector").union(
        queries.select("cell", F.lit(True), "id", "vector"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in sorted_groups(batches, "cell"):
            asks = cell["asks"].to_numpy()
            if asks.all() or not asks.any():
                continue
            ids, vector = cell["id"].to_numpy(), vectors(cell["vector"])
            found = search(ids[asks], vector[asks], ids[~asks], vector[~asks])
            yield pa.RecordBatch.from_arrays(list(map(pa.array, found)),
                                             ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        rows.repartition("cell").sortWithinPartitions("cell")
        .mapInArrow(run, f"query_id {kind}, vec_id {kind}, score {score}")
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
