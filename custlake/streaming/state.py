"""Batch-versioned state tables for ``foreachBatch`` sinks.

Each micro-batch ``b`` writes its state to ``{root}/{name}/batch={b}``; the
``_SUCCESS`` marker that Spark's writer leaves last is the commit.  A batch that
is re-executed after a failure overwrites its own folder, so replays are
idempotent, and readers always take the newest committed batch before the one
being written.  Together with the streaming checkpoint (which records the
input each batch consumed) this gives exactly-once results after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custlake.session import list_dirs, path_exists


def committed_batches(spark: SparkSession, root: str, name: str) -> list[int]:
    base = f"{root}/{name}"
    out = []
    for d in list_dirs(spark, base):
        if d.startswith("batch=") and path_exists(spark, f"{base}/{d}/_SUCCESS"):
            out.append(int(d.split("=", 1)[1]))
    return sorted(out)


def read_before(spark: SparkSession, root: str, name: str, batch_id: int, schema: str) -> DataFrame:
    """The newest committed state strictly before ``batch_id`` (empty if none)."""
    prior = [b for b in committed_batches(spark, root, name) if b < batch_id]
    if not prior:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{root}/{name}/batch={prior[-1]}")


def write_batch(df: DataFrame, root: str, name: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/{name}/batch={batch_id}")


def read_latest(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    return read_before(spark, root, name, 1 << 62, schema)
