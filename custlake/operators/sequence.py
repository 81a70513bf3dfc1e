"""Order-dependent operators that stay parallel under skewed keys.

A window partitioned by customer puts every row of a customer in one task; a
walk-in account holding a third of all rows would then run in a single task.
These operators instead range-partition on the whole sort key (key, then
order columns), so one hot key spreads over many partitions, sort within each
partition, and fix up partition boundaries with a few values per partition:

* :func:`number_rows` - a global 1, 2, 3 ... numbering (``zipWithIndex`` style);
* :func:`running_sum` - a per-key running total of an exact cent amount;
* :func:`previous_in_group` - per key, columns of the previous row.

Only for a global numbering are the partitions' row counts collected.  The range-partitioned input is checkpointed once so that the
summary pass and the final pass see identical partitions, even after executor
loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from custlake.session import checkpoint_root

_PID = "__pid"


def _partition_count(df: DataFrame) -> int:
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(n, 1)


def _ranged(df: DataFrame, sort_cols: list[str], partitions: int | None) -> DataFrame:
    """Range-partition and sort on ``sort_cols``, tag rows with their partition, checkpoint."""
    checkpoint_root(df.sparkSession)
    n = partitions or _partition_count(df)
    ranged = (
        df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in sort_cols])
        .sortWithinPartitions(*[F.col(c).asc_nulls_first() for c in sort_cols])
        .withColumn(_PID, F.spark_partition_id())
    )
    return ranged.checkpoint(eager=True)


def number_rows(df: DataFrame, order_cols: list[str], out_col: str, start: int = 1,
                partitions: int | None = None) -> DataFrame:
    """Number all rows ``start, start+1, ...`` in ascending ``order_cols`` (nulls first).

    Each partition's offset is the row count of all earlier partitions.
    """
    ranged = _ranged(df, order_cols, partitions)
    counts = dict(ranged.groupBy(_PID).count().collect())
    offsets, acc = {}, start
    for pid in sorted(counts):
        offsets[pid] = acc
        acc += counts[pid]
    offset_df = df.sparkSession.createDataFrame(
        [(int(p), int(o)) for p, o in offsets.items()], f"{_PID} int, __offset long"
    )
    # After the checkpoint each partition keeps its sorted order, and the
    # monotonically increasing id is (partition index << 33) + position.
    pos = F.monotonically_increasing_id() - F.shiftleft(F.col(_PID).cast("long"), 33)
    out = ranged.withColumn("__pos", pos).join(F.broadcast(offset_df), _PID).withColumn(
        out_col, (F.col("__offset") + F.col("__pos")).cast("bigint")
    )
    return out.drop(_PID, "__pos", "__offset")


def _in_order(cols: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in cols]


def _with_earlier(ranged: DataFrame, key: str, summary: Column, carried) -> DataFrame:
    """Add ``__earlier``: what ``carried`` makes of a key's summaries in earlier partitions.

    A key has one summary for each partition that it reaches into, so the window
    over them stays small for any key.
    """
    parts = ranged.groupBy(_PID, key).agg(summary.alias("__part"))
    earlier = parts.withColumn("__earlier", carried(Window.partitionBy(key).orderBy(_PID))) \
        .where(F.col("__earlier").isNotNull()) \
        .select(F.col(_PID).alias("__at"), F.col(key).alias("__key"), "__earlier")
    same = (ranged[_PID] == earlier["__at"]) & ranged[key].eqNullSafe(earlier["__key"])
    return ranged.join(earlier, same, "left").drop("__at", "__key")


def running_sum(df: DataFrame, key: str, order_cols: list[str], cents_col: str,
                out_col: str, partitions: int | None = None) -> DataFrame:
    """Per ``key``, the running sum of integer ``cents_col`` in ``order_cols`` order.

    ``out_col`` is a long (cents); rows keep all their columns.
    """
    ranged = _ranged(df, [key] + order_cols, partitions)
    cents = F.coalesce(F.col(cents_col), F.lit(0))
    so_far = Window.partitionBy(_PID, key).orderBy(*_in_order(order_cols)) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = _with_earlier(ranged, key, F.sum(cents), lambda parts: F.sum("__part").over(
        parts.rowsBetween(Window.unboundedPreceding, -1)))
    return joined.withColumn(
        out_col, F.sum(cents).over(so_far) + F.coalesce("__earlier", F.lit(0))).drop(_PID, "__earlier")


def previous_in_group(df: DataFrame, key: str, order_cols: list[str], carry_cols: list[str],
                      prefix: str = "prev_", partitions: int | None = None) -> DataFrame:
    """Per ``key`` in ``order_cols`` order, add ``prefix + c`` from the previous row.

    The first row of each key gets nulls.
    """
    ranged = _ranged(df, [key] + order_cols, partitions)
    rows = Window.partitionBy(_PID, key).orderBy(*_in_order(order_cols))
    last = F.max(F.struct(F.struct(*order_cols), F.struct(*carry_cols).alias("row")))["row"]
    joined = _with_earlier(ranged, key, last, lambda parts: F.lag("__part").over(parts))
    return joined.withColumn(
        "__previous", F.coalesce(F.lag(F.struct(*carry_cols)).over(rows), "__earlier")
    ).select(*df.columns, *[F.col(f"__previous.{c}").alias(prefix + c) for c in carry_cols])
