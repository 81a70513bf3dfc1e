"""Tables written so that the rows of one key are found without reading the others'.

Keys are dealt to folders by a hash and sorted within them.  A lookup opens the
folders of its keys only and skips the row groups whose range of keys, or Bloom
filter, rules them out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = 256


def part_of(key: str | Column) -> Column:
    """The folder that holds a key."""
    return F.pmod(F.xxhash64(key), F.lit(PARTS)).cast("int")


def write_by_key(rows: DataFrame, path: str, key: str, then_by: str) -> None:
    """Write ``rows`` to a new table, split by ``key`` into folders named part.

    Tasks take ranges of key and ``then_by``, so the rows of a very frequent key are
    shared out among several.
    """
    order = ["part", key, then_by]
    rows.withColumn("part", part_of(key)).repartitionByRange(*order).sortWithinPartitions(*order) \
        .write.mode("errorifexists").partitionBy("part") \
        .option(f"parquet.bloom.filter.enabled#{key}", "true").parquet(path)


def rows_of_key(table: DataFrame, key: str, value: str) -> DataFrame:
    """The rows of one key in a table written by :func:`write_by_key`."""
    part = table.sparkSession.range(1).select(part_of(F.lit(value))).first()[0]
    return table.where((F.col("part") == part) & (F.col(key) == value)).drop("part")
