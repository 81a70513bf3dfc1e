"""Partitioned relational extracts over JDBC.

Each extract is a full table scan split into ``num_partitions`` range reads on
a numeric or date/time column (``partitionColumn``/``lowerBound``/
``upperBound``), so executors read in parallel and Spark pushes projections
and filters into the source query.  Bounds come from one ``min``/``max``
query.  Rows are sorted within each partition by the extract's order column,
which keeps Parquet statistics selective when they are landed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Extract:
    """A source table, the columns to land, its split column and its order column."""

    table: str
    columns: tuple[str, ...]
    split_column: str
    order_column: str


def bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple:
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b"
    row = spark.read.jdbc(url, q, properties=properties).first()
    return row[0], row[1]


def read_extract(spark: SparkSession, url: str, extract: Extract, num_partitions: int,
                 properties: dict | None = None, fetch_size: int = 10_000) -> DataFrame:
    """Read one source table in parallel range splits, ordered within each split."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    lo, hi = bounds(spark, url, extract.table, extract.split_column, props)
    reader = spark.read.options(**props).format("jdbc").option("url", url).option("dbtable", extract.table)
    if lo is not None and hi is not None and num_partitions > 1:
        reader = (reader.option("partitionColumn", extract.split_column)
                  .option("lowerBound", str(lo)).option("upperBound", str(hi))
                  .option("numPartitions", num_partitions))
    df = reader.load()
    cols = [c for c in df.columns if c.lower() in {x.lower() for x in extract.columns}]
    return df.select(*[F.col(c).alias(c.lower()) for c in cols]).sortWithinPartitions(
        extract.order_column.lower()
    )
