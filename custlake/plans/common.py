"""Small helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custlake.operators import snapshots
from custlake.session import checkpoint_root, use_utc
from custlake.sources.tables import read_raw, table_path


def newest(spark: SparkSession, tables_dir: str, table: str, required=None) -> DataFrame:
    """Rows of the newest run of one raw table, typed as declared."""
    use_utc(spark)
    checkpoint_root(spark)
    return snapshots.latest(read_raw(spark, tables_dir, table, required))


def every_run(spark: SparkSession, tables_dir: str, table: str, required=None) -> DataFrame:
    """All runs of one raw table, typed as declared."""
    use_utc(spark)
    checkpoint_root(spark)
    return read_raw(spark, tables_dir, table, required)


def returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All return requests; the support store keeps one document for each, without runs."""
    return use_utc(spark).read.parquet(table_path(tables_dir, "support_returns"))


def latest_sql(table: str) -> str:
    return snapshots.duck_latest(table)


def previous_sql(table: str) -> str:
    return snapshots.duck_previous(table)
