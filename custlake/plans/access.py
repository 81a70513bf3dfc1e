"""Hand over all that the raw lake holds on a customer, as a data access request demands."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.plans.lake import dataset_root, run_folders
from custlake.session import use_utc
from custlake.sources.tables import BY_TABLE, DATASETS, RUN_COLUMNS, read_lake


def customer_rows(spark: SparkSession, lake: str, table: str, customer_id: str) -> DataFrame:
    """A customer's rows of one dataset in all runs.

    The id reaches the scan, where Bloom filters rule out most row groups.
    """
    return read_lake(spark, lake, table).where(F.col("customer_id") == customer_id)


def customer_records(spark: SparkSession, lake: str, customer_id: str) -> DataFrame:
    """Every different record of a customer in any run, order lines included.

    Returns dataset, record (JSON text without null fields), first_run_id, last_run_id and runs, the
    number of runs that hold the record.  Nightly copies of a record make one row.
    """
    use_utc(spark)
    orders = "sales_orders"
    found = []
    for d in DATASETS:
        if not run_folders(spark, dataset_root(lake, d.table)):
            continue
        if "customer_id" in d.data_columns:
            rows = customer_rows(spark, lake, d.table, customer_id)
        elif run_folders(spark, dataset_root(lake, orders)):
            own = customer_rows(spark, lake, orders, customer_id).select("order_id", *RUN_COLUMNS)
            rows = read_lake(spark, lake, d.table).join(own, ["order_id", *RUN_COLUMNS], "left_semi")
        else:
            continue
        found.append(rows.select(F.lit(d.table).alias("dataset"), *RUN_COLUMNS,
                                 F.to_json(F.struct(*BY_TABLE[d.table].data_columns)).alias("record")))
    if not found:
        return spark.createDataFrame([], "dataset string, record string, first_run_id string, "
                                         "last_run_id string, runs bigint")
    run = F.struct(*RUN_COLUMNS)
    return reduce(DataFrame.unionByName, found).groupBy("dataset", "record").agg(
        F.min(run).alias("first"), F.max(run).alias("last"), F.size(F.collect_set(run)).alias("runs")).select(
        "dataset", "record", F.col("first.run_id").alias("first_run_id"),
        F.col("last.run_id").alias("last_run_id"), F.col("runs").cast("bigint").alias("runs"))
