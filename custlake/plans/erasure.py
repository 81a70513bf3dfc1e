"""Privacy requests: erase customers that were deleted at the source from every raw run."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.functions.search import trimmed
from custlake.operators import snapshots
from custlake.plans.common import every_run
from custlake.session import scratch_dir, stored
from custlake.sources.tables import RUN_COLUMNS, read_raw, table_path


def _same_person(customer_id: str) -> Column:
    """Ids are compared without surrounding white space and letter case."""
    return F.lower(trimmed(customer_id))


def deleted_customers(customers: DataFrame) -> DataFrame:
    """Ids (trimmed, lower case) that some run holds but the newest run does not."""
    newest = snapshots.newest_run(customers)
    if newest is None:
        return customers.select(F.col("customer_id").alias("gone")).limit(0)
    present = F.coalesce(newest.matches(), F.lit(False))
    return customers.where(F.col("customer_id").isNotNull()).groupBy(
        _same_person("customer_id").alias("gone")).agg(F.max(present).alias("present")).where(
        "NOT present").select("gone")


def erase_deleted_customers(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write customers and tickets, all runs, without the customers deleted at the source.

    The tables go to ``target`` (default: a new folder under the checkpoint root),
    partitioned by run and readable as raw tables; the ones read stay as they are.
    Returns the rows before, erased and left of each table and run.
    """
    target = target or scratch_dir(spark, "erased")
    gone = stored(deleted_customers(every_run(spark, tables_dir, "finance_customers")), "gone")
    reports = []
    for table in ("finance_customers", "support_tickets"):
        rows = read_raw(spark, tables_dir, table, every_column=True)
        kept = rows.join(gone, _same_person("customer_id") == gone.gone, "left_anti")
        kept.write.mode("errorifexists").partitionBy(*RUN_COLUMNS).parquet(table_path(target, table))
        left = spark.read.schema(rows.schema).parquet(table_path(target, table)).groupBy(*RUN_COLUMNS).agg(F.count(F.lit(1)).alias("left"))
        before = rows.groupBy(*RUN_COLUMNS).agg(F.count(F.lit(1)).alias("rows_before"))
        after = F.coalesce("left", F.lit(0).cast("bigint"))
        reports.append(before.join(left, [*RUN_COLUMNS], "left").select(
            F.lit(table).alias("dataset"), *RUN_COLUMNS, "rows_before",
            (F.col("rows_before") - after).alias("erased"), after.alias("rows_after")))
    return reports[0].unionByName(reports[1])


ERASE_DELETED_CUSTOMERS_SQL = f"""
WITH gone AS (
  SELECT DISTINCT lower(trim(customer_id)) AS id FROM finance_customers WHERE customer_id IS NOT NULL
  EXCEPT SELECT lower(trim(customer_id)) FROM {snapshots.duck_latest('finance_customers')}
), r AS (
  SELECT 'finance_customers' AS dataset, ingestion_date, run_id, customer_id FROM finance_customers
  UNION ALL SELECT 'support_tickets', ingestion_date, run_id, customer_id FROM support_tickets
), f AS (SELECT r.*, coalesce(lower(trim(customer_id)) IN (SELECT id FROM gone), false) AS hit FROM r)
SELECT dataset, ingestion_date, run_id, count(*) AS rows_before, count(*) FILTER (WHERE hit) AS erased,
       count(*) FILTER (WHERE NOT hit) AS rows_after
FROM f GROUP BY ALL
"""
