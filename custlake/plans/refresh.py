"""The curated customer table kept up to date run by run, writing only customers that changed.

Its rows lie in ``{lake}/curated/clientes_por_mudanca`` as a base and layers of changes.
The run they belong to is noted once for the whole table and stamped on when it is
read, so that a customer without changes is not written again for its lineage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.operators import snapshots, unify
from custlake.plans.publish import CURATED_COLUMNS, CURATED_PUBLISH_SQL, with_lineage
from custlake.plans.unify import aligned_inputs
from custlake.session import scratch_dir, stored, use_utc
from custlake.sources.layers import merge_layers, read_layers, read_note, write_base, write_changes
from custlake.sources.tables import read_raw


def refreshed_path(lake: str) -> str:
    return f"{lake}/curated/clientes_por_mudanca"


def refreshed_run(spark: SparkSession, lake: str) -> snapshots.Run:
    """The run that the table stands at."""
    return snapshots.Run(*read_note(spark, refreshed_path(lake)).split(" ", 1))


def read_refreshed(spark: SparkSession, lake: str) -> DataFrame:
    """The table as last refreshed, with the lineage of its run."""
    rows = read_layers(use_utc(spark), refreshed_path(lake))
    return with_lineage(rows, refreshed_run(spark, lake)).select(*CURATED_COLUMNS)


def _note(run: snapshots.Run) -> str:
    return f"{run.ingestion_date} {run.run_id}"


def start(spark: SparkSession, tables_dir: str, lake: str, run: snapshots.Run | None = None) -> None:
    """Write the whole table as of ``run``, by default the newest one."""
    run, customers, orders, tickets = aligned_inputs(use_utc(spark), tables_dir, run)
    write_base(unify.unify_customers(customers, orders, tickets), refreshed_path(lake), _note(run))


def changed_customers(before: tuple, after: tuple) -> DataFrame:
    """Customer ids whose unified row can differ between two runs' customers, orders and tickets.

    Each row that the unified view reads counts as two 64-bit hashes, added for
    the new run and subtracted for the old one.  Unchanged rows cancel out in one
    aggregate over both runs, whose partial sums absorb busy customers.
    """
    columns = (["full_name"], ["total"], ["created_at", "updated_at", "events_json"])
    signed = []
    for sign, tables in ((-1, before), (1, after)):
        for i, (df, cols) in enumerate(zip(tables, columns)):
            # A null adds nothing to a hash, so whether it is there is hashed too.
            row = [F.lit(i), *cols, *[F.col(c).isNull() for c in cols]]
            signed.append(df.select("customer_id", *[
                (F.xxhash64(F.lit(seed), *row).cast("decimal(20,0)") * sign).alias(f"h{seed}") for seed in (1, 2)]))
    sums = reduce(DataFrame.unionByName, signed).groupBy("customer_id").agg(
        F.sum("h1").alias("h1"), F.sum("h2").alias("h2"))
    return sums.where("h1 != 0 OR h2 != 0").select("customer_id")


def refresh(spark: SparkSession, tables_dir: str, lake: str) -> DataFrame:
    """Bring the table to the newest run; returns it.

    Only customers whose inputs changed are computed and written.  Orders and tickets
    are narrowed to them before they are summed where the list of these customers is
    small enough to broadcast, and after it elsewhere, so that a busy account's rows never
    meet in one task.
    """
    old = aligned_inputs(use_utc(spark), tables_dir, refreshed_run(spark, lake))[1:]
    run, *new = aligned_inputs(spark, tables_dir)
    changed = stored(changed_customers(old, new), "changed")
    customers, orders, tickets = new
    narrow = customers.join(changed, customers.customer_id.eqNullSafe(changed.customer_id), "left_semi")
    rows = unify.unify_figures(
        narrow, unify.order_totals(orders).join(changed, "customer_id", "left_semi"),
        unify.ticket_activity(tickets).join(changed, "customer_id", "left_semi"))
    write_changes(rows, changed.withColumnRenamed("customer_id", "id_cliente"), refreshed_path(lake), _note(run))
    merge_layers(spark, refreshed_path(lake))
    return read_refreshed(spark, lake)


def incremental_curated_refresh(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Write the table as of the run before the newest, then refresh it to the newest run."""
    lake = lake or scratch_dir(spark, "lake")
    start(spark, tables_dir, lake, snapshots.previous_run(read_raw(spark, tables_dir, "finance_customers")))
    return refresh(spark, tables_dir, lake)


INCREMENTAL_CURATED_REFRESH_SQL = CURATED_PUBLISH_SQL
