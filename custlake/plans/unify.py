"""Jobs of the unified customer view: order totals, ticket activity, unified rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custlake.functions.events import duck_events
from custlake.functions.times import duck_time
from custlake.operators import snapshots, unify
from custlake.session import checkpoint_root, use_utc
from custlake.sources.tables import read_raw

# Columns each dataset must have for the unified view.
REQUIRED = {
    "finance_customers": ["customer_id", "full_name"],
    "sales_orders": ["customer_id", "total"],
    "support_tickets": ["customer_id", "created_at", "updated_at", "events_json"],
}


def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer id, order count and exact spend in the newest order snapshot."""
    use_utc(spark)
    orders = read_raw(spark, tables_dir, "sales_orders", REQUIRED["sales_orders"])
    return unify.order_totals(snapshots.latest(orders))


def ticket_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer id, ticket count and latest creation, update and event time."""
    use_utc(spark)
    tickets = read_raw(spark, tables_dir, "support_tickets", REQUIRED["support_tickets"])
    return unify.ticket_activity(snapshots.latest(tickets))


def aligned_inputs(spark: SparkSession, tables_dir: str, run: snapshots.Run | None = None):
    """Customers, orders and tickets of one run: the shared newest run by default.

    Fails with :class:`~custlake.operators.snapshots.RunAlignmentError` when the
    three newest runs differ, and names dataset and columns when one is missing.
    """
    checkpoint_root(spark)
    tables = {name: read_raw(spark, tables_dir, name, cols) for name, cols in REQUIRED.items()}
    if run is None:
        run = snapshots.aligned_run(tables)
    c, o, t = (snapshots.at_run(tables[n], run) for n in REQUIRED)
    return run, c, o, t


def unified_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer of the newest aligned run with totals and provenance."""
    use_utc(spark)
    _, c, o, t = aligned_inputs(spark, tables_dir)
    return unify.unify_customers(c, o, t)


def _latest(table: str) -> str:
    return snapshots.duck_latest(table)


_EVENT_MAX = f"list_max(list_transform({duck_events('events_json')}, lambda e: {duck_time('e.ts')}))"

ORDER_TOTALS_SQL = f"""
SELECT customer_id, count(*) AS total_pedidos,
       coalesce(sum(total::DECIMAL(18,2))::DOUBLE, 0.0) AS valor_total
FROM {_latest('sales_orders')}
WHERE customer_id IS NOT NULL
GROUP BY customer_id
"""

TICKET_ACTIVITY_SQL = f"""
WITH t AS (
  SELECT customer_id, {duck_time('created_at')} AS c, {duck_time('updated_at')} AS u,
         {_EVENT_MAX} AS e
  FROM {_latest('support_tickets')}
  WHERE customer_id IS NOT NULL
), g AS (
  SELECT customer_id, count(*) AS qtde_chamados, max(c) AS last_created,
         max(u) AS last_updated, max(e) AS last_event
  FROM t GROUP BY customer_id
)
SELECT *, greatest(last_created, last_updated, last_event) AS ultima_interacao FROM g
"""

UNIFIED_CUSTOMERS_SQL = f"""
WITH o AS ({ORDER_TOTALS_SQL}), t AS ({TICKET_ACTIVITY_SQL}),
c AS {_latest('finance_customers')}
SELECT c.customer_id AS id_cliente, c.full_name AS nome,
       coalesce(o.total_pedidos, 0) AS total_pedidos,
       coalesce(o.valor_total, 0.0) AS valor_total,
       coalesce(t.qtde_chamados, 0) AS qtde_chamados,
       t.ultima_interacao,
       'postgres' || CASE WHEN coalesce(o.total_pedidos, 0) > 0 THEN ',mysql' ELSE '' END
                  || CASE WHEN coalesce(t.qtde_chamados, 0) > 0 THEN ',mongodb' ELSE '' END AS origens
FROM c LEFT JOIN o ON c.customer_id = o.customer_id
       LEFT JOIN t ON c.customer_id = t.customer_id
"""
