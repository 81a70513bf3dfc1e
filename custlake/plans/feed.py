"""The activity feed in which support staff look up what a customer did."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.functions.events import duck_events
from custlake.functions.times import duck_time
from custlake.operators.feed import activity_feed
from custlake.operators.lookup import rows_of_key, write_by_key
from custlake.plans.common import latest_sql, newest, returns
from custlake.session import scratch_dir, use_utc

FEED_SCHEMA = ("customer_id string, occurred_at timestamp, activity string, record_id string, "
               "amount double, detail string, part int")


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """A written feed, with the folder that holds each row in part."""
    return use_utc(spark).read.schema(FEED_SCHEMA).parquet(path)


def customer_activity_feed(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Write everything each customer did as one dated table, and return it.

    It goes to ``target``, by default a new folder under the checkpoint root.
    """
    names = ("finance_customers", "sales_orders", "finance_ledger", "support_tickets")
    rows = activity_feed(*[newest(spark, tables_dir, t) for t in names], returns(spark, tables_dir))
    target = target or scratch_dir(spark, "feed")
    write_by_key(rows, target, "customer_id", "occurred_at")
    return read_feed(spark, target).drop("part")


def customer_activities(spark: SparkSession, path: str, customer_id: str) -> DataFrame:
    """What one customer did, newest first, from a written feed."""
    return rows_of_key(read_feed(spark, path), "customer_id", customer_id).orderBy(
        F.col("occurred_at").desc_nulls_last(), "activity", "record_id")


CUSTOMER_ACTIVITY_FEED_SQL = f"""
WITH c AS (SELECT * FROM {latest_sql('finance_customers')}),
t AS (SELECT * FROM {latest_sql('support_tickets')}),
e AS (SELECT ticket_id, customer_id, unnest({duck_events('events_json')}) AS e FROM t),
a AS (
  SELECT customer_id, CASE WHEN regexp_full_match(created_at, '\\d{{4}}-\\d{{2}}-\\d{{2}}')
           THEN TRY_CAST(created_at AS TIMESTAMP) END AS occurred_at,
         'signup' AS activity, customer_id AS record_id, NULL::DOUBLE AS amount, NULL::VARCHAR AS detail FROM c
  UNION ALL SELECT customer_id, try_strptime(order_ts, '%Y-%m-%d %H:%M:%S'), 'order', order_id::VARCHAR,
         total, status FROM {latest_sql('sales_orders')}
  UNION ALL SELECT customer_id, {duck_time('entry_ts')}, 'ledger', ledger_id, amount, entry_type
         FROM {latest_sql('finance_ledger')}
  UNION ALL SELECT customer_id, {duck_time('created_at')}, 'ticket', ticket_id, NULL, status FROM t
  UNION ALL SELECT customer_id, {duck_time('e.ts')}, 'ticket_event', ticket_id, NULL, e.type FROM e
  UNION ALL SELECT customer_id, requested_at::TIMESTAMP, 'return', return_id::VARCHAR, refund::DOUBLE, reason
         FROM support_returns
)
SELECT * FROM a WHERE customer_id IN (SELECT customer_id FROM c)
"""
