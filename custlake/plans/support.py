"""Support jobs over the newest tickets snapshot (and, for the backlog, every run)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custlake.functions.events import duck_events
from custlake.functions.times import duck_time
from custlake.operators import support as S
from custlake.plans.common import every_run, latest_sql, newest


def event_unnest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per support event; tickets without events keep one empty row."""
    return S.event_unnest(newest(spark, tables_dir, "support_tickets"))


def document_flatten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored document flattened into fixed columns."""
    return S.document_flatten(newest(spark, tables_dir, "support_tickets"))


def agent_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replies and tickets per support agent per UTC day."""
    return S.agent_workload(newest(spark, tables_dir, "support_tickets"))


def ticket_resolution_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours from opening to the first resolution event of each resolved ticket."""
    return S.resolution_times(newest(spark, tables_dir, "support_tickets"))


def ticket_first_response(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minutes until the first agent reply on each ticket."""
    return S.first_response(newest(spark, tables_dir, "support_tickets"))


def stale_open_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets unresolved more than a week after their last activity."""
    return S.stale_open(newest(spark, tables_dir, "support_tickets"))


def ticket_backlog_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tickets and rows per status in every run."""
    return S.backlog_by_run(every_run(spark, tables_dir, "support_tickets"))


def duplicate_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents stored more than once in the newest snapshot."""
    return S.duplicate_rows(newest(spark, tables_dir, "support_tickets"))


def ticket_order_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each ticket's related order exists and belongs to the ticket's customer."""
    return S.order_links(
        newest(spark, tables_dir, "support_tickets"), newest(spark, tables_dir, "sales_orders")
    )


_T = latest_sql("support_tickets")
_D = f"(SELECT DISTINCT * FROM {_T})"
_EV = duck_events("events_json")


def _first(cond: str) -> str:
    return (f"list_min(list_filter(list_transform(list_filter({_EV}, lambda e: {cond}), "
            f"lambda e: {duck_time('e.ts')}), lambda t: t IS NOT NULL))")


EVENT_UNNEST_SQL = f"""
WITH t AS (SELECT ticket_id, customer_id, {_EV} AS ev FROM {_T}),
x AS (
  SELECT ticket_id, customer_id, CASE WHEN len(ev) = 0 THEN [NULL] ELSE ev END AS ev2,
         len(ev) AS n FROM t
), u AS (
  SELECT ticket_id, customer_id, n, unnest(ev2) AS e, unnest(range(len(ev2))) AS p FROM x
)
SELECT ticket_id, customer_id, CASE WHEN n = 0 THEN NULL ELSE p::INT END AS event_pos,
       {duck_time('e.ts')} AS event_time, e.type AS event_type, e.by AS event_by, e.text AS event_text
FROM u
"""

AGENT_WORKLOAD_SQL = f"""
WITH t AS (SELECT ticket_id, unnest({_EV}) AS e FROM {_D}),
r AS (SELECT ticket_id, e.by AS agent, {duck_time('e.ts')} AS ts FROM t
      WHERE e.type = 'reply' AND e.by IS NOT NULL AND e.by <> 'customer')
SELECT agent, ts::DATE AS day, count(*) AS replies, count(DISTINCT ticket_id) AS tickets
FROM r WHERE ts IS NOT NULL GROUP BY ALL
"""

TICKET_RESOLUTION_TIMES_SQL = f"""
WITH t AS (SELECT ticket_id, {duck_time('created_at')} AS created_at,
                  {_first("e.type = 'resolved'")} AS resolved_at FROM {_D})
SELECT ticket_id, created_at, resolved_at,
       (epoch_us(resolved_at) - epoch_us(created_at)) / 3600000000.0 AS hours
FROM t WHERE created_at IS NOT NULL AND resolved_at IS NOT NULL
"""

TICKET_FIRST_RESPONSE_SQL = f"""
WITH t AS (SELECT ticket_id, {duck_time('created_at')} AS created_at,
                  {_first("e.by IS NOT NULL AND e.by <> 'customer' AND e.type = 'reply'")} AS first_reply_at
           FROM {_D})
SELECT ticket_id, created_at, first_reply_at,
       (epoch_us(first_reply_at) - epoch_us(created_at)) / 60000000.0 AS minutes
FROM t WHERE created_at IS NOT NULL
"""

STALE_OPEN_TICKETS_SQL = f"""
WITH t AS (
  SELECT ticket_id, status,
    greatest({duck_time('created_at')}, {duck_time('updated_at')},
             list_max(list_transform({_EV}, lambda e: {duck_time('e.ts')}))) AS last_activity,
    strptime(run_id, '%Y%m%dT%H%M%SZ') AS as_of
  FROM {_D}
), s AS (
  SELECT *, (epoch_us(as_of) - epoch_us(last_activity)) / 86400000000.0 AS idle_days FROM t
)
SELECT ticket_id, status, last_activity, idle_days FROM s
WHERE upper(status) IS DISTINCT FROM 'RESOLVED' AND (last_activity IS NULL OR idle_days > 7)
"""

TICKET_BACKLOG_BY_RUN_SQL = """
SELECT run_id, coalesce(upper(status), 'UNKNOWN') AS status, count(DISTINCT ticket_id) AS tickets,
       count(*) AS rows
FROM support_tickets GROUP BY ALL
"""

DUPLICATE_TICKETS_SQL = f"""
SELECT ticket_id, count(*) AS copies FROM {_T}
GROUP BY ticket_id, customer_id, order_id, status, created_at, updated_at, events_json, document_json,
         ingestion_date, run_id
HAVING count(*) > 1
"""

TICKET_ORDER_LINKS_SQL = f"""
SELECT t.ticket_id, t.order_id, o.order_id IS NOT NULL AS order_exists,
  CASE WHEN o.order_id IS NULL OR t.customer_id IS NULL THEN NULL
       ELSE coalesce(t.customer_id = o.customer_id, false) END AS same_customer
FROM {_T} t LEFT JOIN {latest_sql('sales_orders')} o ON t.order_id = o.order_id
WHERE t.order_id IS NOT NULL
"""

DOCUMENT_FLATTEN_SQL = f"""
WITH d AS (SELECT document_json AS doc, coalesce(json_valid(document_json), false) AS ok FROM {_T})
SELECT
  CASE WHEN ok THEN json_extract_string(doc, '$.ticket_id') END AS ticket_id,
  CASE WHEN ok THEN json_extract_string(doc, '$.customer_id') END AS customer_id,
  CASE WHEN ok AND regexp_full_match(json_extract_string(doc, '$.related.order_id'), '-?\\d+')
       THEN TRY_CAST(json_extract_string(doc, '$.related.order_id') AS BIGINT) END AS order_id,
  CASE WHEN ok THEN json_extract_string(doc, '$.status') END AS status,
  CASE WHEN ok THEN json_extract_string(doc, '$.created_at') END AS created_at,
  CASE WHEN ok THEN json_extract_string(doc, '$.updated_at') END AS updated_at,
  CASE WHEN NOT ok THEN '[]'
       WHEN json_extract(doc, '$.events') IS NULL OR json_type(json_extract(doc, '$.events')) = 'NULL'
       THEN '[]' ELSE json_extract(doc, '$.events')::VARCHAR END AS events,
  CASE WHEN ok AND json_type(doc) = 'OBJECT' THEN list_sort(list_filter(json_keys(doc),
       lambda k: k NOT IN ('ticket_id', 'customer_id', 'related', 'status', 'created_at', 'updated_at', 'events')))
       ELSE []::VARCHAR[] END AS extra_fields
FROM d
"""
