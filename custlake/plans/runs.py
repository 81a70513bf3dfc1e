"""Jobs over ingest runs: newest runs, manifests, completeness, diffs and histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custlake.operators import history as H
from custlake.plans.common import every_run, latest_sql, newest, previous_sql
from custlake.sources.tables import DATASETS

ALL_TABLES = [d.table for d in DATASETS]
ALIGNED_TABLES = ["finance_customers", "sales_orders", "support_tickets"]
KEYED_TABLES = ["finance_customers", "finance_ledger", "sales_orders", "sales_order_items"]


def _tables(spark, tables_dir, names):
    return {n: every_run(spark, tables_dir, n) for n in names}


def latest_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw table's newest run and its row count."""
    return H.latest_runs(_tables(spark, tables_dir, ALL_TABLES))


def run_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run in the lake with its datasets, row counts and folders."""
    return H.run_manifest(_tables(spark, tables_dir, ALL_TABLES))


def incomplete_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs that lack one or more datasets."""
    return H.incomplete_runs(_tables(spark, tables_dir, ALL_TABLES))


def snapshot_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether customers, orders and tickets share one newest run."""
    return H.alignment(_tables(spark, tables_dir, ALIGNED_TABLES))


def latest_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Only the newest customer snapshot, unchanged, run columns included."""
    return newest(spark, tables_dir, "finance_customers")


def vanished_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers of earlier snapshots missing from the newest one."""
    return H.vanished(every_run(spark, tables_dir, "finance_customers"))


def late_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders that reached the lake only after runs that started after they were placed."""
    return H.late_orders(every_run(spark, tables_dir, "sales_orders"))


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer snapshots turned into versions with their run ranges."""
    return H.customer_history(every_run(spark, tables_dir, "finance_customers"))


def order_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each order's status across all snapshots."""
    return H.order_status_history(every_run(spark, tables_dir, "sales_orders"))


def snapshot_diff_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders added, removed or changed between the two newest snapshots."""
    return H.snapshot_diff(every_run(spark, tables_dir, "sales_orders"))


def run_row_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Added, removed, changed and unchanged rows between consecutive runs of each keyed table."""
    from functools import reduce

    parts = [H.row_changes(n, every_run(spark, tables_dir, n)) for n in KEYED_TABLES]
    return reduce(DataFrame.unionByName, parts)


def orphan_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, tickets and ledger entries pointing to no known customer."""
    refs = {n: newest(spark, tables_dir, n, ["customer_id"])
            for n in ("sales_orders", "support_tickets", "finance_ledger")}
    return H.orphan_references(newest(spark, tables_dir, "finance_customers"), refs)


_RUNS = " UNION ".join(f"SELECT DISTINCT ingestion_date, run_id FROM {t}" for t in ALL_TABLES)
_COUNTS = " UNION ALL ".join(
    f"SELECT '{d.table}' AS tbl, {i} AS pos, '{d.source}' AS source, '{d.entity}' AS entity, "
    f"ingestion_date, run_id, count(*) AS rows FROM {d.table} GROUP BY ingestion_date, run_id"
    for i, d in enumerate(DATASETS)
)

LATEST_RUN_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS dataset, ingestion_date, run_id, count(*) AS rows FROM {latest_sql(t)} "
    f"GROUP BY ingestion_date, run_id" for t in ALL_TABLES
)

RUN_MANIFEST_SQL = f"""
WITH c AS ({_COUNTS})
SELECT ingestion_date, run_id,
  list({{'source': source, 'entity': entity, 'rows': rows,
        'key': 'raw/' || source || '/' || entity || '/ingestion_date=' || ingestion_date || '/run_id=' || run_id || '/'}}
       ORDER BY pos) AS datasets,
  count(*) = {len(DATASETS)} AS complete
FROM c WHERE rows > 0 GROUP BY ingestion_date, run_id
"""

INCOMPLETE_RUNS_SQL = f"""
WITH r AS ({_RUNS}), c AS ({_COUNTS}),
m AS (
  SELECT r.ingestion_date, r.run_id, t.tbl, t.pos
  FROM r CROSS JOIN (SELECT DISTINCT tbl, pos FROM c) t
  WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.tbl = t.tbl AND c.ingestion_date = r.ingestion_date
                    AND c.run_id = r.run_id)
)
SELECT ingestion_date, run_id, list(tbl ORDER BY pos) AS missing FROM m GROUP BY ALL
"""

SNAPSHOT_ALIGNMENT_SQL = f"""
WITH n AS ({" UNION ALL ".join(
    f"SELECT '{t}' AS dataset, (SELECT max(ingestion_date || '|' || run_id) FROM {t}) AS k"
    for t in ALIGNED_TABLES)})
SELECT dataset, split_part(k, '|', 1) AS ingestion_date, split_part(k, '|', 2) AS run_id,
       (SELECT count(DISTINCT k) = 1 AND count(k) = {len(ALIGNED_TABLES)} FROM n) AS aligned
FROM n
"""

LATEST_CUSTOMERS_SQL = f"SELECT * FROM {latest_sql('finance_customers')}"

VANISHED_CUSTOMERS_SQL = f"""
WITH l AS (
  SELECT customer_id, arg_max(run_id, ingestion_date || '|' || run_id) AS last_run_id,
         arg_max(full_name, ingestion_date || '|' || run_id) AS full_name,
         arg_max(email, ingestion_date || '|' || run_id) AS email
  FROM finance_customers GROUP BY customer_id
)
SELECT * FROM l WHERE customer_id NOT IN (SELECT customer_id FROM {latest_sql('finance_customers')})
"""

LATE_ORDERS_SQL = """
WITH r AS (SELECT DISTINCT ingestion_date, run_id, strptime(run_id, '%Y%m%dT%H%M%SZ') AS t FROM sales_orders),
f AS (
  SELECT order_id, arg_min(ingestion_date, ingestion_date || '|' || run_id) AS d,
         arg_min(run_id, ingestion_date || '|' || run_id) AS first_run_id,
         arg_min(order_ts, ingestion_date || '|' || run_id) AS order_ts
  FROM sales_orders GROUP BY order_id
), m AS (
  SELECT f.order_id, f.order_ts, f.first_run_id,
    (SELECT count(*) FROM r WHERE (r.ingestion_date, r.run_id) < (f.d, f.first_run_id)
       AND r.t > TRY_STRPTIME(f.order_ts, '%Y-%m-%d %H:%M:%S'))::INT AS missed_runs
  FROM f
)
SELECT * FROM m WHERE missed_runs > 0
"""

CUSTOMER_HISTORY_SQL = """
WITH r AS (SELECT ingestion_date, run_id, row_number() OVER (ORDER BY ingestion_date, run_id) AS seq
           FROM (SELECT DISTINCT ingestion_date, run_id FROM finance_customers)),
c AS (SELECT DISTINCT c.*, r.seq FROM finance_customers c JOIN r USING (ingestion_date, run_id)),
w AS (
  SELECT *, lag(seq) OVER (PARTITION BY customer_id ORDER BY seq) AS pseq,
    lag({'a': full_name, 'b': email, 'c': phone, 'd': city, 'e': state, 'f': created_at})
      OVER (PARTITION BY customer_id ORDER BY seq) AS pv
  FROM c
), s AS (
  SELECT *, sum(CASE WHEN pseq IS NULL OR pseq <> seq - 1 OR pv IS DISTINCT FROM
     {'a': full_name, 'b': email, 'c': phone, 'd': city, 'e': state, 'f': created_at} THEN 1 ELSE 0 END)
     OVER (PARTITION BY customer_id ORDER BY seq) AS version
  FROM w
), g AS (
  SELECT customer_id, version, any_value(full_name) AS full_name, any_value(email) AS email,
         any_value(phone) AS phone, any_value(city) AS city, any_value(state) AS state,
         any_value(created_at) AS created_at, min(seq) AS lo, max(seq) AS hi
  FROM s GROUP BY customer_id, version
)
SELECT customer_id, full_name, email, phone, city, state, created_at,
       (SELECT run_id FROM r WHERE r.seq = g.lo) AS valid_from_run_id,
       (SELECT run_id FROM r WHERE r.seq = g.hi) AS valid_to_run_id,
       g.hi = (SELECT max(seq) FROM r) AS is_current
FROM g
"""

ORDER_STATUS_HISTORY_SQL = """
WITH r AS (SELECT ingestion_date, run_id, row_number() OVER (ORDER BY ingestion_date, run_id) AS seq
           FROM (SELECT DISTINCT ingestion_date, run_id FROM sales_orders)),
o AS (SELECT DISTINCT o.order_id, o.status, r.seq FROM sales_orders o JOIN r USING (ingestion_date, run_id)),
w AS (SELECT *, lag(status) OVER (PARTITION BY order_id ORDER BY seq) AS p,
             row_number() OVER (PARTITION BY order_id ORDER BY seq) AS k FROM o)
SELECT order_id, list(status ORDER BY seq) FILTER (WHERE k = 1 OR p IS DISTINCT FROM status) AS statuses,
       count(*)::INT AS runs, arg_max(status, seq) AS final_status
FROM w GROUP BY order_id
"""

SNAPSHOT_DIFF_ORDERS_SQL = f"""
WITH n AS {latest_sql('sales_orders')}, o AS {previous_sql('sales_orders')},
j AS (
  SELECT coalesce(n.order_id, o.order_id) AS order_id, n.order_id IS NOT NULL AS in_new,
         o.order_id IS NOT NULL AS in_old, o.status AS old_status, n.status AS new_status,
         list_filter([
           CASE WHEN n.customer_id IS DISTINCT FROM o.customer_id THEN 'customer_id' END,
           CASE WHEN n.order_ts IS DISTINCT FROM o.order_ts THEN 'order_ts' END,
           CASE WHEN n.status IS DISTINCT FROM o.status THEN 'status' END,
           CASE WHEN n.total IS DISTINCT FROM o.total THEN 'total' END,
           CASE WHEN n.currency IS DISTINCT FROM o.currency THEN 'currency' END,
           CASE WHEN n.payment_method IS DISTINCT FROM o.payment_method THEN 'payment_method' END,
           CASE WHEN n.sales_channel IS DISTINCT FROM o.sales_channel THEN 'sales_channel' END
         ], lambda x: x IS NOT NULL) AS cc
  FROM n FULL OUTER JOIN o ON n.order_id = o.order_id
), k AS (
  SELECT *, CASE WHEN NOT in_old THEN 'added' WHEN NOT in_new THEN 'removed'
                 WHEN len(cc) > 0 THEN 'changed' END AS change FROM j
)
SELECT order_id, change, CASE WHEN change = 'changed' THEN cc ELSE []::VARCHAR[] END AS changed_columns,
       old_status, new_status
FROM k WHERE change IS NOT NULL
"""


def _row_changes_sql(table: str, key: str, values: list[str]) -> str:
    v = "{" + ", ".join(f"'{c}': {c}" for c in values) + "}"
    return f"""
SELECT '{table}' AS dataset, r.run_id,
  count(*) FILTER (WHERE b.{key} IS NULL AND a.{key} IS NOT NULL) AS added,
  count(*) FILTER (WHERE a.{key} IS NULL AND b.{key} IS NOT NULL) AS removed,
  count(*) FILTER (WHERE a.{key} IS NOT NULL AND b.{key} IS NOT NULL AND a.v IS DISTINCT FROM b.v) AS changed,
  count(*) FILTER (WHERE a.{key} IS NOT NULL AND b.{key} IS NOT NULL AND a.v IS NOT DISTINCT FROM b.v) AS unchanged
FROM (SELECT ingestion_date, run_id, row_number() OVER (ORDER BY ingestion_date, run_id) AS seq
      FROM (SELECT DISTINCT ingestion_date, run_id FROM {table})) r
LEFT JOIN (
  (SELECT DISTINCT {key}, seq, {v} AS v FROM {table} JOIN (SELECT ingestion_date, run_id,
     row_number() OVER (ORDER BY ingestion_date, run_id) AS seq FROM (SELECT DISTINCT ingestion_date, run_id FROM {table}))
     USING (ingestion_date, run_id)) a
  FULL OUTER JOIN
  (SELECT DISTINCT {key}, seq + 1 AS seq, {v} AS v FROM {table} JOIN (SELECT ingestion_date, run_id,
     row_number() OVER (ORDER BY ingestion_date, run_id) AS seq FROM (SELECT DISTINCT ingestion_date, run_id FROM {table}))
     USING (ingestion_date, run_id)) b
  ON a.{key} = b.{key} AND a.seq = b.seq
) ON coalesce(a.seq, b.seq) = r.seq
WHERE r.seq > 1
GROUP BY r.run_id
"""


def _keyed_sql() -> str:
    from custlake.sources.tables import BY_TABLE

    parts = []
    for t in KEYED_TABLES:
        ds = BY_TABLE[t]
        parts.append(_row_changes_sql(t, ds.key, [c for c in ds.data_columns if c != ds.key]))
    return " UNION ALL ".join(parts)


RUN_ROW_CHANGES_SQL = _keyed_sql()

ORPHAN_REFERENCES_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS dataset, count(*) AS rows, count(*) FILTER (WHERE x.customer_id IS NULL) AS null_ids,
  count(*) FILTER (WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM c)) AS unmatched,
  count(*) FILTER (WHERE x.customer_id IS NOT NULL AND x.customer_id NOT IN (SELECT customer_id FROM c)
    AND lower(regexp_replace(x.customer_id, '^\\s+|\\s+$', '', 'g')) IN (SELECT customer_id FROM c)) AS fixable
FROM {latest_sql(t)} x"""
    for t in ("sales_orders", "support_tickets", "finance_ledger")
)
ORPHAN_REFERENCES_SQL = f"WITH c AS {latest_sql('finance_customers')} " + ORPHAN_REFERENCES_SQL
