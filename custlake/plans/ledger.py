"""Ledger jobs over the newest ledger snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custlake.functions.times import duck_time
from custlake.operators import ledger as L
from custlake.plans.common import latest_sql, newest, returns
from custlake.session import scratch_dir


def ledger_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer id, entries, exact credits, debits and net balance."""
    return L.ledger_balance(newest(spark, tables_dir, "finance_ledger"))


def ledger_monthly_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries and exact amount per UTC month and entry type."""
    return L.ledger_monthly_totals(newest(spark, tables_dir, "finance_ledger"))


def running_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running balance per customer after every entry, in time order."""
    return L.running_balance(newest(spark, tables_dir, "finance_ledger"))


def normalize_ledger_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry times rewritten as one UTC ISO text form."""
    return L.normalize_times(newest(spark, tables_dir, "finance_ledger"))


def ledger_order_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger debits and credits reconciled with orders through the order id in the text."""
    return L.ledger_order_match(
        newest(spark, tables_dir, "finance_ledger"), newest(spark, tables_dir, "sales_orders")
    )


def refund_review(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returned orders with what was paid, credited and refunded, and whether that is too much."""
    return L.refund_review(returns(spark, tables_dir), newest(spark, tables_dir, "finance_ledger"))


def double_postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger entries booked more than once under different ids."""
    return L.double_postings(newest(spark, tables_dir, "finance_ledger"))


def typed_ledger(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Valid ledger rows with declared types; invalid rows go to a quarantine table.

    The quarantine table (the raw row plus ``reasons``) is written under
    ``quarantine_dir``, by default a new folder under the checkpoint root.
    """
    valid, invalid = L.typed_ledger(newest(spark, tables_dir, "finance_ledger"))
    target = quarantine_dir or scratch_dir(spark, "ledger-quarantine")
    invalid.write.mode("errorifexists").parquet(target)
    return valid


_L = latest_sql("finance_ledger")
_O = latest_sql("sales_orders")
_T = duck_time("entry_ts")

LEDGER_BALANCE_SQL = f"""
WITH g AS (
  SELECT customer_id, count(*) AS entries,
    coalesce(sum(amount::DECIMAL(18,2)) FILTER (WHERE entry_type = 'CREDIT'), 0) AS c,
    coalesce(sum(amount::DECIMAL(18,2)) FILTER (WHERE entry_type = 'DEBIT'), 0) AS d
  FROM {_L} GROUP BY customer_id
)
SELECT customer_id, entries, c::DOUBLE AS credits, d::DOUBLE AS debits, (c - d)::DOUBLE AS balance FROM g
"""

LEDGER_MONTHLY_TOTALS_SQL = f"""
WITH t AS (SELECT {_T} AS ts, entry_type, amount FROM {_L})
SELECT date_trunc('month', ts)::DATE AS month, entry_type, count(*) AS entries,
       sum(amount::DECIMAL(18,2))::DOUBLE AS amount
FROM t WHERE ts IS NOT NULL GROUP BY ALL
"""

RUNNING_BALANCE_SQL = f"""
WITH t AS (
  SELECT ledger_id, customer_id, {_T} AS entry_time, TRY_CAST(ledger_id AS DECIMAL(38,0)) AS n,
    CASE WHEN entry_type = 'CREDIT' THEN amount::DECIMAL(18,2)
         WHEN entry_type = 'DEBIT' THEN -amount::DECIMAL(18,2) ELSE 0 END AS s
  FROM {_L}
)
SELECT ledger_id, customer_id, entry_time,
  (sum(s) OVER (PARTITION BY customer_id ORDER BY entry_time, n NULLS FIRST, ledger_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::DOUBLE AS balance
FROM t WHERE entry_time IS NOT NULL
"""

NORMALIZE_LEDGER_TIMES_SQL = f"""
WITH t AS (SELECT ledger_id, {_T} AS ts FROM {_L})
SELECT ledger_id,
  CASE WHEN ts IS NULL THEN NULL
       WHEN microsecond(ts) % 1000000 = 0 THEN strftime(ts, '%Y-%m-%dT%H:%M:%S') || '+00:00'
       ELSE strftime(ts, '%Y-%m-%dT%H:%M:%S.%f') || '+00:00' END AS entry_ts_utc
FROM t
"""

LEDGER_ORDER_MATCH_SQL = f"""
WITH r AS (
  SELECT TRY_CAST(nullif(regexp_extract(coalesce(description, ''), '(\\d{{6,}})', 1), '') AS BIGINT) AS order_id,
         entry_type, amount FROM {_L}
), g AS (
  SELECT order_id, count(*) FILTER (WHERE entry_type = 'DEBIT') AS debit_entries,
    coalesce(sum(amount::DECIMAL(18,2)) FILTER (WHERE entry_type = 'DEBIT'), 0) AS deb,
    coalesce(sum(amount::DECIMAL(18,2)) FILTER (WHERE entry_type = 'CREDIT'), 0) AS cred
  FROM r WHERE order_id IS NOT NULL GROUP BY order_id
), j AS (
  SELECT o.order_id, o.total, o.status, coalesce(g.debit_entries, 0) AS debit_entries,
         coalesce(g.deb, 0)::DECIMAL(28,2) AS deb, coalesce(g.cred, 0)::DECIMAL(28,2) AS cred
  FROM {_O} o LEFT JOIN g ON o.order_id = g.order_id
)
SELECT order_id, total, debit_entries, deb::DOUBLE AS debited, cred::DOUBLE AS credited,
  CASE WHEN debit_entries = 0 THEN 'unpaid'
       WHEN deb - cred = CASE WHEN status = 'CANCELED' THEN 0 ELSE total::DECIMAL(18,2) END THEN 'matched'
       ELSE 'mismatch' END AS state
FROM j
"""

REFUND_REVIEW_SQL = f"""
WITH e AS (
  SELECT TRY_CAST(nullif(regexp_extract(description, '(\\d{{6,}})', 1), '') AS BIGINT) AS order_id,
         entry_type, amount::DECIMAL(18,2) AS amount FROM {_L}
), g AS (
  SELECT order_id, count(*) FILTER (WHERE entry_type = 'DEBIT') AS debits,
    sum(amount) FILTER (WHERE entry_type = 'DEBIT') AS paid,
    sum(amount) FILTER (WHERE entry_type = 'CREDIT') AS credited
  FROM e GROUP BY order_id
), r AS (
  SELECT order_id, count(*) AS returns, coalesce(sum(refund), 0) AS refunds FROM support_returns GROUP BY order_id
), j AS (
  SELECT r.*, coalesce(debits, 0) AS debits, coalesce(paid, 0) AS paid, coalesce(credited, 0) AS credited
  FROM r LEFT JOIN g ON r.order_id = g.order_id
)
SELECT order_id, returns, refunds::DOUBLE AS refunds, paid::DOUBLE AS paid, credited::DOUBLE AS credited,
  CASE WHEN debits = 0 THEN 'unpaid' WHEN refunds + credited > paid THEN 'over' ELSE 'covered' END AS state
FROM j
"""

DOUBLE_POSTINGS_SQL = f"""
WITH g AS (
  SELECT customer_id, entry_ts, entry_type, amount, description, count(*) AS copies,
         list(ledger_id ORDER BY TRY_CAST(ledger_id AS DECIMAL(38,0)) NULLS FIRST, ledger_id) AS ledger_ids
  FROM {_L} GROUP BY ALL HAVING count(*) > 1
)
SELECT ledger_ids[1] AS first_ledger_id, customer_id, amount, copies, ledger_ids FROM g
"""

TYPED_LEDGER_SQL = f"""
SELECT ledger_id::BIGINT AS ledger_id, customer_id, {_T} AS entry_time, entry_type,
       amount::DECIMAL(12,2) AS amount, description
FROM {_L}
WHERE regexp_full_match(ledger_id, '[0-9]+') AND TRY_CAST(ledger_id AS BIGINT) IS NOT NULL
  AND {_T} IS NOT NULL AND entry_type IN ('CREDIT', 'DEBIT')
  AND amount IS NOT NULL AND amount >= 0 AND amount::DECIMAL(12,2)::DOUBLE = amount
"""
