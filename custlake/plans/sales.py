"""Shop analytics jobs over the newest order and order-line snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custlake.operators import sales
from custlake.plans.common import latest_sql, newest, returns
from custlake.session import scratch_dir

FACTS_TABLE = "order_line_facts"


def daily_orders_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily order count, cancellations and revenue per normalised sales channel."""
    return sales.daily_orders_by_channel(newest(spark, tables_dir, "sales_orders"))


def monthly_customer_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly order count and exact spend per customer id."""
    return sales.monthly_customer_spend(newest(spark, tables_dir, "sales_orders"))


def cancellation_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of cancelled orders per payment method and sales channel."""
    return sales.cancellation_rates(newest(spark, tables_dir, "sales_orders"))


def customer_order_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer, first and last order and orders per status."""
    return sales.customer_order_timeline(newest(spark, tables_dir, "sales_orders"))


def repeat_purchase_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days between consecutive orders of each customer."""
    return sales.repeat_purchase_intervals(newest(spark, tables_dir, "sales_orders"))


def customer_recency_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recency, frequency and spend per customer with quintile scores."""
    return sales.recency_frequency(newest(spark, tables_dir, "sales_orders"))


def sku_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, lines, revenue and orders per SKU, skipping cancelled orders."""
    return sales.sku_revenue(
        newest(spark, tables_dir, "sales_order_items"), newest(spark, tables_dir, "sales_orders")
    )


def product_complaint_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per SKU, the share of orders that led to a support ticket or a return."""
    return sales.complaint_rates(newest(spark, tables_dir, "sales_order_items"),
                                 newest(spark, tables_dir, "support_tickets"), returns(spark, tables_dir))


def product_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SKUs sold under more than one product name text."""
    return sales.product_name_variants(newest(spark, tables_dir, "sales_order_items"))


def order_item_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose total disagrees with their lines, and lines without an order."""
    return sales.order_item_reconciliation(
        newest(spark, tables_dir, "sales_orders"), newest(spark, tables_dir, "sales_order_items")
    )


def order_line_facts(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """The wide sales table for reporting tools, written to ``lake`` and registered as ``order_line_facts``."""
    rows = sales.order_line_facts(*[newest(spark, tables_dir, t) for t in (
        "sales_order_items", "sales_orders", "finance_customers")])
    path = f"{lake or scratch_dir(spark, 'lake')}/curated/{FACTS_TABLE}"
    rows.write.mode("overwrite").parquet(path)
    spark.sql(f"DROP TABLE IF EXISTS {FACTS_TABLE}")
    spark.catalog.createTable(FACTS_TABLE, path, "parquet", rows.schema)
    return spark.read.schema(rows.schema).parquet(path)


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of SKUs that share an order, with their lift."""
    return sales.products_bought_together(newest(spark, tables_dir, "sales_order_items"))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each first-order month's customers who order again in later months."""
    return sales.cohort_retention(newest(spark, tables_dir, "sales_orders"))


_O = latest_sql("sales_orders")
_I = latest_sql("sales_order_items")

DAILY_ORDERS_BY_CHANNEL_SQL = f"""
SELECT TRY_CAST(substr(order_ts, 1, 10) AS DATE) AS day,
       coalesce(upper(trim(sales_channel)), 'UNKNOWN') AS channel,
       count(*) AS orders, count(*) FILTER (WHERE status = 'CANCELED') AS cancelled,
       sum(total::DECIMAL(18,2))::DOUBLE AS revenue
FROM {_O} GROUP BY ALL
"""

MONTHLY_CUSTOMER_SPEND_SQL = f"""
SELECT customer_id, date_trunc('month', TRY_CAST(substr(order_ts, 1, 10) AS DATE))::DATE AS month,
       count(*) AS orders, sum(total::DECIMAL(18,2))::DOUBLE AS spend
FROM {_O} WHERE customer_id IS NOT NULL GROUP BY ALL
"""

CANCELLATION_RATES_SQL = f"""
SELECT payment_method, sales_channel, count(*) AS orders,
       count(*) FILTER (WHERE status = 'CANCELED') AS cancelled,
       (count(*) FILTER (WHERE status = 'CANCELED'))::DOUBLE / count(*) AS rate
FROM {_O} GROUP BY ALL
"""

CUSTOMER_ORDER_TIMELINE_SQL = f"""
WITH s AS (
  SELECT customer_id, status, count(*) AS n, min(order_ts) AS f, max(order_ts) AS l
  FROM {_O} WHERE customer_id IS NOT NULL GROUP BY ALL
)
SELECT customer_id, min(f) AS first_order, max(l) AS last_order,
       map_from_entries(list({{'k': status, 'v': n}}) FILTER (WHERE status IS NOT NULL)) AS statuses
FROM s GROUP BY customer_id
"""

REPEAT_PURCHASE_INTERVALS_SQL = f"""
WITH o AS (
  SELECT order_id, customer_id, TRY_STRPTIME(order_ts, '%Y-%m-%d %H:%M:%S') AS ts
  FROM {_O} WHERE customer_id IS NOT NULL
), w AS (
  SELECT *, lag(order_id) OVER (PARTITION BY customer_id ORDER BY ts NULLS FIRST, order_id) AS prev_order_id,
            lag(ts) OVER (PARTITION BY customer_id ORDER BY ts NULLS FIRST, order_id) AS prev_ts
  FROM o
)
SELECT order_id, customer_id, prev_order_id,
       (epoch_us(ts) - epoch_us(prev_ts)) / 86400000000.0 AS gap_days
FROM w WHERE prev_order_id IS NOT NULL
"""

CUSTOMER_RECENCY_FREQUENCY_SQL = f"""
WITH c AS (
  SELECT customer_id, max(order_ts) AS last_order, count(*) AS orders,
         coalesce(sum(total::DECIMAL(18,2)), 0) AS spend_dec
  FROM {_O} WHERE customer_id IS NOT NULL AND status IS DISTINCT FROM 'CANCELED'
  GROUP BY customer_id
)
SELECT customer_id, last_order, orders, spend_dec::DOUBLE AS spend,
       ntile(5) OVER (ORDER BY last_order NULLS FIRST, customer_id)::INT AS r_score,
       ntile(5) OVER (ORDER BY orders, customer_id)::INT AS f_score,
       ntile(5) OVER (ORDER BY spend_dec, customer_id)::INT AS m_score
FROM c
"""

SKU_REVENUE_SQL = f"""
WITH l AS (
  SELECT i.* FROM {_I} i WHERE i.order_id IN (
    SELECT order_id FROM {_O} o WHERE o.status IS DISTINCT FROM 'CANCELED')
), v AS (
  SELECT sku, trim(product_name) AS name, count(*) AS n FROM l GROUP BY ALL
), b AS (
  SELECT sku, arg_min(name, (-n, name)) AS product_name FROM v GROUP BY sku
)
SELECT sku, count(*) AS lines, sum(quantity) AS units,
       sum(line_total::DECIMAL(18,2))::DOUBLE AS revenue, count(DISTINCT order_id) AS orders,
       any_value(b.product_name) AS product_name
FROM l JOIN b USING (sku) GROUP BY sku
"""

PRODUCT_COMPLAINT_RATES_SQL = f"""
WITH l AS (SELECT DISTINCT sku, order_id FROM {_I}),
g AS (
  SELECT sku, count(order_id) AS orders,
    count(*) FILTER (WHERE order_id IN (SELECT order_id FROM {latest_sql('support_tickets')}
                                        WHERE order_id IS NOT NULL)) AS ticket_orders,
    count(*) FILTER (WHERE order_id IN (SELECT order_id FROM support_returns
                                        WHERE order_id IS NOT NULL)) AS return_orders
  FROM l GROUP BY sku
)
SELECT *, ticket_orders / nullif(orders, 0) AS ticket_rate, return_orders / nullif(orders, 0) AS return_rate FROM g
"""

PRODUCT_NAME_VARIANTS_SQL = f"""
SELECT sku, list_sort(list(DISTINCT product_name)) AS names,
       count(DISTINCT product_name) AS variants,
       count(DISTINCT lower(trim(product_name))) AS normalized_variants
FROM {_I} GROUP BY sku HAVING count(DISTINCT product_name) > 1
"""

ORDER_ITEM_RECONCILIATION_SQL = f"""
WITH l AS (SELECT order_id, sum(line_total::DECIMAL(18,2)) AS s FROM {_I} GROUP BY order_id),
o AS (SELECT order_id, total, status FROM {_O}),
j AS (
  SELECT coalesce(o.order_id, l.order_id) AS order_id, o.total, l.s, o.status,
         o.order_id IS NOT NULL AS has_order, l.order_id IS NOT NULL AS has_lines
  FROM o FULL OUTER JOIN l ON o.order_id = l.order_id
), k AS (
  SELECT *, CASE WHEN NOT has_lines THEN 'no_lines' WHEN NOT has_order THEN 'no_order'
                 WHEN status IS DISTINCT FROM 'CANCELED' AND total::DECIMAL(18,2) IS DISTINCT FROM s
                 THEN 'mismatch' END AS state
  FROM j
)
SELECT order_id, total, s::DOUBLE AS lines_total, (total::DECIMAL(18,2) - s)::DOUBLE AS difference, state
FROM k WHERE state IS NOT NULL
"""

ORDER_LINE_FACTS_SQL = f"""
SELECT i.order_item_id, i.order_id, i.sku, i.quantity, i.line_total, o.order_ts, o.status,
       o.sales_channel, o.payment_method, o.customer_id, c.city, c.state
FROM {latest_sql('sales_order_items')} i
LEFT JOIN {_O} o ON o.order_id = i.order_id
LEFT JOIN {latest_sql('finance_customers')} c ON c.customer_id = o.customer_id
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = f"""
WITH h AS (SELECT DISTINCT order_id, sku FROM {latest_sql('sales_order_items')}),
s AS (SELECT sku, count(*) AS n FROM h GROUP BY sku),
p AS (SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS orders
      FROM h a JOIN h b ON a.order_id = b.order_id AND a.sku < b.sku GROUP BY ALL)
SELECT sku_a, sku_b, orders, a.n AS orders_a, b.n AS orders_b,
       orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM h) / (a.n::DOUBLE * b.n) AS lift
FROM p JOIN s a ON a.sku = sku_a JOIN s b ON b.sku = sku_b
"""

COHORT_RETENTION_SQL = f"""
WITH m AS (
  SELECT DISTINCT customer_id, date_trunc('month', TRY_CAST(substr(order_ts, 1, 10) AS DATE))::DATE AS month
  FROM {_O} WHERE regexp_matches(order_ts, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
), c AS (
  SELECT month, min(month) OVER (PARTITION BY customer_id) AS cohort FROM m WHERE month IS NOT NULL
)
SELECT cohort, date_diff('month', cohort, month)::INT AS months_since, count(*) AS customers,
       count(*) / (SELECT count(*) FROM c x WHERE x.cohort = c.cohort AND x.month = c.cohort) AS share
FROM c GROUP BY cohort, month
"""
