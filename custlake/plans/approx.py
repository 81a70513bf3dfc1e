"""Approximate analytics jobs over the newest order and order-line snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custlake.operators import approx
from custlake.plans.common import newest


def approx_distinct_buyers_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct buying customer ids per day, with exact order counts."""
    return approx.distinct_buyers_daily(newest(spark, tables_dir, "sales_orders"))


def approx_order_value_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per sales channel."""
    return approx.order_value_quantiles(newest(spark, tables_dir, "sales_orders"))


def heavy_hitter_skus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most frequent SKUs of the newest order lines, estimated by sketches."""
    return approx.heavy_hitters(newest(spark, tables_dir, "sales_order_items"))
