"""Approximate aggregates: distinct buyers, order-value quantiles, heavy-hitter SKUs.

All three are single-pass, mergeable sketches evaluated by Spark's partial
aggregation: HyperLogLog++ for distinct counts, the Greenwald-Khanna style
percentile sketch for quantiles, and a count-min sketch plus frequent-item
candidates for heavy hitters.  Sketch state per task is bounded by the sketch
parameters, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlake.operators.sales import order_day

# Relative standard deviation of the distinct-count sketch (HLL++).
DISTINCT_RSD = 0.01
# Accuracy of the percentile sketch: rank error at most n / accuracy.
PERCENTILE_ACCURACY = 10_000


def distinct_buyers_daily(orders: DataFrame) -> DataFrame:
    return (
        orders.select(order_day().alias("day"), "customer_id")
        .groupBy("day")
        .agg(
            F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("buyers_estimate"),
            F.count(F.lit(1)).alias("orders"),
            F.count("customer_id").alias("with_customer"),
        )
        .where(F.col("with_customer") > 0)
        .drop("with_customer")
    )


def order_value_quantiles(orders: DataFrame) -> DataFrame:
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    g = orders.where(F.col("total").isNotNull()).groupBy("sales_channel").agg(
        F.count(F.lit(1)).alias("orders"), q.alias("q")
    )
    return g.select("sales_channel", "orders", *[F.col("q")[i].alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def heavy_hitters(items: DataFrame, column: str = "sku", top: int = 20, min_share: float = 0.03,
                  eps: float = 0.001, confidence: float = 0.999) -> DataFrame:
    """Frequent values with estimated counts, without counting every value exactly.

    One pass builds a count-min sketch (overestimates by at most ``eps * N``
    with the given confidence) together with ``N``; a second pass proposes
    candidates with Spark's frequent-items sketch at support ``min_share / 2``.
    Candidates are scored by the count-min estimate and kept when their
    estimated share reaches ``min_share``.
    """
    spark = items.sparkSession
    col = F.col(column).cast("string")
    row = items.agg(
        F.count_min_sketch(col, F.lit(eps), F.lit(confidence), F.lit(42)).alias("cms"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    n = int(row["n"])
    schema = f"{column} string, lines_estimate double, share double"
    if n == 0:
        return spark.createDataFrame([], schema)
    jvm = spark.sparkContext._jvm
    sketch = jvm.org.apache.spark.util.sketch.CountMinSketch.readFrom(bytearray(row["cms"]))
    candidates = items.select(col.alias(column)).stat.freqItems([column], min_share / 2).first()[0]
    scored = []
    for value in candidates:
        if value is None:
            continue
        est = float(sketch.estimateCount(value))
        if est / n >= min_share:
            scored.append((value, est, est / n))
    scored.sort(key=lambda r: (-r[1], r[0]))
    return spark.createDataFrame(scored[:top], schema)
