"""Shop analytics over order and order-line snapshots.

All aggregates use exact cent sums (decimal) and Spark's partial aggregation,
so a hot customer or best-selling SKU is reduced map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custlake.functions.search import trimmed
from custlake.functions.times import parse_local_time, seconds_between
from custlake.operators.sequence import number_rows, previous_in_group
from custlake.operators.unify import MONEY, exact_sum
from custlake.session import checkpoint_root, stored

CANCELED = "CANCELED"


def is_cancelled() -> F.Column:
    return F.coalesce(F.col("status") == CANCELED, F.lit(False))


def order_day() -> F.Column:
    """Calendar day of the shop's order time (its first ten characters)."""
    return F.substring("order_ts", 1, 10).try_cast("date")


def daily_orders_by_channel(orders: DataFrame) -> DataFrame:
    channel = F.coalesce(F.upper(trimmed("sales_channel")), F.lit("UNKNOWN"))
    return (
        orders.select(order_day().alias("day"), channel.alias("channel"), "status", "total")
        .groupBy("day", "channel")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(is_cancelled()).alias("cancelled"),
            exact_sum("total").alias("revenue"),
        )
    )


def monthly_customer_spend(orders: DataFrame) -> DataFrame:
    month = F.trunc(order_day(), "month")
    return (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id", month.alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), exact_sum("total").alias("spend"))
    )


def cancellation_rates(orders: DataFrame) -> DataFrame:
    return (
        orders.groupBy("payment_method", "sales_channel")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(is_cancelled()).alias("cancelled"))
        .withColumn("rate", F.col("cancelled") / F.col("orders"))
    )


def customer_order_timeline(orders: DataFrame) -> DataFrame:
    """First and last order text and a status -> count map per customer.

    Statuses are counted per (customer, status) first, so the map collected per
    customer holds one entry per distinct status, however many orders there are.
    """
    o = orders.where(F.col("customer_id").isNotNull())
    per_status = o.groupBy("customer_id", "status").agg(
        F.count(F.lit(1)).alias("n"), F.min("order_ts").alias("first"), F.max("order_ts").alias("last")
    )
    return per_status.groupBy("customer_id").agg(
        F.min("first").alias("first_order"),
        F.max("last").alias("last_order"),
        F.map_from_entries(
            F.collect_list(F.when(F.col("status").isNotNull(), F.struct("status", "n")))
        ).alias("statuses"),
    )


def repeat_purchase_intervals(orders: DataFrame) -> DataFrame:
    """Per customer, each order's previous order and the gap in days."""
    o = orders.where(F.col("customer_id").isNotNull()).select(
        "order_id", "customer_id", parse_local_time("order_ts").alias("ts")
    )
    with_prev = previous_in_group(o, "customer_id", ["ts", "order_id"], ["order_id", "ts"])
    return with_prev.where(F.col("prev_order_id").isNotNull()).select(
        "order_id",
        "customer_id",
        F.col("prev_order_id").cast("bigint").alias("prev_order_id"),
        (seconds_between("ts", "prev_ts") / 86400.0).alias("gap_days"),
    )


def ntile_of(rank0: F.Column, n: int, buckets: int = 5) -> F.Column:
    """Bucket 1..buckets of a 0-based rank among ``n`` rows, larger buckets first."""
    q, rem = divmod(n, buckets)
    big = rem * (q + 1)
    if q == 0:
        return (rank0 + 1).cast("int")
    return F.when(rank0 < big, (rank0 / (q + 1)).cast("int") + 1).otherwise(
        ((rank0 - big) / q).cast("int") + rem + 1
    ).cast("int")


def recency_frequency(orders: DataFrame) -> DataFrame:
    """RFM per customer with exact quintiles over global orderings.

    Each score needs a global rank; :func:`number_rows` computes it with a
    range partitioning, never a single-partition window.
    """
    checkpoint_root(orders.sparkSession)
    per = (
        orders.where(F.col("customer_id").isNotNull() & ~is_cancelled())
        .groupBy("customer_id")
        .agg(
            F.max("order_ts").alias("last_order"),
            F.count(F.lit(1)).alias("orders"),
            F.coalesce(F.sum(F.col("total").cast(MONEY)), F.lit(0).cast(MONEY)).alias("spend_dec"),
        )
        .checkpoint(eager=True)
    )
    n = per.count()
    scored = per
    for metric, score in (("last_order", "r_score"), ("orders", "f_score"), ("spend_dec", "m_score")):
        ranked = number_rows(per.select("customer_id", metric), [metric, "customer_id"], "__r", start=0)
        scored = scored.join(
            ranked.select("customer_id", ntile_of(F.col("__r"), n).alias(score)), "customer_id"
        )
    return scored.select(
        "customer_id", "last_order", "orders", F.col("spend_dec").cast("double").alias("spend"),
        "r_score", "f_score", "m_score",
    )


def sku_revenue(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Units, lines, revenue, orders and most common trimmed name per SKU.

    Lines are kept by a semi join on live (non-cancelled) orders; the name vote
    is a (sku, name) count, so no per-SKU list is ever gathered.
    """
    live = orders.where(~is_cancelled()).select("order_id")
    lines = items.join(live, "order_id", "left_semi")
    totals = lines.groupBy("sku").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").alias("units"),
        exact_sum("line_total").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
    )
    votes = lines.groupBy("sku", trimmed("product_name").alias("name")).agg(F.count(F.lit(1)).alias("n"))
    best = votes.groupBy("sku").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("name"))).alias("w")
    ).select("sku", F.col("w.name").alias("product_name"))
    return totals.join(best, "sku", "left")


def complaint_rates(items: DataFrame, tickets: DataFrame, returns: DataFrame) -> DataFrame:
    """Share of each SKU's orders that some ticket or some return refers to.

    An order counts once for every SKU it holds.  Without any order id the rates are null.
    """
    troubled = tickets.select("order_id", F.lit(True).alias("ticket"), F.lit(False).alias("back")).unionByName(
        returns.select("order_id", F.lit(False).alias("ticket"), F.lit(True).alias("back"))
    ).where("order_id IS NOT NULL").groupBy("order_id").agg(
        F.max("ticket").alias("ticket"), F.max("back").alias("back"))
    g = items.select("sku", "order_id").distinct().join(troubled, "order_id", "left").groupBy("sku").agg(
        F.count("order_id").alias("orders"), F.count_if("ticket").alias("ticket_orders"),
        F.count_if("back").alias("return_orders"))
    return g.select("*", F.try_divide("ticket_orders", "orders").alias("ticket_rate"),
                    F.try_divide("return_orders", "orders").alias("return_rate"))


def product_name_variants(items: DataFrame) -> DataFrame:
    names = items.select("sku", "product_name").distinct()
    return (
        names.groupBy("sku")
        .agg(
            F.array_sort(F.collect_list("product_name")).alias("names"),
            F.count(F.lit(1)).alias("variants"),
            F.count_distinct(F.lower(trimmed("product_name"))).alias("normalized_variants"),
        )
        .where(F.col("variants") > 1)
    )


def order_item_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose total disagrees with their lines, and lines without an order."""
    lines = items.groupBy("order_id").agg(
        F.sum(F.col("line_total").cast(MONEY)).alias("lines_dec"), F.lit(True).alias("has_lines")
    )
    o = orders.select("order_id", "total", "status", F.lit(True).alias("has_order"))
    j = o.join(lines, "order_id", "full_outer")
    total_dec = F.col("total").cast(MONEY)
    state = (
        F.when(F.col("has_lines").isNull(), F.lit("no_lines"))
        .when(F.col("has_order").isNull(), F.lit("no_order"))
        .when(~is_cancelled() & ~total_dec.eqNullSafe(F.col("lines_dec")), F.lit("mismatch"))
    )
    return j.select(
        "order_id",
        "total",
        F.col("lines_dec").cast("double").alias("lines_total"),
        (total_dec - F.col("lines_dec")).cast("double").alias("difference"),
        state.alias("state"),
    ).where(F.col("state").isNotNull())


def order_line_facts(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Every order line with its order's and its customer's attributes, null where there is none.

    Customers join the orders first, which are fewer than the lines.  Both joins
    shuffle their inputs as they are, so a busy customer's orders can be split.
    """
    homes = customers.select("customer_id", "city", "state")
    heads = orders.select("order_id", "order_ts", "status", "sales_channel", "payment_method", "customer_id")
    lines = items.select("order_item_id", "order_id", "sku", "quantity", "line_total")
    return lines.join(heads.join(homes, "customer_id", "left"), "order_id", "left").select(
        "order_item_id", "order_id", "sku", "quantity", "line_total", "order_ts", "status",
        "sales_channel", "payment_method", "customer_id", "city", "state",
    )


def products_bought_together(items: DataFrame) -> DataFrame:
    """Every pair of SKUs that shares an order, with the orders holding both and each, and the lift.

    Orders with the same set of SKUs are counted first, so pairs are made once
    for each different basket and not for each order.
    """
    baskets = stored(
        items.groupBy("order_id").agg(F.array_sort(F.collect_set("sku")).alias("skus"))
        .groupBy("skus").agg(F.count(F.lit(1)).alias("n")), "baskets")
    all_orders = baskets.agg(F.sum("n")).first()[0] or 0
    each = baskets.select(F.explode("skus").alias("sku"), "n").groupBy("sku").agg(F.sum("n").alias("n"))
    pairs = (
        baskets.select("n", "skus", F.posexplode("skus").alias("i", "sku_a"))
        .select("n", "sku_a", F.explode(F.slice("skus", F.col("i") + 2, F.size("skus"))).alias("sku_b"))
        .groupBy("sku_a", "sku_b").agg(F.sum("n").alias("orders"))
    )
    return (
        pairs.join(each.select(F.col("sku").alias("sku_a"), F.col("n").alias("orders_a")), "sku_a")
        .join(each.select(F.col("sku").alias("sku_b"), F.col("n").alias("orders_b")), "sku_b")
        .select("sku_a", "sku_b", "orders", "orders_a", "orders_b",
                (F.col("orders").cast("double") * all_orders
                 / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Customers of each first-order month who ordered again in the months after it.

    The set gathered per customer holds months, not orders, so it stays small
    however many orders a customer has.
    """
    day = F.when(F.col("order_ts").rlike(r"^\d{4}-\d{2}-\d{2}"), order_day())
    months = (
        orders.select("customer_id", F.trunc(day, "month").alias("month"))
        .where(F.col("customer_id").isNotNull() & F.col("month").isNotNull())
        .groupBy("customer_id").agg(F.collect_set("month").alias("months"))
    )
    active = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = active.groupBy("cohort", since.alias("months_since")).agg(F.count(F.lit(1)).alias("customers"))
    # Everyone is active in the cohort month, which therefore holds the greatest count.
    size = F.max("customers").over(Window.partitionBy("cohort"))
    return counts.withColumn("share", F.col("customers") / size)


def sequential_keys(lines: DataFrame, start: int = 1) -> DataFrame:
    """Number lines that arrive without ids in load order, from ``start``, without gaps."""
    order = ["order_id", "sku", "product_name", "quantity", "unit_price", "line_total"]
    numbered = number_rows(lines.select(*order), order, "line_id", start=start)
    return numbered.select("line_id", *order)
