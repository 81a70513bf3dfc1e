"""Everything a customer did, from all sources, in one shape.

Each activity has customer_id, occurred_at, activity, record_id, amount and detail.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custlake.functions.events import parse_events
from custlake.functions.times import parse_local_time, parse_time


def _activities(rows: DataFrame, activity: str, record_id: str, at: Column,
                amount: str | None = None, detail: str | None = None) -> DataFrame:
    return rows.select(
        "customer_id", at.alias("occurred_at"), F.lit(activity).alias("activity"),
        F.col(record_id).cast("string").alias("record_id"),
        (F.col(amount) if amount else F.lit(None)).cast("double").alias("amount"),
        (F.col(detail) if detail else F.lit(None)).cast("string").alias("detail"))


def activity_feed(customers: DataFrame, orders: DataFrame, ledger: DataFrame, tickets: DataFrame,
                  returns: DataFrame) -> DataFrame:
    """One row per sign-up, order, ledger entry, ticket, ticket event and return.

    Activities of ids that no customer has, as exact text, are left out.  A time that
    can't be read is null and keeps its row; tickets stored twice show twice.
    """
    events = tickets.select("ticket_id", "customer_id", F.explode(parse_events("events_json")).alias("e"))
    done = reduce(DataFrame.unionByName, [
        _activities(orders, "order", "order_id", parse_local_time("order_ts"), "total", "status"),
        _activities(ledger, "ledger", "ledger_id", parse_time("entry_ts"), "amount", "entry_type"),
        _activities(tickets, "ticket", "ticket_id", parse_time("created_at"), detail="status"),
        _activities(events, "ticket_event", "ticket_id", parse_time("e.ts"), detail="e.type"),
        _activities(returns, "return", "return_id", F.col("requested_at"), "refund", "reason"),
    ])
    signups = _activities(customers, "signup", "customer_id",
                          F.try_to_timestamp("created_at", F.lit("yyyy-MM-dd")))
    known = customers.select("customer_id")
    return signups.where("customer_id IS NOT NULL").unionByName(done.join(known, "customer_id", "left_semi"))
