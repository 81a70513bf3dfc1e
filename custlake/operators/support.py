"""Support-ticket operators over flattened ticket documents.

Event arrays are parsed once per row and reduced with higher-order functions
(``filter``, ``transform``, ``array_min``), so per-ticket measures need no
explode and no shuffle; only per-agent and per-day counts group across rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custlake.functions.events import parse_events
from custlake.functions.times import parse_time, run_instant, seconds_between

CUSTOMER = "customer"
RESOLVED = "RESOLVED"


def is_agent(e) -> F.Column:
    """An event written by an agent: ``by`` neither null nor ``customer``."""
    return e["by"].isNotNull() & (e["by"] != CUSTOMER)


def events_of(df: DataFrame) -> DataFrame:
    return df.withColumn("events", parse_events("events_json"))


def event_unnest(tickets: DataFrame) -> DataFrame:
    """One row per event; a ticket without events keeps one row of nulls."""
    t = events_of(tickets).select("ticket_id", "customer_id", F.posexplode_outer("events").alias("pos", "e"))
    return t.select(
        "ticket_id", "customer_id",
        F.col("pos").cast("int").alias("event_pos"),
        parse_time(F.col("e.ts")).alias("event_time"),
        F.col("e.type").alias("event_type"),
        F.col("e.by").alias("event_by"),
        F.col("e.text").alias("event_text"),
    )


def agent_workload(tickets: DataFrame) -> DataFrame:
    """Replies and distinct tickets per agent and UTC day."""
    ev = events_of(tickets.distinct()).select(
        "ticket_id", F.explode("events").alias("e")
    ).where((F.col("e.type") == "reply") & is_agent(F.col("e")))
    ev = ev.select("ticket_id", F.col("e.by").alias("agent"), parse_time(F.col("e.ts")).alias("ts"))
    return ev.where(F.col("ts").isNotNull()).groupBy("agent", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("replies"), F.count_distinct("ticket_id").alias("tickets")
    )


def _first_event_time(events: F.Column, keep) -> F.Column:
    times = F.transform(F.filter(events, keep), lambda e: parse_time(e["ts"]))
    return F.array_min(F.filter(times, lambda t: t.isNotNull()))


def resolution_times(tickets: DataFrame) -> DataFrame:
    t = events_of(tickets.distinct()).select(
        "ticket_id",
        parse_time("created_at").alias("created_at"),
        _first_event_time(F.col("events"), lambda e: e["type"] == "resolved").alias("resolved_at"),
    ).where(F.col("created_at").isNotNull() & F.col("resolved_at").isNotNull())
    return t.withColumn("hours", seconds_between("resolved_at", "created_at") / 3600.0)


def first_response(tickets: DataFrame) -> DataFrame:
    t = events_of(tickets.distinct()).select(
        "ticket_id",
        parse_time("created_at").alias("created_at"),
        _first_event_time(
            F.col("events"), lambda e: is_agent(e) & (e["type"] == "reply")
        ).alias("first_reply_at"),
    ).where(F.col("created_at").isNotNull())
    return t.withColumn("minutes", seconds_between("first_reply_at", "created_at") / 60.0)


def last_activity(events: F.Column) -> F.Column:
    return F.greatest(
        parse_time("created_at"),
        parse_time("updated_at"),
        F.array_max(F.transform(events, lambda e: parse_time(e["ts"]))),
    )


def stale_open(tickets: DataFrame, days: int = 7) -> DataFrame:
    """Unresolved tickets idle for more than ``days`` before their run's start."""
    t = events_of(tickets.distinct()).select(
        "ticket_id", "status", last_activity(F.col("events")).alias("last_activity"),
        run_instant("run_id").alias("as_of"),
    )
    idle = seconds_between("as_of", "last_activity") / 86400.0
    open_ = F.coalesce(F.upper("status") != RESOLVED, F.lit(True))
    return t.withColumn("idle_days", idle).where(
        open_ & (F.col("last_activity").isNull() | (F.col("idle_days") > days))
    ).select("ticket_id", "status", "last_activity", "idle_days")


def backlog_by_run(tickets: DataFrame) -> DataFrame:
    status = F.coalesce(F.upper("status"), F.lit("UNKNOWN"))
    return tickets.groupBy("run_id", status.alias("status")).agg(
        F.count_distinct("ticket_id").alias("tickets"), F.count(F.lit(1)).alias("rows")
    )


def duplicate_rows(tickets: DataFrame) -> DataFrame:
    """Sets of identical rows stored more than once."""
    return (
        tickets.groupBy(*tickets.columns)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
        .select("ticket_id", "copies")
    )


def order_links(tickets: DataFrame, orders: DataFrame) -> DataFrame:
    o = orders.select("order_id", F.col("customer_id").alias("order_customer"), F.lit(True).alias("hit"))
    t = tickets.where(F.col("order_id").isNotNull()).select("ticket_id", "customer_id", "order_id")
    j = t.join(o, "order_id", "left")
    same = F.when(F.col("hit").isNotNull() & F.col("customer_id").isNotNull(),
                  F.coalesce(F.col("customer_id") == F.col("order_customer"), F.lit(False)))
    return j.select(
        "ticket_id", "order_id", F.col("hit").isNotNull().alias("order_exists"), same.alias("same_customer")
    )


# Top-level document fields that have columns of their own.
KNOWN_FIELDS = ("ticket_id", "customer_id", "related", "status", "created_at", "updated_at", "events")


def flattened_columns(doc: F.Column) -> list[F.Column]:
    """Fixed columns of a stored document: top-level fields as text, events as JSON text."""

    def field(name):
        return F.get_json_object(doc, f"$.{name}")

    raw_events = field("events")
    variant_events = F.try_variant_get(F.try_parse_json(doc), "$.events", "variant")
    events = (
        F.when(raw_events.isNull() | (raw_events == ""), F.lit("[]"))
        # A text that reads like an empty list is still a text.
        .when(F.schema_of_variant(variant_events) == "STRING", F.to_json(variant_events))
        .when(raw_events == "{}", F.lit("[]"))
        .otherwise(raw_events)
    )
    order_id = field("related.order_id")
    keys = F.json_object_keys(doc)
    return [
        field("ticket_id").alias("ticket_id"),
        field("customer_id").alias("customer_id"),
        F.when(order_id.rlike(r"^-?\d+$"), order_id.try_cast("bigint")).alias("order_id"),
        field("status").alias("status"),
        field("created_at").alias("created_at"),
        field("updated_at").alias("updated_at"),
        events.alias("events"),
        F.coalesce(F.array_sort(F.filter(keys, lambda k: ~k.isin(*KNOWN_FIELDS))),
                   F.array().cast("array<string>")).alias("extra_fields"),
    ]


def document_flatten(tickets: DataFrame) -> DataFrame:
    """Fixed columns from each stored document, events as JSON text, other keys listed."""
    return tickets.select(*flattened_columns(F.col("document_json")))
