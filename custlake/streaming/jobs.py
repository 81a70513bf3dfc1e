"""Streaming jobs: running totals, ticket activity, event counts and curated refresh.

Input: the lake's raw folders, one ``ingestion_date=/run_id=`` folder per run,
read as a file stream with a declared schema.  Each job runs with an
``availableNow`` trigger (process what has landed, then stop) and a checkpoint
folder; starting it again with the same ``work_dir`` resumes after the last
committed batch.  State that must survive across runs lives either in Spark's
state store (deduplication, windowed counts) or in batch-versioned tables
written by ``foreachBatch`` (see :mod:`custlake.streaming.state`).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from custlake.functions.events import duck_events, parse_events
from custlake.functions.times import duck_time, parse_time
from custlake.operators.unify import MONEY, unify_customers
from custlake.plans import lake as L
from custlake.plans import publish
from custlake.session import path_exists, scratch_dir, use_utc
from custlake.sources.tables import BY_TABLE, RUN_COLUMNS, read_lake
from custlake.streaming import state



def stream_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """A file stream over one dataset's run folders, with declared schema and run columns."""
    ds = BY_TABLE[table]
    schema = T.StructType(ds.schema.fields + [
        T.StructField("ingestion_date", T.StringType()), T.StructField("run_id", T.StringType())
    ])
    path = L.dataset_root(root, table)
    return spark.readStream.schema(schema).option("basePath", path).parquet(path)


def _run_each(spark: SparkSession, tables_dir: str, work: str, tables: list[str],
              build: Callable[[str], DataStreamWriter]) -> str:
    """Run a stream once for each run of the raw tables that it has not seen; returns its lake.

    Runs land in the lake under ``work`` one at a time, and the stream takes each as
    one batch, however many files it has.  A run that had landed before a stop, but
    was not processed, comes first.
    """
    root = f"{work}/lake"

    def step() -> None:
        query = build(root).option("checkpointLocation", f"{work}/checkpoint") \
            .trigger(availableNow=True).start()
        query.awaitTermination()

    if path_exists(spark, f"{root}/manifests"):
        step()
    for _ in L.land_runs(spark, tables_dir, root, tables):
        step()
    return root


# ---------------------------------------------------------------- versioned totals

_VERSION_SCHEMA = "k {kt}, ingestion_date string, run_id string, grp string, amount decimal(18,2)"
_RESULT_SCHEMA = "grp string, n bigint, amount decimal(28,2)"


def _versioned_totals_batch(spark: SparkSession, work: str, key_type: str):
    """foreachBatch body: keep the newest version per key and per-group totals of current versions.

    Only keys whose current version changes contribute deltas (+new, -old), so a
    batch costs its own size plus one keyed merge with the version table.
    """
    vschema = _VERSION_SCHEMA.format(kt=key_type)

    def process(batch: DataFrame, batch_id: int) -> None:
        newest = batch.groupBy("k").agg(F.max(F.struct(*RUN_COLUMNS, "grp", "amount")).alias("v")) \
            .select("k", "v.*")
        prev = state.read_before(spark, work, "versions", batch_id, vschema)
        p = prev.select("k", F.struct(*RUN_COLUMNS, "grp", "amount").alias("old"))
        j = newest.select("k", F.struct(*RUN_COLUMNS, "grp", "amount").alias("new")).join(p, "k", "left")
        changed = j.where(F.col("old").isNull() | (F.col("new") > F.col("old"))).cache()
        plus = changed.select(F.col("new.grp").alias("grp"), F.lit(1).cast("bigint").alias("n"),
                              F.col("new.amount").cast("decimal(28,2)").alias("amount"))
        minus = changed.where(F.col("old").isNotNull()).select(
            F.col("old.grp").alias("grp"), F.lit(-1).cast("bigint").alias("n"),
            (-F.col("old.amount")).cast("decimal(28,2)").alias("amount"))
        prev_res = state.read_before(spark, work, "totals", batch_id, _RESULT_SCHEMA)
        totals = prev_res.unionByName(plus).unionByName(minus).where(F.col("grp").isNotNull()) \
            .groupBy("grp").agg(F.sum("n").alias("n"), F.sum("amount").cast("decimal(28,2)").alias("amount")) \
            .where(F.col("n") > 0)
        versions = prev.join(changed.select("k"), "k", "left_anti").unionByName(
            changed.select("k", "new.*").select("k", *RUN_COLUMNS, "grp", "amount"))
        state.write_batch(versions, work, "versions", batch_id)
        state.write_batch(totals, work, "totals", batch_id)
        changed.unpersist()

    return process


def _versioned_totals(spark, tables_dir, work, table, key, key_type, grp, amount) -> DataFrame:
    use_utc(spark)
    work = work or scratch_dir(spark, f"stream-{table}")

    def build(root: str) -> DataStreamWriter:
        rows = stream_table(spark, root, table).select(
            F.col(key).alias("k"), *RUN_COLUMNS, F.col(grp).alias("grp"), amount.cast(MONEY).alias("amount"))
        return rows.writeStream.foreachBatch(_versioned_totals_batch(spark, work, key_type))

    _run_each(spark, tables_dir, work, [table], build)
    return state.read_latest(spark, work, "totals", _RESULT_SCHEMA)


def streaming_order_totals(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per customer, count and spend of the current version of each order, maintained as runs stream in."""
    t = _versioned_totals(spark, tables_dir, work_dir, "sales_orders", "order_id", "bigint", "customer_id",
                          F.coalesce(F.col("total"), F.lit(0.0)))
    return t.select(F.col("grp").alias("customer_id"), F.col("n").alias("total_pedidos"),
                    F.col("amount").cast("double").alias("valor_total"))


def streaming_ledger_balance(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per customer, entries and balance with each ledger id counted once (newest version)."""
    signed = (F.when(F.col("entry_type") == "CREDIT", F.col("amount"))
              .when(F.col("entry_type") == "DEBIT", -F.col("amount")).otherwise(F.lit(0.0)))
    t = _versioned_totals(spark, tables_dir, work_dir, "finance_ledger", "ledger_id", "string",
                          "customer_id", signed)
    return t.select(F.col("grp").alias("customer_id"), F.col("n").alias("entries"),
                    F.col("amount").cast("double").alias("balance"))


# ---------------------------------------------------------------- ticket activity

_PAIR_SCHEMA = "customer_id string, ticket_id string"
_ACT_SCHEMA = "customer_id string, tickets bigint, ultima_interacao timestamp"


def _row_last_time() -> F.Column:
    ev = parse_events("events_json")
    return F.greatest(parse_time("created_at"), parse_time("updated_at"),
                      F.array_max(F.transform(ev, lambda e: parse_time(e["ts"]))))


def streaming_ticket_activity(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Per customer, distinct tickets and latest valid interaction, never lowered by later rows."""
    use_utc(spark)
    work = work_dir or scratch_dir(spark, "stream-tickets")

    def process(batch: DataFrame, batch_id: int) -> None:
        pairs = state.read_before(spark, work, "pairs", batch_id, _PAIR_SCHEMA)
        prev = state.read_before(spark, work, "activity", batch_id, _ACT_SCHEMA)
        fresh = batch.where(F.col("ticket_id").isNotNull()).select("customer_id", "ticket_id").distinct() \
            .join(pairs, ["customer_id", "ticket_id"], "left_anti").cache()
        delta = batch.groupBy("customer_id").agg(F.max("t").alias("t")).join(
            fresh.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")), "customer_id", "left")
        merged = prev.join(delta, "customer_id", "full_outer").select(
            "customer_id",
            (F.coalesce("tickets", F.lit(0)) + F.coalesce("n", F.lit(0))).cast("bigint").alias("tickets"),
            F.greatest("ultima_interacao", "t").alias("ultima_interacao"),
        )
        state.write_batch(pairs.unionByName(fresh), work, "pairs", batch_id)
        state.write_batch(merged, work, "activity", batch_id)
        fresh.unpersist()

    def build(root: str) -> DataStreamWriter:
        return stream_table(spark, root, "support_tickets").where(F.col("customer_id").isNotNull()).select(
            "customer_id", "ticket_id", _row_last_time().alias("t")).writeStream.foreachBatch(process)

    _run_each(spark, tables_dir, work, ["support_tickets"], build)
    return state.read_latest(spark, work, "activity", _ACT_SCHEMA)


# ---------------------------------------------------------------- event counts

def _event_stream(spark: SparkSession, root: str) -> DataFrame:
    src = stream_table(spark, root, "support_tickets")
    ev = src.select("ticket_id", F.explode(parse_events("events_json")).alias("e"))
    return ev.select(
        "ticket_id", F.col("e.ts").alias("ts"), F.col("e.type").alias("event_type"), F.col("e.by").alias("by"),
        parse_time(F.col("e.ts")).alias("event_time"),
    ).where(F.col("ticket_id").isNotNull() & F.col("event_time").isNotNull())


def _upsert_counts(spark: SparkSession, work: str):
    schema = "hour timestamp, event_type string, events bigint"

    def process(batch: DataFrame, batch_id: int) -> None:
        prev = state.read_before(spark, work, "counts", batch_id, schema)
        upd = batch.select(F.col("window.start").alias("hour"), "event_type", F.col("count").alias("events"))
        # Counts only grow, so the higher one is the newer. A batch named twice here would also run twice.
        counts = prev.unionByName(upd).groupBy("hour", "event_type").agg(F.max("events").alias("events"))
        state.write_batch(counts, work, "counts", batch_id)

    return process, schema


def hourly_event_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Distinct support events per UTC hour and type; each event counted once across runs."""
    use_utc(spark)
    work = work_dir or scratch_dir(spark, "stream-events")
    process, schema = _upsert_counts(spark, work)

    def build(root: str) -> DataStreamWriter:
        ev = _event_stream(spark, root).dropDuplicates(["ticket_id", "ts", "event_type", "by"])
        counts = ev.groupBy(F.window("event_time", "1 hour"), "event_type").count()
        return counts.writeStream.outputMode("update").foreachBatch(process)

    _run_each(spark, tables_dir, work, ["support_tickets"], build)
    return state.read_latest(spark, work, "counts", schema)


def event_counts_with_watermark(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                                lateness: str = "1 day") -> DataFrame:
    """Hourly event counts that drop events arriving later than the watermark allows.

    Deduplication and window state are both bounded by the watermark.
    """
    use_utc(spark)
    work = work_dir or scratch_dir(spark, "stream-events-wm")
    process, schema = _upsert_counts(spark, work)

    def build(root: str) -> DataStreamWriter:
        ev = _event_stream(spark, root).withWatermark("event_time", lateness).dropDuplicatesWithinWatermark(
            ["ticket_id", "ts", "event_type", "by"])
        counts = ev.groupBy(F.window("event_time", "1 hour"), "event_type").count()
        return counts.writeStream.outputMode("update").foreachBatch(process)

    _run_each(spark, tables_dir, work, ["support_tickets"], build)
    return state.read_latest(spark, work, "counts", schema)


# ---------------------------------------------------------------- curated refresh

def streaming_unified_customers(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """Republish the curated table once per committed run, in run order, resuming after a stop.

    The stream reads run manifests (written only when a run is complete); each
    batch publishes its newest run not yet published.
    """
    use_utc(spark)
    work = work_dir or scratch_dir(spark, "stream-curated")
    root = f"{work}/lake"

    def process(batch: DataFrame, batch_id: int) -> None:
        runs = sorted({(r[0], r[1]) for r in batch.select(*RUN_COLUMNS).collect()})
        done = state.read_before(spark, work, "published", batch_id, "ingestion_date string, run_id string")
        last = done.agg(F.max(F.struct(*RUN_COLUMNS)).alias("m")).first()["m"]
        for d, r in runs:
            if last is not None and (d, r) <= (last[0], last[1]):
                continue
            run = L.Run(d, r)
            c, o, t = (read_lake(spark, root, n).where(run.matches())
                       for n in ("finance_customers", "sales_orders", "support_tickets"))
            publish.publish(spark, publish.with_lineage(unify_customers(c, o, t), run), root)
            last = (d, r)
        marker = spark.createDataFrame([last] if last else [], "ingestion_date string, run_id string")
        state.write_batch(marker, work, "published", batch_id)

    def build(root: str) -> DataStreamWriter:
        manifests = spark.readStream.schema(L.MANIFEST_SCHEMA).json(f"{root}/manifests")
        return manifests.writeStream.foreachBatch(process)

    _run_each(spark, tables_dir, work, ["finance_customers", "sales_orders", "support_tickets"], build)
    return publish.read_curated(spark, root)


# ---------------------------------------------------------------- DuckDB SQL of the final results

_EV = duck_events("events_json")

STREAMING_ORDER_TOTALS_SQL = """
WITH c AS (SELECT * FROM sales_orders QUALIFY row_number() OVER (
             PARTITION BY order_id ORDER BY ingestion_date DESC, run_id DESC) = 1)
SELECT customer_id, count(*) AS total_pedidos, sum(coalesce(total, 0)::DECIMAL(18,2))::DOUBLE AS valor_total
FROM c WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

STREAMING_LEDGER_BALANCE_SQL = """
WITH c AS (SELECT * FROM finance_ledger QUALIFY row_number() OVER (
             PARTITION BY ledger_id ORDER BY ingestion_date DESC, run_id DESC) = 1)
SELECT customer_id, count(*) AS entries,
  sum(CASE WHEN entry_type = 'CREDIT' THEN amount::DECIMAL(18,2)
           WHEN entry_type = 'DEBIT' THEN -amount::DECIMAL(18,2) ELSE 0 END)::DOUBLE AS balance
FROM c WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

STREAMING_TICKET_ACTIVITY_SQL = f"""
SELECT customer_id, count(DISTINCT ticket_id) AS tickets,
  max(greatest({duck_time('created_at')}, {duck_time('updated_at')},
      list_max(list_transform({_EV}, lambda e: {duck_time('e.ts')})))) AS ultima_interacao
FROM support_tickets WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

HOURLY_EVENT_COUNTS_SQL = f"""
WITH e AS (SELECT ticket_id, unnest({_EV}) AS e FROM support_tickets),
d AS (SELECT DISTINCT ticket_id, e.ts AS ts, e.type AS event_type, e.by AS by, {duck_time('e.ts')} AS t
      FROM e WHERE ticket_id IS NOT NULL)
SELECT date_trunc('hour', t) AS hour, event_type, count(*) AS events FROM d WHERE t IS NOT NULL GROUP BY ALL
"""
