"""Operators across ingest runs: manifests, completeness, diffs and histories.

Per-run row counts are grouped aggregates (a handful of rows per run); diffs
join two runs on the table key, so they shuffle once on that key.  Histories
group per entity, where each group is bounded by the number of runs.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custlake.functions.times import parse_local_time, run_instant
from custlake.functions.search import trimmed
from custlake.operators import snapshots
from custlake.sources.tables import BY_TABLE, DATASETS, RUN_COLUMNS


def rows_per_run(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, ingestion_date, run_id, rows) for every table and run present."""
    parts = [
        df.groupBy(*RUN_COLUMNS).agg(F.count(F.lit(1)).alias("rows")).withColumn("table", F.lit(name))
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def run_manifest(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per run with its datasets (fixed order), row counts, keys and completeness."""
    counts = rows_per_run(tables)
    order = {d.table: i for i, d in enumerate(DATASETS)}
    pos = F.create_map(*[x for t, i in order.items() for x in (F.lit(t), F.lit(i))])
    src = F.create_map(*[x for d in DATASETS for x in (F.lit(d.table), F.lit(d.source))])
    ent = F.create_map(*[x for d in DATASETS for x in (F.lit(d.table), F.lit(d.entity))])
    key = F.concat(
        F.lit("raw/"), src[F.col("table")], F.lit("/"), ent[F.col("table")],
        F.lit("/ingestion_date="), F.col("ingestion_date"), F.lit("/run_id="), F.col("run_id"), F.lit("/"),
    )
    items = counts.where(F.col("rows") > 0).select(
        *RUN_COLUMNS, pos[F.col("table")].alias("pos"),
        F.struct(src[F.col("table")].alias("source"), ent[F.col("table")].alias("entity"),
                 F.col("rows").cast("bigint").alias("rows"), key.alias("key")).alias("d"),
    )
    g = items.groupBy(*RUN_COLUMNS).agg(F.array_sort(F.collect_list(F.struct("pos", "d"))).alias("ds"))
    return g.select(
        *RUN_COLUMNS,
        F.transform("ds", lambda x: x["d"]).alias("datasets"),
        (F.size("ds") == len(DATASETS)).alias("complete"),
    )


def incomplete_runs(tables: dict[str, DataFrame]) -> DataFrame:
    """Runs lacking at least one table, with the missing table names in fixed order."""
    counts = rows_per_run(tables)
    present = counts.groupBy(*RUN_COLUMNS).agg(F.collect_set("table").alias("have"))
    names = F.array(*[F.lit(d.table) for d in DATASETS if d.table in tables])
    return present.select(
        *RUN_COLUMNS, F.filter(names, lambda n: ~F.array_contains(F.col("have"), n)).alias("missing")
    ).where(F.size("missing") > 0)


def latest_runs(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table, its newest run and that run's row count."""
    counts = rows_per_run(tables)
    newest = counts.groupBy("table").agg(F.max(F.struct(*RUN_COLUMNS, "rows")).alias("m"))
    return newest.select(
        F.col("table").alias("dataset"), "m.ingestion_date", "m.run_id", F.col("m.rows").alias("rows")
    )


def alignment(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table its newest run, and whether all tables share it."""
    spark = next(iter(tables.values())).sparkSession
    runs = {name: snapshots.newest_run(df) for name, df in tables.items()}
    values = set(runs.values())
    aligned = len(values) == 1 and None not in values
    rows = [(n, r.ingestion_date if r else None, r.run_id if r else None, aligned) for n, r in runs.items()]
    return spark.createDataFrame(rows, "dataset string, ingestion_date string, run_id string, aligned boolean")


def vanished(customers: DataFrame) -> DataFrame:
    """Customers present in an earlier run but not in the newest one."""
    newest = snapshots.newest_run(customers)
    last = customers.groupBy("customer_id").agg(
        F.max(F.struct(*RUN_COLUMNS, "full_name", "email")).alias("m")
    )
    current = snapshots.at_run(customers, newest).select("customer_id")
    return last.join(current, "customer_id", "left_anti").select(
        "customer_id", F.col("m.run_id").alias("last_run_id"),
        F.col("m.full_name").alias("full_name"), F.col("m.email").alias("email"),
    )


def late_orders(orders: DataFrame) -> DataFrame:
    """Orders first seen in a run although placed before earlier runs started."""
    runs = snapshots.list_runs(orders)
    run_arr = F.array(*[
        F.struct(F.lit(r.ingestion_date).alias("d"), F.lit(r.run_id).alias("r"),
                 run_instant(F.lit(r.run_id)).alias("t"))
        for r in runs
    ]) if runs else F.array()
    first = orders.groupBy("order_id").agg(F.min(F.struct(*RUN_COLUMNS, "order_ts")).alias("f"))
    ts = parse_local_time(F.col("f.order_ts"))
    missed = F.size(F.filter(run_arr, lambda x: (
        (F.struct(x["d"], x["r"]) < F.struct(F.col("f.ingestion_date"), F.col("f.run_id")))
        & (x["t"] > ts)
    )))
    return first.select(
        "order_id", F.col("f.order_ts").alias("order_ts"), F.col("f.run_id").alias("first_run_id"),
        missed.cast("int").alias("missed_runs"),
    ).where(F.col("missed_runs") > 0)


def _with_seq(df: DataFrame) -> DataFrame:
    """Attach each row's run position (1 = oldest); the run table is a few rows."""
    spark = df.sparkSession
    runs = snapshots.list_runs(df)
    seq = spark.createDataFrame(
        [(r.ingestion_date, r.run_id, i + 1) for i, r in enumerate(runs)],
        "ingestion_date string, run_id string, run_seq int",
    )
    return df.join(F.broadcast(seq), list(RUN_COLUMNS)), len(runs), runs


def customer_history(customers: DataFrame) -> DataFrame:
    """Versioned history: one row per maximal stretch of consecutive runs with equal values."""
    values = [c for c in BY_TABLE["finance_customers"].data_columns if c != "customer_id"]
    df, n, runs = _with_seq(customers.dropDuplicates(["customer_id", *RUN_COLUMNS]))
    by_run = {i + 1: r.run_id for i, r in enumerate(runs)}
    w = Window.partitionBy("customer_id").orderBy("run_seq")
    v = F.struct(*values)
    prev_v = F.lag(v).over(w)
    prev_seq = F.lag("run_seq").over(w)
    start = F.when(
        prev_seq.isNull() | (prev_seq != F.col("run_seq") - 1) | ~prev_v.eqNullSafe(v), 1
    ).otherwise(0)
    # Each window group is one customer's rows, at most one per run.
    marked = df.withColumn("start", start).withColumn("version", F.sum("start").over(w))
    seq_map = F.create_map(*[x for k, r in by_run.items() for x in (F.lit(k), F.lit(r))])
    g = marked.groupBy("customer_id", "version").agg(
        F.min("run_seq").alias("lo"), F.max("run_seq").alias("hi"),
        F.first(v).alias("v"),
    )
    return g.select(
        "customer_id", *[F.col(f"v.{c}").alias(c) for c in values],
        seq_map[F.col("lo")].alias("valid_from_run_id"),
        seq_map[F.col("hi")].alias("valid_to_run_id"),
        (F.col("hi") == n).alias("is_current"),
    )


def order_status_history(orders: DataFrame) -> DataFrame:
    """Per order, its status in run order with consecutive repeats collapsed."""
    df, _, _ = _with_seq(orders.dropDuplicates(["order_id", *RUN_COLUMNS]))
    g = df.groupBy("order_id").agg(
        F.array_sort(F.collect_list(F.struct("run_seq", "status"))).alias("h")
    )
    st = F.transform("h", lambda x: x["status"])
    collapsed = F.filter(st, lambda x, i: (i == 0) | ~x.eqNullSafe(F.element_at(st, i)))
    return g.select(
        "order_id", collapsed.alias("statuses"), F.size("h").cast("int").alias("runs"),
        F.element_at(st, -1).alias("final_status"),
    )


def _differs(a: str, b: str) -> F.Column:
    return ~F.col(a).eqNullSafe(F.col(b))


def snapshot_diff(orders: DataFrame) -> DataFrame:
    """Orders added, removed or changed between the two newest runs."""
    cols = [c for c in BY_TABLE["sales_orders"].data_columns if c != "order_id"]
    new = snapshots.latest(orders)
    old = snapshots.at_run(orders, snapshots.previous_run(orders))
    n = new.select("order_id", *[F.col(c).alias(f"n_{c}") for c in cols], F.lit(True).alias("in_new"))
    o = old.select("order_id", *[F.col(c).alias(f"o_{c}") for c in cols], F.lit(True).alias("in_old"))
    j = n.join(o, "order_id", "full_outer")
    changed = F.filter(
        F.array(*[F.when(_differs(f"n_{c}", f"o_{c}"), F.lit(c)) for c in cols]), lambda x: x.isNotNull()
    )
    change = (
        F.when(F.col("in_old").isNull(), F.lit("added"))
        .when(F.col("in_new").isNull(), F.lit("removed"))
        .when(F.size(changed) > 0, F.lit("changed"))
    )
    return j.select(
        "order_id", change.alias("change"),
        F.when(change == "changed", changed).otherwise(F.array().cast("array<string>")).alias("changed_columns"),
        F.col("o_status").alias("old_status"), F.col("n_status").alias("new_status"),
    ).where(F.col("change").isNotNull())


def row_changes(name: str, df: DataFrame) -> DataFrame:
    """Added, removed, changed and unchanged keys between consecutive runs of one table."""
    ds = BY_TABLE[name]
    key, values = ds.key, [c for c in ds.data_columns if c != ds.key]
    seqd, n, runs = _with_seq(df.dropDuplicates([key, *RUN_COLUMNS]))
    spark = df.sparkSession
    if n < 2:
        return spark.createDataFrame([], "dataset string, run_id string, added bigint, removed bigint, "
                                         "changed bigint, unchanged bigint")
    later = seqd.select(key, "run_seq", F.struct(*values).alias("v"), F.lit(True).alias("in_l"))
    earlier = seqd.where(F.col("run_seq") < n).select(
        key, (F.col("run_seq") + 1).alias("run_seq"), F.struct(*values).alias("w"), F.lit(True).alias("in_e")
    )
    j = later.where(F.col("run_seq") > 1).join(earlier, [key, "run_seq"], "full_outer")
    diff = F.lit(False)
    for c in values:
        diff = diff | ~F.col(f"v.{c}").eqNullSafe(F.col(f"w.{c}"))
    g = j.groupBy("run_seq").agg(
        F.count_if(F.col("in_e").isNull()).alias("added"),
        F.count_if(F.col("in_l").isNull()).alias("removed"),
        F.count_if(F.col("in_l").isNotNull() & F.col("in_e").isNotNull() & diff).alias("changed"),
        F.count_if(F.col("in_l").isNotNull() & F.col("in_e").isNotNull() & ~diff).alias("unchanged"),
    )
    seq = spark.createDataFrame([(i + 1, r.run_id) for i, r in enumerate(runs)][1:], "run_seq int, run_id string")
    return seq.join(g, "run_seq", "left").select(
        F.lit(name).alias("dataset"), "run_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("added", "removed", "changed", "unchanged")],
    )


def orphan_references(customers: DataFrame, referrers: dict[str, DataFrame]) -> DataFrame:
    """Rows per referring table whose customer id is null, unknown, or fixable by trim+lower.

    Each table is first reduced to one row per distinct id with its row count,
    so the joins against customers see no skew from hot ids.
    """
    ids = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    known = ids.select(F.col("customer_id").alias("id"), F.lit(True).alias("known"))
    fix = ids.select(F.col("customer_id").alias("fid"), F.lit(True).alias("fixable"))
    parts = []
    for name, df in referrers.items():
        per_id = df.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
        folded = F.lower(trimmed("customer_id"))
        j = (
            per_id.join(known, per_id.customer_id == known.id, "left")
            .join(fix, folded == fix.fid, "left")
        )
        unmatched = F.col("customer_id").isNotNull() & F.col("known").isNull()
        parts.append(j.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows"),
            F.coalesce(F.sum(F.when(F.col("customer_id").isNull(), F.col("n"))), F.lit(0)).alias("null_ids"),
            F.coalesce(F.sum(F.when(unmatched, F.col("n"))), F.lit(0)).alias("unmatched"),
            F.coalesce(F.sum(F.when(unmatched & F.col("fixable").isNotNull(), F.col("n"))), F.lit(0)).alias("fixable"),
        ).select(F.lit(name).alias("dataset"), *[F.col(c).cast("bigint") for c in ("rows", "null_ids", "unmatched", "fixable")]))
    return reduce(DataFrame.unionByName, parts)
