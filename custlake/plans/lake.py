"""The raw lake: per-run dataset folders, run manifests and snapshot ingest.

Layout under a lake root::

    raw/{source}/{entity}/ingestion_date={date}/run_id={run_id}/part-*.parquet
    manifests/ingestion_date={date}/run_id={run_id}/   (JSON, written last)
    curated/clientes_unificados/ano={y}/mes={m}/part-*.parquet

A run's manifest is its commit marker: readers select the newest run that has
one, so a run cut short by a failure is never read.  Earlier runs are never
touched, and an existing run folder is never overwritten.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from custlake.functions import normalize
from custlake.operators import snapshots
from custlake.operators.snapshots import Run
from custlake.operators.unify import unify_customers
from custlake.session import has_files, list_dirs, path_exists, scratch_dir, use_utc
from custlake.sources.documents import read_ticket_documents
from custlake.sources.tables import BY_TABLE, DATASETS, RUN_COLUMNS, read_raw, table_path

MANIFEST_SCHEMA = (
    "ingestion_date string, run_id string, created_at_utc string, "
    "datasets array<struct<source:string,entity:string,rows:bigint,key:string,checksum:string>>"
)


class RunExistsError(FileExistsError):
    """The run being ingested already has a folder in the lake."""


def run_of_instant(instant: str) -> Run:
    """Date and run id of a run, both from one UTC instant such as ``2026-06-02T03:00:00Z``."""
    ts = datetime.fromisoformat(instant.replace("Z", "+00:00")).astimezone(timezone.utc)
    return Run(ts.strftime("%Y-%m-%d"), ts.strftime("%Y%m%dT%H%M%SZ"))


def dataset_key(table: str, run: Run) -> str:
    ds = BY_TABLE[table]
    return f"raw/{ds.source}/{ds.entity}/ingestion_date={run.ingestion_date}/run_id={run.run_id}/"


def dataset_root(lake: str, table: str) -> str:
    ds = BY_TABLE[table]
    return f"{lake}/raw/{ds.source}/{ds.entity}"


def manifest_dir(lake: str, run: Run) -> str:
    return f"{lake}/manifests/ingestion_date={run.ingestion_date}/run_id={run.run_id}"


def run_folders(spark: SparkSession, root: str) -> list[Run]:
    """The runs that have a folder in a dataset, oldest first; no file is opened."""
    return sorted(
        Run(unquote(day[15:]), unquote(run[7:]))
        for day in list_dirs(spark, root) if day.startswith("ingestion_date=")
        for run in list_dirs(spark, f"{root}/{day}") if run.startswith("run_id="))


def findable(rows: DataFrame) -> DataFrameWriter:
    """A writer whose files tell which customers they hold, so that a search for one skips most row groups.

    Bloom filters are as large as the customers in a row group need, up to 1 MB.
    """
    return rows.write.options(**{
        "parquet.bloom.filter.enabled#customer_id": "true", "parquet.bloom.filter.adaptive.enabled": "true"})


def contents(df: DataFrame) -> list[Column]:
    """Aggregates that tell what a dataset holds, whatever its order and files: rows, checksum.

    The checksum adds up two hashes of every row, in which null columns don't count, so it
    stays the same where later runs add columns.
    """
    row = reduce(Column.bitwiseXOR, [
        F.when(F.col(f"`{c}`").isNull(), F.lit(0).cast("long")).otherwise(F.xxhash64(F.lit(c), F.col(f"`{c}`")))
        for c in df.columns if c not in RUN_COLUMNS])
    sums = [F.coalesce(F.sum(F.xxhash64(F.lit(seed), row).cast("decimal(20,0)")), F.lit(0)).cast("string")
            for seed in (1, 2)]
    return [F.count(F.lit(1)).alias("rows"), F.concat_ws(":", *sums).alias("checksum")]


def write_dataset(spark: SparkSession, lake: str, table: str, run: Run, df: DataFrame,
                  mode: str = "errorifexists") -> tuple[int, str]:
    """Write one dataset's copy under its run folder; returns its rows and its checksum.

    Both come from an observation during the write, with no extra pass.
    """
    ds = BY_TABLE[table]
    obs = Observation(f"rows_{ds.source}_{ds.entity}")
    out = df.drop(*RUN_COLUMNS).observe(obs, *contents(df))
    # Each task keeps the source's order, which also makes Parquet's min/max statistics selective.
    findable(out.sortWithinPartitions(ds.order)).mode(mode).parquet(f"{lake}/{dataset_key(table, run)}")
    return int(obs.get["rows"]), obs.get["checksum"]


def write_manifest(spark: SparkSession, lake: str, run: Run, entries: list[tuple]) -> None:
    """Write a run's manifest; callers do this only after every dataset succeeded."""
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    row = (run.ingestion_date, run.run_id, now, [
        {"source": s, "entity": e, "rows": int(n), "key": k, "checksum": c} for s, e, n, k, c in entries
    ])
    spark.createDataFrame([row], MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").json(
        manifest_dir(lake, run)
    )


def read_manifests(spark: SparkSession, lake: str) -> DataFrame:
    """Every committed run's manifest (run history)."""
    path = f"{lake}/manifests"
    if not path_exists(spark, path):
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    return spark.read.schema(MANIFEST_SCHEMA).json(path)


def snapshot_ingest(spark: SparkSession, sources: dict[str, DataFrame], lake: str, instant: str) -> DataFrame:
    """Copy every source dataset in full into a new run, then write its manifest.

    Refuses (writing nothing) when any folder of the run exists already.
    Returns the manifest rows: source, entity, rows, key.
    """
    run = run_of_instant(instant)
    tables = [d.table for d in DATASETS if d.table in sources]
    taken = [t for t in tables if path_exists(spark, f"{lake}/{dataset_key(t, run)}")]
    if taken or path_exists(spark, manifest_dir(lake, run)):
        raise RunExistsError(f"run {run.run_id} already exists in {lake}: {taken or 'manifest'}")
    entries = []
    for t in tables:
        ds = BY_TABLE[t]
        rows, checksum = write_dataset(spark, lake, t, run, sources[t])
        entries.append((ds.source, ds.entity, rows, dataset_key(t, run), checksum))
    write_manifest(spark, lake, run, entries)
    return spark.createDataFrame([e[:4] for e in entries], "source string, entity string, rows bigint, key string")


def current_sources(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The current state of each source: the newest run of each raw table, run columns dropped."""
    use_utc(spark)
    return {
        d.table: snapshots.drop_run_columns(
            snapshots.latest(read_raw(spark, tables_dir, d.table, every_column=True)))
        for d in DATASETS
    }


def layout_lake(spark: SparkSession, tables_dir: str, lake: str, with_manifests: bool = True) -> str:
    """Lay out every run of the raw tables as lake folders, each run with its manifest.

    One partitioned write per dataset (the run columns become folder levels).
    """
    use_utc(spark)
    counts: dict[Run, list[tuple]] = {}
    for d in DATASETS:
        df = read_raw(spark, tables_dir, d.table, every_column=True)
        findable(df).mode("errorifexists").partitionBy(*RUN_COLUMNS).parquet(dataset_root(lake, d.table))
        if with_manifests:
            for date, run_id, rows, checksum in df.groupBy(*RUN_COLUMNS).agg(*contents(df)).collect():
                run = Run(date, run_id)
                counts.setdefault(run, []).append(
                    (d.source, d.entity, rows, dataset_key(d.table, run), checksum))
    for run, entries in sorted(counts.items()):
        write_manifest(spark, lake, run, entries)
    return lake


def land_runs(spark: SparkSession, tables_dir: str, lake: str, tables: list[str]) -> Iterator[Run]:
    """Land the runs of some raw tables that ``lake`` does not hold yet, oldest first.

    Each run is given to the caller once it is complete, before the next one is
    begun.  A dataset that an interrupted call had finished is not written again; one
    that it had left half-written is refused.
    """
    use_utc(spark)
    raw = {t: read_raw(spark, tables_dir, t, every_column=True) for t in tables}
    for run in sorted({run for df in raw.values() for run in snapshots.list_runs(df)}):
        if path_exists(spark, manifest_dir(lake, run)):
            continue
        entries = []
        for t, df in raw.items():
            folder, rows = dataset_key(t, run), snapshots.at_run(df, run).drop(*RUN_COLUMNS)
            if path_exists(spark, f"{lake}/{folder}_SUCCESS"):
                count, checksum = rows.agg(*contents(rows)).first()
            elif has_files(spark, f"{lake}/{folder}"):
                raise RunExistsError(f"{lake}/{folder} holds part of a dataset from a write that stopped; "
                                     "move it away, so that its rows don't land twice")
            else:
                count, checksum = write_dataset(spark, lake, t, run, rows, mode="append")
            entries.append((BY_TABLE[t].source, BY_TABLE[t].entity, count, folder, checksum))
        write_manifest(spark, lake, run, entries)
        yield run


def audit_manifests(spark: SparkSession, lake: str) -> DataFrame:
    """Compare every dataset named in a manifest with the files that its run has now.

    Returns ingestion_date, run_id, source, entity, manifest_rows, found_rows and state:
    ``missing`` without a folder, ``row_count`` if rows were lost or added, ``content`` if any
    value differs, else ``intact``.  Manifests without a checksum are audited by row count.
    """
    use_utc(spark)
    named = read_manifests(spark, lake).select(*RUN_COLUMNS, F.explode("datasets").alias("d")).select(
        *RUN_COLUMNS, "d.source", "d.entity", F.col("d.rows").alias("manifest_rows"), "d.checksum")
    found = []
    for d in DATASETS:
        root = dataset_root(lake, d.table)
        runs = run_folders(spark, root)
        if not runs:
            continue
        # All runs in one job; folders without rows still count as folders.
        rows = spark.read.schema(_with_runs(spark, root)).parquet(root)
        now = rows.groupBy(*RUN_COLUMNS).agg(*contents(rows))
        folders = spark.createDataFrame([(r.ingestion_date, r.run_id) for r in runs],
                                        "ingestion_date string, run_id string")
        found.append(folders.join(now, list(RUN_COLUMNS), "left").select(
            *RUN_COLUMNS, F.lit(d.source).alias("source"), F.lit(d.entity).alias("entity"),
            F.coalesce("rows", F.lit(0)).alias("found_rows"),
            F.coalesce("checksum", F.lit("0:0")).alias("found_checksum")))
    if found:
        named = named.join(reduce(DataFrame.unionByName, found), [*RUN_COLUMNS, "source", "entity"], "left")
    else:
        named = named.withColumns({"found_rows": F.lit(None).cast("long"), "found_checksum": F.lit("")})
    state = (F.when(F.col("found_rows").isNull(), "missing")
             .when(F.col("found_rows") != F.col("manifest_rows"), "row_count")
             .when(F.col("found_checksum") != F.col("checksum"), "content").otherwise("intact"))
    return named.select(*RUN_COLUMNS, "source", "entity", "manifest_rows",
                        F.coalesce("found_rows", F.lit(0)).cast("long").alias("found_rows"), state.alias("state"))


def _with_runs(spark: SparkSession, root: str) -> T.StructType:
    """The merged schema of a dataset's files, with its run columns as text."""
    merged = spark.read.option("mergeSchema", "true").parquet(root).schema
    return T.StructType([T.StructField(f.name, T.StringType()) if f.name in RUN_COLUMNS else f for f in merged])


def run_status(spark: SparkSession, lake: str) -> DataFrame:
    """Every run with a folder in the lake: datasets present, committed, and selected.

    ``selected`` marks the run readers use: the newest run with a manifest.
    """
    folders = Counter(run for d in DATASETS for run in run_folders(spark, dataset_root(lake, d.table)))
    committed = {Run(r[0], r[1]) for r in read_manifests(spark, lake).select(*RUN_COLUMNS).collect()}
    chosen = max(committed) if committed else None
    rows = [
        (r.ingestion_date, r.run_id, n, r in committed, r == chosen)
        for r, n in sorted(folders.items())
    ]
    return spark.createDataFrame(
        rows, "ingestion_date string, run_id string, datasets int, complete boolean, selected boolean"
    )


def selected_run(spark: SparkSession, lake: str) -> Run | None:
    """The newest committed run of a lake."""
    runs = [Run(r[0], r[1]) for r in read_manifests(spark, lake).select(*RUN_COLUMNS).collect()]
    return max(runs) if runs else None


def read_run(spark: SparkSession, lake: str, table: str, run: Run) -> DataFrame:
    """One dataset of one run, read from that run's folder alone, with its run columns."""
    ds = BY_TABLE[table]
    rows = spark.read.schema(ds.schema).parquet(f"{lake}/{dataset_key(table, run)}")
    return rows.withColumns({"ingestion_date": F.lit(run.ingestion_date), "run_id": F.lit(run.run_id)})


def unify_run(spark: SparkSession, lake: str, run: Run) -> DataFrame:
    """The unified customers of one run of a lake."""
    use_utc(spark)
    return unify_customers(*[read_run(spark, lake, t, run) for t in (
        "finance_customers", "sales_orders", "support_tickets")])


def unify_last_complete_run(spark: SparkSession, lake: str) -> DataFrame:
    """The unified customers of the newest run that has a manifest, with its run columns.

    An ingest that stopped before its manifest is not read, however much of it arrived.
    """
    run = selected_run(spark, lake)
    if run is None:
        raise snapshots.NoRunError(f"{lake} holds no complete run")
    return unify_run(spark, lake, run).withColumns(
        {"ingestion_date": F.lit(run.ingestion_date), "run_id": F.lit(run.run_id)})


def load_ticket_documents(spark: SparkSession, path: str, lake: str, instant: str) -> DataFrame:
    """Land a support export, one JSON document per line, as the tickets dataset of a new run.

    Returns the rows as landed.  The run gets no manifest here, since the other
    datasets are still missing.
    """
    run = run_of_instant(instant)
    write_dataset(spark, lake, "support_tickets", run, read_ticket_documents(spark, path))
    return read_run(spark, lake, "support_tickets", run).drop(*RUN_COLUMNS)


def normalize_values(spark: SparkSession, tables_dir: str, instant: str = "2026-06-02T03:00:00Z",
                     lake: str | None = None) -> DataFrame:
    """Land the natively typed return requests with text-friendly values; returns the rows as landed."""
    use_utc(spark)
    run = run_of_instant(instant)
    rows = normalize.normalize_values(spark.read.parquet(table_path(tables_dir, "support_returns")))
    path = (f"{lake or scratch_dir(spark, 'lake')}/raw/support/returns/"
            f"ingestion_date={run.ingestion_date}/run_id={run.run_id}")
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def ingest(spark: SparkSession, tables_dir: str, instant: str = "2026-06-02T03:00:00Z",
           lake: str | None = None) -> DataFrame:
    """Snapshot ingest of the current sources into a new run; returns its manifest rows."""
    lake = lake or scratch_dir(spark, "lake")
    return snapshot_ingest(spark, current_sources(spark, tables_dir), lake, instant)
