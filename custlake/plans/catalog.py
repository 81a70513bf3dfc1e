"""Catalog jobs: register lake folders as tables, find a table by location, refresh schemas.

Tables are external Parquet tables over the lake folders; partitions are
discovered with ``RECOVER PARTITIONS`` so rows are visible right after
registration.  Columns and their types come from the stored files; run columns stay
text (declared in the DDL, not inferred).
"""

from __future__ import annotations

import json
import re
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.operators import snapshots
from custlake.plans import publish
from custlake.plans.lake import dataset_root, layout_lake, run_folders
from custlake.session import scratch_dir, use_utc
from custlake.sources.tables import BY_TABLE, DATASETS, RUN_COLUMNS

VANISHED = "custlake.vanished_runs"
DEPRECATED = "custlake.deprecated"


class SchemaConflictError(TypeError):
    """A refreshed table would change the type of an existing column."""


class TableNotFoundError(LookupError):
    """No registered table is stored at the given folder."""


def stored_columns(spark: SparkSession, location: str, runs=()) -> list[tuple[str, str]]:
    """Name and type of every column in the files of some runs, by default all, in stored order.

    Only file footers are read.
    """
    folders = [f"{location}/ingestion_date={r.ingestion_date}/run_id={r.run_id}" for r in runs] or [location]
    found = spark.read.option("mergeSchema", "true").option("basePath", location).parquet(*folders)
    return [(f.name, f.dataType.simpleString()) for f in found.schema.fields if f.name not in RUN_COLUMNS]


def _ddl(columns: list[tuple[str, str]]) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in columns)


def register_raw_table(spark: SparkSession, table: str, location: str) -> None:
    """Register one raw dataset folder as a catalog table partitioned by run.

    All columns found in its files can be queried, declared or not; without files, the declared ones.
    """
    if run_folders(spark, location):
        columns = stored_columns(spark, location)
    else:
        columns = [(f.name, f.dataType.simpleString()) for f in BY_TABLE[table].schema.fields]
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(
        f"CREATE TABLE {table} ({_ddl(columns)}, ingestion_date STRING, run_id STRING) USING parquet "
        f"PARTITIONED BY (ingestion_date, run_id) LOCATION '{location}'"
    )
    spark.catalog.recoverPartitions(table)


def listed_runs(spark: SparkSession, table: str) -> list[snapshots.Run]:
    """The runs that can be read through the catalog, oldest first."""
    found = [dict(x.split("=", 1) for x in r[0].split("/")) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    return sorted(snapshots.Run(*(unquote(p[c]) for c in RUN_COLUMNS)) for p in found)


def _property(spark: SparkSession, table: str, name: str) -> str | None:
    return next((r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect() if r.key == name), None)


def crawl_table(spark: SparkSession, table: str, location: str) -> tuple:
    """Bring a catalog table in line with the folders of its runs.

    Runs that have landed since the last crawl are listed, with any columns they add,
    which older runs read as null.  Runs whose folders are gone are taken off the list
    and marked as vanished until they return; a table without runs is deprecated and
    keeps its columns.  A changed type is refused.  Only the footers of new runs are read.

    Returns table_name, columns, listed_runs, vanished_runs, rows and deprecated.
    """
    present = run_folders(spark, location)
    if not spark.catalog.tableExists(table):
        register_raw_table(spark, table, location)
    before = listed_runs(spark, table)
    known = {f.name: f.dataType.simpleString() for f in spark.table(table).schema.fields}
    new = [run for run in present if run not in before]
    if new:
        found = stored_columns(spark, location, new)
        changed = [name for name, kind in found if known.get(name, kind) != kind]
        if changed:
            raise SchemaConflictError(f"table {table}: column types changed for {changed}")
        added = [(name, kind) for name, kind in found if name not in known]
        if added:
            spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({_ddl(added)})")
    spark.sql(f"MSCK REPAIR TABLE {table} SYNC PARTITIONS")
    marked = {snapshots.Run(*r) for r in json.loads(_property(spark, table, VANISHED) or "[]")}
    vanished = sorted(marked.union(before).difference(present))
    as_json = json.dumps([[r.ingestion_date, r.run_id] for r in vanished])
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{VANISHED}' = '{as_json}', "
              f"'{DEPRECATED}' = '{str(not present).lower()}')")
    spark.catalog.refreshTable(table)
    rows = spark.table(table)
    columns = sorted((f.name, f.dataType.simpleString()) for f in rows.schema.fields if f.name not in RUN_COLUMNS)
    return (table, columns, [r.run_id for r in listed_runs(spark, table)], [r.run_id for r in vanished],
            rows.count(), not present)


def crawl_lake(spark: SparkSession, lake: str) -> DataFrame:
    """Crawl every raw table of a lake, as :func:`crawl_table` does; one row for each."""
    use_utc(spark)
    found = [crawl_table(spark, d.table, dataset_root(lake, d.table)) for d in DATASETS]
    return spark.createDataFrame(
        found, "table_name string, columns array<struct<name:string,type:string>>, listed_runs array<string>, "
               "vanished_runs array<string>, rows bigint, deprecated boolean")


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
    return next(r.data_type for r in rows if r.col_name == "Location")


def describe_table(spark: SparkSession, table: str) -> tuple:
    """(name, location, data columns, partition columns, leaf partitions, rows)."""
    cols = spark.catalog.listColumns(table)
    data = [c.name for c in cols if not c.isPartition]
    parts = [c.name for c in cols if c.isPartition]
    rows = spark.table(table)
    # A folder for each partition, also where the catalog keeps no list of them.
    n_parts = len({path.rsplit("/", 1)[0] for path in rows.inputFiles()}) if parts else 1
    return (table, table_location(spark, table), data, parts, n_parts, rows.count())


def register_lake(spark: SparkSession, tables_dir: str, lake: str) -> list[str]:
    """Lay out the raw tables and the curated table in ``lake`` and register all six."""
    use_utc(spark)
    layout_lake(spark, tables_dir, lake)
    for d in DATASETS:
        register_raw_table(spark, d.table, dataset_root(lake, d.table))
    publish.curated_publish(spark, tables_dir, lake)
    return [d.table for d in DATASETS] + [publish.CURATED_TABLE]


def table_registration(spark: SparkSession, tables_dir: str, lake: str | None = None) -> DataFrame:
    """Register the five raw tables and the curated table; describe each one."""
    lake = lake or scratch_dir(spark, "lake")
    names = register_lake(spark, tables_dir, lake)
    rows = [describe_table(spark, n) for n in names]
    return spark.createDataFrame(
        rows,
        "table_name string, location string, data_columns array<string>, "
        "partition_columns array<string>, partitions bigint, rows bigint",
    )


def _qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(p))


def find_table_by_location(spark: SparkSession, folder: str) -> str:
    """The first registered table (by name) stored at ``folder``, ignoring trailing slashes.

    A published table is found by the folder that holds all its publications, too.
    """
    wanted = {folder.rstrip("/"), _qualified(spark, folder.rstrip("/") or "/").rstrip("/")}
    for t in sorted(t.name for t in spark.catalog.listTables() if not t.isTemporary):
        try:
            loc = table_location(spark, t)
        except StopIteration:
            continue
        if {loc.rstrip("/"), re.sub(rf"/{publish.PUBLICATION}[^/]*$", "", loc.rstrip("/"))} & wanted:
            return t
    raise TableNotFoundError(f"no registered table is stored at {folder}")


def table_by_location(spark: SparkSession, tables_dir: str, folder: str | None = None,
                      lake: str | None = None) -> DataFrame:
    """Register the lake, then read the table stored at ``folder`` through the catalog."""
    lake = lake or scratch_dir(spark, "lake")
    register_lake(spark, tables_dir, lake)
    folder = folder or table_location(spark, "sales_orders")
    name = find_table_by_location(spark, folder)
    return spark.createDataFrame([(name, spark.table(name).count())], "table_name string, rows bigint")


def refresh_schema(spark: SparkSession, table: str) -> DataFrame:
    """Refresh a registered partitioned table after new runs landed in its folder.

    Merges the Parquet schemas of all runs, adds new columns to the catalog
    table in place (before the partition columns), rejects type changes,
    discovers new partitions and marks the table refreshed.  Returns one row per
    column: name, type, position, whether it was added, and non-null rows.
    """
    location = table_location(spark, table)
    before = {f.name: f.dataType for f in spark.table(table).schema.fields}
    partition_cols = {c.name for c in spark.catalog.listColumns(table) if c.isPartition}
    merged = spark.read.option("mergeSchema", "true").parquet(location)
    # Partition values come from folder names; only data columns can evolve.
    data_fields = [f for f in merged.schema.fields if f.name not in partition_cols]
    conflicts = [f.name for f in data_fields if f.name in before and f.dataType != before[f.name]]
    if conflicts:
        raise SchemaConflictError(f"table {table}: column types changed for {conflicts}")
    added = [f for f in data_fields if f.name not in before]
    if added:
        cols = ", ".join(f"{f.name} {f.dataType.simpleString().upper()}" for f in added)
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({cols})")
    spark.catalog.recoverPartitions(table)
    stamp = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('custlake.schema_refreshed_at' = '{stamp}')")
    spark.catalog.refreshTable(table)
    refreshed = spark.table(table)
    fields = refreshed.schema.fields
    counts = refreshed.agg(*[F.count(f.name).alias(f"c{i}") for i, f in enumerate(fields)]).first()
    added_names = {f.name for f in added}
    rows = [
        (f.name, f.dataType.simpleString(), i + 1, f.name in added_names, int(counts[i]))
        for i, f in enumerate(fields)
    ]
    return spark.createDataFrame(
        rows, "column_name string, data_type string, position int, added boolean, non_null_rows bigint"
    )
