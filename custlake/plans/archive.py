"""A raw archive that stores a row once, however many full copies hold it.

For each table the archive has batches of two tables: ``contents``, the rows without
their run columns under an id made from all they hold, and ``members``, which ids each run
holds, with a number of copies.  An entry in the table's log makes a finished batch part of the
archive, so what a stopped job leaves behind is never read.  One archiver at a time
is assumed.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custlake.plans.lake import contents
from custlake.session import list_dirs, make_dir, scratch_dir, use_utc
from custlake.sources.tables import DATASETS, RUN_COLUMNS, read_raw

ID, COPIES = "content_id", "copies"


class RestoreError(RuntimeError):
    """A run restored from the archive differs from the rows that were archived."""


def content_id(columns: list[str]) -> F.Column:
    """A SHA-256 over all values by name; null columns don't count, so later columns change nothing."""
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in sorted(columns)])), 256))


def _write(rows: DataFrame, path: str) -> None:
    """Write rows with their ids as text; zstd then makes these as small as the bytes they stand for."""
    rows.withColumn(ID, F.lower(F.hex(ID))).write.option("compression", "zstd").parquet(path)


def _batches(spark: SparkSession, archive: str, table: str, part: str) -> DataFrame | None:
    """One of the two tables over all finished batches."""
    folders = [f"{archive}/{table}/{b}/{part}" for b in list_dirs(spark, f"{archive}/{table}/_log")]
    if not folders:
        return None
    # As bytes, ids take half the room in every shuffle.
    return spark.read.option("mergeSchema", "true").parquet(*folders).withColumn(ID, F.unhex(ID))


def _same_run(a: DataFrame, b: DataFrame) -> F.Column:
    return reduce(F.Column.__and__, [a[c].eqNullSafe(b[c]) for c in RUN_COLUMNS])


def members_of(marked: DataFrame) -> DataFrame:
    """Which run holds which id, each row on its own, as counting repeats would move every id between tasks."""
    return marked.select(*RUN_COLUMNS, ID, F.lit(1).cast("long").alias(COPIES))


def archive_runs(rows: DataFrame, archive: str, table: str) -> int:
    """Add the runs of ``rows`` that the archive lacks; returns how many those were.

    Only rows that no archived run holds are stored.
    """
    spark = rows.sparkSession
    known, members = (_batches(spark, archive, table, part) for part in ("contents", "members"))
    runs = rows.select(*RUN_COLUMNS).distinct()
    if members is not None:
        archived = members.select(*RUN_COLUMNS).distinct()
        runs = runs.join(archived, _same_run(runs, archived), "left_anti")
    # A list of runs is short, and as literals it reaches the scan.
    missing = [tuple(r) for r in runs.collect()]
    if not missing:
        return 0
    wanted = reduce(F.Column.__or__, [
        F.col(RUN_COLUMNS[0]).eqNullSafe(F.lit(day)) & F.col(RUN_COLUMNS[1]).eqNullSafe(F.lit(run))
        for day, run in missing])
    columns = [c for c in rows.columns if c not in RUN_COLUMNS]
    marked = rows.where(wanted).withColumn(ID, content_id(columns))
    batch = f"batch-{uuid.uuid4().hex[:12]}"
    _write(members_of(marked), f"{archive}/{table}/{batch}/members")
    # Repeated rows are dropped before the shuffle, whose partitioning the join then shares.
    new = marked.drop(*RUN_COLUMNS).dropDuplicates([ID])
    if known is not None:
        new = new.join(known.select(ID), ID, "left_anti")
    _write(new, f"{archive}/{table}/{batch}/contents")
    make_dir(spark, f"{archive}/{table}/_log/{batch}")
    return len(missing)


def restore(spark: SparkSession, archive: str, table: str,
            run: tuple[str | None, str | None] | None = None) -> DataFrame:
    """The archived rows of one run (date and id), or of all, with repeats and run columns."""
    members, stored = (_batches(spark, archive, table, part) for part in ("members", "contents"))
    if members is None:
        raise LookupError(f"{archive} holds no run of {table}")
    if run is not None:
        members = members.where(F.col(RUN_COLUMNS[0]).eqNullSafe(F.lit(run[0]))
                                & F.col(RUN_COLUMNS[1]).eqNullSafe(F.lit(run[1])))
    rows = members.join(stored, ID).withColumn("copy", F.explode(F.sequence(F.lit(1), COPIES)))
    return rows.select(*[f"`{c}`" for c in stored.columns if c != ID], *RUN_COLUMNS)


def first_seen(spark: SparkSession, archive: str, table: str) -> DataFrame:
    """For each run, new_contents: the rows' contents that no earlier run holds."""
    members = _batches(spark, archive, table, "members")
    first = members.groupBy(ID).agg(F.min(F.struct(*RUN_COLUMNS)).alias("run"))
    return first.groupBy("run").agg(F.count(F.lit(1)).alias("new_contents")).select("run.*", "new_contents")


def check_restored(restored: DataFrame, original: DataFrame, table: str) -> DataFrame:
    """Rows of each restored run, once their number and checksum equal the original's.

    Raises :class:`RestoreError` naming the runs that differ.
    """
    was, now = (df.groupBy(*RUN_COLUMNS).agg(*contents(df)) for df in (original, restored))
    now = now.checkpoint()
    same = _same_run(was, now) & (was["rows"] == now["rows"]) & (was["checksum"] == now["checksum"])
    wrong = was.join(now, same, "left_anti").select(*RUN_COLUMNS).collect()
    if wrong:
        raise RestoreError(f"{table}: restored rows differ in runs {[tuple(r) for r in wrong]}")
    return now.select(*RUN_COLUMNS, "rows")


def raw_archive(spark: SparkSession, tables_dir: str, archive: str | None = None) -> DataFrame:
    """Archive every run of the raw tables, restore all from the archive and check them.

    The archive defaults to a new folder under the checkpoint root; given one that holds
    runs already, only the others are added.  Returns the rows restored and the
    contents first seen of each table and run.
    """
    use_utc(spark)
    archive = archive or scratch_dir(spark, "archive")
    reports = []
    for table in (d.table for d in DATASETS):
        rows = read_raw(spark, tables_dir, table, every_column=True)
        archive_runs(rows, archive, table)
        restored = check_restored(restore(spark, archive, table), rows, table)
        new = first_seen(spark, archive, table)
        reports.append(restored.join(new, _same_run(restored, new), "left").select(
            F.lit(table).alias("dataset"), *[restored[c] for c in RUN_COLUMNS], "rows",
            F.coalesce("new_contents", F.lit(0).cast("long")).alias("new_contents")))
    return reduce(DataFrame.unionByName, reports)


def _archive_sql(table: str, columns: list[str]) -> str:
    names = ", ".join(columns)
    return f"""
SELECT '{table}' AS dataset, r.ingestion_date, r.run_id, r.rows, coalesce(n.new_contents, 0) AS new_contents
FROM (SELECT ingestion_date, run_id, count(*) AS rows FROM {table} GROUP BY ALL) r
LEFT JOIN (
  SELECT run.d AS d, run.r AS r, count(*) AS new_contents
  FROM (SELECT min({{'d': ingestion_date, 'r': run_id}}) AS run FROM {table} GROUP BY {names}) GROUP BY ALL
) n ON r.ingestion_date IS NOT DISTINCT FROM n.d AND r.run_id IS NOT DISTINCT FROM n.r"""


RAW_ARCHIVE_SQL = " UNION ALL ".join(_archive_sql(d.table, d.data_columns) for d in DATASETS)
