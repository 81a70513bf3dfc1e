"""Run selection over raw snapshot tables.

Runs are ordered by ``ingestion_date``, then ``run_id``, both as text.  Finding
a run collects only run metadata (at most a handful of rows) to the driver; the
chosen run is then applied as literal filters, which Spark pushes into the
Parquet scan and, on a partitioned lake, turns into partition pruning.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from custlake.sources.tables import RUN_COLUMNS


@dataclass(frozen=True, order=True)
class Run:
    """An ingest run; orders as (ingestion_date, run_id)."""

    ingestion_date: str
    run_id: str

    def matches(self) -> Column:
        return (F.col("ingestion_date") == self.ingestion_date) & (F.col("run_id") == self.run_id)


class NoRunError(LookupError):
    """A table holds no run to select."""


class RunAlignmentError(RuntimeError):
    """Datasets that must be combined come from different newest runs."""


def list_runs(df: DataFrame) -> list[Run]:
    """Every run present in a table, oldest first (distinct run columns only)."""
    rows = df.select(*RUN_COLUMNS).distinct().collect()
    return sorted(Run(r[0], r[1]) for r in rows)


def newest_run(df: DataFrame) -> Run | None:
    """The table's newest run, from its run columns alone."""
    newest = df.agg(F.max(F.struct(*RUN_COLUMNS))).first()[0]
    return None if newest is None else Run(*newest)


def previous_run(df: DataFrame) -> Run | None:
    """The run just before the newest one, or None."""
    runs = list_runs(df)
    return runs[-2] if len(runs) > 1 else None


def at_run(df: DataFrame, run: Run | None) -> DataFrame:
    """Rows of one run (none when ``run`` is None)."""
    if run is None:
        return df.where(F.lit(False))
    return df.where(run.matches())


def latest(df: DataFrame) -> DataFrame:
    """Rows of the table's newest run only; older runs never fill in."""
    return at_run(df, newest_run(df))


def aligned_run(tables: dict[str, DataFrame]) -> Run:
    """The newest run shared by all tables, or :class:`RunAlignmentError`."""
    runs = {name: newest_run(df) for name, df in tables.items()}
    distinct = set(runs.values())
    if len(distinct) != 1 or None in distinct:
        detail = ", ".join(
            f"{n}={r.ingestion_date + '/' + r.run_id if r else 'no rows'}" for n, r in runs.items()
        )
        raise RunAlignmentError(f"newest runs differ: {detail}")
    return distinct.pop()


def run_order() -> list[Column]:
    """Sort keys of run order."""
    return [F.col("ingestion_date"), F.col("run_id")]


def run_sequence(df: DataFrame) -> DataFrame:
    """Distinct runs of a table numbered 1, 2, ... in run order.

    The run list is tiny (one row per ingest), so the single-partition window
    here ranks a few rows, never table data.
    """
    runs = df.select(*RUN_COLUMNS).distinct()
    return runs.withColumn("run_seq", F.row_number().over(Window.orderBy(*run_order())))


def drop_run_columns(df: DataFrame) -> DataFrame:
    return df.drop(*RUN_COLUMNS)


DUCK_NEWEST = (
    "(SELECT ingestion_date, run_id FROM {t} "
    "ORDER BY ingestion_date DESC, run_id DESC LIMIT 1)"
)


def duck_latest(table: str) -> str:
    """DuckDB subquery: rows of the newest run of ``table``."""
    return (
        f"(SELECT t.* FROM {table} t JOIN {DUCK_NEWEST.format(t=table)} n "
        f"USING (ingestion_date, run_id))"
    )


def duck_previous(table: str) -> str:
    """DuckDB subquery: rows of the run before the newest of ``table``."""
    prev = (
        f"(SELECT ingestion_date, run_id FROM (SELECT DISTINCT ingestion_date, run_id FROM {table}) "
        f"ORDER BY ingestion_date DESC, run_id DESC LIMIT 1 OFFSET 1)"
    )
    return f"(SELECT t.* FROM {table} t JOIN {prev} n USING (ingestion_date, run_id))"
