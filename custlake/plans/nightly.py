"""The night's work: land a run, unify its customers, publish them and refresh the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from custlake.plans import catalog, lake, publish
from custlake.session import stored


def nightly_refresh(spark: SparkSession, sources: dict[str, DataFrame], lake_root: str, instant: str) -> DataFrame:
    """Land all sources as the run of ``instant`` and publish its customers; returns the published table.

    A run that exists already is refused before anything changes.  Readers see
    the new run once its manifest is there, and the new publication at the end.
    """
    run = lake.run_of_instant(instant)
    lake.snapshot_ingest(spark, sources, lake_root, instant)
    for table in sources:
        catalog.register_raw_table(spark, table, lake.dataset_root(lake_root, table))
    publish.publish(spark, publish.with_lineage(lake.unify_run(spark, lake_root, run), run), lake_root)
    # Stored, since a later publication may point the catalog's table elsewhere before the rows are read.
    return stored(spark.table(publish.CURATED_TABLE).select(*publish.CURATED_COLUMNS), "published")
