"""custlake: a Spark-native retail back-office lake.

Lands finance, shop and support extracts as per-run Parquet snapshots with a
manifest, picks the newest consistent run, combines orders and support activity
into one curated row per customer, and serves that table through ranked name
search, previews, exports, keyed loads, quality checks and streaming refreshes.

Every operator is a ``DataFrame -> DataFrame`` function on the public PySpark
API; I/O lives in ``sources`` (reads) and ``plans`` (jobs that read, compute and
write). ``functions`` holds reusable column expressions and ``streaming`` the
Structured Streaming jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
