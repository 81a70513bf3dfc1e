"""Jobs: each reads the raw tables of a folder, runs operators and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` where ``tables_dir`` holds the raw
tables as ``{table}.parquet``; jobs that write do so under the session's
checkpoint folder (see :mod:`custlake.session`).
"""
