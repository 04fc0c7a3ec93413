"""Entry points for all jobs and reports. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is either the root of a refreshed lakehouse or a directory of raw Parquet exports. On a lakehouse, a
report reads the smallest table that has the data it needs; on raw exports, it runs on a preview of the star schema.
Queries never write to ``data_dir``: jobs write their tables to a scratch lakehouse and read the result back.
"""
