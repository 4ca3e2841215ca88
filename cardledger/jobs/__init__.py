"""Runnable jobs over the load's input tables.

Each job is a function of ``(spark, tables_dir)`` that reads the Parquet
input tables under ``tables_dir`` (``card_rows``, ``snapshot_archives``,
``set_rows``, ``api_requests``) and returns a DataFrame. Optional keyword
arguments carry the job's parameters. Reference SQL for DuckDB, where a
job's result can be stated in SQL over the same tables, sits beside the job
as a top-level constant named ``<JOB>_SQL``.
"""
