"""Streaming jobs run to completion over the tables under ``tables_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardledger.jobs.requests import lookup_catalog
from cardledger.sources.tables import API_REQUESTS, CARD_ROWS, read_table
from cardledger.streaming import ingest, overdue
from cardledger.streaming import requests as answering
from cardledger.workspace import scratch_dir


def _table_glob(tables_dir: str, name: str) -> str:
    # A file stream needs a directory or a glob; the glob matches the table's file.
    return f"{tables_dir.rstrip('/')}/{name}.parquet*"


def incremental_snapshot_ingest(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Ingest card_rows as a stream until drained; return the current catalog."""
    root = root or scratch_dir(spark, "ingest")
    schema = read_table(spark, tables_dir, CARD_ROWS).schema
    source = ingest.landed_rows_stream(spark, _table_glob(tables_dir, CARD_ROWS), schema)
    query = ingest.start_ingest(spark, source, f"{root}/store", f"{root}/checkpoint")
    query.awaitTermination()
    return ingest.current_catalog(spark, f"{root}/store")


def streaming_request_answers(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Answer api_requests as a stream until drained; return every answer."""
    root = root or scratch_dir(spark, "answers")
    schema = read_table(spark, tables_dir, API_REQUESTS).schema
    source = spark.readStream.schema(schema).parquet(_table_glob(tables_dir, API_REQUESTS))
    query = answering.start_answering(
        spark, source, lookup_catalog(spark, tables_dir), f"{root}/answers", f"{root}/checkpoint"
    )
    query.awaitTermination()
    return answering.read_answers(spark, f"{root}/answers")


def overdue_snapshot_dates(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Watch card_rows as a stream until drained; return the dates that landed late or not at all."""
    root = root or scratch_dir(spark, "overdue")
    schema = read_table(spark, tables_dir, CARD_ROWS).schema
    source = ingest.landed_rows_stream(spark, _table_glob(tables_dir, CARD_ROWS), schema)
    overdue.start_watching(source, f"{root}/calendar", f"{root}/checkpoint").awaitTermination()
    return overdue.overdue_dates(spark, f"{root}/calendar")


OVERDUE_SNAPSHOT_DATES_SQL = """
    WITH d AS (SELECT snapshot_date AS day, min(landed_at) AS first FROM card_rows GROUP BY 1),
    days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM d)
    SELECT day AS snapshot_date, CASE WHEN first IS NULL THEN 'missing' ELSE 'late' END AS status, first AS first_landed_at
    FROM days LEFT JOIN d USING (day) WHERE first IS NULL OR first::DATE > day
"""
