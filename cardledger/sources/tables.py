"""Access to the load's input tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CARD_ROWS = "card_rows"
SNAPSHOT_ARCHIVES = "snapshot_archives"
SET_ROWS = "set_rows"
API_REQUESTS = "api_requests"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
