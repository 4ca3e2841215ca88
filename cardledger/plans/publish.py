"""Publishing curated rows as partitions of the catalog table.

Every load writes to a folder of its own under the table root, and only then are the
partitions of its dates pointed at it. A load that fails leaves the rows of its dates as they
were; loading a date again changes that date alone; and dates may be loaded in any order.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession

from cardledger.functions.dates import partition_path
from cardledger.plans.cleanse import cleanse_dated_rows, cleanse_snapshot
from cardledger.sinks.catalog import attach_partition, attach_partitions, read_catalog, read_catalog_date, register_table
from cardledger.sinks.files import write_curated
from cardledger.sources.csv import RAW_READ, RAW_WRITE
from cardledger.sources.landings import Landing, collect_landings, landing_predicate
from cardledger.spec import CARD_SPEC, DatasetSpec
from cardledger.workspace import glob_directories

SEPARATOR = "#"


def ensure_catalog_table(
    spark: SparkSession, table: str, root: str, spec: DatasetSpec = CARD_SPEC, replace: bool = False, fmt: str = "parquet"
) -> None:
    """Create the table if it is absent. Text files (``csv``) hold lists as JSON text."""
    text = fmt == "csv"
    options = {**RAW_READ, "sep": SEPARATOR} if text else None
    register_table(spark, table, spec.catalog_schema(text), root, fmt, spec.partition_columns, spec.table_comment, replace, options)


def _new_load(root: str) -> str:
    # Names with a leading underscore are no partitions to anything that lists the root.
    return f"{root.rstrip('/')}/_loads/{uuid.uuid4().hex[:12]}"


def publish_partition(
    spark: SparkSession, typed: DataFrame, table: str, root: str, date, spec: DatasetSpec = CARD_SPEC, replace_table: bool = False,
    fmt: str = "parquet",
) -> DataFrame:
    """Write one date's typed rows, register the table if needed, point the date's partition
    at them and return its rows as read back."""
    location = partition_path(_new_load(root), date)
    # The raw dialect keeps every text apart from NULL, whatever it holds.
    write_curated(typed.drop(*spec.partition_columns), location, fmt, SEPARATOR, dialect=RAW_WRITE)
    ensure_catalog_table(spark, table, root, spec, replace_table, fmt)
    attach_partition(spark, table, date, location)
    return read_catalog_date(spark, table, date)


def publish_snapshot(
    spark: SparkSession, landing_rows: DataFrame, table: str, root: str, date, spec: DatasetSpec = CARD_SPEC, fmt: str = "parquet"
) -> DataFrame:
    """Cleanse one date's landed rows and publish them as that date's partition."""
    return publish_partition(spark, cleanse_snapshot(landing_rows, date, spec), table, root, date, spec, fmt=fmt)


def _write_dates(spark: SparkSession, latest_rows: DataFrame, root: str, spec: DatasetSpec) -> dict:
    """Write the cleansed rows of every date in one distributed job; returns each date's location."""
    load = _new_load(root)
    cleanse_dated_rows(latest_rows, spec).write.partitionBy(*spec.partition_columns).parquet(load)
    written = glob_directories(spark, "/".join([load, *(f"{c}=*" for c in spec.partition_columns)]))
    dates = [dt.date(*(int(part.split("=")[1]) for part in folder.split("/")[-3:])) for folder in written]
    return {d: partition_path(load, d) for d in sorted(dates)}


def backfill(spark: SparkSession, latest_rows: DataFrame, table: str, root: str, spec: DatasetSpec = CARD_SPEC) -> DataFrame:
    """Publish every date present in ``latest_rows``, and no other, in one write. Returns the table."""
    locations = _write_dates(spark, latest_rows, root, spec)
    ensure_catalog_table(spark, table, root, spec)
    attach_partitions(spark, table, locations)
    return spark.table(table)


def rerun_landings(
    spark: SparkSession, rows: DataFrame, table: str, root: str, spec: DatasetSpec = CARD_SPEC, fmt: str = "parquet"
) -> DataFrame:
    """Load every landing in arrival order, each as a run of its date.

    A run re-points its date's partition, so a cut-off landing is replaced by the complete
    one that arrived later and other dates are never touched. Returns the table after all runs.
    """
    # One run per landing, so every landing is listed (one small row each).
    landings: list[Landing] = collect_landings(rows, limit=2**31 - 2) or []
    for landing in sorted(landings, key=lambda l: (l.landed_at, l.snapshot_date)):
        landed = rows.where(landing_predicate(rows, [landing]))
        publish_snapshot(spark, landed, table, root, landing.snapshot_date, spec, fmt)
    return read_catalog(spark, table)


def latest_only(spark: SparkSession, latest_rows: DataFrame, table: str, root: str, dates, spec: DatasetSpec = CARD_SPEC) -> DataFrame:
    """Run each date in ascending order, recreating the table every run and
    attaching only that run's date; curated files of earlier runs stay."""
    locations = _write_dates(spark, latest_rows, root, spec)
    for date in sorted(dates):
        ensure_catalog_table(spark, table, root, spec, replace=True)
        attach_partition(spark, table, date, locations[date])
    return spark.table(table)
