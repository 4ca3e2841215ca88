"""Jobs that publish curated rows as the catalog table and refresh the serving table.

Table names are made unique per call unless given, and storage defaults to
a new folder under the session's checkpoint directory.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.dates import as_date, partition_path
from cardledger.jobs import sqlparts as q
from cardledger.jobs.cleaning import EXAMPLE_RUN_DATE, card_rows, cleansed_rows
from cardledger.operators.columns import to_relational
from cardledger.operators.filters import export_rows
from cardledger.plans import publish
from cardledger.sinks import catalog, serving
from cardledger.sinks.files import write_curated
from cardledger.sinks.landing_store import LandingStore
from cardledger.sources.landings import landing_counts, latest_landings_and_dates
from cardledger.spec import CARD_SPEC, LANDED_AT, SNAPSHOT_DATE
from cardledger.workspace import checkpoint_root, scratch_dir


def _table_name(name: str | None) -> str:
    return name or f"cards_{uuid.uuid4().hex[:12]}"


def register_table(spark: SparkSession, tables_dir: str, table: str | None = None, root: str | None = None) -> DataFrame:
    """Register the catalog table over curated data of every date; list its columns."""
    table, root = _table_name(table), root or scratch_dir(spark, "catalog")
    latest, _ = latest_landings_and_dates(card_rows(spark, tables_dir))
    publish.backfill(spark, latest, table, root)
    return catalog.table_columns(spark, table)


def attach_partition(spark: SparkSession, tables_dir: str, date=EXAMPLE_RUN_DATE, table: str | None = None, root: str | None = None) -> DataFrame:
    """Attach a date's curated files to the catalog table twice and read the partition."""
    table, root = _table_name(table), root or scratch_dir(spark, "catalog")
    d = as_date(date)
    location = partition_path(root, d)
    write_curated(cleansed_rows(spark, tables_dir, d).drop(*CARD_SPEC.partition_columns), location)
    publish.ensure_catalog_table(spark, table, root)
    catalog.attach_partition(spark, table, d, location)
    catalog.attach_partition(spark, table, d, location)
    return catalog.read_catalog_date(spark, table, d)


def publish_catalog_partition(spark: SparkSession, tables_dir: str, date=EXAMPLE_RUN_DATE, table: str | None = None, root: str | None = None) -> DataFrame:
    """Publish a date's cleansed rows as its partition and read the partition back."""
    table, root = _table_name(table), root or scratch_dir(spark, "catalog")
    d = as_date(date)
    return publish.publish_partition(spark, cleansed_rows(spark, tables_dir, d), table, root, d)


def backfill_snapshot_dates(spark: SparkSession, tables_dir: str, table: str | None = None, root: str | None = None) -> DataFrame:
    """Load every snapshot date's latest landing into the partitioned catalog table."""
    table, root = _table_name(table), root or scratch_dir(spark, "catalog")
    latest, _ = latest_landings_and_dates(card_rows(spark, tables_dir))
    return publish.backfill(spark, latest, table, root)


BACKFILL_SNAPSHOT_DATES_SQL = q.cleansed(q.LATEST_LANDINGS)


def read_catalog_date(spark: SparkSession, tables_dir: str, date=EXAMPLE_RUN_DATE, table: str | None = None, root: str | None = None) -> DataFrame:
    """Backfill the catalog table, then read one date's partition."""
    table = _table_name(table)
    backfill_snapshot_dates(spark, tables_dir, table, root)
    return catalog.read_catalog_date(spark, table, date)


def rerun_snapshot_date(spark: SparkSession, tables_dir: str, table: str | None = None, root: str | None = None) -> DataFrame:
    """Replay every landing in arrival order as a run of its date; read the table."""
    table, root = _table_name(table), root or scratch_dir(spark, "catalog")
    return publish.rerun_landings(spark, card_rows(spark, tables_dir), table, root)


def latest_only_catalog(spark: SparkSession, tables_dir: str, table: str | None = None, root: str | None = None) -> DataFrame:
    """Recreate the table on each date's run; read what the last run leaves."""
    table, root = _table_name(table), root or scratch_dir(spark, "catalog")
    latest, dates = latest_landings_and_dates(card_rows(spark, tables_dir))
    return publish.latest_only(spark, latest, table, root, dates)


LATEST_ONLY_CATALOG_SQL = q.cleansed(q.CURRENT_LANDING)


def refresh_serving_table(spark: SparkSession, tables_dir: str, date=EXAMPLE_RUN_DATE, target: str | None = None) -> DataFrame:
    """Replace the serving table's rows with a date's exported rows in relational form."""
    where = serving.ParquetTarget(target or scratch_dir(spark, "serving"))
    rows = to_relational(export_rows(cleansed_rows(spark, tables_dir, as_date(date))))
    serving.ensure_serving_table(spark, where, CARD_SPEC.relational_schema())
    serving.refresh_serving_table(rows, where)
    return serving.read_serving_table(spark, where)


def remove_superseded_landings(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store every landing, clean up during a read and after it; count each landing's rows read and left."""
    rows = card_rows(spark, tables_dir)
    store = LandingStore(spark, root or scratch_dir(spark, "landings"), rows.schema)
    store.add(rows)
    checkpoint_root(spark)
    with store.reading() as stored:
        store.remove_superseded()
        read = landing_counts(stored).withColumnRenamed("n_rows", "n_read").checkpoint()
    store.remove_superseded()
    with store.reading() as stored:
        left = landing_counts(stored).withColumnRenamed("n_rows", "n_left").checkpoint()
    both = read.join(left, [SNAPSHOT_DATE, LANDED_AT], "left")
    return both.withColumn("n_left", F.coalesce("n_left", F.lit(0).cast("long")))


REMOVE_SUPERSEDED_LANDINGS_SQL = """
    SELECT snapshot_date, landed_at, count(*) AS n_read,
        CASE WHEN landed_at = max(landed_at) OVER (PARTITION BY snapshot_date) THEN count(*) ELSE 0 END AS n_left
    FROM card_rows GROUP BY snapshot_date, landed_at
"""
REGISTER_TABLE_SQL = "SELECT * FROM (VALUES " + ", ".join(
    f"('{f.name}', '{f.dataType.simpleString()}', {'true' if f.name in CARD_SPEC.partition_columns else 'false'})"
    for f in CARD_SPEC.partitioned_schema().fields
) + ") AS t(col_name, data_type, is_partition)"
ATTACH_PARTITION_SQL = q.cleansed(q.landing_of(EXAMPLE_RUN_DATE))
PUBLISH_CATALOG_PARTITION_SQL = ATTACH_PARTITION_SQL
READ_CATALOG_DATE_SQL = ATTACH_PARTITION_SQL
RERUN_SNAPSHOT_DATE_SQL = BACKFILL_SNAPSHOT_DATES_SQL
REFRESH_SERVING_TABLE_SQL = (
    f"SELECT {q.relational_columns('c')} FROM ({ATTACH_PARTITION_SQL}) c WHERE {q.at_most('c.id', 1000)}"
)
