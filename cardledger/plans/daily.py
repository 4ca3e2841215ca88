"""One day's catalog load, end to end, as a repeatable Spark job.

archives -> raw landing (root/raw/YYYY/MM/DD) -> cleansed curated partition
(root/curated/partition_...) -> catalog table with the date's partition
attached -> exported rows in relational form -> serving table.

The serving table is emptied only after the curated data is written and
registered, and an empty export is refused, leaving the table as it was.
Running a date again replaces that date only, and a run that fails leaves it as it was.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.dates import as_date

from cardledger.operators.columns import to_relational
from cardledger.operators.filters import EXPORT_MAX_ID, export_rows
from cardledger.plans.publish import publish_snapshot
from cardledger.sinks import serving
from cardledger.sinks.files import land_raw
from cardledger.sources.archives import read_archived_csv
from cardledger.sources.csv import scan_snapshot
from cardledger.spec import CARD_SPEC, SNAPSHOT_DATE, DatasetSpec


@dataclass(frozen=True)
class DailyLoad:
    """Where one load writes, the table name, and the format of the curated files (``parquet``,
    ``csv`` for ``#``-separated text, or another one that Spark can write)."""

    root: str
    table: str
    member: str = "export/cards.csv"
    export_max_id: int | None = EXPORT_MAX_ID
    serving_target: serving.ParquetTarget | serving.JdbcTarget | None = None
    curated_format: str = "parquet"

    @property
    def raw_root(self) -> str:
        return f"{self.root.rstrip('/')}/raw"

    @property
    def curated_root(self) -> str:
        return f"{self.root.rstrip('/')}/curated"

    @property
    def target(self) -> serving.ParquetTarget | serving.JdbcTarget:
        return self.serving_target or serving.ParquetTarget(f"{self.root.rstrip('/')}/serving")


def run_daily_load(spark: SparkSession, archives: DataFrame, load: DailyLoad, date, spec: DatasetSpec = CARD_SPEC) -> DataFrame:
    """Run one date's load from that date's archives; return the serving rows.

    ``archives`` may hold other dates; only rows whose snapshot_date is the
    run date are read (a source without that column is taken as the date's).
    """
    if SNAPSHOT_DATE in archives.columns:
        archives = archives.where(F.col(SNAPSHOT_DATE) == F.lit(as_date(date)))
    records = read_archived_csv(archives, load.member, spec.raw_columns)
    land_raw(records.drop("archive_path"), load.raw_root, date)
    landed = scan_snapshot(spark, load.raw_root, date)
    published = publish_snapshot(spark, landed, load.table, load.curated_root, date, spec, load.curated_format)
    exported = to_relational(export_rows(published, load.export_max_id))
    target = load.target
    if isinstance(target, serving.ParquetTarget):
        serving.ensure_serving_table(spark, target, spec.relational_schema())
    else:
        serving.ensure_jdbc_table(exported, target.url, target.table, target.options)
    serving.refresh_serving_table(exported, target)
    return serving.read_serving_table(spark, target)
