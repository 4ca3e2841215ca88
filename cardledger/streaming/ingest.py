"""Incremental ingest of landed rows as a stream.

Each micro-batch is cleansed and written to a landing store partitioned by
``snapshot_date``, ``landing`` (the landed_at time) and ``batch`` with
dynamic partition overwrite, so a batch replayed after a restart rewrites
exactly its own folders. The current catalog is read from the store: for
every date only the folders of its latest landing are listed and scanned,
so a newer landing replaces a date's rows and a late, older one never does.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardledger.functions.dates import date_parts
from cardledger.plans.cleanse import cleanse_with
from cardledger.spec import CARD_SPEC, LANDED_AT, SNAPSHOT_DATE, DatasetSpec
from cardledger.workspace import glob_directories

_PY_LANDING_FORMAT = "%Y%m%dT%H%M%S%f"


def _landing_name() -> Column:
    """landed_at as yyyyMMddTHHmmssSSSSSS, taken from its own text: formatting would pass
    through the session time zone, where some local times don't exist."""
    digits = F.regexp_replace(F.col(LANDED_AT).cast("string"), "[^0-9]", "")
    return F.rpad(F.concat(F.substring(digits, 1, 8), F.lit("T"), F.substring(digits, 9, 12)), 21, "0")


def store_batch(batch: DataFrame, batch_id: int, store_root: str, spec: DatasetSpec = CARD_SPEC) -> None:
    """Cleanse one micro-batch and write it under its own store folders."""
    rows = cleanse_with(
        batch,
        spec,
        trailing=[
            F.col(SNAPSHOT_DATE),
            _landing_name().alias("landing"),
            F.lit(int(batch_id)).alias("batch"),
        ],
    )
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(SNAPSHOT_DATE, "landing", "batch")
        .parquet(store_root)
    )


def latest_landing_folders(spark: SparkSession, store_root: str) -> dict[dt.date, str]:
    """Folder of the latest landing of every date in the store (one listing call)."""
    out: dict[dt.date, tuple[dt.datetime, str]] = {}
    root = store_root.rstrip("/")
    for folder in glob_directories(spark, f"{root}/{SNAPSHOT_DATE}=*/landing=*"):
        date_part, landing_part = folder.rstrip("/").split("/")[-2:]
        date = dt.date.fromisoformat(date_part.split("=", 1)[1])
        landed = dt.datetime.strptime(landing_part.split("=", 1)[1], _PY_LANDING_FORMAT)
        if date not in out or landed > out[date][0]:
            out[date] = (landed, folder)
    return {date: folder for date, (_, folder) in out.items()}


def current_catalog(spark: SparkSession, store_root: str, spec: DatasetSpec = CARD_SPEC) -> DataFrame:
    """Cleansed rows of every date's latest landing in the store."""
    folders = latest_landing_folders(spark, store_root)
    schema = spec.catalog_schema()
    if not folders:
        return spark.createDataFrame([], spec.partitioned_schema())
    stored = (
        spark.read.schema(schema.add(SNAPSHOT_DATE, "date").add("landing", "string").add("batch", "long"))
        .option("basePath", store_root)
        .parquet(*folders.values())
    )
    return stored.select(*[F.col(f"`{c}`") for c in spec.columns], *date_parts(F.col(SNAPSHOT_DATE)))


def start_ingest(
    spark: SparkSession,
    source: DataFrame,
    store_root: str,
    checkpoint: str,
    available_now: bool = True,
    spec: DatasetSpec = CARD_SPEC,
) -> StreamingQuery:
    """Start ingesting a stream of landed rows into the store.

    ``checkpoint`` records progress, so a restarted query resumes after the
    last committed batch.
    """
    writer = source.writeStream.foreachBatch(lambda df, bid: store_batch(df, bid, store_root, spec)).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def landed_rows_stream(spark: SparkSession, path_glob: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed rows read as a file stream (Parquet files matching ``path_glob``)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path_glob)
