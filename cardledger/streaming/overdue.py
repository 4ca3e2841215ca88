"""Watching landed rows as they stream in for snapshot dates that came late or not at all.

Each micro-batch carries the calendar so far forward: one row for every day between the
least and the greatest snapshot date seen, with its first landing. It is written to a folder
of the batch's own, from the calendar of the batch before it, so a batch replayed after a
restart reports the same again instead of once more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardledger.spec import LANDED_AT, SNAPSHOT_DATE
from cardledger.workspace import list_subdirectories, path_exists

ON_TIME, LATE, MISSING = "on time", "late", "missing"
CALENDAR = "snapshot_date date, status string, first_landed_at timestamp_ntz, reported_in bigint"


def _calendar(spark: SparkSession, root: str, before: int | None = None) -> DataFrame:
    """The calendar of the newest complete batch, or of the newest one before a batch."""
    numbers = [int(name.split("=")[1]) for name in list_subdirectories(spark, root) if name.startswith("batch=")]
    for number in sorted(numbers, reverse=True):
        if (before is None or number < before) and path_exists(spark, f"{root}/batch={number}/_SUCCESS"):
            return spark.read.schema(CALENDAR).parquet(f"{root}/batch={number}")
    return spark.createDataFrame([], CALENDAR)


def update_calendar(landed: DataFrame, batch_id: int, root: str) -> None:
    """Write the calendar as it stands after one more batch of landed rows.

    ``reported_in`` is the batch that gave a day its present status: a missing day is reported
    once, and once more as late if its rows come after all.
    """
    spark = landed.sparkSession
    before = _calendar(spark, root, batch_id)
    arrived = landed.groupBy(SNAPSHOT_DATE).agg(F.min(LANDED_AT).alias("first_landed_at"))
    known = before.where(F.col("first_landed_at").isNotNull()).select(SNAPSHOT_DATE, "first_landed_at")
    first = known.unionByName(arrived).groupBy(SNAPSHOT_DATE).agg(F.min("first_landed_at").alias("first_landed_at"))
    span = first.agg(F.min(SNAPSHOT_DATE).alias("low"), F.max(SNAPSHOT_DATE).alias("high")).where("low is not null")
    days = span.select(F.explode(F.sequence("low", "high")).alias(SNAPSHOT_DATE)).join(first, SNAPSHOT_DATE, "left")
    landed_on = F.col("first_landed_at").cast("date")
    status = F.when(landed_on.isNull(), MISSING).when(landed_on > F.col(SNAPSHOT_DATE), LATE).otherwise(ON_TIME)
    told = before.select(SNAPSHOT_DATE, F.col("status").alias("told"), F.col("reported_in").alias("told_in"))
    dated = days.withColumn("status", status).join(told, SNAPSHOT_DATE, "left")
    reported_in = F.when(F.col("status") == F.col("told"), F.col("told_in")).otherwise(F.lit(batch_id).cast("bigint"))
    out = dated.select(SNAPSHOT_DATE, "status", "first_landed_at", reported_in.alias("reported_in"))
    out.coalesce(1).write.mode("overwrite").parquet(f"{root}/batch={batch_id}")


def start_watching(source: DataFrame, root: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start watching a stream of landed rows; a restarted query resumes from ``checkpoint``."""
    writer = source.select(SNAPSHOT_DATE, LANDED_AT).writeStream.option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(lambda rows, batch_id: update_calendar(rows, batch_id, root.rstrip("/")))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def overdue_dates(spark: SparkSession, root: str) -> DataFrame:
    """The days whose snapshot isn't on time, as reported last: snapshot_date, status and first_landed_at."""
    return _calendar(spark, root.rstrip("/")).where(F.col("status") != ON_TIME).drop("reported_in")
