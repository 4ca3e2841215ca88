"""Answering API requests continuously as log lines stream in.

Repeated lines are dropped across the whole stream by request_id with
Spark's streaming deduplication (its state holds every id seen; back it
with the RocksDB state store for large logs). Lines may arrive in any
order: no watermark is used, so a late line is still answered. Each
micro-batch is answered against the current catalog and written to its own
folder, so a batch replayed after a restart rewrites only its own answers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardledger.operators.requests import answer_requests


def start_answering(
    spark: SparkSession,
    requests: DataFrame,
    catalog: DataFrame,
    answers_root: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start answering a stream of request log rows against ``catalog``.

    ``catalog`` (id, multiverseId, name, artist) is stored once under
    ``answers_root`` so every batch reads the same snapshot of it.
    """
    snapshot_path = f"{answers_root.rstrip('/')}/_catalog"
    catalog.write.mode("overwrite").parquet(snapshot_path)
    frozen = spark.read.parquet(snapshot_path)
    rows = frozen.count()

    def answer(batch: DataFrame, batch_id: int) -> None:
        # Answering reads the batch several times; each time would run the deduplication again.
        batch.persist()
        try:
            out = answer_requests(batch, frozen, rows)
            out.write.mode("overwrite").parquet(f"{answers_root.rstrip('/')}/batch={int(batch_id)}")
        finally:
            batch.unpersist()

    writer = requests.dropDuplicates(["request_id"]).writeStream.foreachBatch(answer).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_answers(spark: SparkSession, answers_root: str) -> DataFrame:
    """Every answer written so far: request_id, route, status, n_rows."""
    return (
        spark.read.schema("request_id bigint, route string, status string, n_rows bigint, batch int")
        .parquet(answers_root)
        .select("request_id", "route", "status", "n_rows")
    )
