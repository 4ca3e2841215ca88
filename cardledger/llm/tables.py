"""Intermediate tables in the storage that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.workspace import scratch_dir

#: Rows of two or three numbers that may be sent to every executor (tens of MB).
MAX_BROADCAST_ROWS = 2_000_000


def stored(frame: DataFrame, label: str) -> DataFrame:
    """The same rows, written as Parquet under the session's checkpoint directory and read again.

    Later steps then start from files, whatever executor made them, and see fixed rows.
    """
    path = scratch_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def broadcast_if_small(narrow: DataFrame, most: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of a few numeric columns for broadcast if it has up to ``most`` rows."""
    return F.broadcast(narrow) if narrow.count() <= most else narrow
