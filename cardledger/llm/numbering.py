"""Gapless numbers within groups, however large a group is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one group that are sorted together, on average.
_STRETCH = 50_000


def numbered(rows: DataFrame, keys: list[str], order: str, name: str) -> DataFrame:
    """Add ``name``: each row's place, from 0, among the rows of equal ``keys`` by ascending ``order``.

    ``order`` is a bigint hash, so its range can be cut into even stretches: rows are counted
    by stretch, numbered within it, and moved up by the counts of the earlier ones. ``keys``
    must not be null. Rows of equal ``order`` are numbered in any order.
    """
    stretches = max(1, rows.count() // _STRETCH)
    cut = rows.withColumn("stretch", stretch(F.col(order), stretches))
    counts = cut.groupBy(*keys, "stretch").agg(F.count("*").alias("here"))
    earlier = F.sum("here").over(Window.partitionBy(*keys).orderBy("stretch")) - F.col("here")
    starts = counts.select(*keys, "stretch", earlier.alias("earlier"))
    place = F.row_number().over(Window.partitionBy(*keys, "stretch").orderBy(order)) - 1
    return cut.withColumn(name, place).join(starts, [*keys, "stretch"]).withColumn(name, F.col(name) + F.col("earlier")).drop("stretch", "earlier")


def stretch(order: Column, stretches: int) -> Column:
    """Number of the even stretch of the bigint range that holds ``order``."""
    return F.least(F.floor((order.cast("double") / 2.0**64 + 0.5) * stretches), F.lit(stretches - 1)).cast("int")
