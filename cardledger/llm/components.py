"""Connected components of a graph that is far larger than one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of the edges (a, b).

    Each pass hangs a node's larger neighbours onto the smallest one, then the smaller ones
    too, until every node hangs directly on the smallest of its component. Passes grow with
    the logarithm of the longest path, and only edges are stored between them.
    """
    edges = stored(_downward(edges), "edges")
    state = _state(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), "a").alias("m"))
        hung = _downward(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = hung.groupBy("a").agg(F.min("b").alias("m"))
        joined = hung.join(least, "a")
        edges = stored(_downward(joined.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.withColumnRenamed("m", "b"))), "edges")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _downward(edges: DataFrame) -> DataFrame:
    """The distinct edges from the larger to the smaller node."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
