"""Ranking the catalog's rules texts by how well they match the words of a search."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.workspace import checkpoint_root

#: How soon further occurrences of a word stop counting, and how much long texts are held back.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words(text: Column) -> Column:
    """Runs of letters, marks and decimal digits in lower case."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))


def rank_texts(entries: DataFrame, query: str) -> DataFrame:
    """Distinct (name, text) entries that hold a word of ``query``, with their BM25 score.

    Rare words weigh more than common ones, and repeated words of the query count once. NULL
    texts are no entries. The texts' statistics are one row, found in one pass before the
    texts are scored in another.
    """
    spark = entries.sparkSession
    asked = spark.range(1).select(F.array_distinct(words(F.lit(query)))).first()[0]
    checkpoint_root(spark)
    texts = entries.where(F.col("text").isNotNull()).select("name", "text").distinct().withColumn("words", words(F.col("text"))).checkpoint()
    holders = [F.count_if(F.array_contains("words", word)).alias(f"n{i}") for i, word in enumerate(asked)]
    counted = texts.agg(F.count(F.lit(1)).alias("entries"), F.avg(F.size("words")).alias("mean"), *holders).first()
    score, held = F.lit(0.0), F.lit(False)
    length = F.lit(SATURATION) * (F.lit(1 - LENGTH_WEIGHT) + F.lit(LENGTH_WEIGHT) * F.size("words") / F.lit(counted["mean"] or 1.0))
    for i, word in enumerate(asked):
        n = counted[f"n{i}"]
        times = F.size("words") - F.size(F.array_remove("words", word))
        weight = math.log(1 + (counted["entries"] - n + 0.5) / (n + 0.5))
        score += F.lit(weight) * F.lit(SATURATION + 1) * times / (times + length)
        held |= times > 0
    return texts.where(held).select("name", "text", score.alias("score"))
