"""Counting substring matches of many needles at once, without a cross join.

A needle of length k is contained in a text exactly when it equals one of
the text's substrings of length k. Each distinct (lower-cased) text emits
its distinct substrings of the needle lengths that occur, weighted by the
number of rows carrying that text; substrings that are not needles are
dropped (a broadcast semi-join when the needle set is small enough), and
the rest are summed per substring (map-side partial aggregation absorbs hot
substrings) and equi-joined to the needles. Work grows with the texts and
the set of needle lengths, never with texts x needles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Needle sets up to this many rows and characters are broadcast to filter substrings early.
MAX_BROADCAST_NEEDLES = 1_000_000
MAX_BROADCAST_CHARACTERS = 64_000_000


def contained_needles(texts: DataFrame, needles: DataFrame) -> DataFrame:
    """The rows of ``texts`` with each needle of their group that they contain, as a column ``needle``.

    ``texts`` has columns ``group`` and ``text`` (NULL contains nothing); ``needles`` has ``group``
    and ``needle``. Matching is literal and exact on the given values (lower-case both sides
    first for a case-insensitive match). The empty needle is in every text.

    Two small jobs run first: the longest text, and the distinct needle lengths no longer than
    it with their needle counts. Both are bounded by the longest text, whatever the number of
    needles.
    """
    keys = ["group", "needle"]
    held = texts.where(F.col("text").isNotNull())
    distinct_needles = needles.select(*keys).where(F.col("needle").isNotNull()).distinct()
    longest = held.agg(F.max(F.length("text"))).first()[0] or 0
    by_length = (
        distinct_needles.select(F.length("needle").alias("k")).where(F.col("k") <= longest).groupBy("k").count().collect()
    )
    lengths = F.array(*[F.lit(int(r["k"])) for r in by_length]).cast("array<int>")
    text = F.col("text")
    pieces = F.transform(
        F.filter(lengths, lambda k: k <= F.length(text)),
        lambda k: F.when(k == 0, F.array(F.lit(""))).otherwise(
            F.transform(F.sequence(F.lit(1), F.length(text) - k + 1), lambda i: F.substring(text, i, k))
        ),
    )
    # Exactly the needles counted: longer ones match nothing.
    fitting = distinct_needles.where(F.length("needle") <= longest)
    if sum(r["count"] for r in by_length) <= MAX_BROADCAST_NEEDLES and sum(r["count"] * r["k"] for r in by_length) <= MAX_BROADCAST_CHARACTERS:
        fitting = F.broadcast(fitting)
    return held.select("*", F.explode(F.array_distinct(F.flatten(pieces))).alias("needle")).join(fitting, keys, "left_semi")


def substring_match_counts(texts: DataFrame, needles: DataFrame) -> DataFrame:
    """For each needle, the total weight of texts of its group containing it.

    ``texts`` has columns ``group``, ``text`` (NULL never matches) and
    ``weight``; ``needles`` has ``group`` and ``needle``. A needle is only
    matched against texts of its own group, so several searches (say, names
    and artists) run in one pass. Output: group, needle, n (0 when nothing matches).
    """
    keys = ["group", "needle"]
    weighted = texts.where(F.col("text").isNotNull()).groupBy("group", "text").agg(F.sum("weight").alias("weight"))
    counts = contained_needles(weighted, needles).groupBy(*keys).agg(F.sum("weight").alias("n"))
    distinct_needles = needles.select(*keys).where(F.col("needle").isNotNull()).distinct()
    return distinct_needles.join(counts, keys, "left").select(*keys, F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
