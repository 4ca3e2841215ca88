"""Mixing sources to target weights: how often each document is taken to meet word budgets.

Every source has a budget of words. Whole passes over the source use up most of it. For the
rest, the source's documents are counted by exact length, an even share of every length is
taken, and a bounded knapsack over the lengths fits what is then left. The documents of a
length are chosen by a seeded hash.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm import worker_code
from cardledger.llm.numbering import numbered
from cardledger.llm.tables import broadcast_if_small, stored

WORD = r"[^\x20\x09-\x0D]+"
#: A source is repeated at most this often.
MOST = 3
#: Words that the knapsack fits; more than the shortest texts of any source together.
_FITTED = 1 << 16


def source_targets(sizes: DataFrame) -> DataFrame:
    """source_key, source_size and target of every source in (source, source_key, size).

    The sources, by code point with null last, weigh 1, 2, 3, 1, ... A target stops at MOST
    times its source's size; what is above goes to the others by weight.
    """
    sources = sizes.groupBy("source", "source_key").agg(F.sum("size").alias("source_size"))
    # One row for each source from here on.
    place = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source"))
    weighed = sources.withColumn("weight", (place - 1) % 3 + 1).withColumn("most", MOST * F.col("source_size"))
    by_room = Window.orderBy(F.col("most") / F.col("weight"), "source_key")
    everything = Window.partitionBy()
    earlier = by_room.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(earlier), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    # Sources with the least room fill up first; from the first that doesn't, all get the same share by weight.
    shares = weighed.withColumn("share", left / weight_left).withColumn("open", F.col("most") / F.col("weight") >= F.col("share"))
    level = F.min(F.when(F.col("open"), F.struct(F.col("most") / F.col("weight"), "source_key", "share"))).over(everything)["share"]
    return shares.select("source_key", "source_size", F.least(F.col("most").cast("double"), F.col("weight") * level).alias("target"))


def fill(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths sum up to about ``budget``."""
    total = int((lengths * counts).sum())
    if not 0 < budget < total:
        return counts * int(budget > 0)
    taken = np.array([int(c) * budget // total for c in counts], dtype=np.int64)
    left = budget - int((taken * lengths).sum())
    for i in np.argsort(-lengths, kind="stable"):
        if left <= _FITTED:
            break
        more = min(int(counts[i] - taken[i]), (left - _FITTED // 2) // int(lengths[i]))
        taken[i], left = taken[i] + max(more, 0), left - max(more, 0) * int(lengths[i])
    return taken + _knapsack(lengths, counts - taken, min(left, 2 * _FITTED))


def _knapsack(lengths: np.ndarray, spare: np.ndarray, budget: int) -> np.ndarray:
    """Bounded knapsack: documents of each length whose lengths sum up to the most within ``budget``.

    Copies of a length are bundled by powers of two. ``by`` has the bundle that first reached
    a sum; what it was added to had been reached by earlier bundles alone.
    """
    bundles: list[tuple[int, int]] = []
    by = np.full(budget + 1, -1, dtype=np.int64)
    reached = np.zeros(budget + 1, dtype=bool)
    reached[0] = True
    for i in np.flatnonzero((lengths <= budget) & (spare > 0)):
        open_, copies = min(int(spare[i]), budget // int(lengths[i])), 1
        while open_ > 0 and not reached[budget]:
            copies = min(copies, open_)
            size = copies * int(lengths[i])
            new = np.flatnonzero(reached[: budget + 1 - size] & ~reached[size:]) + size
            reached[new], by[new] = True, len(bundles)
            bundles.append((i, copies))
            open_, copies = open_ - copies, copies * 2
        if reached[budget]:
            break
    taken, at = np.zeros(len(lengths), dtype=np.int64), int(np.flatnonzero(reached)[-1])
    while at:
        i, copies = bundles[by[at]]
        taken[i] += copies
        at -= copies * int(lengths[i])
    return taken


def measured(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``docs`` in a column ``doc``, with source, source_key (not null), size in words, and pick, a seeded hash.

    A null text has no words. Columns of ``docs`` may have any names.
    """
    return docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
        F.col("source").alias("source"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("pick"),
    )


def mix(rows: DataFrame) -> DataFrame:
    """Add source_size, target and copies to ``measured`` rows: how often the mix takes each.

    Rows equal in doc_id and text are taken or left together. Documents without words are in
    whole passes only.
    """
    worker_code.ship(rows.sparkSession)
    sizes = stored(rows.select("source", "source_key", "size", "pick"), "sizes")
    targets = stored(source_targets(sizes), "targets")
    lengths = sizes.where("size > 0").groupBy("source_key", "size").agg(F.count("*").alias("n"))

    def choose(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("size")
        budget = round(table["target"].iloc[0] % table["source_size"].iloc[0])
        return table[["source_key", "size", "n"]].assign(wanted=fill(table["size"].to_numpy(), table["n"].to_numpy(), budget))

    by_source = lengths.join(F.broadcast(targets), "source_key").groupBy("source_key")
    plan = by_source.applyInPandas(choose, "source_key string, size bigint, n bigint, wanted bigint")
    plan = stored(plan.where("wanted > 0"), "length-plan")
    # The last pick to take of each length that is not taken whole.
    some = broadcast_if_small(plan.where("wanted < n").select("source_key", "size", "wanted"))
    places = numbered(stored(sizes.join(some, ["source_key", "size"]), "chosen-lengths"), ["source_key", "size"], "pick", "place")
    last = places.where("place < wanted").groupBy("source_key", "size").agg(F.max("pick").alias("last"))
    cuts = plan.join(last, ["source_key", "size"], "left").select("source_key", "size", F.coalesce("last", F.lit(2**63 - 1)).alias("last"))
    cuts = broadcast_if_small(stored(cuts, "last-picks"))
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(1)
    chosen = F.coalesce(F.col("pick") <= F.col("last"), F.lit(False)).cast("bigint")
    mixed = rows.join(F.broadcast(targets), "source_key").join(cuts, ["source_key", "size"], "left")
    return mixed.withColumn("copies", passes + chosen).drop("last")
