"""Sharding by metadata: a k-d tree whose leaves hold the same number of bytes.

The corpus is split at a weighted median along its widest dimension (text length, language
or source), then each part along its own, until every part is one shard. So a shard holds
documents that are alike in length, language and source. Equal texts stay in one shard,
unless they exceed a whole one. Texts that fill much of a shard with their copies are placed
first, each where most room is left, and the tree divides the others by the room that
remains.

Medians are found by counting bytes in bins and counting the bin of the median again, finer
each time. The driver sees bins and splits, never rows.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm.numbering import numbered
from cardledger.llm.tables import broadcast_if_small, stored

DIMENSIONS = ("length", "language", "origin")
#: A place along a dimension has a coarse part, which the width is measured by, and a tie-breaking hash.
_COARSE, _FINE = 20, 40
_BINS = 12
#: Texts whose copies exceed this part of a shard are placed before the tree is made.
_HEAVY = 1 / 20
#: A bin with less than this part of a shard is not counted again.
_TOLERANCE = 1 / 400


@dataclass
class _Node:
    """Part of the corpus that gets the shards from ``first`` on, with ``room`` for so many bytes in each."""

    first: int
    room: list[float]
    splits: list[tuple[str, int, bool]] = field(default_factory=list)

    @property
    def left(self) -> float:
        """The part of the bytes that the first half of the shards has room for."""
        half = len(self.room) // 2
        return sum(self.room[:half]) / sum(self.room) if any(self.room) else half / len(self.room)

    def holds(self) -> Column:
        tests = [(F.col(d) < cut) if below else (F.col(d) >= cut) for d, cut, below in self.splits]
        return reduce(Column.__and__, tests, F.lit(True))

    def halves(self, dimension: str, cut: int) -> tuple[_Node, _Node]:
        half = len(self.room) // 2
        return (
            _Node(self.first, self.room[:half], [*self.splits, (dimension, cut, True)]),
            _Node(self.first + half, self.room[half:], [*self.splits, (dimension, cut, False)]),
        )


def _choice(nodes: list[_Node], values: list) -> Column:
    """The value of the node that holds a row; null if none does."""
    return F.coalesce(*(F.when(n.holds(), F.lit(v)) for n, v in zip(nodes, values, strict=True)))


def _cuts(units: DataFrame, nodes: list[_Node]) -> list[tuple[str, int]]:
    """Widest dimension of each node, and the place along it that divides its bytes as its shards' room."""
    # Stored, since every pass over the bins would work out the nodes many times over.
    inside = stored(units.withColumn("node", _choice(nodes, list(range(len(nodes))))).where("node is not null"), "tree-level")
    coarse = [F.shiftright(d, _FINE) for d in DIMENSIONS]
    widths = [(F.max(c) - F.min(c)).alias(d) for d, c in zip(DIMENSIONS, coarse, strict=True)]
    found = {r["node"]: r for r in inside.groupBy("node").agg(F.sum("weight").alias("weight"), *widths).collect()}
    widest = [max(DIMENSIONS, key=lambda d: found[k][d]) if k in found else DIMENSIONS[0] for k in range(len(nodes))]
    total = [int(found[k]["weight"]) if k in found else 0 for k in range(len(nodes))]
    wanted = [t * n.left for t, n in zip(total, nodes, strict=True)]
    bits = _COARSE + _FINE
    # Without room in the second half, all stay below the cut.
    low, before = [1 << bits if n.left == 1 else 0 for n in nodes], [0] * len(nodes)
    open_ = {k for k, t in enumerate(total) if t and nodes[k].left < 1}
    place = F.coalesce(*(F.when(F.col("node") == k, F.col(d)) for k, d in enumerate(widest)))
    while open_ and bits > 0:
        bits = max(0, bits - _BINS)
        start = F.coalesce(*(F.when(F.col("node") == k, F.lit(low[k])) for k in sorted(open_)))
        bins = inside.withColumn("bin", F.shiftright(place - start, bits)).where(F.col("bin").between(0, (1 << _BINS) - 1))
        counted: dict[int, list[tuple[int, int]]] = {}
        for node, bin_, weight in bins.groupBy("node", "bin").agg(F.sum("weight")).collect():
            counted.setdefault(node, []).append((bin_, int(weight)))
        for k in list(open_):
            for bin_, weight in sorted(counted[k]):
                if before[k] + weight > wanted[k]:
                    break
                before[k] += weight
            # The median lies in this bin: go on inside it, or cut at its nearer end.
            low[k] += bin_ << bits
            if weight <= total[k] * _TOLERANCE / len(nodes[k].room) or not bits:
                low[k] += (wanted[k] - before[k] > weight / 2) << bits
                open_.discard(k)
    return list(zip(widest, low, strict=True))


def _coarse(value: Column) -> Column:
    """Any value as one of 2**_COARSE numbers that don't depend on the data."""
    return F.shiftrightunsigned(F.xxhash64(value), 64 - _COARSE)


def _placed_first(heavy: list, room: list[float]) -> dict[int, int]:
    """The shard of each heavy unit, the largest first; ``room`` is reduced by what they take."""
    shards = {}
    for row in sorted(heavy, key=lambda r: (-r["weight"], r["unit"])):
        shard = shards[row["unit"]] = max(range(len(room)), key=room.__getitem__)
        room[shard] = max(0.0, room[shard] - row["weight"])
    return shards


def shard_by_metadata(docs: DataFrame, shards: int = 16) -> DataFrame:
    """doc_id, size, text_crc32, law, shard, slot and grown_shard for every row of ``docs``.

    ``size`` is the text's UTF-8 bytes and 1 more; shards get about the same sum of it, and
    slots number the rows of each from 0. A null text counts as empty; null languages and
    sources are values of their own. The tree is made for one number of shards, so
    ``grown_shard`` is null. Fewer texts than shards leave some shards empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("bigint").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_key"),
            F.xxhash64("doc_id", text).alias("pick"),
            "lang",
            "source",
        ),
        "document-metadata",
    )
    total, longest = rows.agg(F.sum("size"), F.max("size")).first()
    share = max(1.0, (total or 0) / shards)
    # Copies have the metadata of the one with the lowest doc_id, and so one place.
    first = F.min(F.struct("doc_id", "lang", "source")).alias("first")
    groups = rows.groupBy("text_key").agg(first, F.ceil(F.sum("size") / share).alias("parts"), F.count("*").alias("copies"))
    copied = broadcast_if_small(stored(groups.where("copies > 1").drop("copies"), "copied-texts"))
    named = rows.join(copied, "text_key", "left").withColumn("first", F.coalesce("first", F.struct("doc_id", "lang", "source")))
    unit = F.xxhash64("text_key", F.pmod("pick", F.coalesce("parts", F.lit(1))))
    length = F.floor(F.log2("size") / max(1.0, math.log2(longest or 1)) * ((1 << _COARSE) - 1)).cast("bigint")
    coarse = {"length": length, "language": _coarse(F.col("first.lang")), "origin": _coarse(F.col("first.source"))}
    places = [(F.shiftleft(c, _FINE) + F.shiftrightunsigned(unit, 64 - _FINE)).alias(d) for d, c in coarse.items()]
    placed = stored(named.select("doc_id", "size", "text_crc32", "pick", unit.alias("unit"), *places), "document-places")
    units = stored(placed.groupBy("unit", *DIMENSIONS).agg(F.sum("size").alias("weight")), "places")
    # At most 1 / _HEAVY for each shard.
    room = [share] * shards
    fixed = _placed_first(units.where(F.col("weight") > share * _HEAVY).select("unit", "weight").collect(), room)
    light = units.where(F.col("weight") <= share * _HEAVY)
    nodes = [_Node(0, room)]
    while any(len(n.room) > 1 for n in nodes):
        open_ = [n for n in nodes if len(n.room) > 1]
        nodes = [n for n in nodes if len(n.room) == 1] + [half for n, cut in zip(open_, _cuts(light, open_), strict=True) for half in n.halves(*cut)]
    shard = _choice(nodes, [n.first for n in nodes])
    if fixed:
        known = F.create_map(*(F.lit(x) for pair in fixed.items() for x in pair))
        shard = F.coalesce(F.try_element_at(known, F.col("unit")), shard)
    slots = numbered(stored(placed.withColumn("shard", shard), "sharded-documents"), ["shard"], "pick", "slot")
    return slots.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
