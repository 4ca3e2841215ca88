"""Near copies by SimHash: fingerprints of texts, and groups of those that differ in few bits.

Two fingerprints that differ in up to two bits have a midpoint: a value that differs from
each of them in one bit at most. All fingerprints around one midpoint belong together, so
groups follow from meetings at midpoints, and no pairs are listed however many
fingerprints lie close together.

Most fingerprints meet none. To rule these out cheaply, a fingerprint is embedded as the
numbers of set bits in its segments. One changed bit moves that point by one step, so the
Manhattan distance of two points never exceeds the number of differing bits. On the grid of
such points, every fingerprint enters its own cell and those one step away; only
fingerprints that share a cell with another one have their midpoints compared exactly.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm import worker_code
from cardledger.llm.components import components
from cardledger.llm.tables import broadcast_if_small, stored

SHINGLE_WORDS = 3
SEED = 42
#: Bits of a segment; a grid cell is written with as many bits for each segment's count.
SEGMENT = 4
#: Hashes whose bits are spread out at a time.
_CHUNK = 1 << 16


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, repeats included; 0 without words.

    Words are runs of other bytes than ASCII white space, with A-Z lower-cased. A shingle is
    hashed by XXH64, and a bit is set if it is set in more than half of the hashes.
    """
    found = text.lower().split()
    shingles = map(b" ".join, zip(*(found[k:] for k in range(words)), strict=False)) if len(found) >= words else [b" ".join(found)] * bool(found)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED)), dtype=">u8")
    votes = np.zeros(64, dtype=np.int64)
    for first in range(0, len(hashes), _CHUNK):
        bits = np.unpackbits(hashes[first : first + _CHUNK].view(np.uint8)).reshape(-1, 64)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and bits (the fingerprint as a signed number) of every whole text; a null text counts as empty."""
    worker_code.ship(docs.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary())
            bits = np.fromiter((fingerprint(t.as_py() or b"", words) for t in texts), dtype=np.uint64, count=len(texts))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(bits.view(np.int64))], names=["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id bigint, bits bigint")


def _point(bits: Column) -> Column:
    """A fingerprint's grid point: the number of set bits of each segment, written in that segment's place."""
    lowest = F.lit(int("0001" * 16, 2))
    places = [F.shiftrightunsigned(bits, k).bitwiseAND(lowest) for k in range(SEGMENT)]
    return sum(places[1:], places[0])


def _cells(prints: DataFrame) -> DataFrame:
    """bits and cell: each fingerprint's own grid point, and those one step away that a fingerprint can have."""
    placed = prints.select("bits", _point(F.col("bits")).alias("point"))
    steps = placed.select("*", F.explode(F.sequence(F.lit(0), F.lit(64 // SEGMENT - 1))).alias("segment"))
    step, count = F.expr(f"shiftleft(1L, {SEGMENT} * segment)"), F.expr(f"shiftrightunsigned(point, {SEGMENT} * segment) & {2 * SEGMENT - 1}")
    own = placed.select("bits", F.col("point").alias("cell"))
    more = steps.where(count < SEGMENT).select("bits", (F.col("point") + step).alias("cell"))
    fewer = steps.where(count > 0).select("bits", (F.col("point") - step).alias("cell"))
    return own.unionByName(more).unionByName(fewer)


def _around(prints: DataFrame) -> DataFrame:
    """bits and middle: each fingerprint itself, and every value that differs from it in one bit."""
    flipped = prints.select("bits", F.explode(F.sequence(F.lit(0), F.lit(63))).alias("place"))
    return prints.select("bits", F.col("bits").alias("middle")).unionByName(flipped.select("bits", F.expr("bits ^ shiftleft(1L, place)").alias("middle")))


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints ``bits`` that differ in up to two bits.

    Each edge joins two such fingerprints, and those around one midpoint are all joined to one
    of them. At most 65 fingerprints lie around a midpoint.
    """
    shared = _cells(prints).groupBy("cell").agg(F.min("bits").alias("low"), F.max("bits").alias("high")).where("low < high").select("cell")
    middles = _around(prints).withColumn("cell", _point(F.col("middle")))
    meeting = middles.join(broadcast_if_small(stored(shared, "shared-cells")), "cell", "left_semi")
    groups = meeting.groupBy("middle").agg(F.collect_set("bits").alias("around")).where(F.size("around") > 1)
    pairs = groups.select(F.explode("around").alias("a"), F.array_min("around").alias("b")).where("a <> b")
    return pairs.distinct()


def fingerprint_groups(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fingerprint and component_id for every row of ``docs`` (doc_id, text).

    ``fingerprint`` is written as 16 hexadecimal digits. ``component_id`` is the smallest doc_id
    that links of fingerprints with up to two different bits lead to. A null text and one
    without words have fingerprint 0, which links like any other. A row with a null doc_id has
    its group's component_id, or null if it is alone. Repeated rows stay, other columns are
    left out.
    """
    marked = stored(fingerprints(docs, words), "fingerprints")
    prints = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies")), "distinct-fingerprints")
    groups = stored(components(close_fingerprints(prints.select("bits"))), "components").withColumnRenamed("node", "bits")
    linked = prints.join(groups, "bits")
    first = linked.groupBy("component").agg(F.min("least").alias("component_id"))
    repeated = prints.where("copies > 1").join(groups, "bits", "left_anti").select("bits", F.col("least").alias("component_id"))
    named = stored(linked.join(first, "component").select("bits", "component_id").unionByName(repeated), "fingerprint-groups")
    return marked.join(broadcast_if_small(named), "bits", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), F.coalesce("component_id", "doc_id").alias("component_id")
    )
