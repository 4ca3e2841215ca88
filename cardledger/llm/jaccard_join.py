"""Near copies: documents whose sets of word shingles are similar enough, and their groups.

Two sets match if they share at least ``per_cent`` of their union. The join is exact up to
64-bit hashes and never pairs a group with itself:

1. A set's partner holds at least ``per_cent`` of its shingles, so a set of which too many
   shingles occur nowhere else has no partner. Counting over a fixed fraction of the hash
   range rules out most documents in one light pass.
2. What is left is ordered by rarity. Two matching sets share one of their rarest
   shingles, enough of them being taken, so they meet at it.
3. A first comparison with one set per shingle joins most near copies. After that, only
   sets of different groups that meet are of interest. They are searched with signature
   trees, and what the trees can't rule out is compared in full.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm import shingles, signature_tree, worker_code
from cardledger.llm.components import components
from cardledger.llm.tables import broadcast_if_small, stored

#: Part of the hash range over which shared shingles are counted first.
_SAMPLED = 3 / 8
_BOUND = np.uint64(int(_SAMPLED * 2**64))
#: Shingles that one task counts, and rows that one task searches with trees.
_TASK_SHINGLES = 2_000_000
_TASK_MEMBERS = 20_000
#: Shingles at which a set is first compared with one other set.
_SEEDS = 3


def _as_int64(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def set_id(tokens: np.ndarray) -> np.uint64:
    """One hash of a whole set; 0 for the empty set."""
    if not len(tokens):
        return np.uint64(0)
    total = np.sum(tokens, dtype=np.uint64) + np.uint64(len(tokens)) * np.uint64(0x9E3779B97F4A7C15)
    return shingles.mix(np.array([total ^ np.bitwise_xor.reduce(shingles.mix(tokens))]))[0] | np.uint64(1)


def shingle_counts(docs: DataFrame, words: int = shingles.SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles, set_id, and the number of shingles in the sampled hash range (n_sampled)."""
    worker_code.ship(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_code.forget()
        for batch in itertools.chain.from_iterable(map(shingles.portions, batches)):
            sets = list(shingles.shingle_sets(batch["text"], words))
            columns = [
                batch["doc_id"],
                pa.array([len(s) for s in sets], type=pa.int64()),
                _as_int64(np.array([set_id(s) for s in sets], dtype=np.uint64)),
                pa.array([int(np.searchsorted(s, _BOUND)) for s in sets], type=pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_id", "n_sampled"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id bigint, n_shingles bigint, set_id bigint, n_sampled bigint")


def _shared_shingles(docs: DataFrame, total: int, words: int) -> DataFrame:
    """set_id and the number of its sampled shingles that another set holds too (at least that many).

    Every task packs its shingles by hash range. A shingle that several of its sets hold is
    settled there, and only two of them bear witness to the other tasks, so that even a
    shingle of every document reaches its range as two rows per task.
    """
    ranges = max(1, -(-total // _TASK_SHINGLES))
    edges = np.array([int(int(_BOUND) * k / ranges) for k in range(1, ranges)], dtype=np.uint64)
    names = ["part", "tokens", "owners", "counts"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_code.forget()
        for batch in itertools.chain.from_iterable(map(shingles.portions, batches)):
            sets = {int(set_id(s)): s[: np.searchsorted(s, _BOUND)] for s in shingles.shingle_sets(batch["text"], words) if len(s)}
            if not sets:
                continue
            tokens = np.concatenate(list(sets.values()))
            owners = np.repeat(np.array(list(sets), dtype=np.uint64), [len(s) for s in sets.values()])
            order = np.argsort(tokens, kind="stable")
            tokens, owners = tokens[order], owners[order]
            starts = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]])[: len(tokens)])
            lengths = np.diff(np.append(starts, len(tokens)))
            repeated = np.repeat(lengths > 1, lengths)
            settled, counts = np.unique(owners[repeated], return_counts=True)
            place = np.arange(len(tokens)) - np.repeat(starts, lengths)
            kept = place < 2
            tokens, owners, counted = tokens[kept], owners[kept], (~repeated[kept]).astype(np.int32)
            cuts = np.concatenate([[0], np.searchsorted(tokens, edges), [len(tokens)]])
            parts = enumerate(zip(cuts[:-1], cuts[1:], strict=True))
            rows = [(k, tokens[a:b], owners[a:b], counted[a:b]) for k, (a, b) in parts if b > a]
            any_part = int(owners[0] % np.uint64(ranges)) if len(owners) else 0
            rows.append((any_part, tokens[:0], settled, counts.astype(np.int32)))
            packed = [pa.array([r[c].tobytes() for r in rows], type=pa.binary()) for c in (1, 2, 3)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], type=pa.int32()), *packed], names=names)

    def count(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        settled = [r for r in rows if not r["tokens"]]
        open_ = [r for r in rows if r["tokens"]]
        read = lambda rows, name, kind: np.frombuffer(b"".join(r[name] for r in rows), dtype=kind)
        tokens, owners, counted = read(open_, "tokens", np.uint64), read(open_, "owners", np.uint64), read(open_, "counts", np.int32)
        order = np.lexsort((owners, tokens))
        tokens, owners, counted = tokens[order], owners[order], counted[order]
        new_token = np.concatenate([[True], tokens[1:] != tokens[:-1]])[: len(tokens)]
        new_owner = new_token | np.concatenate([[True], owners[1:] != owners[:-1]])[: len(tokens)]
        starts = np.flatnonzero(new_token)
        holders = np.add.reduceat(new_owner.astype(np.int64), starts) if len(starts) else np.empty(0, dtype=np.int64)
        credited = np.repeat(holders > 1, np.diff(np.append(starts, len(tokens)))) & (counted > 0)
        once = np.ones(int(credited.sum()), dtype=np.int32)
        return by_set(
            np.concatenate([owners[credited], read(settled, "owners", np.uint64)]),
            np.concatenate([once, read(settled, "counts", np.int32)]),
        )

    def by_set(owners: np.ndarray, counts: np.ndarray) -> pa.Table:
        """What one range says of each set, packed by the sets' own ranges."""
        sets, at = np.unique(owners, return_inverse=True)
        sums = np.bincount(at, weights=counts, minlength=len(sets)).astype(np.int32)
        part = (sets % np.uint64(ranges)).astype(np.int32)
        parts = np.unique(part)
        return pa.table({
            "part": pa.array(parts, type=pa.int32()),
            "owners": pa.array([sets[part == k].tobytes() for k in parts], type=pa.binary()),
            "counts": pa.array([sums[part == k].tobytes() for k in parts], type=pa.binary()),
        })

    def total(table: pa.Table) -> pa.Table:
        owners, counts = (np.frombuffer(b"".join(table[c].to_pylist()), dtype=kind) for c, kind in (("owners", np.uint64), ("counts", np.int32)))
        sets, at = np.unique(owners, return_inverse=True)
        return pa.table({"set_id": _as_int64(sets), "shared": pa.array(np.bincount(at, weights=counts, minlength=len(sets)).astype(np.int64))})

    packed = docs.select("text").mapInArrow(pack, "part int, tokens binary, owners binary, counts binary")
    counted = packed.groupBy("part").applyInArrow(count, "part int, owners binary, counts binary")
    return counted.groupBy("part").applyInArrow(total, "set_id bigint, shared bigint")


def _full_sets(docs: DataFrame, words: int) -> DataFrame:
    """set_id, n, tokens and bitmap of each text's shingles."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_code.forget()
        for batch in itertools.chain.from_iterable(map(shingles.portions, batches)):
            sets = [s for s in shingles.shingle_sets(batch["text"], words) if len(s)]
            columns = [
                _as_int64(np.array([set_id(s) for s in sets], dtype=np.uint64)),
                pa.array([len(s) for s in sets], type=pa.int64()),
                pa.array([s.view(np.int64) for s in sets], type=pa.list_(pa.int64())),
                pa.array([signature_tree.bitmap(s).tobytes() for s in sets], type=pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["set_id", "n", "tokens", "bits"])

    return docs.select("text").mapInArrow(make, "set_id bigint, n bigint, tokens array<bigint>, bits binary")


def _matching(pairs: DataFrame, sets: DataFrame, per_cent: int) -> DataFrame:
    """The pairs (a, b) of set_ids whose sets match, compared in full."""

    def side(name: str) -> DataFrame:
        return sets.select(F.col("set_id").alias(name), F.col("tokens").alias(f"tokens_{name}"), F.col("n").alias(f"n_{name}"))

    both = pairs.select("a", "b").distinct().join(side("a"), "a").join(side("b"), "b")
    shared = F.size(F.array_intersect("tokens_a", "tokens_b"))
    return both.where(100 * shared >= per_cent * (F.col("n_a") + F.col("n_b") - shared)).select("a", "b")


def _meetings(members: DataFrame, per_cent: int, best_only: bool) -> DataFrame:
    """Pairs of sets from different groups that meet at a shingle and that the trees can't rule out.

    members: token, set_id, n, common, bits and component.
    """
    buckets = max(1, members.count() // _TASK_MEMBERS)

    def search(table: pa.Table) -> pa.Table:
        tokens, sizes, common, groups, ids = (table[c].to_numpy() for c in ("token", "n", "common", "component", "set_id"))
        bits = np.frombuffer(b"".join(table["bits"].to_pylist()), dtype=np.uint64).reshape(len(ids), -1)
        order = np.argsort(tokens, kind="stable")
        cuts = np.flatnonzero(np.diff(tokens[order])) + 1
        found = [np.empty((2, 0), dtype=np.int64)]
        for at in np.split(order, cuts):
            left, right, spare = signature_tree.candidates(sizes[at], common[at], bits[at], groups[at], per_cent)
            if len(left):
                chosen = signature_tree.best_of_each(left, right, spare) if best_only else slice(None)
                found.append(np.sort(np.stack([ids[at[left[chosen]]], ids[at[right[chosen]]]]), axis=0))
        pairs = np.unique(np.concatenate(found, axis=1), axis=1)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    grouped = members.withColumn("bucket", F.pmod(F.xxhash64("token"), F.lit(buckets))).groupBy("bucket")
    return grouped.applyInArrow(search, "a bigint, b bigint").distinct()


def _matched_sets(sets: DataFrame, per_cent: int) -> DataFrame:
    """set_id and component of every set that matches another one."""
    held = sets.select("set_id", "n", F.explode("tokens").alias("token"))
    common = held.groupBy("token").agg(F.count("*").alias("holders")).where("holders > 1")
    ranked = held.join(common, "token").groupBy("set_id", "n").agg(F.sort_array(F.collect_set(F.struct("holders", "token"))).alias("shared"))
    # A partner may lack this many of a set's shingles, so one of so many and one more is shared. Those held once come first.
    lacking = F.floor((100 - per_cent) * F.col("n") / 100)
    needed = (lacking + 1 - (F.col("n") - F.size("shared"))).cast("int")
    leading = stored(
        ranked.where(needed > 0).select(
            "set_id",
            F.size("shared").alias("common"),
            F.slice("shared.token", F.lit(1), needed).alias("leading"),
            F.slice(F.array_sort("shared.token"), 1, _SEEDS).alias("seeds"),
        ),
        "leading-shingles",
    )
    seeds = leading.select("set_id", F.explode("seeds").alias("token"))
    centers = seeds.groupBy("token").agg(F.min("set_id").alias("b"))
    first = seeds.join(centers, "token").where("set_id > b").select(F.col("set_id").alias("a"), "b")
    grouped = stored(components(_matching(first, sets, per_cent)), "components")
    for best_only in (True, False):
        held = leading.join(grouped.withColumnRenamed("node", "set_id"), "set_id", "left")
        held = held.select("set_id", "common", F.coalesce("component", "set_id").alias("component"), F.explode("leading").alias("token"))
        mixed = held.groupBy("token").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("token")
        members = stored(held.join(mixed, "token").join(sets.select("set_id", "n", "bits"), "set_id"), "meetings")
        links = _matching(_meetings(members, per_cent, best_only), sets, per_cent)
        known = grouped.select(F.col("node").alias("a"), F.col("component").alias("b")).where("a > b")
        grouped = stored(components(links.unionByName(known)), "components")
    return grouped.select(F.col("node").alias("set_id"), "component")


def near_copies(docs: DataFrame, per_cent: int = 75, words: int = shingles.SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (doc_id, text).

    ``component_id`` is the smallest doc_id that links of matching texts lead to. A text with
    fewer than ``words`` words is one shingle; a null text and one without words have none and
    match nothing. Rows that repeat a doc_id are compared by their texts like any others; a
    null doc_id has the component of its text's group. Other columns are left out.
    """
    counted = stored(shingle_counts(docs, words), "shingle-counts")
    total = counted.agg(F.sum("n_sampled")).first()[0] or 0
    shared = _shared_shingles(docs, total, words)
    lacking = F.floor((100 - per_cent) * F.col("n_shingles") / 100)
    sets = counted.where("n_shingles > 0").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("n_sampled").alias("n_sampled")
    )
    open_ = sets.join(shared, "set_id", "left").where(F.coalesce("shared", F.lit(0)) >= F.col("n_sampled") - lacking)
    wanted = broadcast_if_small(stored(open_.select(F.col("doc_id").alias("wanted")), "open-sets"))
    texts = docs.select("doc_id", "text").join(wanted, F.col("doc_id").eqNullSafe(F.col("wanted")), "left_semi")
    full = stored(_full_sets(texts, words), "shingle-sets")
    grouped = _matched_sets(full, per_cent)
    labels = sets.join(grouped, "set_id", "left").select("set_id", "doc_id", F.coalesce("component", "set_id").alias("component"))
    least = labels.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = labels.join(least, "component").select("set_id", "component_id")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return counted.join(named, "set_id", "left").select("doc_id", "n_shingles", component.alias("component_id"))
