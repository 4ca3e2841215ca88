"""Phrases whose words stand together far more often than apart, for each language.

All phrases of two to four words are counted exactly, though only those with enough
occurrences are ever spelled out. Texts become blocks: sequences of the block's own word
numbers. The same step then runs for words, for pairs of words, and for phrases made of two
pairs:

1. Each block counts its items in a quotient filter, cut into ranges of the mixed keys.
2. A task for each range merges the filters of all blocks, numbers the items that are
   frequent, and answers every block with the numbers of the items it sent.
3. The block replaces its items by these numbers and pairs neighbours into the next, longer
   items. A pair of 32-bit numbers is a 64-bit key again, however long the phrase.

A frequent phrase consists of frequent parts only, so each step counts no more than it must.
Nothing is broadcast, and no range holds more than its share of keys.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm import quotient_filter, shingles, worker_code
from cardledger.llm.tables import stored

#: Bytes of text that make a block, and keys that one task merges.
_BLOCK_BYTES = 8 << 20
_TASK_KEYS = 2_000_000
#: Candidates of one language that are sorted together.
_TASK_PHRASES = 200_000

_STOPS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
_APART = _STOPS | np.isin(np.arange(256), [0x20, 0x09])

_BLOCK_SCHEMA = pa.schema([
    ("lang", pa.string()), ("block", pa.int64()), ("size", pa.int32()), ("n_items", pa.int64()), ("n_keys", pa.int64()),
    ("sequence", pa.binary()), ("filter", pa.binary()), ("words", pa.binary()),
])
_BLOCK_COLUMNS = "lang string, block bigint, size int, n_items bigint, n_keys bigint, sequence binary, filter binary, words binary"


def _block(lang: str, block: int, size: int, items: np.ndarray, words: dict[int, bytes] | None = None, keep: bool = True) -> pa.RecordBatch:
    """One row of _BLOCK_SCHEMA. items: a mixed key for each place of the text, or 0 where no item begins."""
    keys, sequence = np.unique(np.concatenate([np.zeros(1, dtype=np.uint64), items]), return_inverse=True)
    counts = np.bincount(sequence)
    row = {
        "lang": lang, "block": block, "size": size, "n_items": int(counts[1:].sum()), "n_keys": len(keys) - 1,
        "sequence": sequence[1:].astype("<u4").tobytes() if keep else None,
        "filter": quotient_filter.pack(keys[1:], counts[1:]),
        "words": b" ".join(words[k] for k in keys[1:].tolist()) if words is not None else None,
    }
    return pa.RecordBatch.from_pylist([row], schema=_BLOCK_SCHEMA)


def _word_items(texts: pa.Array, words: dict[int, bytes]) -> Iterator[np.ndarray]:
    """Hashes of the texts' words, with a 0 between pieces; ``words`` takes the spelling of each hash."""
    for _, data, offsets in shingles.text_chunks(texts):
        if not len(data):
            continue
        starts, ends = shingles.word_spans(data, offsets, _APART)
        if not len(starts):
            continue
        hashes = np.maximum(shingles.span_hashes(data, starts, ends), np.uint64(1))
        for key, at in zip(*(x.tolist() for x in np.unique(hashes, return_index=True)), strict=True):
            if key not in words:
                words[key] = data[starts[at] : ends[at] + 1].tobytes().lower()
        piece = np.cumsum(_STOPS[data])[starts] + np.searchsorted(offsets, starts, side="right")
        yield np.insert(hashes, np.flatnonzero(np.diff(piece)) + 1, 0)
        yield np.zeros(1, dtype=np.uint64)


def _word_blocks(docs: DataFrame) -> DataFrame:
    """The words of all texts in blocks of one language each."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_code.forget()
        block, waiting, size = TaskContext.get().partitionId() << 32, {}, 0

        def blocks() -> Iterator[pa.RecordBatch]:
            for at, (lang, texts) in enumerate(waiting.items()):
                words: dict[int, bytes] = {}
                items = [x for t in texts for x in _word_items(t, words)]
                if items:
                    yield _block(lang, block + at, 1, np.concatenate(items), words)

        for batch in (part for whole in batches for part in shingles.portions(whole, _BLOCK_BYTES)):
            for lang in batch["lang"].unique().to_pylist():
                waiting.setdefault(lang, []).append(batch["text"].filter(pc.equal(batch["lang"], lang)))
            size += pc.sum(pc.binary_length(batch["text"])).as_py() or 0
            if size >= _BLOCK_BYTES:
                yield from blocks()
                block, waiting, size = block + len(waiting), {}, 0
        yield from blocks()

    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(read, _BLOCK_COLUMNS)


def _frequent(blocks: DataFrame, least: int, answer: bool) -> DataFrame:
    """The items with ``least`` or more occurrences in their language, and answers to the blocks.

    Rows without a block list items: ids, keys, totals and, for words, spellings. The others
    (if ``answer``) hold the ids of a block's keys in one range, 0 for those that are not frequent.
    """
    total = blocks.agg(F.sum("n_keys")).first()[0] or 0
    bits = max(0, (total // _TASK_KEYS).bit_length())
    edges = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits if bits else 0)
    sliced = pa.schema([("lang", pa.string()), ("size", pa.int32()), ("part", pa.int64()), ("block", pa.int64()), ("filter", pa.binary()), ("words", pa.binary())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            keys, counts = quotient_filter.unpack(row["filter"])
            words = row["words"].split(b" ") if row["words"] is not None else None
            cuts = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
            parts = [
                {
                    "lang": row["lang"], "size": row["size"], "part": k, "block": row["block"],
                    "filter": quotient_filter.pack(keys[a:b], counts[a:b], bits), "words": b" ".join(words[a:b]) if words else None,
                }
                for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a
            ]
            if parts:
                yield pa.RecordBatch.from_pylist(parts, schema=sliced)

    numbered = pa.schema([
        ("lang", pa.string()), ("size", pa.int32()), ("part", pa.int64()), ("block", pa.int64()), ("answer", pa.binary()),
        ("ids", pa.list_(pa.int64())), ("keys", pa.list_(pa.int64())), ("totals", pa.list_(pa.int64())), ("words", pa.list_(pa.string())),
    ])

    def number(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        lang, size, part = (rows[0][c] for c in ("lang", "size", "part"))
        filters = [quotient_filter.unpack(r["filter"], part) for r in rows]
        keys, totals = quotient_filter.merge(filters)
        keys, totals = keys[totals >= least], totals[totals >= least]
        if len(keys) >= 1 << (32 - bits):
            raise OverflowError(f"more frequent phrases of {size} words in {lang} than 32-bit numbers")
        ids = (part << (32 - bits)) + 1 + np.arange(len(keys))
        answers, spelled = [], {}
        for row, (own, _) in zip(rows, filters, strict=True):
            at = np.minimum(np.searchsorted(keys, own), max(len(keys) - 1, 0))
            known = keys[at] == own if len(keys) else np.zeros(len(own), dtype=bool)
            if answer:
                found = np.where(known, ids[at] if len(keys) else 0, 0).astype("<u4")
                answers.append({"lang": lang, "size": size, "part": part, "block": row["block"], "answer": found.tobytes()})
            if row["words"] is not None:
                words = row["words"].split(b" ")
                spelled |= {int(at[i]): words[i] for i in np.flatnonzero(known).tolist() if int(at[i]) not in spelled}
        words = [spelled[i].decode("utf-8", "replace") for i in range(len(keys))] if spelled else None
        listed = {"lang": lang, "size": size, "part": part, "ids": ids, "keys": quotient_filter.unmix(keys).view(np.int64), "totals": totals, "words": words}
        return pa.Table.from_pylist([listed, *answers], schema=numbered)

    slices = blocks.select("lang", "size", "block", "filter", "words").mapInArrow(cut, "lang string, size int, part bigint, block bigint, filter binary, words binary")
    columns = "lang string, size int, part bigint, block bigint, answer binary, ids array<bigint>, keys array<bigint>, totals array<bigint>, words array<string>"
    return stored(slices.groupBy("lang", "size", "part").applyInArrow(number, columns), "frequent-items")


def _longer(blocks: DataFrame, frequent: DataFrame, gaps: dict[int, int], keep: bool) -> DataFrame:
    """Blocks of items made of two numbered ones; ``gaps`` has the places between them for each new size."""

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worker_code.forget()
        for row in (row for batch in batches for row in batch.to_pylist()):
            numbers = np.concatenate([np.zeros(1, dtype="<u4"), *(np.frombuffer(a["answer"], dtype="<u4") for a in row["answers"])]).astype(np.uint64)
            items = numbers[np.frombuffer(row["sequence"], dtype="<u4")]
            for size, gap in gaps.items():
                whole = np.ones(max(len(items) - gap, 0), dtype=bool)
                for step in range(gap + 1):
                    whole &= items[step : step + len(whole)] > 0
                left, right = items[: len(whole)], items[gap : gap + len(whole)]
                yield _block(row["lang"], row["block"], size, np.where(whole, shingles.mix(left << np.uint64(32) | right), np.uint64(0)), keep=keep)

    answers = frequent.where("block is not null").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "answer"))).alias("answers"))
    return blocks.select("lang", "block", "sequence").join(answers, "block").mapInArrow(pair, _BLOCK_COLUMNS)


def _spelled(frequent: DataFrame, parts: DataFrame) -> DataFrame:
    """lang, size, id, phrase and total of frequent items made of two ``parts``."""
    listed = frequent.where("block is null").select("lang", "size", F.explode(F.arrays_zip("ids", "keys", "totals")).alias("item"))
    found = listed.select(
        "lang", "size", F.col("item.ids").alias("id"), F.shiftrightunsigned("item.keys", 32).alias("left"),
        F.col("item.keys").bitwiseAND(F.lit(2**32 - 1)).alias("right"), F.col("item.totals").alias("total"),
    )
    first = parts.select("lang", F.col("id").alias("left"), F.col("phrase").alias("first"))
    second = parts.select("lang", F.col("id").alias("right"), F.col("phrase").alias("second"))
    # Two pairs of words overlap in a phrase of three.
    added = F.when(F.col("size") == 3, F.substring_index("second", " ", -1)).otherwise(F.col("second"))
    return found.join(first, ["lang", "left"]).join(second, ["lang", "right"]).select("lang", "size", "id", F.concat_ws(" ", "first", added).alias("phrase"), "total")


def phrase_counts(docs: DataFrame, least: int = 30) -> tuple[DataFrame, DataFrame]:
    """Counts of all phrases of one to four words with ``least`` or more occurrences, and each language's words.

    The first table has lang, size, phrase and total, the second lang and n.
    """
    worker_code.ship(docs.sparkSession)
    blocks = stored(_word_blocks(docs), "word-blocks")
    words = _frequent(blocks, least, answer=True)
    listed = words.where("block is null").select("lang", "size", F.explode(F.arrays_zip("ids", "words", "totals")).alias("item"))
    singles = listed.select("lang", "size", F.col("item.ids").alias("id"), F.col("item.words").alias("phrase"), F.col("item.totals").alias("total"))
    pair_blocks = stored(_longer(blocks, words, {2: 1}, keep=True), "pair-blocks")
    found_pairs = _frequent(pair_blocks, least, answer=True)
    pairs = stored(_spelled(found_pairs, singles), "pairs")
    longer = _frequent(stored(_longer(pair_blocks, found_pairs, {3: 1, 4: 2}, keep=False), "phrase-blocks"), least, answer=False)
    counts = singles.unionByName(pairs).unionByName(_spelled(longer, pairs)).drop("id")
    return stored(counts, "phrase-counts"), blocks.groupBy("lang").agg(F.sum("n_items").alias("n"))


def collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    docs: text and lang; a null lang is `und`, a null text is empty. Texts are cut into pieces
    at punctuation and line ends, pieces into words at spaces and tabs, with A-Z lower-cased.
    A phrase of two to four words with ``least`` or more occurrences (a) is scored by cutting it
    in two, with l and r occurrences of the parts: two million times a / (l + r), rounded
    down, for the cut with the lowest score and then the shortest first part. A phrase is left
    out if it lies in a longer one that has 80% or more of its occurrences. Ties in score go
    to the greater a, then to the lesser phrase. n is the number of words of the language.
    """
    counts, words = phrase_counts(docs, least)
    phrases = counts.where("size > 1")
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    halves = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring_index(phrase, ' ', k - size)"))
    left = counts.select("lang", F.col("phrase").alias("first"), F.col("total").alias("l"))
    right = counts.select("lang", F.col("phrase").alias("rest"), F.col("total").alias("r"))
    score = F.expr("(2000000 * cast(total as decimal(20, 0))) div (l + r)").alias("score")
    scored = halves.join(left, ["lang", "first"]).join(right, ["lang", "rest"])
    lowest = scored.groupBy("lang", "phrase", F.col("total").alias("a")).agg(F.min(F.struct(score, "k", "l", "r")).alias("cut"))
    inner = F.expr(
        "flatten(transform(sequence(2, size - 1), width -> transform(sequence(width, size), place -> "
        "substring_index(substring_index(phrase, ' ', place), ' ', -width))))"
    )
    around = counts.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "total").groupBy("lang", "phrase").agg(F.max("total").alias("longer"))
    free = lowest.join(around, ["lang", "phrase"], "left").where("longer is null or 100 * cast(longer as decimal(20, 0)) < 80 * cast(a as decimal(20, 0))")
    chosen = stored(free.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"), "phrases")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The first of every stretch of phrases hold the first of all.
    stretches = max(1, chosen.count() // _TASK_PHRASES)
    stretch = F.pmod(F.xxhash64("phrase"), F.lit(stretches))
    first = chosen.withColumn("rank", F.row_number().over(Window.partitionBy("lang", stretch).orderBy(*order))).where(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")).where(F.col("rank") <= top)
    return ranked.join(words, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
