"""Token counts of texts under a byte-level BPE vocabulary, without producing token ids.

The merges of a word run on a linked list of symbols with a heap of adjacent pairs: the
pair of lowest rank merges first, the leftmost of equal ones before the others. Each merge
removes one symbol, so the count is the number of bytes minus the number of merges.
"""

from __future__ import annotations

import heapq
import json

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm import worker_code
from cardledger.llm.spaced_parts import MAX_PARTS, SpacedParts

#: How the vocabulary's pre-tokenizer cuts a text into words.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printing Latin-1 characters stand for themselves; the others take the letters from
    U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(spare)) for b in range(256)]


class MergeCounter:
    """Counts tokens as the vocabulary of a tokenizer's JSON file gives them."""

    def __init__(self, spec: str):
        told = json.loads(spec)
        model, kinds = told["model"], told.get("pre_tokenizer") or {}
        if model["type"] != "BPE" or kinds.get("type") != "ByteLevel" or kinds.get("add_prefix_space") or told.get("normalizer"):
            raise ValueError("not a byte-level BPE tokenizer without normalizer and prefix space")
        ids = dict(model["vocab"])
        self.size = len(ids)
        self.bytes = [ids[c] for c in byte_letters()]
        self.merges: dict[int, tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges.setdefault(ids[left] * self.size + ids[right], (rank, ids[left + right]))
        special = [t["content"] for t in told.get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.words: dict[str, int] = {}
        self.parts = SpacedParts(self._part)

    def count(self, text: str | None) -> int:
        return sum(self.parts.of(text)) if text else 0

    def _part(self, part: str) -> int:
        """Tokens of a part; a special token's string in it is one token."""
        if self.special is None or not self.special.search(part):
            return sum(map(self._word, WORDS.findall(part)))
        plain = self.special.split(part)
        return len(plain) - 1 + sum(self._word(w) for p in plain for w in WORDS.findall(p))

    def _word(self, word: str) -> int:
        count = self.words.get(word)
        if count is None:
            if len(self.words) >= MAX_PARTS:
                self.words.clear()
            symbols = [self.bytes[b] for b in word.encode("utf-8")]
            count = self.words[word] = len(symbols) - self._merge(symbols)
        return count

    def _merge(self, symbols: list[int]) -> int:
        """Number of merges; ``symbols`` is the list that the links run over."""
        merges, size, n = self.merges, self.size, len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        # An entry is a pair's rank and its left symbol's place; it is stale once either symbol has changed.
        heap = [found[0] << 32 | i for i in range(n - 1) if (found := merges.get(symbols[i] * size + symbols[i + 1]))]
        heapq.heapify(heap)
        done = 0
        while heap:
            entry = heapq.heappop(heap)
            i = entry & 0xFFFFFFFF
            j = after[i]
            if symbols[i] < 0 or j >= n:
                continue
            found = merges.get(symbols[i] * size + symbols[j])
            if found is None or found[0] != entry >> 32:
                continue
            symbols[i], symbols[j] = found[1], -1
            after[i] = k = after[j]
            done += 1
            if k < n:
                before[k] = i
                if found := merges.get(symbols[i] * size + symbols[k]):
                    heapq.heappush(heap, found[0] << 32 | i)
            h = before[i]
            if h >= 0 and (found := merges.get(symbols[h] * size + symbols[i])):
                heapq.heappush(heap, found[0] << 32 | h)
        return done


def token_count(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Column with the number of tokens of ``text``; a null or empty text has none.

    The driver reads the tokenizer's JSON file and sends it to the executors once.
    """
    worker_code.ship(spark)
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = spark.sparkContext.broadcast(file.read())

    @F.pandas_udf("bigint")
    def count(texts: pd.Series) -> pd.Series:
        return texts.map(worker_code.remembered(MergeCounter, spec.value).count, na_action=None).astype("int64")

    return count(text)


def with_token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes (UTF-8), n_tokens and over_limit of every whole text.

    A null text counts as empty. Repeated rows stay; other columns are left out.
    """
    spark = docs.sparkSession
    counted = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
        token_count(spark, F.col("text"), tokenizer_file).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
