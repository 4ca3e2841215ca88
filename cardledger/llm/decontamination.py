"""Test items that documents contain, allowing for a few changed characters.

An item of m characters may differ by ``rate`` * m edits. It is cut into one piece more than
that, so at least one piece is unchanged wherever the item occurs. All pieces are looked up
in one pass over a text, and around each hit the edit distance is computed by Myers'
bit-parallel method. Letter case, punctuation and white space don't count. Short items
must begin and end where words do.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm import worker_code

#: Edits allowed per character of an item.
RATE = 0.06
#: Characters of items searched for in one pass over the documents; more items take more passes.
PASS_CHARACTERS = 4_000_000
#: Items with fewer characters would also be found inside other words, so they are held against whole words.
MIN_CHARACTERS = 24

_APART = re.compile(r"[\W_]+")
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese are written without spaces, so a word may begin at any character.
_UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")


def plain(text: str) -> str:
    """Lower-case letters and digits, with one space for whatever is between them."""
    return _APART.sub(" ", text.lower()).strip()


def distance_within(item: str, text: str) -> tuple[int, int]:
    """Least edit distance of ``item`` to any part of ``text``, and where the first such part ends."""
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, score = full, 0, len(item)
    best, end = score, 0
    for at, c in enumerate(text, 1):
        equal = places.get(c, 0)
        column = equal | down
        row = (((equal & up) + up) ^ up) | equal
        more, less = down | ~(row | up) & full, up & row
        score += bool(more & last) - bool(less & last)
        more, less = more << 1 & full, less << 1 & full
        up, down = less | ~(column | more) & full, more & column
        if score < best:
            best, end = score, at
    return best, end


def _word_border(text: str, at: int) -> bool:
    """Whether a word may begin or end before character ``at``."""
    if at <= 0 or at >= len(text):
        return at in (0, len(text))
    return text[at - 1] == " " or text[at] == " " or _UNSPACED.search(text, at - 1, at + 1) is not None


def _as_words(item: str, edits: int, text: str, start: int) -> tuple[int, int] | None:
    """Least edit distance of ``item`` to whole words that begin about ``start``, and where they begin."""
    # Characters that no text has keep both ends in place.
    edge = "\0" * (edits + 1)
    found = []
    for begin in range(start - edits, start + edits + 1):
        if _word_border(text, begin):
            for end in range(max(begin, begin + len(item) - edits), begin + len(item) + edits + 1):
                if _word_border(text, end):
                    part = text[begin:end]
                    found.append((0 if part == item else distance_within(edge + item + edge, edge + part + edge)[0] if edits else 1, begin))
    return min((f for f in found if f[0] <= edits), default=None)


class ItemSearch:
    """Finds items, given as (item_id, plain text), in plain texts."""

    def __init__(self, items: Sequence[tuple[int, str]], rate: float = RATE):
        import ahocorasick

        self.items = [(item, text, int(len(text) * rate)) for item, text in items]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (_, text, edits) in enumerate(self.items):
            cuts = [len(text) * k // (edits + 1) for k in range(edits + 2)]
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                pieces.setdefault(text[start:end], []).append((number, start))
        self.pieces = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.pieces.add_word(piece, (len(piece), uses))
        self.pieces.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int]]:
        """item_id, edit distance and place in ``text`` of each item's nearest occurrence."""
        if not self.items:
            return []
        best: dict[int, tuple[int, int]] = {}
        seen: set[tuple[int, int]] = set()
        for last, (length, uses) in self.pieces.iter(text):
            for number, offset in uses:
                item, edits = self.items[number][1:]
                start = last - length + 1 - offset
                if len(item) < MIN_CHARACTERS:
                    if best.get(number, (1, 0))[0] and (words := _as_words(item, edits, text, start)):
                        best[number] = min(words, best.get(number, words))
                    continue
                # Hits of the same occurrence begin at most ``edits`` apart; each stretch is looked at once.
                stretch = (number, start // (edits + 1))
                if stretch in seen or best.get(number, (1, 0))[0] == 0:
                    continue
                seen.add(stretch)
                low = max(0, stretch[1] * (edits + 1) - edits)
                part = text[low : (stretch[1] + 1) * (edits + 1) + len(item) + edits]
                exact = part.find(item)
                distance, end = (0, exact + len(item)) if exact >= 0 else distance_within(item, part)
                if distance <= edits and (number not in best or distance < best[number][0]):
                    best[number] = (distance, max(0, low + end - len(item)))
        return sorted((self.items[number][0], *found) for number, found in best.items())


def found_items(items: DataFrame, rate: float = RATE) -> list[Column]:
    """For each pass, a column with the items found in ``text``: array of (item_id, distance, place).

    items: item_id and text; null texts and those without letters and digits are in no text. A
    null text contains nothing.
    """
    spark = items.sparkSession
    worker_code.ship(spark)
    known = items.where("text is not null").select("item_id", "text")
    passes = 1 + (known.agg(F.sum(F.length("text"))).first()[0] or 0) // PASS_CHARACTERS
    columns = []
    for k in range(passes):
        rows = known.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).distinct().collect()
        wanted = tuple((r["item_id"], text) for r in rows if (text := plain(r["text"])))
        columns.append(_search_column(spark.sparkContext.broadcast(wanted), rate))
    return columns


def _search_column(sent, rate: float) -> Column:
    @F.pandas_udf("array<struct<item_id: bigint, distance: int, place: int>>")
    def search(texts: pd.Series) -> pd.Series:
        find = worker_code.remembered(ItemSearch, sent.value, rate).find
        found = ([dict(zip(("item_id", "distance", "place"), f, strict=True)) for f in find(plain(t))] if t else [] for t in texts)
        return pd.Series(list(found), dtype=object)

    return search("text")


def contaminations(docs: DataFrame, items: DataFrame, rate: float = RATE) -> DataFrame:
    """doc_id, item_id, distance and place of every item that a whole text of ``docs`` contains.

    ``place`` counts characters of the text in its plain form. Repeated rows stay.
    """
    found = F.concat(*found_items(items, rate))
    return docs.select("doc_id", F.explode(found).alias("found")).select("doc_id", "found.*")


def without_items(docs: DataFrame, items: DataFrame, rate: float = RATE) -> DataFrame:
    """The rows of ``docs`` whose texts contain no item."""
    for found in found_items(items, rate):
        docs = docs.where(F.size(found) == 0)
    return docs
