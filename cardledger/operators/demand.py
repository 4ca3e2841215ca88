"""Which cards API requests ask for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.numbers import decimal_text_at_most
from cardledger.operators.filters import EXPORT_MAX_ID
from cardledger.operators.requests import keyed_requests
from cardledger.operators.search_index import contained_needles
from cardledger.workspace import checkpoint_root

_LOOKUPS, _SEARCHES = ("multiverse", "id"), ("name", "artist")


#: Keys, matches and counts grow with the log and the catalog, and take far more memory than
#: the size of the files suggests, so no process may be sent them whole.
_JOIN = "merge"


def _held_values(cards: DataFrame) -> DataFrame:
    """The distinct card, kind and value that requests of this kind are compared with."""
    columns = {"multiverse": F.col("multiverseId"), "id": F.col("id"), "name": F.lower("name"), "artist": F.lower("artist")}
    values = F.array(*(F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in columns.items()))
    return cards.select("card", F.explode(values).alias("v")).select("card", "v.kind", "v.value").where("value is not null").distinct()


def _found_values(held: DataFrame, keys: DataFrame) -> DataFrame:
    """kind, value and key of all requested keys that find a value, with the other columns of ``keys``."""
    exact = keys.where(F.col("kind").isin(*_LOOKUPS)).withColumn("value", F.col("key"))
    texts = held.where(F.col("kind").isin(*_SEARCHES)).select(F.col("kind").alias("group"), F.col("value").alias("text"))
    needles = keys.where(F.col("kind").isin(*_SEARCHES)).select(F.col("kind").alias("group"), F.col("key").alias("needle"))
    matches = contained_needles(texts.distinct(), needles).select(F.col("group").alias("kind"), F.col("text").alias("value"), F.col("needle").alias("key"))
    return exact.unionByName(matches.join(keys.hint(_JOIN), ["kind", "key"]))


def _client_sets(asked: DataFrame) -> DataFrame:
    """The clients that asked for each kind and key, as bits: ``members`` holds those of 64 numbered clients, a ``block``."""
    clients = asked.select("client_id").where("client_id is not null").distinct().withColumn("number", F.monotonically_increasing_id()).checkpoint()
    bit = F.expr("shiftleft(1L, cast(number % 64 as int))")
    numbered = asked.join(clients.hint(_JOIN), "client_id").withColumn("block", F.expr("number div 64"))
    return numbered.groupBy("kind", "key", "block").agg(F.bit_or(bit).alias("members"))


def card_demand(requests: DataFrame, cards: DataFrame, bound: int = EXPORT_MAX_ID) -> DataFrame:
    """How often each card is asked for: name, n_lookups, n_searches, n_clients, n_printings and n_exported.

    ``requests`` holds one row per request_id; ``cards`` has id, uuid, multiverseId, name and
    artist. Rows whose names differ in surrounding spaces only are one card, and a request
    counts once for each card that it finds. Requests are summed per key before they meet the
    cards, so a search made a million times is one row there; its clients are a row for 64 of
    them, united for each name and artist before these meet their cards. n_exported counts the
    printings that the export with ids up to ``bound`` serves.
    """
    checkpoint_root(requests.sparkSession)
    keyed = keyed_requests(requests, ["client_id"]).where(F.col("kind").isin(*_LOOKUPS, *_SEARCHES) & F.col("key").isNotNull())
    asked = keyed.groupBy("kind", "key", "client_id").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    totals = asked.groupBy("kind", "key").agg(F.sum("n").alias("n")).withColumn("number", F.monotonically_increasing_id()).checkpoint()
    named = cards.withColumn("card", F.trim("name"))
    held = _held_values(named).checkpoint()
    found = _found_values(held, totals).checkpoint()
    # A card with several artists may be found by one search through each of them.
    once = held.join(found.hint(_JOIN), ["kind", "value"]).groupBy("card", "kind", "number").agg(F.max("n").alias("n"))
    lookup = F.col("kind").isin(*_LOOKUPS)
    counts = once.groupBy("card").agg(F.sum(F.when(lookup, F.col("n"))).alias("n_lookups"), F.sum(F.when(~lookup, F.col("n"))).alias("n_searches"))
    members = F.bit_or("members").alias("members")
    by_value = found.join(_client_sets(asked).hint(_JOIN), ["kind", "key"]).groupBy("kind", "value", "block").agg(members)
    by_card = held.join(by_value.hint(_JOIN), ["kind", "value"]).groupBy("card", "block").agg(members)
    clients = by_card.groupBy("card").agg(F.sum(F.bit_count("members")).alias("n_clients"))
    exported = F.when(decimal_text_at_most("id", bound), F.col("uuid"))
    printings = named.groupBy("card").agg(F.count_distinct("uuid").alias("n_printings"), F.count_distinct(exported).alias("n_exported"))
    zero = F.lit(0).cast("bigint")
    return printings.join(counts.hint(_JOIN), "card", "left").join(clients.hint(_JOIN), "card", "left").select(
        F.col("card").alias("name"), *(F.coalesce(c, zero).alias(c) for c in ("n_lookups", "n_searches", "n_clients")), "n_printings", "n_exported"
    )
