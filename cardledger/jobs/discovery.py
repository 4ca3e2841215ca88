"""Jobs that help people find cards: suggestions, text search, shops, and what is asked for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.jobs import sqlparts as q
from cardledger.jobs.cleaning import card_rows, cleansed_rows
from cardledger.jobs.requests import LOOKUP_COLUMNS, lookup_catalog
from cardledger.operators import browse, demand, rules_search, spelling
from cardledger.operators.requests import NAME_ROUTE, unanswered_searches, unique_requests
from cardledger.plans.cleanse import cleanse_dated_rows
from cardledger.sinks.search_index import search_indexed, write_search_index
from cardledger.sources.landings import current_landing
from cardledger.sources.tables import API_REQUESTS, read_table
from cardledger.workspace import scratch_dir


def shop_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One shop link per printing of the current catalog and shop, for the cards' pages."""
    return browse.shop_links(current_landing(card_rows(spark, tables_dir)))


SHOP_LINKS_SQL = f"""
    SELECT DISTINCT c.uuid, m.key AS shop, c.name, json_extract_string(m.value, '$') AS url
    FROM (SELECT *, CASE WHEN json_valid("purchaseUrls") AND json_type("purchaseUrls") = 'OBJECT' THEN "purchaseUrls"::JSON END AS links
          FROM ({q.CURRENT_LANDING})) c, LATERAL (SELECT * FROM json_each(c.links)) m
    WHERE m.type = 'VARCHAR' AND json_extract_string(m.value, '$') <> ''
"""


def rules_text_search(spark: SparkSession, tables_dir: str, query: str = "draw a card when a creature dies") -> DataFrame:
    """The current catalog's rules texts that hold a word of ``query``, with how well they match it."""
    cards = cleanse_dated_rows(current_landing(card_rows(spark, tables_dir)))
    return rules_search.rank_texts(cards.select(F.trim("name").alias("name"), "text"), query)


RULES_TEXT_SEARCH_SQL = rf"""
    WITH e AS (SELECT DISTINCT trim(name, ' ') AS name, replace(text, chr(10), ' ') AS text FROM ({q.CURRENT_LANDING}) WHERE text IS NOT NULL),
    t AS (SELECT *, regexp_extract_all(lower(text), '[\p{{L}}\p{{M}}\p{{Nd}}]+') AS words FROM e),
    a AS (SELECT count(*) AS entries, avg(len(words)) AS mean FROM t),
    f AS (SELECT name, text, len(words) AS l, w, len(list_filter(words, lambda x: x = w)) AS f
          FROM t, (SELECT DISTINCT unnest(string_split('draw a card when a creature dies', ' ')) AS w)),
    n AS (SELECT w, count(*) AS n FROM f WHERE f > 0 GROUP BY w)
    SELECT name, text, sum(ln(1 + (entries - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / mean))) AS score
    FROM f JOIN n USING (w), a WHERE f > 0 GROUP BY name, text
"""


def spelling_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nearest card names for name searches without a result, and for every name with a letter left out.

    The log holds few misspellings; those made from the names show that each leads back to its card.
    """
    catalog = lookup_catalog(spark, tables_dir)
    names = catalog.select(F.trim("name").alias("name")).distinct()
    missed = unanswered_searches(unique_requests(read_table(spark, tables_dir, API_REQUESTS)), catalog)
    searches = missed.where(F.col("route") == NAME_ROUTE).select("search_text").unionByName(spelling.misspelled(names))
    return spelling.nearest_names(searches, names)


def card_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often requests ask for each card of the current catalog, and how many of its printings the export serves."""
    cards = current_landing(card_rows(spark, tables_dir)).select("uuid", *LOOKUP_COLUMNS)
    return demand.card_demand(unique_requests(read_table(spark, tables_dir, API_REQUESTS)), cards)


CARD_DEMAND_SQL = f"""
    WITH c AS (SELECT *, trim(name, ' ') AS card FROM ({q.CURRENT_LANDING})),
    r AS (SELECT DISTINCT * FROM api_requests WHERE arg IS NOT NULL),
    found AS (
        SELECT DISTINCT r.request_id, r.client_id, c.card, r.route NOT LIKE '%name' AND r.route NOT LIKE '%artist' AS lookup FROM r JOIN c ON
        CASE r.route WHEN '/api/cards/:multiverseId' THEN c."multiverseId" = r.arg WHEN '/api/cards/id/:id' THEN c.id = r.arg
             WHEN '/api/cards/name/:name' THEN contains(lower(c.name), lower(r.arg))
             WHEN '/api/cards/artist/:artist' THEN contains(lower(c.artist), lower(r.arg)) END),
    asked AS (SELECT card, count(*) FILTER (lookup) AS n_lookups, count(*) FILTER (NOT lookup) AS n_searches,
                     count(DISTINCT client_id) AS n_clients FROM found GROUP BY card)
    SELECT c.card AS name, coalesce(any_value(n_lookups), 0) AS n_lookups, coalesce(any_value(n_searches), 0) AS n_searches,
           coalesce(any_value(n_clients), 0) AS n_clients, count(DISTINCT c.uuid) AS n_printings,
           count(DISTINCT c.uuid) FILTER ({q.at_most('c.id', 1000)}) AS n_exported
    FROM c LEFT JOIN asked ON asked.card = c.card GROUP BY c.card
"""


def indexed_name_search(spark: SparkSession, tables_dir: str, needle: str = "ring", root: str | None = None) -> DataFrame:
    """Store the current catalog with a search index, and find the cards with ``needle`` in their name through it."""
    root = root or scratch_dir(spark, "search-index")
    write_search_index(cleansed_rows(spark, tables_dir), root)
    return search_indexed(spark, root, "name", needle)
