"""Jobs for browsing the current catalog and for finding what searches miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardledger.jobs import sqlparts as q
from cardledger.jobs.cleaning import card_rows
from cardledger.jobs.requests import LOOKUP_COLUMNS, lookup_catalog
from cardledger.operators import browse, served
from cardledger.operators.requests import unanswered_searches as find_unanswered
from cardledger.operators.requests import unique_requests
from cardledger.plans.cleanse import cleanse_dated_rows
from cardledger.plans.versions import MAX_LANDINGS
from cardledger.sources.landings import collect_landings, current_landing
from cardledger.sources.tables import API_REQUESTS, SET_ROWS, read_table
from cardledger.spec import CARD_SPEC, LANDED_AT, SNAPSHOT_DATE


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleansed rows of the current catalog with their uuid."""
    return cleanse_dated_rows(current_landing(card_rows(spark, tables_dir)), keep_keys=True).drop(SNAPSHOT_DATE)


def card_printings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every card once, with its number of printings, its sets and its first and last release."""
    return browse.card_printings(current_landing(card_rows(spark, tables_dir)), read_table(spark, tables_dir, SET_ROWS))


CARD_PRINTINGS_SQL = f"""
    SELECT trim(c.name, ' ') AS name, count(DISTINCT c.uuid) AS n_printings,
           list_sort(list(DISTINCT c."setCode")) AS set_codes, min(s.d) AS first_release, max(s.d) AS last_release
    FROM ({q.CURRENT_LANDING}) c
    LEFT JOIN (SELECT code, CASE WHEN regexp_full_match("releaseDate", '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                                 THEN TRY_CAST("releaseDate" AS DATE) END AS d FROM set_rows) s ON s.code = c."setCode"
    GROUP BY 1
"""


def catalog_facets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Printings of the current catalog per filter value, for the filters beside the search box."""
    return browse.catalog_facets(_current(spark, tables_dir))


_FACET_ROWS = " UNION ALL ".join(
    [f"SELECT uuid, '{c}' AS facet, unnest(\"{c}\") AS value FROM t" for c in browse.LIST_FACETS]
    + [f"SELECT uuid, '{c}' AS facet, \"{c}\" AS value FROM t" for c in browse.CELL_FACETS]
)
CATALOG_FACETS_SQL = f"""
    WITH t AS (SELECT r.uuid, {q.cleaned_columns('r')} FROM ({q.CURRENT_LANDING}) r)
    SELECT facet, value, count(DISTINCT uuid) AS n_printings FROM ({_FACET_ROWS}) WHERE value <> '' GROUP BY ALL
"""


def set_page(spark: SparkSession, tables_dir: str, set_code: str | None = None, page: int = 1, page_size: int = 100) -> DataFrame:
    """One page of a set's cards in collector-number order (default: the largest set)."""
    cards = _current(spark, tables_dir)
    page_rows = browse.set_page(cards, set_code if set_code is not None else browse.largest_set(cards), page, page_size)
    return page_rows.select(*CARD_SPEC.partitioned_schema().fieldNames())


def unanswered_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and artist searches without any card, with how often and by how many they were asked."""
    requests = unique_requests(read_table(spark, tables_dir, API_REQUESTS))
    return find_unanswered(requests, lookup_catalog(spark, tables_dir))


UNANSWERED_SEARCHES_SQL = f"""
    WITH c AS ({q.CURRENT_LANDING}),
    r AS (SELECT DISTINCT * FROM api_requests WHERE arg IS NOT NULL
          AND route IN ('/api/cards/name/:name', '/api/cards/artist/:artist')),
    k AS (SELECT DISTINCT route, lower(arg) AS search_text FROM r),
    missed AS (SELECT * FROM k WHERE NOT EXISTS (
        SELECT 1 FROM c WHERE contains(lower(CASE WHEN k.route LIKE '%name' THEN c.name ELSE c.artist END), k.search_text)))
    SELECT m.route, m.search_text, count(*) AS n_requests, count(DISTINCT r.client_id) AS n_clients,
           min(r.received_at) AS first_asked, max(r.received_at) AS last_asked
    FROM missed m JOIN r ON r.route = m.route AND lower(r.arg) = m.search_text GROUP BY ALL
"""


_MISANSWERED = (
    "request_id bigint, received_at timestamp_ntz, route string, served_date date, served_landed_at timestamp_ntz, "
    "n_rows_served bigint, n_rows_right bigint"
)


def misanswered_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests that got too few or too many cards because a stopped or late load was being served."""
    rows = card_rows(spark, tables_dir).select(SNAPSHOT_DATE, LANDED_AT, *LOOKUP_COLUMNS)
    requests = unique_requests(read_table(spark, tables_dir, API_REQUESTS))
    found = served.misanswered_requests(requests, rows, collect_landings(rows, limit=MAX_LANDINGS) or [])
    return spark.createDataFrame([], _MISANSWERED) if found is None else found
