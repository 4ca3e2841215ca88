"""Jobs over the serving API's request log (``api_requests``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardledger.jobs import sqlparts as q
from cardledger.jobs.cleaning import card_rows
from cardledger.operators.requests import answer_requests, unique_requests
from cardledger.sources.landings import current_landing
from cardledger.sources.tables import API_REQUESTS, read_table
from cardledger.workspace import checkpoint_root

# Columns of the catalog that requests are answered from; cleansing leaves them unchanged.
LOOKUP_COLUMNS = ("id", "multiverseId", "name", "artist")


def lookup_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current catalog's lookup columns (latest landing of the newest date)."""
    return current_landing(card_rows(spark, tables_dir)).select(*LOOKUP_COLUMNS)


def batch_api_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every logged request once against the current catalog."""
    # The deduplicated log feeds several stages; write it once to the shared
    # checkpoint folder instead of deduplicating it again for each.
    checkpoint_root(spark)
    requests = unique_requests(read_table(spark, tables_dir, API_REQUESTS)).checkpoint()
    catalog = lookup_catalog(spark, tables_dir)
    return answer_requests(requests, catalog, catalog.count())


_VALID = "({v} IS NULL OR regexp_full_match({v}, '[0-9]*[1-9][0-9]*'))"
BATCH_API_LOOKUPS_SQL = f"""
    WITH cat AS (SELECT id, multiverseId, name, artist FROM ({q.CURRENT_LANDING})),
    total AS (SELECT count(*) AS n FROM cat),
    r AS (SELECT DISTINCT * FROM api_requests),
    v AS (SELECT r.*, {_VALID.format(v='page')} AND {_VALID.format(v='page_size')} AS valid,
                 TRY_CAST(page AS HUGEINT) AS p, coalesce(TRY_CAST(page_size AS HUGEINT), 100) AS s FROM r)
    SELECT request_id, route,
           CASE WHEN route = '/api/cards' AND NOT valid THEN 'bad_request' ELSE 'ok' END AS status,
           CAST(CASE
             WHEN route = '/api/cards' AND NOT valid THEN NULL
             WHEN route = '/api/cards' AND page IS NULL THEN (SELECT n FROM total)
             WHEN route = '/api/cards' THEN greatest(0, least(s, (SELECT n FROM total) - (p - 1) * s))
             WHEN route = '/api/cards/:multiverseId' THEN (SELECT count(*) FROM cat WHERE cat.multiverseId = v.arg)
             WHEN route = '/api/cards/id/:id' THEN (SELECT count(*) FROM cat WHERE cat.id = v.arg)
             WHEN route = '/api/cards/name/:name' THEN (SELECT count(*) FROM cat WHERE contains(lower(cat.name), lower(v.arg)))
             WHEN route = '/api/cards/artist/:artist' THEN (SELECT count(*) FROM cat WHERE contains(lower(cat.artist), lower(v.arg)))
             ELSE 0 END AS BIGINT) AS n_rows
    FROM v
"""

