"""Monitoring reports of the catalog load and the serving API."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardledger.jobs import sqlparts as q
from cardledger.jobs.archives import snapshot_archives
from cardledger.jobs.cleaning import card_rows
from cardledger.jobs.requests import BATCH_API_LOOKUPS_SQL, lookup_catalog
from cardledger.operators import reports
from cardledger.operators.requests import answer_requests, unique_requests
from cardledger.plans.cleanse import cleanse_dated_rows
from cardledger.sources.archives import archives_without_member
from cardledger.sources.landings import current_landing, latest_landings_and_dates
from cardledger.sources.tables import API_REQUESTS, SET_ROWS, read_table
from cardledger.spec import CATALOG_COLUMNS
from cardledger.workspace import checkpoint_root


def set_catalog_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Printings and rows per set in the current catalog, with set names and release dates."""
    cards = current_landing(card_rows(spark, tables_dir))
    return reports.set_summary(cards, read_table(spark, tables_dir, SET_ROWS))


SET_CATALOG_SUMMARY_SQL = f"""
    SELECT c."setCode" AS set_code, s.name AS set_name, s.type AS set_type, s."releaseDate" AS release_date,
           count(DISTINCT c.uuid) AS n_printings, count(*) AS n_rows, s.name IS NOT NULL AS known
    FROM ({q.CURRENT_LANDING}) c LEFT JOIN set_rows s ON s.code = c."setCode"
    GROUP BY c."setCode", s.name, s.type, s."releaseDate"
"""


def daily_change_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot date: printings added, removed, changed and unchanged since the previous date."""
    latest, dates = latest_landings_and_dates(card_rows(spark, tables_dir))
    return reports.daily_changes(cleanse_dated_rows(latest, keep_keys=True), dates)


DAILY_CHANGE_COUNTS_SQL = f"""
    WITH c AS (SELECT DISTINCT x.snapshot_date, x.uuid, ({q.quoted(CATALOG_COLUMNS)}) AS v
               FROM (SELECT r.snapshot_date, r.uuid, {q.cleaned_columns('r')} FROM ({q.LATEST_LANDINGS}) r) x),
    d AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS previous_date
          FROM (SELECT DISTINCT snapshot_date FROM card_rows)),
    pairs AS (
        SELECT d.snapshot_date, d.previous_date, n.v AS now, p.v AS before
        FROM d JOIN (SELECT * FROM c) n ON n.snapshot_date = d.snapshot_date
        LEFT JOIN c p ON p.snapshot_date = d.previous_date AND p.uuid = n.uuid
        WHERE d.previous_date IS NOT NULL
        UNION ALL
        SELECT d.snapshot_date, d.previous_date, NULL AS now, p.v AS before
        FROM d JOIN c p ON p.snapshot_date = d.previous_date
        WHERE NOT EXISTS (SELECT 1 FROM c n WHERE n.snapshot_date = d.snapshot_date AND n.uuid = p.uuid))
    SELECT snapshot_date, previous_date,
           count(*) FILTER (WHERE before IS NULL) AS added,
           count(*) FILTER (WHERE now IS NULL) AS removed,
           count(*) FILTER (WHERE now IS NOT NULL AND before IS NOT NULL AND now IS DISTINCT FROM before) AS changed,
           count(*) FILTER (WHERE now IS NOT DISTINCT FROM before) AS unchanged
    FROM pairs GROUP BY snapshot_date, previous_date
"""


def daily_request_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and route: requests, callers, rejected requests and empty answers."""
    checkpoint_root(spark)
    requests = unique_requests(read_table(spark, tables_dir, API_REQUESTS)).checkpoint()
    catalog = lookup_catalog(spark, tables_dir)
    return reports.request_summary(answer_requests(requests, catalog, catalog.count(), ["received_at", "client_id"]))


DAILY_REQUEST_SUMMARY_SQL = f"""
    WITH a AS ({BATCH_API_LOOKUPS_SQL}), r AS (SELECT DISTINCT * FROM api_requests)
    SELECT CAST(r.received_at AS DATE) AS received_date, a.route, count(*) AS n_requests,
           count(DISTINCT r.client_id) AS n_clients,
           count(*) FILTER (WHERE a.status = 'bad_request') AS n_rejected,
           count(*) FILTER (WHERE a.status = 'ok' AND a.n_rows = 0) AS n_empty
    FROM r JOIN a USING (request_id) GROUP BY 1, 2
"""


def archives_without_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives holding no cards.csv member, so that a broken download is caught before loading."""
    return archives_without_member(snapshot_archives(spark, tables_dir), "cards.csv")


def name_autocomplete(spark: SparkSession, tables_dir: str, prefix: str = "s", limit: int = 10) -> DataFrame:
    """Suggestions for the name search box: current names starting with the typed prefix."""
    return reports.name_suggestions(current_landing(card_rows(spark, tables_dir)), prefix, limit)


NAME_AUTOCOMPLETE_SQL = f"""
    SELECT name, count(DISTINCT uuid) AS n_printings FROM ({q.CURRENT_LANDING})
    WHERE starts_with(lower(name), lower('s')) GROUP BY name ORDER BY n_printings DESC, name LIMIT 10
"""
