"""Jobs that follow printings across daily snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.dates import as_date
from cardledger.jobs import sqlparts as q
from cardledger.jobs.cleaning import card_rows
from cardledger.operators import history
from cardledger.plans.cleanse import cleanse_dated_rows
from cardledger.plans.change_log import update_history
from cardledger.plans.current import merge_into_current
from cardledger.sources.landings import latest_landings
from cardledger.spec import CATALOG_COLUMNS, SNAPSHOT_DATE
from cardledger.workspace import scratch_dir


def _typed_latest(rows: DataFrame, dates=None) -> DataFrame:
    return cleanse_dated_rows(latest_landings(rows, dates), keep_keys=True)


def snapshot_diff(spark: SparkSession, tables_dir: str, before="2026-03-06", after="2026-03-07") -> DataFrame:
    """Printings added, removed or changed (and in which columns) between two dates."""
    d1, d2 = as_date(before), as_date(after)
    typed = _typed_latest(card_rows(spark, tables_dir), [d1, d2])
    return history.snapshot_diff(
        typed.where(F.col(SNAPSHOT_DATE) == F.lit(d1)), typed.where(F.col(SNAPSHOT_DATE) == F.lit(d2))
    )


def _diff_sql(d1: str, d2: str) -> str:
    cols = q.cleaned_columns("r")
    side = f"SELECT DISTINCT r.uuid, {cols} FROM ({q.LATEST_LANDINGS}) r WHERE r.snapshot_date = DATE '{{d}}'"
    flags = ", ".join(
        f"CASE WHEN a.\"{c}\" IS DISTINCT FROM b.\"{c}\" THEN '{c}' END" for c in CATALOG_COLUMNS
    )
    return f"""
        WITH a AS ({side.format(d=d1)}), b AS ({side.format(d=d2)}),
        j AS (
            SELECT coalesce(a.uuid, b.uuid) AS uuid,
                   CASE WHEN a.uuid IS NULL THEN 'added' WHEN b.uuid IS NULL THEN 'removed' ELSE 'changed' END AS change,
                   CASE WHEN a.uuid IS NOT NULL AND b.uuid IS NOT NULL
                        THEN list_filter([{flags}], lambda x: x IS NOT NULL) ELSE []::VARCHAR[] END AS changed_columns
            FROM a FULL OUTER JOIN b ON a.uuid = b.uuid)
        SELECT * FROM j WHERE change <> 'changed' OR len(changed_columns) > 0
    """


SNAPSHOT_DIFF_SQL = _diff_sql("2026-03-06", "2026-03-07")


def current_catalog_merge(spark: SparkSession, tables_dir: str, state_root: str | None = None) -> DataFrame:
    """Upsert every date's cleansed latest landing into the current-state table.

    The state table lives at ``state_root`` (default: a new folder under the
    checkpoint directory). Output: one row per uuid with its newest values,
    first_seen, last_seen and is_current.
    """
    merged = merge_into_current(spark, state_root or scratch_dir(spark, "current-catalog"), card_rows(spark, tables_dir))
    newest = merged.agg(F.max("last_seen")).first()[0]
    return merged.withColumn("is_current", F.coalesce(F.col("last_seen") == F.lit(newest), F.lit(False)))


CURRENT_CATALOG_MERGE_SQL = f"""
    WITH c AS (SELECT DISTINCT r.snapshot_date, r.uuid, {q.cleaned_columns('r')} FROM ({q.LATEST_LANDINGS}) r),
    g AS (SELECT uuid, max(snapshot_date) AS last_seen, min(snapshot_date) AS first_seen FROM c GROUP BY uuid)
    SELECT c.uuid, {', '.join('c."' + x + '"' for x in CATALOG_COLUMNS)}, g.first_seen, g.last_seen,
           g.last_seen = (SELECT max(snapshot_date) FROM card_rows) AS is_current
    FROM c JOIN g ON c.uuid = g.uuid AND c.snapshot_date = g.last_seen
"""


def snapshot_change_log(spark: SparkSession, tables_dir: str, history_root: str | None = None) -> DataFrame:
    """Version history of every printing: one row per unchanged stretch of dates.

    The history table at ``history_root`` (default: a new folder under the
    checkpoint directory) takes in every landing it does not cover yet.
    """
    return update_history(spark, history_root or scratch_dir(spark, "change-log"), card_rows(spark, tables_dir))


SNAPSHOT_CHANGE_LOG_SQL = f"""
    WITH d AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS di
               FROM (SELECT DISTINCT snapshot_date FROM card_rows)),
    c AS (SELECT DISTINCT r.snapshot_date, r.uuid, {q.cleaned_columns('r')} FROM ({q.LATEST_LANDINGS}) r),
    x AS (SELECT c.*, d.di,
                 lag(d.di) OVER w AS pdi,
                 lag(({q.quoted(CATALOG_COLUMNS)})) OVER w AS pv,
                 ({q.quoted(CATALOG_COLUMNS)}) AS v
          FROM c JOIN d USING (snapshot_date) WINDOW w AS (PARTITION BY uuid ORDER BY d.di)),
    y AS (SELECT *, sum(CASE WHEN pdi IS NULL OR pdi <> di - 1 OR pv IS DISTINCT FROM v THEN 1 ELSE 0 END)
                    OVER (PARTITION BY uuid ORDER BY di ROWS UNBOUNDED PRECEDING) AS run FROM x)
    SELECT uuid, min(snapshot_date) AS valid_from, max(snapshot_date) AS valid_to,
           {', '.join(f'arg_min_null("{x}", snapshot_date) AS "{x}"' for x in CATALOG_COLUMNS)}
    FROM y GROUP BY uuid, run
"""
