"""Landings of the daily export and the choice of the one that counts.

A landing is the set of landed rows sharing ``snapshot_date`` and
``landed_at``. A date can be landed more than once (a cut-off run followed by
a complete one); the landing with the greatest ``landed_at`` supersedes the
others.

The choice is made from a small aggregate, one row per landing, whose size
is checked before it is used. Within that bound the chosen landings become
literal predicates, which reach the Parquet scan as pushed filters (and as
partition filters on date-partitioned storage), so selecting a landing costs
no shuffle and no join. Beyond the bound a semi-join takes over.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.dates import as_date, by_day
from cardledger.spec import LANDED_AT, SNAPSHOT_DATE
from cardledger.workspace import checkpoint_root

# Most landings turned into literal predicates; more are selected by a join.
MAX_LITERAL_LANDINGS = 5000
# Most dates whose latest landings are broadcast for that join.
MAX_BROADCAST_DATES = 1_000_000


@dataclass(frozen=True)
class Landing:
    snapshot_date: dt.date
    landed_at: dt.datetime
    n_rows: int


def landing_counts(df: DataFrame) -> DataFrame:
    """One row per landing: snapshot_date, landed_at, n_rows."""
    return df.groupBy(SNAPSHOT_DATE, LANDED_AT).agg(F.count(F.lit(1)).alias("n_rows"))


def collect_landings(df: DataFrame, dates=None, limit: int = MAX_LITERAL_LANDINGS) -> list[Landing] | None:
    """The landings of ``df`` (optionally of some dates), or None when there
    are more than ``limit`` of them."""
    src = df
    if dates is not None:
        src = src.where(F.col(SNAPSHOT_DATE).isin([as_date(d) for d in dates]))
    rows = landing_counts(src).limit(limit + 1).collect()
    if len(rows) > limit:
        return None
    return [Landing(r[SNAPSHOT_DATE], r[LANDED_AT], r["n_rows"]) for r in rows]


def latest_per_date(landings: list[Landing]) -> dict[dt.date, Landing]:
    latest: dict[dt.date, Landing] = {}
    for landing in landings:
        seen = latest.get(landing.snapshot_date)
        if seen is None or landing.landed_at > seen.landed_at:
            latest[landing.snapshot_date] = landing
    return latest


def _typed_literal(df: DataFrame, name: str, value) -> Column:
    dtype = df.schema[name].dataType
    return F.lit(value.isoformat(sep=" ") if isinstance(value, dt.datetime) else value.isoformat()).cast(dtype)


def landing_predicate(df: DataFrame, chosen: list[Landing]) -> Column:
    """Exact predicate for rows belonging to the chosen landings."""
    if not chosen:
        return F.lit(False)
    dates = [_typed_literal(df, SNAPSHOT_DATE, l.snapshot_date) for l in chosen]
    stamps = [_typed_literal(df, LANDED_AT, l.landed_at) for l in chosen]
    landed = {l.snapshot_date: l.landed_at.isoformat(sep=" ") for l in chosen}
    stamp = by_day(landed, F.col(SNAPSHOT_DATE), df.schema[LANDED_AT].dataType.simpleString())
    return (
        F.col(SNAPSHOT_DATE).isin(dates)
        & F.col(LANDED_AT).isin(stamps)
        & (stamp == F.col(LANDED_AT))
    )


def _latest_by_join(df: DataFrame, dates=None) -> DataFrame:
    """Semi-join with the latest landing of each date (one row per date).

    That table is checkpointed and counted; within the bound it is broadcast,
    so the rows are never shuffled (a shuffle on a few dates would put each
    date in one task). Beyond it a shuffle join remains.
    """
    src = df
    if dates is not None:
        src = src.where(F.col(SNAPSHOT_DATE).isin([as_date(d) for d in dates]))
    checkpoint_root(df.sparkSession)
    latest = src.groupBy(SNAPSHOT_DATE).agg(F.max(LANDED_AT).alias(LANDED_AT)).checkpoint()
    if latest.count() <= MAX_BROADCAST_DATES:
        latest = F.broadcast(latest)
    return src.join(latest, [SNAPSHOT_DATE, LANDED_AT], "left_semi")


def latest_landings(df: DataFrame, dates=None) -> DataFrame:
    """Rows of the latest landing of every date (or of the given dates)."""
    landings = collect_landings(df, dates)
    if landings is None:
        return _latest_by_join(df, dates)
    chosen = list(latest_per_date(landings).values())
    return df.where(landing_predicate(df, chosen))


def latest_landing(df: DataFrame, date) -> DataFrame:
    """Rows of the latest landing of one date; no rows if the date is absent."""
    return latest_landings(df, [date])


def greatest_date(df: DataFrame) -> dt.date | None:
    """The greatest snapshot date present, from a one-column aggregate."""
    return df.agg(F.max(SNAPSHOT_DATE)).first()[0]


def snapshot_dates(df: DataFrame) -> list[dt.date]:
    """Distinct snapshot dates in ascending order (one row per date collected)."""
    landings = collect_landings(df)
    if landings is None:
        rows = df.select(SNAPSHOT_DATE).distinct().orderBy(SNAPSHOT_DATE).collect()
        return [r[0] for r in rows]
    return sorted({l.snapshot_date for l in landings})


def current_landing_and_date(df: DataFrame) -> tuple[DataFrame, dt.date | None]:
    """Rows of the latest landing of the greatest snapshot date, and that date.

    One aggregate job finds both.
    """
    landings = collect_landings(df)
    if landings is None:
        newest = greatest_date(df)
        return latest_landing(df, newest), newest
    if not landings:
        return df.where(F.lit(False)), None
    latest = latest_per_date(landings)
    newest = max(latest)
    return df.where(landing_predicate(df, [latest[newest]])), newest


def current_landing(df: DataFrame) -> DataFrame:
    """Rows of the latest landing of the greatest snapshot date."""
    return current_landing_and_date(df)[0]


def latest_landings_and_dates(df: DataFrame) -> tuple[DataFrame, list[dt.date]]:
    """Rows of every date's latest landing, and the snapshot dates ascending."""
    landings = collect_landings(df)
    if landings is None:
        return _latest_by_join(df), snapshot_dates(df)
    latest = latest_per_date(landings)
    return df.where(landing_predicate(df, list(latest.values()))), sorted(latest)
