"""The version history table: one row per printing and unchanged stretch of dates.

Each update takes in the landings that arrived since, in whatever order: a new date, a date
that landed late, or one that landed again. History is redone from the earliest of them on.
Stretches that ended before it are neither read nor copied.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators.history import continued_runs, rows_on_dates, version_runs
from cardledger.plans.cleanse import cleanse_dated_rows
from cardledger.plans.versions import PREFIX, Version, new_landings, newest, path_of, write_version
from cardledger.sources.landings import landing_predicate
from cardledger.spec import CATALOG_COLUMNS


def typed_rows(landed: DataFrame) -> DataFrame:
    return cleanse_dated_rows(landed, keep_keys=True)


def _history(spark: SparkSession, root: str, known: Version) -> DataFrame:
    """Rows of the version's parts, each up to the date from which a later one replaced it."""
    rows = spark.read.option("basePath", root).parquet(*(path_of(root, n) for n in known.parts))
    number = PREFIX.rstrip("=")
    bounds = F.array(*(F.lit(known.parts.get(n)) for n in range(known.number + 1))).cast("array<date>")
    until = F.get(bounds, F.col(number))
    return rows.where(until.isNull() | (F.col("valid_to") < until)).drop(number)


def read_history(spark: SparkSession, root: str) -> DataFrame | None:
    known = newest(spark, root)
    return _history(spark, root, known) if known else None


def update_history(
    spark: SparkSession, root: str, landed: DataFrame, typed: Callable[[DataFrame], DataFrame] = typed_rows, columns=CATALOG_COLUMNS
) -> DataFrame:
    """Take the landings of ``landed`` that are new into the history at ``root``; returns all of it."""
    known = newest(spark, root)
    seen = known.landings if known else {}
    fresh = new_landings(landed, seen)
    rows = typed(landed.where(landing_predicate(landed, fresh)))
    if not fresh:
        if known:
            return _history(spark, root, known)
        return rows.selectExpr("uuid", "snapshot_date valid_from", "snapshot_date valid_to", *(f"`{c}`" for c in columns))
    landings = seen | {x.snapshot_date: x.landed_at for x in fresh}
    changed = {x.snapshot_date for x in fresh}
    before = max((d for d in landings if d < min(changed)), default=None)
    redone = sorted(d for d in landings if before is None or d > before)
    if known:
        history = _history(spark, root, known)
        rows = rows.select("snapshot_date", "uuid", *columns).unionByName(rows_on_dates(history, [d for d in redone if d not in changed], columns))
    runs = version_runs(rows, redone, columns) if before is None else continued_runs(history, rows, before, redone, columns)
    write_version(runs, root, landings, known, before)
    return read_history(spark, root)
