"""The current-state catalog table: one row per printing, with its newest values.

Each merge reads only the landings that the table does not cover yet. If one of them replaces
an earlier landing of its date, the printings whose first or last date that was are built
anew from all dates; the others don't depend on it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.operators.history import merge_current
from cardledger.plans.change_log import typed_rows
from cardledger.plans.versions import new_landings, newest, path_of, write_version
from cardledger.sources.landings import landing_predicate, latest_landings
from cardledger.spec import CATALOG_COLUMNS


def read_current(spark: SparkSession, root: str) -> DataFrame | None:
    known = newest(spark, root)
    return spark.read.parquet(path_of(root, known.number)) if known else None


def merge_into_current(
    spark: SparkSession, root: str, landed: DataFrame, typed: Callable[[DataFrame], DataFrame] = typed_rows, columns=CATALOG_COLUMNS
) -> DataFrame:
    """Merge the landings of ``landed`` that are new into the table at ``root``; returns all of it."""
    known = newest(spark, root)
    state = spark.read.parquet(path_of(root, known.number)) if known else None
    seen = known.landings if known else {}
    fresh = new_landings(landed, seen)
    updates = typed(landed.where(landing_predicate(landed, fresh)))
    if not fresh:
        return merge_current(None, updates, columns) if state is None else state
    replaced = [x.snapshot_date for x in fresh if x.snapshot_date in seen]
    if replaced:
        touched = state.where(F.col("first_seen").isin(replaced) | F.col("last_seen").isin(replaced)).select("uuid")
        updates = updates.unionByName(typed(latest_landings(landed)).join(touched, "uuid", "left_semi").select(updates.columns))
        state = state.join(touched, "uuid", "left_anti")
    write_version(merge_current(state, updates, columns), root, seen | {x.snapshot_date: x.landed_at for x in fresh})
    return read_current(spark, root)
