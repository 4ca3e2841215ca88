"""Monitoring reports over the catalog and the request log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.dates import by_day
from cardledger.spec import CATALOG_COLUMNS, SNAPSHOT_DATE


def set_summary(cards: DataFrame, sets: DataFrame) -> DataFrame:
    """Printings and rows per set code of ``cards``, with the set list's name,
    type and release date (NULL for a code the set list does not know).

    Cards are aggregated per code first (one row per set, partial
    aggregation absorbs a hot set), then joined to the fixed-size set list.
    """
    per_code = cards.groupBy(F.col("setCode").alias("set_code")).agg(
        F.count_distinct("uuid").alias("n_printings"), F.count(F.lit(1)).alias("n_rows")
    )
    listed = sets.select(
        F.col("code").alias("set_code"),
        F.col("name").alias("set_name"),
        F.col("type").alias("set_type"),
        F.col("releaseDate").alias("release_date"),
    )
    joined = per_code.join(listed, "set_code", "left")
    return joined.select(
        "set_code", "set_name", "set_type", "release_date", "n_printings", "n_rows",
        F.col("set_name").isNotNull().alias("known"),
    )


def daily_changes(typed: DataFrame, dates, columns=CATALOG_COLUMNS) -> DataFrame:
    """Per snapshot date after the first: printings added, removed, changed
    and unchanged since the previous snapshot date.

    ``typed`` holds cleansed rows with snapshot_date and uuid. Each row is
    also placed on the next date, so one full outer join on (uuid, date)
    compares every date with its predecessor; no group is larger than one
    printing on one date.
    """
    ordered = sorted(set(dates))
    if len(ordered) < 2:
        return typed.sparkSession.createDataFrame(
            [], "snapshot_date date, previous_date date, added bigint, removed bigint, changed bigint, unchanged bigint"
        )
    next_of = {a: b for a, b in zip(ordered, ordered[1:])}
    prev_of = {b: a for a, b in next_of.items()}
    values = F.struct(*[F.col(f"`{c}`") for c in columns])
    rows = typed.select(SNAPSHOT_DATE, "uuid", values.alias("v")).dropDuplicates([SNAPSHOT_DATE, "uuid"])
    current = rows.select(F.col(SNAPSHOT_DATE).alias("d"), "uuid", F.col("v").alias("now"))
    previous = rows.select(by_day(next_of, F.col(SNAPSHOT_DATE), "date").alias("d"), "uuid", F.col("v").alias("before")).where(
        F.col("d").isNotNull()
    )
    paired = current.join(previous, ["d", "uuid"], "full_outer").where(F.col("d") > F.lit(ordered[0]))
    return paired.groupBy(F.col("d").alias("snapshot_date")).agg(
        by_day(prev_of, F.first("d"), "date").alias("previous_date"),
        F.count_if(F.col("before").isNull()).alias("added"),
        F.count_if(F.col("now").isNull()).alias("removed"),
        F.count_if(F.col("now").isNotNull() & F.col("before").isNotNull() & ~F.col("now").eqNullSafe(F.col("before"))).alias("changed"),
        F.count_if(F.col("now").eqNullSafe(F.col("before"))).alias("unchanged"),
    )


def request_summary(answers: DataFrame) -> DataFrame:
    """Per receive date and route: requests, distinct callers, rejected
    requests and requests answered with no rows. ``answers`` holds one row
    per request with its received_at and client_id."""
    return answers.groupBy(F.to_date("received_at").alias("received_date"), "route").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_distinct("client_id").alias("n_clients"),
        F.count_if(F.col("status") == "bad_request").alias("n_rejected"),
        F.count_if((F.col("status") == "ok") & (F.col("n_rows") == 0)).alias("n_empty"),
    )


def name_suggestions(cards: DataFrame, prefix: str, limit: int = 10) -> DataFrame:
    """Distinct card names starting with ``prefix`` (ignoring case), most
    printings first, then by name; at most ``limit`` of them.

    One aggregation per distinct matching name (partial aggregation absorbs a
    hot name) and a top-k, so no task holds more than ``limit`` rows per
    partition.
    """
    if limit < 1:
        raise ValueError(f"limit must be at least 1, got {limit!r}")
    matching = cards.where(F.startswith(F.lower(F.col("name")), F.lower(F.lit(prefix))))
    per_name = matching.groupBy("name").agg(F.count_distinct("uuid").alias("n_printings"))
    return per_name.orderBy(F.col("n_printings").desc(), F.col("name")).limit(int(limit))
