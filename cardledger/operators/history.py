"""History across daily snapshots: diffs, current state and version runs.

All three key on the printing (``uuid``). Inputs are cleansed rows carrying
``snapshot_date`` and ``uuid``; repeated rows of a landing are identical and
count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions.dates import by_day
from cardledger.spec import CATALOG_COLUMNS, SNAPSHOT_DATE


def _changed(a: str, b: str, columns) -> Column:
    flags = [F.when(~F.col(f"{a}.`{c}`").eqNullSafe(F.col(f"{b}.`{c}`")), F.lit(c)) for c in columns]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def snapshot_diff(before: DataFrame, after: DataFrame, columns=CATALOG_COLUMNS) -> DataFrame:
    """Printings added, removed or changed between two snapshots.

    Both sides are reduced to one row per uuid (hash-partitioned on uuid),
    so the full outer join on uuid adds no further shuffle. Output: uuid,
    change, changed_columns (declared order; ``[]`` unless changed).
    """
    cols = ["uuid", *columns]
    a = before.select(*cols).dropDuplicates(["uuid"]).alias("a")
    b = after.select(*cols).dropDuplicates(["uuid"]).alias("b")
    joined = a.join(b, F.col("a.uuid") == F.col("b.uuid"), "full_outer")
    change = (
        F.when(F.col("a.uuid").isNull(), F.lit("added"))
        .when(F.col("b.uuid").isNull(), F.lit("removed"))
        .otherwise(F.lit("changed"))
    )
    changed = F.when(change == "changed", _changed("a", "b", columns)).otherwise(F.array().cast("array<string>"))
    out = joined.select(
        F.coalesce(F.col("a.uuid"), F.col("b.uuid")).alias("uuid"),
        change.alias("change"),
        changed.alias("changed_columns"),
    )
    return out.where((F.col("change") != "changed") | (F.size("changed_columns") > 0))


def merge_current(state: DataFrame | None, updates: DataFrame, columns=CATALOG_COLUMNS) -> DataFrame:
    """Upsert dated rows into the current-state table keyed by uuid.

    ``state`` has uuid, the columns, first_seen and last_seen; ``updates``
    has snapshot_date, uuid and the columns. Per uuid the newest date's
    values win, first_seen and last_seen widen. Merging is commutative and
    idempotent, so dates may be merged in any order, repeatedly, or all at
    once. One aggregation on uuid; copies collapse in its partial stage.
    """
    incoming = updates.select(
        "uuid", *[F.col(f"`{c}`") for c in columns],
        F.col(SNAPSHOT_DATE).alias("first_seen"), F.col(SNAPSHOT_DATE).alias("last_seen"),
    )
    rows = incoming if state is None else state.select(incoming.columns).unionByName(incoming)
    merged = rows.groupBy("uuid").agg(
        F.max_by(F.struct(*[F.col(f"`{c}`") for c in columns]), F.col("last_seen")).alias("v"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return merged.select("uuid", *[F.col(f"v.`{c}`").alias(c) for c in columns], "first_seen", "last_seen")


def version_runs(rows: DataFrame, dates, columns=CATALOG_COLUMNS) -> DataFrame:
    """One row per uuid and unchanged stretch of consecutive snapshot dates.

    ``dates`` are all snapshot dates (one per day, so few); each row's
    ordinal among them comes from a literal array, with no join. A stretch
    ends when the uuid is absent on the next date or its values change. The
    window is per uuid, so no group is larger than the number of dates.
    """
    ordered = sorted(set(dates))
    ordinal = by_day({d: i + 1 for i, d in enumerate(ordered)}, F.col(SNAPSHOT_DATE), "int")
    values = F.struct(*[F.col(f"`{c}`") for c in columns])
    deduped = rows.select(SNAPSHOT_DATE, "uuid", *columns).dropDuplicates([SNAPSHOT_DATE, "uuid"])
    indexed = deduped.withColumn("__ordinal", ordinal).withColumn("__v", values)
    w = Window.partitionBy("uuid").orderBy("__ordinal")
    starts = (
        F.lag("__ordinal").over(w).isNull()
        | (F.lag("__ordinal").over(w) != F.col("__ordinal") - 1)
        | ~F.lag("__v").over(w).eqNullSafe(F.col("__v"))
    )
    runs = indexed.withColumn("__start", starts.cast("int")).withColumn(
        "__run", F.sum("__start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    grouped = runs.groupBy("uuid", "__run").agg(
        F.min(SNAPSHOT_DATE).alias("valid_from"),
        F.max(SNAPSHOT_DATE).alias("valid_to"),
        F.min_by("__v", SNAPSHOT_DATE).alias("__v"),
    )
    return grouped.select("uuid", "valid_from", "valid_to", *[F.col(f"__v.`{c}`").alias(c) for c in columns])


def rows_on_dates(history: DataFrame, dates, columns=CATALOG_COLUMNS) -> DataFrame:
    """The dated rows that the runs of ``history`` stand for, on the given dates."""
    wanted = F.lit([d.isoformat() for d in dates]).cast("array<date>") if dates else F.array().cast("array<date>")
    covered = F.filter(wanted, lambda d: d.between(F.col("valid_from"), F.col("valid_to")))
    return history.select(F.explode(covered).alias(SNAPSHOT_DATE), "uuid", *[F.col(f"`{c}`") for c in columns])


def continued_runs(history: DataFrame, rows: DataFrame, last_date, new_dates, columns=CATALOG_COLUMNS) -> DataFrame:
    """The runs that last beyond ``last_date`` or end on it, given the rows of ``new_dates``.

    Runs of ``history`` that cover ``last_date`` are replayed as rows of that date together
    with ``rows``; one that carries on keeps its original valid_from.
    """
    cols = [F.col(f"`{c}`") for c in columns]
    replay = rows_on_dates(history, [last_date], columns)
    recent = version_runs(replay.unionByName(rows.select(SNAPSHOT_DATE, "uuid", *cols)), [last_date, *new_dates], columns)
    started = history.where(F.lit(last_date).between(F.col("valid_from"), F.col("valid_to"))).select("uuid", F.col("valid_from").alias("__from"))
    first = F.when(F.col("valid_from") == F.lit(last_date), F.coalesce("__from", "valid_from")).otherwise(F.col("valid_from"))
    return recent.join(started, "uuid", "left").select("uuid", first.alias("valid_from"), "valid_to", *cols)


def extend_runs(history: DataFrame | None, rows: DataFrame, last_date, new_dates, columns=CATALOG_COLUMNS) -> DataFrame:
    """Append new snapshot dates, all later than ``last_date``, to a version history built up to it.

    Closed runs are copied unchanged. The result equals :func:`version_runs` over all dates.
    """
    if history is None or last_date is None:
        return version_runs(rows, new_dates, columns)
    return history.where(F.col("valid_to") < F.lit(last_date)).unionByName(continued_runs(history, rows, last_date, new_dates, columns))
