"""Tables kept on storage as numbered versions, each with the landings it covers.

A version's rows lie in ``root/version=N``. What it covers is written last, under
``root/_landings``, and makes the version count: the leftovers of a stopped write have no
such record and are ignored.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardledger.sources.landings import Landing, collect_landings, latest_per_date
from cardledger.spec import LANDED_AT, SNAPSHOT_DATE
from cardledger.workspace import list_subdirectories, path_exists

PREFIX = "version="
_RECORDS = "_landings"
_RECORD = f"{SNAPSHOT_DATE} date, {LANDED_AT} timestamp_ntz, part int, until date"
# One small row per landing, so this is centuries of daily loads.
MAX_LANDINGS = 1_000_000


@dataclass(frozen=True)
class Version:
    """``landings`` has the landing time of each date. The table's rows are those of ``parts``:
    versions, each with the date from which later ones replaced it (None: it counts in full)."""

    number: int
    landings: dict[dt.date, dt.datetime]
    parts: dict[int, dt.date | None]


def path_of(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/{PREFIX}{number:06d}"


def _numbers(spark: SparkSession, root: str) -> list[int]:
    return sorted(int(d.removeprefix(PREFIX)) for d in list_subdirectories(spark, root) if d.startswith(PREFIX))


def newest(spark: SparkSession, root: str) -> Version | None:
    """The newest complete version, from its own record alone."""
    records = f"{root.rstrip('/')}/{_RECORDS}"
    for number in reversed(_numbers(spark, records)):
        if path_exists(spark, f"{path_of(records, number)}/_SUCCESS"):
            rows = spark.read.schema(_RECORD).parquet(path_of(records, number)).collect()
            landings = {r[SNAPSHOT_DATE]: r[LANDED_AT] for r in rows if r["part"] is None}
            return Version(number, landings, {r["part"]: r["until"] for r in rows if r["part"] is not None})
    return None


def write_version(
    rows: DataFrame, root: str, landings: dict[dt.date, dt.datetime], before: Version | None = None, kept_before: dt.date | None = None
) -> None:
    """Write the next version and then the record that makes it count.

    The rows replace those of the version ``before``, except its rows up to ``kept_before``.
    """
    spark = rows.sparkSession
    number = max([0, *_numbers(spark, root)]) + 1
    rows.write.parquet(path_of(root, number))
    kept = before.parts if before and kept_before else {}
    parts = {n: min(until or kept_before, kept_before) for n, until in kept.items()} | {number: None}
    record = [(d, at, None, None) for d, at in sorted(landings.items())] + [(None, None, n, until) for n, until in parts.items()]
    spark.createDataFrame(record, _RECORD).coalesce(1).write.parquet(path_of(f"{root.rstrip('/')}/{_RECORDS}", number))


def new_landings(rows: DataFrame, seen: dict[dt.date, dt.datetime]) -> list[Landing]:
    """The latest landing of every date that ``seen`` lacks or has an earlier landing of."""
    landings = collect_landings(rows, limit=MAX_LANDINGS)
    if landings is None:
        raise ValueError(f"more than {MAX_LANDINGS} landings")
    latest = latest_per_date(landings).values()
    return sorted((x for x in latest if x.snapshot_date not in seen or x.landed_at > seen[x.snapshot_date]), key=lambda x: x.snapshot_date)
