"""Which catalog the API served at a time, and which it should have served."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.operators.requests import answer_requests
from cardledger.sources.landings import Landing
from cardledger.spec import LANDED_AT, SNAPSHOT_DATE

_LANDINGS = "landing int, snapshot_date date, landed_at timestamp_ntz, n_rows bigint"


@dataclass(frozen=True)
class WrongTime:
    """From ``start`` until before ``end`` (None: on), ``served`` was served instead of ``right``."""

    start: dt.datetime
    end: dt.datetime | None
    served: Landing
    right: Landing


def wrong_times(landings: list[Landing]) -> list[WrongTime]:
    """The stretches of time in which a stopped or late load had the wrong rows served.

    Each landing replaced what was served before. Right is the greatest date landed by then,
    in its last landing, even if that came later.
    """
    order = sorted(landings, key=lambda x: (x.landed_at, x.snapshot_date))
    last = {x.snapshot_date: x for x in order}
    out = []
    for i, served in enumerate(order):
        end = order[i + 1].landed_at if i + 1 < len(order) else None
        right = last[max(x.snapshot_date for x in order[: i + 1])]
        if right != served and end != served.landed_at:
            out.append(WrongTime(served.landed_at, end, served, right))
    return out


def misanswered_requests(requests: DataFrame, landed: DataFrame, landings: list[Landing]) -> DataFrame | None:
    """Requests whose number of rows differed from the right one; None if nothing wrong was served.

    ``requests`` holds one row per request_id; ``landed`` has the catalog's lookup columns for
    every landing. Only requests from wrong times are answered, each from the catalog that was
    served and from the right one, all in one pass however many wrong times there were.
    """
    times = wrong_times(landings)
    if not times:
        return None
    spark = requests.sparkSession
    wrong = sorted({x for time in times for x in (time.served, time.right)}, key=lambda x: (x.snapshot_date, x.landed_at))
    number = {x: i for i, x in enumerate(wrong)}
    listed = F.array(*(F.struct(*map(F.lit, (str(t.start), t.end and str(t.end), number[t.served], number[t.right]))) for t in times))
    listed = listed.cast("array<struct<start: timestamp_ntz, end: timestamp_ntz, served: int, right: int>>")
    at = F.col("received_at")
    held = F.get(F.filter(listed, lambda t: (at >= t["start"]) & (t["end"].isNull() | (at < t["end"]))), F.lit(0))
    asked = requests.withColumn("time", held).where(F.col("time").isNotNull()).select("*", "time.served", "time.right")
    twice = asked.withColumn("landing", F.explode(F.array("served", "right")))
    rows = spark.createDataFrame([(i, x.snapshot_date, x.landed_at, x.n_rows) for x, i in number.items()], _LANDINGS)
    dates = landed.where(F.col(SNAPSHOT_DATE).isin(sorted({x.snapshot_date for x in wrong})))
    catalog = dates.join(F.broadcast(rows), [SNAPSHOT_DATE, LANDED_AT])
    sizes = F.get(F.array(*(F.lit(x.n_rows) for x in wrong)), F.col("landing"))
    answers = answer_requests(twice, catalog, sizes, ["received_at", "served", "right", "landing"], ["landing"]).where("status = 'ok'")
    counts = [F.max(F.when(F.col("landing") == F.col(c), F.col("n_rows"))).alias(f"n_rows_{c}") for c in ("served", "right")]
    both = answers.groupBy("request_id", "received_at", "route", "served", "right").agg(*counts).where("n_rows_served <> n_rows_right")
    names = rows.select(F.col("landing").alias("served"), F.col(SNAPSHOT_DATE).alias("served_date"), F.col(LANDED_AT).alias("served_landed_at"))
    return both.join(F.broadcast(names), "served").select(
        "request_id", "received_at", "route", "served_date", "served_landed_at", "n_rows_served", "n_rows_right"
    )
