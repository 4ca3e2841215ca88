"""Browsing the catalog, unanswered searches and wrongly answered requests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardledger.jobs import browse as jobs
from cardledger.operators import served
from cardledger.operators.requests import NAME_ROUTE
from cardledger.sources.landings import Landing, collect_landings

T = [dt.datetime(2026, 3, d, 12) for d in range(1, 10)]
D = [dt.date(2026, 3, d) for d in range(1, 10)]


def test_set_pages_cover_the_set_in_order(spark, sf001):
    whole = jobs.set_page(spark, sf001, page_size=10**6).collect()
    pages = [r for p in (1, 2, 3) for r in jobs.set_page(spark, sf001, page=p, page_size=7).collect()]
    keys = [(int("".join(c for c in r["number"][: len(r["number"]) - len(r["number"].lstrip("0123456789"))]) or 10**9), r["number"]) for r in whole]
    assert len({r["setCode"] for r in whole}) == 1
    assert keys == sorted(keys)
    assert [(r["number"], r["id"]) for r in pages] == [(r["number"], r["id"]) for r in whole[:21]]
    assert jobs.set_page(spark, sf001, "no such set").count() == 0
    with pytest.raises(ValueError, match="at least 1"):
        jobs.set_page(spark, sf001, page=0)


def test_wrong_times():
    landing = lambda day, at: Landing(D[day], T[at], 1)
    cut, late, new, whole = landing(3, 3), landing(1, 4), landing(4, 5), landing(3, 6)
    found = served.wrong_times([whole, new, cut, late])
    assert [(w.start, w.end, w.served, w.right) for w in found] == [(T[3], T[4], cut, whole), (T[4], T[5], late, whole), (T[6], None, whole, new)]


def test_misanswered_requests_equal_plain_counting(spark, sf001):
    got = {r["request_id"]: r for r in jobs.misanswered_requests(spark, sf001).collect()}
    rows = spark.read.parquet(f"{sf001}/card_rows.parquet").select("snapshot_date", "landed_at", "name").toPandas()
    landings = sorted(collect_landings(jobs.card_rows(spark, sf001)), key=lambda x: (x.landed_at, x.snapshot_date))
    asked = spark.read.parquet(f"{sf001}/api_requests.parquet").where((F.col("route") == NAME_ROUTE) & F.col("arg").isNotNull()).distinct().collect()
    count = lambda x, text: int(rows[(rows.snapshot_date == x.snapshot_date) & (rows.landed_at == x.landed_at)].name.str.lower().str.contains(text, regex=False).sum())
    for r in asked[:150]:
        before = [x for x in landings if x.landed_at <= r["received_at"]]
        if not before:
            assert r["request_id"] not in got
            continue
        newest = max(x.snapshot_date for x in before)
        right = [x for x in landings if x.snapshot_date == newest][-1]
        numbers = count(before[-1], r["arg"].lower()), count(right, r["arg"].lower())
        found = got.get(r["request_id"])
        assert (found["n_rows_served"], found["n_rows_right"]) == numbers if found else numbers[0] == numbers[1]
