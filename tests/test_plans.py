"""Physical plans: no Python in the cleansing path, pushdown, no shuffle where none is needed."""

import contextlib
import io

from cardledger.jobs import requests as request_jobs
from cardledger.jobs.cleaning import card_rows, cleansed_rows
from cardledger.sources.landings import latest_landings


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_cleansing_is_one_stage_without_python(spark, sf001):
    text = plan(cleansed_rows(spark, sf001, "2026-03-06"))
    for node in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "Exchange"):
        assert node not in text
    assert "PushedFilters" in text and "snapshot_date" in text


def test_latest_landing_selection_pushes_filters(spark, sf001):
    text = plan(latest_landings(card_rows(spark, sf001)))
    assert "Exchange" not in text and "Join" not in text
    assert "landed_at" in text.split("PushedFilters")[1].splitlines()[0]


def test_batch_lookups_have_no_pairwise_join(spark, sf001):
    text = plan(request_jobs.batch_api_lookups(spark, sf001))
    assert "CartesianProduct" not in text and "NestedLoopJoin" not in text
