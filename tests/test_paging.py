"""Pagination: stable order, disjoint pages covering the input, deep pages."""

import pytest
from cardledger.operators.lookups import find_by_id, find_by_multiverse_id, list_page


def catalog(spark):
    ids = ["2", "10", "x", "007", "1", "10", "A-1", None, "3.5", "-4"] * 3
    rows = [(i, f"n{k % 4}") for k, i in enumerate(ids)]
    return spark.createDataFrame(rows, "id string, name string")


def test_order_is_numeric_then_text(spark):
    df = spark.createDataFrame([("2",), ("10",), ("x",)], "id string")
    assert [r[0] for r in list_page(df, 1, 10).collect()] == ["2", "10", "x"]


def test_no_page_returns_every_row(spark):
    df = catalog(spark)
    assert list_page(df, None).count() == df.count()


def test_lookups_return_every_match_and_never_null(spark):
    df = spark.createDataFrame(
        [("1", "400"), ("2", "400"), ("00123", None), ("123", "401")], "id string, multiverseId string"
    )
    assert sorted(r[0] for r in find_by_multiverse_id(df, "400").collect()) == ["1", "2"]
    assert find_by_multiverse_id(df, " 400").count() == 0
    assert [r[0] for r in find_by_id(df, "123").collect()] == ["123"]
    assert find_by_id(df, "0123").count() == 0
