"""Searches through the stored index equal scans of the catalog."""

import pytest

from cardledger.jobs.cleaning import cleansed_rows
from cardledger.operators import lookups
from cardledger.sinks import search_index
from tests.conftest import bag


@pytest.fixture(scope="module")
def indexed(spark, odd, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("indexed") / "catalog")
    catalog = cleansed_rows(spark, odd)
    search_index.write_search_index(catalog, path)
    return catalog.cache(), path


@pytest.mark.parametrize("needle", ["", " ", "a", "RI", "ring", "é", "%", "//", "no such card", "flats"])
@pytest.mark.parametrize("limit", [2, 1000])
def test_same_rows_as_a_scan(spark, indexed, monkeypatch, needle, limit):
    monkeypatch.setattr(search_index, "MAX_LITERAL_TEXTS", limit)
    catalog, path = indexed
    for column, scan in (("name", lookups.search_name), ("artist", lookups.search_artist)):
        found = search_index.search_indexed(spark, path, column, needle)
        assert found.columns == catalog.columns and bag(found.collect()) == bag(scan(catalog, needle).collect())


def test_lookups_and_filters_that_reach_the_files(spark, indexed, capsys):
    catalog, path = indexed
    value = catalog.where("multiverseId is not null").first()["multiverseId"]
    assert bag(search_index.find_indexed(spark, path, "multiverseId", value).collect()) == bag(lookups.find_by_multiverse_id(catalog, value).collect())
    search_index.search_indexed(spark, path, "name", "ring").explain()
    assert "PushedFilters: [In(name_key" in capsys.readouterr().out
