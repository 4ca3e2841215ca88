"""Removing superseded landings while reads are under way."""

import datetime as dt

import pytest

from cardledger.sinks import landing_store
from cardledger.sinks.landing_store import LandingStore

SCHEMA = "snapshot_date date, landed_at timestamp_ntz, name string"
DAY, NEXT = dt.date(2026, 3, 6), dt.date(2026, 3, 7)
FIRST, SECOND = dt.datetime(2026, 3, 6, 8, 15), dt.datetime(2026, 3, 6, 8, 15, 0, 500)


@pytest.fixture()
def store(spark, tmp_dir):
    rows = spark.createDataFrame([(DAY, FIRST, "old"), (DAY, SECOND, "new"), (DAY, SECOND, "new"), (NEXT, FIRST, None)], SCHEMA)
    store = LandingStore(spark, tmp_dir, rows.schema)
    store.add(rows)
    return store


def names(store):
    with store.reading() as rows:
        return sorted(str(r.name) for r in rows.collect())


def test_a_read_keeps_its_landings_and_later_reads_hold_up_nothing(store):
    with store.reading() as rows:
        assert len(store.remove_superseded()) == 1
        assert names(store) == ["None", "new", "new"]
        assert rows.count() == 4
        with store.reading() as later:
            assert len(store.remove_superseded()) == 1 and later.count() == 3
    with store.reading():
        assert store.remove_superseded() == []
    assert store.remove_superseded() == []
    assert names(store) == ["None", "new", "new"]


def test_a_stopped_cleanup_is_completed(store, monkeypatch):
    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(landing_store, "list_names", lambda spark, pattern, real=landing_store.list_names: stopped() if "reads" in pattern else real(spark, pattern))
        with pytest.raises(RuntimeError, match="stopped"):
            store.remove_superseded()
    assert names(store) == ["None", "new", "new"]
    assert store.remove_superseded() == []
    assert len(landing_store.list_names(store.spark, f"{store.root}/rows/landing=*")) == 2


def test_a_landing_stored_again_replaces_itself_and_an_empty_store_reads_as_no_rows(spark, store, tmp_dir):
    store.add(spark.createDataFrame([(NEXT, FIRST, "again")], SCHEMA))
    assert names(store) == ["again", "new", "new", "old"]
    empty = LandingStore(spark, tmp_dir, store.schema)
    assert empty.remove_superseded() == [] and names(empty) == []
