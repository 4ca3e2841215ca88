"""Snapshot history: current-state merges, version runs and diffs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cardledger.jobs import history as history_jobs
from cardledger.jobs.cleaning import card_rows
from cardledger.operators.history import extend_runs, merge_current, snapshot_diff, version_runs
from cardledger.plans.cleanse import cleanse_dated_rows
from cardledger.plans.change_log import update_history
from cardledger.plans.current import merge_into_current
from cardledger.sources.landings import latest_landings_and_dates

COLS = ("id", "name")


def dated(spark, rows):
    return spark.createDataFrame(rows, "snapshot_date date, uuid string, id string, name string")


def rows_of(df):
    return sorted(map(repr, df.collect()))


D = [dt.date(2026, 3, d) for d in (2, 3, 4, 6)]
UPDATES = [
    (D[0], "u1", "1", "a"), (D[1], "u1", "1", "a"), (D[2], "u1", "1", "b"), (D[3], "u1", "1", "a"),
    (D[0], "u2", "2", "x"), (D[2], "u2", "2", "x"), (D[2], "u2", "2", "x"),
    (D[3], "u3", "3", None),
]


def test_merge_order_and_repeats_do_not_matter(spark):
    all_at_once = merge_current(None, dated(spark, UPDATES), COLS)
    state = None
    for row in reversed(UPDATES + UPDATES[:3]):
        state = merge_current(state, dated(spark, [row]), COLS)
    assert rows_of(state) == rows_of(all_at_once)
    got = {r["uuid"]: r for r in all_at_once.collect()}
    assert (got["u1"]["name"], got["u1"]["first_seen"], got["u1"]["last_seen"]) == ("a", D[0], D[3])
    assert (got["u2"]["last_seen"], got["u3"]["name"]) == (D[2], None)


def test_version_runs_brute_force(spark):
    runs = {(r["uuid"], r["valid_from"]): (r["valid_to"], r["name"]) for r in version_runs(dated(spark, UPDATES), D, COLS).collect()}
    assert runs == {
        ("u1", D[0]): (D[1], "a"),
        ("u1", D[2]): (D[2], "b"),
        ("u1", D[3]): (D[3], "a"),
        ("u2", D[0]): (D[0], "x"),
        ("u2", D[2]): (D[2], "x"),
        ("u3", D[3]): (D[3], None),
    }


def test_diff_columns_in_declared_order(spark):
    before = dated(spark, [(D[0], "u1", "1", "a"), (D[0], "u2", "2", "x"), (D[0], "u4", "4", None)])
    after = dated(spark, [(D[1], "u1", "9", "b"), (D[1], "u3", "3", "y"), (D[1], "u4", "4", None)])
    got = {r["uuid"]: (r["change"], r["changed_columns"]) for r in snapshot_diff(before, after, COLS).collect()}
    assert got == {"u1": ("changed", ["id", "name"]), "u2": ("removed", []), "u3": ("added", [])}


def test_change_log_covers_every_present_date(spark, sf001):
    log = history_jobs.snapshot_change_log(spark, sf001)
    latest, dates = latest_landings_and_dates(card_rows(spark, sf001))
    present = latest.select("snapshot_date", "uuid").distinct().count()
    ordinal = {d: i for i, d in enumerate(dates)}
    covered = 0
    for r in log.select("valid_from", "valid_to").collect():
        covered += ordinal[r[1]] - ordinal[r[0]] + 1
    assert covered == present


def test_current_merge_matches_change_log_ends(spark, sf001):
    current = history_jobs.current_catalog_merge(spark, sf001)
    log = history_jobs.snapshot_change_log(spark, sf001)
    last = log.groupBy("uuid").agg(F.max("valid_to").alias("last_seen"), F.min("valid_from").alias("first_seen"))
    assert rows_of(current.select("uuid", "last_seen", "first_seen")) == rows_of(last.select("uuid", "last_seen", "first_seen"))
    typed = cleanse_dated_rows(latest_landings_and_dates(card_rows(spark, sf001))[0], keep_keys=True)
    assert current.count() == typed.select("uuid").distinct().count()


def landings_in_order(rows):
    """Every landing of the rows, as they arrived."""
    stamps = [r[0] for r in rows.select("landed_at").distinct().orderBy("landed_at").collect()]
    return [(stamp, rows.where(F.col("landed_at") <= F.lit(stamp.isoformat(sep=" ")).cast("timestamp_ntz"))) for stamp in stamps]


@pytest.mark.parametrize("update", [update_history, merge_into_current])
def test_landings_taken_in_as_they_arrive_equal_one_pass(spark, sf0001, tmp_dir, update):
    rows = card_rows(spark, sf0001)
    at_once = rows_of(update(spark, f"{tmp_dir}/once", rows))
    dates = [r[0] for r in rows.groupBy("landed_at").agg(F.max("snapshot_date").alias("d")).orderBy("landed_at").select("d").collect()]
    assert dates != sorted(set(dates)), "the rows hold a late and a repeated date"
    for _, arrived in landings_in_order(rows):
        merged = update(spark, f"{tmp_dir}/daily", arrived)
    assert rows_of(merged) == at_once
    versions_before = len(os.listdir(f"{tmp_dir}/daily"))
    assert rows_of(update(spark, f"{tmp_dir}/daily", rows)) == at_once
    assert len(os.listdir(f"{tmp_dir}/daily")) == versions_before


def landed(spark, rows):
    return spark.createDataFrame([(d, at, u, i, n) for d, at, u, i, n in rows], "snapshot_date date, landed_at timestamp_ntz, uuid string, id string, name string")


def test_only_new_landings_are_read(spark, tmp_dir):
    at = [dt.datetime(2026, 3, d, 12) for d in range(2, 9)]
    first = [(D[0], at[0], "u1", "1", "a"), (D[1], at[1], "u1", "1", "a"), (D[1], at[1], "u2", "2", "x")]
    later = [(D[2], at[2], "u1", "1", "b")]
    read = []

    def typed(rows):
        read.append({r["snapshot_date"] for r in rows.select("snapshot_date").collect()})
        return rows.drop("landed_at")

    for update, root in ((update_history, "log"), (merge_into_current, "current")):
        read.clear()
        update(spark, f"{tmp_dir}/{root}", landed(spark, first), typed, COLS)
        update(spark, f"{tmp_dir}/{root}", landed(spark, first + later), typed, COLS)
        assert read == [{D[0], D[1]}, {D[2]}]


def test_printings_of_a_replaced_landing_go(spark, tmp_dir):
    at = [dt.datetime(2026, 3, d, 12) for d in range(2, 9)]
    rows = [(D[0], at[0], "u1", "1", "a"), (D[1], at[1], "u1", "1", "wrong"), (D[1], at[1], "u9", "9", "only here")]
    again = [(D[1], at[3], "u1", "1", "right")]
    plain = lambda r: r.drop("landed_at")
    merge_into_current(spark, f"{tmp_dir}/c", landed(spark, rows), plain, COLS)
    merged = merge_into_current(spark, f"{tmp_dir}/c", landed(spark, rows + again), plain, COLS)
    assert [tuple(r) for r in merged.collect()] == [("u1", "1", "right", D[0], D[1])]


@pytest.mark.parametrize("update", [update_history, merge_into_current])
def test_leftovers_of_a_stopped_write_are_ignored(spark, tmp_dir, update):
    at = [dt.datetime(2026, 3, d, 12) for d in range(2, 9)]
    rows = [(D[i], at[i], "u1", "1", "ab"[i % 2]) for i in range(3)]
    plain = lambda r: r.drop("landed_at")
    update(spark, f"{tmp_dir}/t", landed(spark, rows[:2]), plain, COLS)
    os.makedirs(f"{tmp_dir}/t/version=000002/_temporary/0")
    expected = rows_of(update(spark, f"{tmp_dir}/new", landed(spark, rows), plain, COLS))
    assert rows_of(update(spark, f"{tmp_dir}/t", landed(spark, rows), plain, COLS)) == expected


def test_extend_runs_small(spark):
    first = version_runs(dated(spark, [u for u in UPDATES if u[0] <= D[1]]), D[:2], COLS)
    later = dated(spark, [u for u in UPDATES if u[0] > D[1]])
    extended = extend_runs(first, later, D[1], D[2:], COLS)
    assert rows_of(extended) == rows_of(version_runs(dated(spark, UPDATES), D, COLS))
