"""The catalog table and the serving table."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cardledger.functions.dates import partition_path
from cardledger.functions.numbers import narrow_to_int
from cardledger.jobs import tables as table_jobs
from cardledger.jobs.cleaning import card_rows, cleansed_rows, serving_export_rows
from cardledger.plans import publish
from cardledger.sinks import catalog, serving
from cardledger.sinks.files import write_curated
from cardledger.sources.landings import latest_landings
from cardledger.spec import CARD_SPEC


def rows_of(df):
    return sorted(map(repr, df.collect()))


def test_attach_is_idempotent_and_files_survive_drop(spark, sf001, tmp_dir):
    d = dt.date(2026, 3, 6)
    typed = cleansed_rows(spark, sf001, d)
    location = partition_path(tmp_dir, d)
    write_curated(typed.drop(*CARD_SPEC.partition_columns), location)
    publish.ensure_catalog_table(spark, "cards_attach_test", tmp_dir)
    catalog.attach_partition(spark, "cards_attach_test", d, location)
    catalog.attach_partition(spark, "cards_attach_test", d, location)
    assert rows_of(catalog.read_catalog_date(spark, "cards_attach_test", d)) == rows_of(typed)
    assert catalog.table_comment(spark, "cards_attach_test") == CARD_SPEC.table_comment
    spark.sql("DROP TABLE cards_attach_test")
    assert any(f.endswith(".parquet") for f in os.listdir(location))


def test_read_catalog_date_prunes_partitions(spark, sf001, tmp_dir):
    table_jobs.backfill_snapshot_dates(spark, sf001, "cards_prune_test", tmp_dir)
    df = catalog.read_catalog_date(spark, "cards_prune_test", "2026-03-07")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "partition_day" in plan
    assert df.select("partition_day").distinct().collect()[0][0] == 7
    assert catalog.read_catalog_date(spark, "cards_prune_test", "2026-03-05").count() == 0


def test_backfill_order_and_repeats_do_not_matter(spark, sf001, tmp_dir):
    latest = latest_landings(card_rows(spark, sf001))
    once = rows_of(publish.backfill(spark, latest, "cards_backfill_a", f"{tmp_dir}/a"))
    for d in ("2026-03-08", "2026-03-02", "2026-03-08"):
        publish.backfill(spark, latest.where(F.col("snapshot_date") == d), "cards_backfill_b", f"{tmp_dir}/b")
    for d in ("2026-03-03", "2026-03-04", "2026-03-06", "2026-03-07", "2026-03-02"):
        publish.backfill(spark, latest.where(F.col("snapshot_date") == d), "cards_backfill_b", f"{tmp_dir}/b")
    assert rows_of(spark.table("cards_backfill_b")) == once


def test_rerun_twice_gives_the_same_table(spark, sf001, tmp_dir):
    first = rows_of(table_jobs.rerun_snapshot_date(spark, sf001, "cards_rerun", tmp_dir))
    second = rows_of(table_jobs.rerun_snapshot_date(spark, sf001, "cards_rerun", tmp_dir))
    assert first == second
    assert first == rows_of(table_jobs.backfill_snapshot_dates(spark, sf001, "cards_rerun_ref", f"{tmp_dir}/ref"))


def test_latest_only_keeps_earlier_files(spark, sf001, tmp_dir):
    out = table_jobs.latest_only_catalog(spark, sf001, "cards_latest_only", tmp_dir)
    assert [r[0] for r in out.select("partition_day").distinct().collect()] == [8]
    (load,) = os.listdir(f"{tmp_dir}/_loads")
    assert os.path.isdir(partition_path(f"{tmp_dir}/_loads/{load}", "2026-03-02"))


def test_a_failed_run_leaves_the_dates_rows(spark, sf0001, tmp_dir):
    before = rows_of(table_jobs.publish_catalog_partition(spark, sf0001, "2026-03-06", "cards_failed_run", tmp_dir))
    broken = cleansed_rows(spark, sf0001, "2026-03-06").withColumn("name", F.raise_error(F.lit("stopped")).cast("string"))
    with pytest.raises(Exception, match="stopped"):
        publish.publish_partition(spark, broken, "cards_failed_run", tmp_dir, "2026-03-06")
    assert len(before) > 0
    assert rows_of(catalog.read_catalog_date(spark, "cards_failed_run", "2026-03-06")) == before


def test_overflow_is_found_before_the_database_is_reached(spark):
    typed = spark.createDataFrame([("1", 3_000_000_000)], "id string, edhrecRank bigint")
    rows = typed.select("id", narrow_to_int("edhrecRank").alias("edhrecRank"))
    with pytest.raises(Exception, match="outside the 32-bit range"):
        serving.refresh_jdbc_table(rows, "jdbc:none://nowhere", "cards")


def test_register_table_keeps_or_replaces(spark, tmp_dir):
    schema = CARD_SPEC.catalog_schema()
    catalog.register_table(spark, "cards_register_test", schema, tmp_dir, comment="first")
    catalog.register_table(spark, "cards_register_test", schema, tmp_dir, comment="second")
    assert catalog.table_comment(spark, "cards_register_test") == "first"
    catalog.register_table(spark, "cards_register_test", schema, tmp_dir, comment="second", replace=True)
    assert catalog.table_comment(spark, "cards_register_test") == "second"
    cols = catalog.table_columns(spark, "cards_register_test").collect()
    assert [c[0] for c in cols] == list(CARD_SPEC.partitioned_schema().fieldNames())
    assert [c[0] for c in cols if c[2]] == ["partition_year", "partition_month", "partition_day"]


def test_serving_refresh_replaces_and_refuses_empty(spark, sf001, tmp_dir):
    target = serving.ParquetTarget(f"{tmp_dir}/serving")
    serving.ensure_serving_table(spark, target, CARD_SPEC.relational_schema())
    assert serving.read_serving_table(spark, target).count() == 0
    first = table_jobs.refresh_serving_table(spark, sf001, "2026-03-02", target.path)
    n_first = first.count()
    second = table_jobs.refresh_serving_table(spark, sf001, "2026-03-06", target.path)
    assert rows_of(second) == rows_of(serving_export_rows(spark, sf001, "2026-03-06"))
    empty = spark.createDataFrame([], CARD_SPEC.relational_schema())
    before = rows_of(serving.read_serving_table(spark, target))
    with pytest.raises(serving.EmptyExportError):
        serving.refresh_serving_table(empty, target)
    assert rows_of(serving.read_serving_table(spark, target)) == before
    assert n_first > 0


def test_failed_refresh_keeps_previous_rows(spark, sf001, tmp_dir):
    target = serving.ParquetTarget(f"{tmp_dir}/serving")
    serving.ensure_serving_table(spark, target, CARD_SPEC.relational_schema())
    table_jobs.refresh_serving_table(spark, sf001, "2026-03-02", target.path)
    before = rows_of(serving.read_serving_table(spark, target))
    # A value beyond 32 bits fails the job while it writes.
    overflow = spark.createDataFrame([(3000000000,)], "edhrecRank bigint").select(
        F.expr("CAST(CASE WHEN edhrecRank > 2147483647 THEN raise_error('overflow') ELSE edhrecRank END AS INT)").alias("edhrecRank")
    )
    with pytest.raises(Exception, match="overflow"):
        serving.refresh_serving_table(overflow, target)
    assert rows_of(serving.read_serving_table(spark, target)) == before
    table_jobs.refresh_serving_table(spark, sf001, "2026-03-03", target.path)
    assert rows_of(serving.read_serving_table(spark, target)) == rows_of(serving_export_rows(spark, sf001, "2026-03-03"))
