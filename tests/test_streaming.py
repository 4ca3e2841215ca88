"""Streaming jobs: restart from the checkpoint, late and repeated input."""

import datetime as dt
import os
import shutil

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cardledger.jobs.cleaning import card_rows
from cardledger.jobs.requests import batch_api_lookups, lookup_catalog
from cardledger.jobs.tables import backfill_snapshot_dates
from cardledger.streaming import ingest, overdue
from cardledger.streaming import requests as answering


def rows_of(df):
    return sorted(map(repr, df.collect()))


def split_landings(tables_dir, out_dir):
    """One Parquet file per landing, named in arrival order."""
    table = pq.read_table(f"{tables_dir}/card_rows.parquet")
    stamps = sorted(set(table.column("landed_at").to_pylist()))
    paths = []
    for i, stamp in enumerate(stamps):
        part = table.filter(pc.equal(table.column("landed_at"), stamp))
        path = os.path.join(out_dir, f"landing-{i:03d}.parquet")
        pq.write_table(part, path)
        paths.append(path)
    return paths


def test_ingest_resumes_and_keeps_latest_landings(spark, sf001, tmp_dir):
    staged = os.path.join(tmp_dir, "staged")
    source = os.path.join(tmp_dir, "source")
    os.makedirs(staged)
    os.makedirs(source)
    files = split_landings(sf001, staged)
    schema = card_rows(spark, sf001).schema
    store, checkpoint = os.path.join(tmp_dir, "store"), os.path.join(tmp_dir, "checkpoint")
    for batch in (files[:4], files[4:]):
        for f in batch:
            shutil.copy(f, source)
        stream = ingest.landed_rows_stream(spark, source, schema, max_files_per_trigger=1)
        ingest.start_ingest(spark, stream, store, checkpoint).awaitTermination()
    expected = backfill_snapshot_dates(spark, sf001, "cards_stream_ref", os.path.join(tmp_dir, "ref"))
    assert rows_of(ingest.current_catalog(spark, store)) == rows_of(expected)


def test_replayed_batch_writes_nothing_twice(spark, sf001, tmp_dir):
    rows = card_rows(spark, sf001).limit(50)
    ingest.store_batch(rows, 7, tmp_dir)
    ingest.store_batch(rows, 7, tmp_dir)
    assert ingest.current_catalog(spark, tmp_dir).count() <= 50


def test_requests_stream_answers_each_id_once(spark, sf001, tmp_dir):
    table = pq.read_table(f"{sf001}/api_requests.parquet")
    source = os.path.join(tmp_dir, "source")
    os.makedirs(source)
    n = table.num_rows
    chunks = [table.slice(0, n // 3), table.slice(n // 3, n // 3), table.slice(2 * (n // 3))]
    answers, checkpoint = os.path.join(tmp_dir, "answers"), os.path.join(tmp_dir, "checkpoint")
    catalog = lookup_catalog(spark, sf001)
    for i, chunk in enumerate(chunks):
        pq.write_table(chunk, os.path.join(source, f"log-{i}.parquet"))
        if i == 1:
            # The same lines shipped again in a later file.
            pq.write_table(chunks[0].slice(0, 40), os.path.join(source, "log-1-again.parquet"))
        stream = spark.readStream.schema(spark.read.parquet(f"{sf001}/api_requests.parquet").schema).option(
            "maxFilesPerTrigger", 1
        ).parquet(source)
        answering.start_answering(spark, stream, catalog, answers, checkpoint).awaitTermination()
    got = answering.read_answers(spark, answers)
    assert got.count() == got.select("request_id").distinct().count()
    assert rows_of(got) == rows_of(batch_api_lookups(spark, sf001))


def test_landing_split_over_batches(spark, sf001, tmp_dir):
    source = os.path.join(tmp_dir, "source")
    os.makedirs(source)
    table = pq.read_table(f"{sf001}/card_rows.parquet")
    stamps = sorted(set(table.column("landed_at").to_pylist()))
    n = 0
    for stamp in stamps:
        part = table.filter(pc.equal(table.column("landed_at"), stamp))
        half = part.num_rows // 2
        for piece in (part.slice(0, half), part.slice(half)):
            pq.write_table(piece, os.path.join(source, f"piece-{n:03d}.parquet"))
            n += 1
    schema = card_rows(spark, sf001).schema
    store = os.path.join(tmp_dir, "store")
    stream = ingest.landed_rows_stream(spark, source, schema, max_files_per_trigger=3)
    ingest.start_ingest(spark, stream, store, os.path.join(tmp_dir, "checkpoint")).awaitTermination()
    expected = backfill_snapshot_dates(spark, sf001, "cards_split_ref", os.path.join(tmp_dir, "ref"))
    assert rows_of(ingest.current_catalog(spark, store)) == rows_of(expected)


def test_landing_times_do_not_pass_through_the_session_time_zone(spark, sf0001, tmp_dir):
    """02:30 does not exist in New York on the day the clocks change; 03:10 is still the later landing."""
    row = card_rows(spark, sf0001).limit(1).withColumn("snapshot_date", F.lit("2026-03-08").cast("date"))
    landings = [row.withColumn("landed_at", F.lit(f"2026-03-08 {t}:00").cast("timestamp_ntz")).withColumn("name", F.lit(t)) for t in ("03:10", "02:30")]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for i, landing in enumerate(landings):
            ingest.store_batch(landing, i, tmp_dir)
        assert [r["name"] for r in ingest.current_catalog(spark, tmp_dir).collect()] == ["03:10"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_batch_of_requests_is_deduplicated_once(spark, sf0001, tmp_dir):
    """Every evaluation of the batch would count its rows again."""
    seen = spark.sparkContext.accumulator(0)

    def count(rows):
        for part in rows:
            seen.add(len(part))
            yield part

    os.makedirs(f"{tmp_dir}/source")
    shutil.copy(f"{sf0001}/api_requests.parquet", f"{tmp_dir}/source/a.parquet")
    schema = spark.read.parquet(f"{tmp_dir}/source").schema
    stream = ingest.landed_rows_stream(spark, f"{tmp_dir}/source", schema).dropDuplicates(["request_id"]).mapInPandas(count, schema)
    answering.start_answering(spark, stream, lookup_catalog(spark, sf0001), f"{tmp_dir}/answers", f"{tmp_dir}/checkpoint").awaitTermination()
    assert seen.value == answering.read_answers(spark, f"{tmp_dir}/answers").count()


def test_overdue_dates_are_reported_once_and_corrected(spark, tmp_dir):
    source, calendar, checkpoint = (os.path.join(tmp_dir, name) for name in ("source", "calendar", "checkpoint"))
    day = [dt.date(2026, 3, d) for d in range(1, 8)]
    noon = [dt.datetime(2026, 3, d, 12) for d in range(1, 8)]
    landings = [(day[0], noon[0]), (day[3], noon[3]), (day[4], noon[5]), (day[1], noon[5]), (day[5], noon[5]), (day[1], noon[6])]
    schema = "snapshot_date date, landed_at timestamp_ntz"
    reports = []
    for batch in (landings[:2], landings[2:5], landings[5:]):
        # Each round starts the query anew, so it resumes from its checkpoint.
        spark.createDataFrame(batch, schema).coalesce(1).write.mode("append").parquet(source)
        overdue.start_watching(ingest.landed_rows_stream(spark, source, schema), calendar, checkpoint).awaitTermination()
        reports.append({r.snapshot_date: (r.status, r.reported_in) for r in overdue._calendar(spark, calendar).where("status <> 'on time'").collect()})
    assert reports[0] == {day[1]: ("missing", 0), day[2]: ("missing", 0)}
    assert reports[1] == {day[1]: ("late", 1), day[2]: ("missing", 0), day[4]: ("late", 1)} == reports[2]
    assert sorted(tuple(r) for r in overdue.overdue_dates(spark, calendar).collect()) == [
        (day[1], "late", noon[5]), (day[2], "missing", None), (day[4], "late", noon[5]),
    ]
    # A batch that runs again after a crash reports the same.
    overdue.update_calendar(spark.createDataFrame(landings[2:5], schema), 1, calendar)
    assert {r.snapshot_date: r.reported_in for r in overdue._calendar(spark, calendar, 2).where("status <> 'on time'").collect()} == {day[1]: 1, day[2]: 0, day[4]: 1}
