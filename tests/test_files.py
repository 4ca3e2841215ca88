"""Round trips through the raw landing zone, the export dialect and curated text."""

import glob
import os

from pyspark.sql import functions as F

from cardledger.functions.dates import dated_path
from cardledger.sinks.files import land_raw, write_curated, write_export_csv
from cardledger.jobs.files import infer_csv_types as infer_job
from cardledger.sources.csv import infer_column_types, infer_csv_types, read_quoted_csv, scan_delimited, scan_snapshot
from cardledger.spec import CARD_SPEC

# Values with every character the dialects must carry; made up for the test.
AWKWARD = [" padded ", "x#y", 'q"u"o', "l1\nl2", "cr\r\nz", "", None, "\\N", "é—ø", "a,b", "back\\slash"]


def awkward_frame(spark):
    rows = [(str(i), v, "k") for i, v in enumerate(AWKWARD)]
    return spark.createDataFrame(rows, "id string, value string, other string")


def test_raw_landing_round_trip(spark, tmp_dir):
    df = awkward_frame(spark)
    land_raw(df, tmp_dir, "2026-03-06")
    assert os.path.isdir(os.path.join(tmp_dir, "2026", "03", "06"))
    back = scan_snapshot(spark, tmp_dir, "2026-03-06")
    assert sorted(back.collect()) == sorted(df.collect())


def test_landing_again_replaces_only_that_date(spark, tmp_dir):
    df = awkward_frame(spark)
    land_raw(df, tmp_dir, "2026-03-06")
    land_raw(df, tmp_dir, "2026-03-07")
    land_raw(df.limit(2), tmp_dir, "2026-03-06")
    assert scan_snapshot(spark, tmp_dir, "2026-03-06").count() == 2
    assert scan_snapshot(spark, tmp_dir, "2026-03-07").count() == len(AWKWARD)
    assert dated_path(tmp_dir, "2026-03-07").endswith("2026/03/07")


def test_export_dialect_reads_empty_as_null(spark, tmp_dir):
    df = awkward_frame(spark)
    write_export_csv(df, tmp_dir)
    back = read_quoted_csv(spark, tmp_dir)
    expected = df.select("id", F.when(F.col("value") == "", None).otherwise(F.col("value")).alias("value"), "other")
    assert sorted(back.collect()) == sorted(expected.collect())


def test_export_dialect_encoding_and_ragged_rows(spark, tmp_dir):
    path = os.path.join(tmp_dir, "cards.csv")
    # Made-up export: a Latin-1 byte, a short record and a long one.
    with open(path, "wb") as f:
        f.write(b'id,name,uuid\n1,Caf\xe9,u1\n2,"multi\nline",u2\n3,short\n4,long,u4,extra\n')
    utf8 = {r["id"]: r for r in read_quoted_csv(spark, path).collect()}
    assert utf8["1"]["name"] == "Caf\ufffd"
    assert utf8["2"]["name"] == "multi\nline"
    assert utf8["3"]["uuid"] is None
    assert utf8["4"]["uuid"] == "u4"
    latin = {r["id"]: r for r in read_quoted_csv(spark, path, encoding="ISO-8859-1").collect()}
    assert latin["1"]["name"] == "Café"
    flagged = read_quoted_csv(spark, path, corrupt_column="_bad").where(F.col("_bad").isNotNull())
    assert sorted(r["id"] for r in flagged.collect()) == ["3", "4"]


def test_curated_text_round_trip(spark, tmp_dir):
    rows = [
        ("1", ["a", 'q"', "#"], 3, "x#y\r\nz", 2026, 3, 6),
        ("2", [], None, "", 2026, 3, 6),
        ("3", ["é"], -1, None, 2026, 3, 6),
    ]
    df = spark.createDataFrame(
        rows, "id string, tags array<string>, n bigint, text string, partition_year int, partition_month int, partition_day int"
    )
    write_curated(df, tmp_dir, fmt="csv", single_file=True)
    assert len([f for f in os.listdir(tmp_dir) if f.endswith(".csv")]) == 1
    back = scan_delimited(spark, tmp_dir, df.schema)
    assert sorted(back.collect()) == sorted(df.collect())
    write_curated(df.limit(1), tmp_dir, fmt="csv")
    assert scan_delimited(spark, tmp_dir, df.schema).count() == 1


def test_curated_parquet_round_trip(spark, tmp_dir):
    rows = [("1", ["a"], 3, 2026, 3, 6)]
    df = spark.createDataFrame(rows, "id string, tags array<string>, n bigint, partition_year int, partition_month int, partition_day int")
    write_curated(df, tmp_dir)
    assert spark.read.parquet(tmp_dir).collect() == df.collect()


def test_type_inference_rules(spark):
    rows = [("007", "1", "3.0", "true", "", "x", "2147483648", "1"), ("12", None, "2", "False", None, "1", "5", "true")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string, g string, h string")
    got = {r["column_name"]: r["data_type"] for r in infer_column_types(df).collect()}
    assert got == {"a": "int", "b": "int", "c": "double", "d": "boolean", "e": "string", "f": "string", "g": "bigint", "h": "string"}


def test_spec_shapes():
    assert CARD_SPEC.partitioned_schema().fieldNames()[-3:] == ["partition_year", "partition_month", "partition_day"]
    assert len(CARD_SPEC.relational_schema()) == 28


def test_curated_text_loses_only_literal_null_marker(spark, tmp_dir):
    df = spark.createDataFrame([("1", "\\N"), ("2", "N"), ("3", "\\\\N"), ("4", "")], "id string, v string")
    write_curated(df, tmp_dir, fmt="csv")
    back = dict(scan_delimited(spark, tmp_dir, df.schema).collect())
    assert back == {"1": None, "2": "N", "3": "\\\\N", "4": ""}


def test_spark_inference_agrees_with_rules_on_the_export(spark, sf001, tmp_dir):
    by_rules = dict(infer_job(spark, sf001, root=tmp_dir).collect())
    by_spark = dict(infer_csv_types(spark, tmp_dir, method="spark").collect())
    assert by_rules == by_spark


def test_curated_text_with_another_separator(spark, tmp_dir):
    df = spark.createDataFrame([("1", ["a|b", "c"], "x|y")], "id string, tags array<string>, v string")
    write_curated(df, tmp_dir, fmt="csv", sep="|")
    header = open(next(p for p in sorted(glob.glob(os.path.join(tmp_dir, "*.csv"))) if os.path.getsize(p) > 0)).readline()
    assert header.strip() == "id|tags|v"
    assert scan_delimited(spark, tmp_dir, df.schema, sep="|").collect() == df.collect()
