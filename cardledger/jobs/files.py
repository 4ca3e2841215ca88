"""Jobs of the file zones: raw landing, CSV readers and curated output.

Jobs that write use a new folder under the session's checkpoint directory
unless given a ``root``. The run date defaults to :data:`EXAMPLE_RUN_DATE`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.dates import as_date
from cardledger.jobs import sqlparts as q
from cardledger.jobs.cleaning import EXAMPLE_RUN_DATE, card_rows, cleansed_rows
from cardledger.plans.legacy import legacy_cleanse, positional_read, write_legacy_text
from cardledger.sinks import files
from cardledger.sources import csv
from cardledger.sources.landings import latest_landing, latest_landings_and_dates
from cardledger.spec import CARD_SPEC, EXPORT_COLUMNS
from cardledger.workspace import scratch_dir


def _export_rows(spark: SparkSession, tables_dir: str, date) -> DataFrame:
    rows = card_rows(spark, tables_dir)
    return latest_landing(rows, as_date(date)).select(*[F.col(f"`{c}`") for c in EXPORT_COLUMNS])


_LANDING_SQL = "SELECT {cols} FROM (" + q.LATEST_LANDINGS + ") r WHERE r.snapshot_date = DATE '{d}'"


def land_raw(spark: SparkSession, tables_dir: str, date=EXAMPLE_RUN_DATE, root: str | None = None) -> DataFrame:
    """Land a date's latest landing as raw CSV under root/YYYY/MM/DD and read it back."""
    root = root or scratch_dir(spark, "raw")
    files.land_raw(_export_rows(spark, tables_dir, date), root, date)
    return csv.scan_snapshot(spark, root, date).select(*EXPORT_COLUMNS)


LAND_RAW_SQL = _LANDING_SQL.format(cols=q.export_columns("r"), d=EXAMPLE_RUN_DATE)


def scan_snapshot(spark: SparkSession, tables_dir: str, date=EXAMPLE_RUN_DATE, root: str | None = None) -> DataFrame:
    """Land every date's latest landing under a dated raw tree, then read one day."""
    root = root or scratch_dir(spark, "raw")
    rows = card_rows(spark, tables_dir)
    latest, dates = latest_landings_and_dates(rows)
    exported = latest.select("snapshot_date", *[F.col(f"`{c}`") for c in EXPORT_COLUMNS])
    for d in dates:
        files.land_raw(exported.where(F.col("snapshot_date") == F.lit(d)).drop("snapshot_date"), root, d)
    return csv.scan_snapshot(spark, root, date).select(*EXPORT_COLUMNS)


SCAN_SNAPSHOT_SQL = LAND_RAW_SQL


def read_quoted_csv(spark: SparkSession, tables_dir: str, date=EXAMPLE_RUN_DATE, root: str | None = None) -> DataFrame:
    """Write a date's latest landing in the export's CSV dialect and read it back.

    In that dialect NULL and the empty string are both an empty field, so
    empty strings read back as NULL.
    """
    path = files.write_export_csv(_export_rows(spark, tables_dir, date), root or scratch_dir(spark, "export-csv"))
    return csv.read_quoted_csv(spark, path).select(*EXPORT_COLUMNS)


READ_QUOTED_CSV_SQL = _LANDING_SQL.format(
    cols=", ".join(f'nullif(r."{c}", \'\') AS "{c}"' for c in EXPORT_COLUMNS), d=EXAMPLE_RUN_DATE
)


def infer_csv_types(spark: SparkSession, tables_dir: str, date=EXAMPLE_RUN_DATE, root: str | None = None) -> DataFrame:
    """Infer each export column's type from a date's latest landing written as CSV."""
    path = files.write_export_csv(_export_rows(spark, tables_dir, date), root or scratch_dir(spark, "export-csv"))
    return csv.infer_csv_types(spark, path)


def write_curated(spark: SparkSession, tables_dir: str, date=EXAMPLE_RUN_DATE, fmt: str = "parquet", root: str | None = None) -> DataFrame:
    """Write a date's cleansed rows to a path in a format and read them back."""
    path = root or scratch_dir(spark, "curated")
    typed = cleansed_rows(spark, tables_dir, date)
    files.write_curated(typed, path, fmt)
    if fmt == "csv":
        return csv.scan_delimited(spark, path, CARD_SPEC.partitioned_schema())
    return spark.read.format(fmt).load(path).select(*CARD_SPEC.partitioned_schema().fieldNames())


def scan_delimited(spark: SparkSession, tables_dir: str, date=EXAMPLE_RUN_DATE, root: str | None = None) -> DataFrame:
    """Write a date's cleansed rows as curated ``#`` text and read them back typed."""
    return write_curated(spark, tables_dir, date, "csv", root)


def legacy_curated_text(spark: SparkSession, tables_dir: str, date=EXAMPLE_RUN_DATE, root: str | None = None) -> DataFrame:
    """The original cleansing job's single ``#`` file for a date, as read back."""
    path = root or scratch_dir(spark, "legacy-curated")
    rows = latest_landing(card_rows(spark, tables_dir), as_date(date))
    return write_legacy_text(legacy_cleanse(rows), path)


def legacy_catalog_positional_read(spark: SparkSession, tables_dir: str, date=EXAMPLE_RUN_DATE, root: str | None = None) -> DataFrame:
    """What the original catalog table returned over the legacy curated text."""
    path = root or scratch_dir(spark, "legacy-curated")
    rows = latest_landing(card_rows(spark, tables_dir), as_date(date))
    write_legacy_text(legacy_cleanse(rows), path, single_file=False)
    return positional_read(spark, path, date)


def _infer_sql(date: str) -> str:
    parts = []
    for i, c in enumerate(EXPORT_COLUMNS):
        v = f'"{c}"'
        present = f"({v} IS NOT NULL AND {v} <> '')"
        integer = f"regexp_full_match({v}, '[+-]?[0-9]+')"
        parts.append(
            f"""SELECT {i} AS ordinal, '{c}' AS column_name, CASE
                WHEN count(*) FILTER (WHERE {present}) = 0 THEN 'string'
                WHEN bool_and({integer} AND TRY_CAST({v} AS INTEGER) IS NOT NULL) FILTER (WHERE {present}) THEN 'int'
                WHEN bool_and({integer} AND TRY_CAST({v} AS BIGINT) IS NOT NULL) FILTER (WHERE {present}) THEN 'bigint'
                WHEN bool_and({q.DECIMAL_TEXT_SQL.format(c=v)}) FILTER (WHERE {present}) THEN 'double'
                WHEN bool_and(lower({v}) IN ('true', 'false')) FILTER (WHERE {present}) THEN 'boolean'
                ELSE 'string' END AS data_type
            FROM ({q.landing_of(date)})"""
        )
    return "SELECT column_name, data_type FROM (" + " UNION ALL ".join(parts) + ")"


INFER_CSV_TYPES_SQL = _infer_sql(EXAMPLE_RUN_DATE)
WRITE_CURATED_SQL = q.cleansed(q.landing_of(EXAMPLE_RUN_DATE))
SCAN_DELIMITED_SQL = WRITE_CURATED_SQL


def _writer_trim(v: str) -> str:
    # The legacy writer drops leading and trailing whitespace (characters up to U+0020).
    return f"regexp_replace({v}, '^[\\x{{00}}-\\x{{20}}]+|[\\x{{00}}-\\x{{20}}]+$', '', 'g')"


def _as_guessed(c: str) -> str:
    """A value as the type that the whole column's values have in common."""
    present = f"(\"{c}\" IS NOT NULL AND \"{c}\" <> '')"
    every = lambda test: f"(SELECT coalesce(bool_and({test}) FILTER (WHERE {present}), false) FROM landing)"
    integer, decimal = f"regexp_full_match(\"{c}\", '[+-]?[0-9]+')", q.DECIMAL_TEXT_SQL.format(c=f'"{c}"')
    return f"""CASE WHEN {every(integer)} THEN CAST(TRY_CAST("{c}" AS BIGINT) AS VARCHAR)
                    WHEN {every(decimal)} THEN CAST(TRY_CAST("{c}" AS DOUBLE) AS VARCHAR) ELSE "{c}" END AS "{c}\""""


def _legacy_sql(date: str) -> str:
    cols = []
    for c in CARD_SPEC.export_order_catalog_columns():
        v = f'r."{c}"'
        if c in CARD_SPEC.text_columns:
            name = "flavortext" if c == "flavorText" else c
            # An empty value was read as NULL.
            value = f"coalesce(replace(nullif({v}, ''), chr(10), ' '), 'None')"
        elif c in CARD_SPEC.list_columns:
            name = c
            value = f"(CASE WHEN starts_with({v}, '\"[' || chr(92) || '\"') AND ends_with({v}, chr(92) || '\"]\"') THEN replace({v}, chr(92), '') ELSE {v} END)"
        else:
            name, value = c, v
        cols.append(f"nullif({_writer_trim(value)}, '') AS \"{name}\"")
    guessed = ", ".join(_as_guessed(c) for c in CARD_SPEC.export_order_catalog_columns())
    return f"WITH landing AS MATERIALIZED ({q.landing_of(date)}), r AS (SELECT {guessed} FROM landing) SELECT {', '.join(cols)} FROM r"


LEGACY_CURATED_TEXT_SQL = _legacy_sql(EXAMPLE_RUN_DATE)
