"""Jobs of the cleansing step over the landed rows (``card_rows``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cardledger.functions.dates import as_date
from cardledger.jobs import sqlparts as q
from cardledger.operators.columns import conform_schema as conform
from cardledger.operators.columns import keep_columns as keep
from cardledger.operators.columns import to_relational as relational
from cardledger.operators.columns import with_partition_date as dated
from cardledger.operators.filters import export_rows
from cardledger.operators.filters import filter_max_id as max_id
from cardledger.operators.lists import parse_lists as lists
from cardledger.operators.text import flatten_newlines as flatten
from cardledger.operators.text import unescape_list_text as unescape
from cardledger.plans.cleanse import cleanse_snapshot as cleanse
from cardledger.sources.landings import current_landing_and_date, greatest_date, latest_landing
from cardledger.sources.tables import CARD_ROWS, read_table
from cardledger.spec import CARD_SPEC, CATALOG_COLUMNS, EXPORT_COLUMNS, LIST_COLUMNS


def card_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CARD_ROWS)


# Run date of the jobs that take one when none is given: a date that was
# landed twice, the second landing superseding a cut-off first one.
EXAMPLE_RUN_DATE = "2026-03-06"


def run_date(rows: DataFrame, date=None):
    """The given run date, or the greatest snapshot date of the rows."""
    return as_date(date) if date is not None else greatest_date(rows)


def cleansed_rows(spark: SparkSession, tables_dir: str, date=None) -> DataFrame:
    """Cleansed catalog rows of one date's latest landing (None: the newest date)."""
    rows = card_rows(spark, tables_dir)
    if date is None:
        landing, newest = current_landing_and_date(rows)
        return cleanse(landing, newest or dt.date.min)
    d = as_date(date)
    return cleanse(latest_landing(rows, d), d)


def keep_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 25 catalog columns of every landed row, by name, in declared order."""
    return keep(card_rows(spark, tables_dir), CATALOG_COLUMNS)


KEEP_COLUMNS_SQL = f"SELECT {q.quoted(CATALOG_COLUMNS)} FROM card_rows"


def flatten_newlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row with line feeds in flavorText and text turned into spaces."""
    return flatten(card_rows(spark, tables_dir), CARD_SPEC.text_columns)


_ROW_COLUMNS = ("snapshot_date", "landed_at") + EXPORT_COLUMNS

FLATTEN_NEWLINES_SQL = "SELECT " + ", ".join(
    f"replace(\"{c}\", chr(10), ' ') AS \"{c}\"" if c in ("flavorText", "text") else f'"{c}"'
    for c in _ROW_COLUMNS
) + " FROM card_rows"


def unescape_list_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row with backslashes stripped from doubly-encoded list cells."""
    return unescape(card_rows(spark, tables_dir), LIST_COLUMNS)


UNESCAPE_LIST_TEXT_SQL = "SELECT " + ", ".join(
    (
        f"CASE WHEN starts_with(\"{c}\", '\"[' || chr(92) || '\"') AND ends_with(\"{c}\", chr(92) || '\"]\"') "
        f"THEN replace(\"{c}\", chr(92), '') ELSE \"{c}\" END AS \"{c}\""
    )
    if c in LIST_COLUMNS
    else f'"{c}"'
    for c in _ROW_COLUMNS
) + " FROM card_rows"


def parse_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row with the 7 list columns as string arrays."""
    return lists(card_rows(spark, tables_dir), LIST_COLUMNS)


PARSE_LISTS_SQL = "SELECT " + ", ".join(
    f'{q.parse_list(chr(34) + c + chr(34))} AS "{c}"' if c in LIST_COLUMNS else f'"{c}"'
    for c in _ROW_COLUMNS
) + " FROM card_rows"


def conform_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept columns of every landed row with integer costs typed; lists stay text."""
    kept = keep(card_rows(spark, tables_dir), CATALOG_COLUMNS)
    return conform(kept, CARD_SPEC.catalog_schema(lists_as_text=True))


CONFORM_SCHEMA_SQL = "SELECT " + ", ".join(
    f'{q.truncate_to_long(chr(34) + c + chr(34))} AS "{c}"' if c in ("convertedManaCost", "edhrecRank") else f'"{c}"'
    for c in CATALOG_COLUMNS
) + " FROM card_rows"


def with_partition_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed row plus integer year, month and day of its snapshot date."""
    return dated(card_rows(spark, tables_dir))


WITH_PARTITION_DATE_SQL = f"SELECT *, {q.partition_columns('snapshot_date')} FROM card_rows"


def filter_max_id(spark: SparkSession, tables_dir: str, bound: int | None = 1000) -> DataFrame:
    """Every landed row whose id, read as a decimal number, is at most the bound."""
    return max_id(card_rows(spark, tables_dir), "id", bound)


FILTER_MAX_ID_SQL = f"SELECT * FROM card_rows WHERE {q.at_most('id', 1000)}"


def cleanse_snapshot(spark: SparkSession, tables_dir: str, date=EXAMPLE_RUN_DATE) -> DataFrame:
    """Typed, cleaned catalog rows of one date's latest landing."""
    return cleansed_rows(spark, tables_dir, date)


CLEANSE_SNAPSHOT_SQL = q.cleansed(q.landing_of(EXAMPLE_RUN_DATE))


def to_relational(spark: SparkSession, tables_dir: str, date=EXAMPLE_RUN_DATE) -> DataFrame:
    """Cleansed rows of a date in the serving table's column types."""
    return relational(cleansed_rows(spark, tables_dir, date))


TO_RELATIONAL_SQL = f"SELECT {q.relational_columns('c')} FROM ({CLEANSE_SNAPSHOT_SQL}) c"


def serving_export_rows(spark: SparkSession, tables_dir: str, date=EXAMPLE_RUN_DATE) -> DataFrame:
    """The rows a day's export sends to the serving table, in relational types."""
    return relational(export_rows(cleansed_rows(spark, tables_dir, date)))


SERVING_EXPORT_ROWS_SQL = (
    f"SELECT {q.relational_columns('c')} FROM ({CLEANSE_SNAPSHOT_SQL}) c WHERE {q.at_most('c.id', 1000)}"
)
