"""Data-quality reports over landed rows: cells the typed load cannot read.

Each report unpivots the columns it checks into (column_name, cell) rows,
filters the bad cells and removes repeats with a keyed distinct, whose
map-side partial aggregation collapses copies before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.lists import is_malformed_list
from cardledger.functions.numbers import INT32_MAX, INT32_MIN, is_decimal_text
from cardledger.spec import INTEGER_COLUMNS, LIST_COLUMNS, SNAPSHOT_DATE


def _cells(df: DataFrame, columns, value: str) -> DataFrame:
    return df.unpivot(
        [SNAPSHOT_DATE, "uuid"], list(columns), variableColumnName="column_name", valueColumnName=value
    )


def numeric_cast_failures(df: DataFrame, columns=INTEGER_COLUMNS) -> DataFrame:
    """Non-NULL number cells that are not decimal text (``n/a``, empty text).

    One row per snapshot_date, uuid and column, with the exact cell.
    """
    cells = _cells(df.select(SNAPSHOT_DATE, "uuid", *columns), columns, "cell")
    return cells.where(F.col("cell").isNotNull() & ~is_decimal_text("cell")).dropDuplicates(
        [SNAPSHOT_DATE, "uuid", "column_name"]
    )


def malformed_list_cells(df: DataFrame, columns=LIST_COLUMNS) -> DataFrame:
    """List cells that start like JSON but decode neither as a JSON array nor
    as a doubly-encoded one. One row per snapshot_date, uuid and column."""
    cells = _cells(df.select(SNAPSHOT_DATE, "uuid", *columns), columns, "cell")
    return cells.where(is_malformed_list("cell")).dropDuplicates([SNAPSHOT_DATE, "uuid", "column_name"])


def non_numeric_ids(df: DataFrame) -> DataFrame:
    """Rows whose id cannot be read as a decimal number: snapshot_date, uuid, id."""
    return (
        df.where(~is_decimal_text("id"))
        .select(SNAPSHOT_DATE, "uuid", "id")
        .dropDuplicates([SNAPSHOT_DATE, "uuid"])
    )


def int_overflows(df: DataFrame, columns=INTEGER_COLUMNS) -> DataFrame:
    """bigint values of typed rows outside the 32-bit range the serving table
    takes. One row per snapshot_date, uuid and column, with the value."""
    cells = _cells(df.select(SNAPSHOT_DATE, "uuid", *columns), columns, "value")
    out_of_range = (F.col("value") < INT32_MIN) | (F.col("value") > INT32_MAX)
    return cells.where(out_of_range).dropDuplicates([SNAPSHOT_DATE, "uuid", "column_name"])


def orphan_set_codes(cards: DataFrame, sets: DataFrame) -> DataFrame:
    """Set codes on card rows that equal no set code exactly.

    Rows are aggregated per code first (partial aggregation absorbs a hot
    code), so the anti-join sees one row per distinct code.
    """
    per_code = cards.groupBy(F.col("setCode").alias("set_code")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("uuid").alias("n_printings")
    )
    known = sets.select(F.col("code").alias("set_code"))
    return per_code.join(known, "set_code", "left_anti")
