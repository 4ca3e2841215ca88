"""Cleansing: landed raw rows into typed catalog rows.

Keep the declared columns by name, flatten line feeds in the free-text
columns, turn list cells into arrays, read integer costs, and add the run
date's partition columns. All of it is one projection: landing-to-curated
is a single stage with no shuffle, and the plan is analysed once. (A split
into a code-generated projection plus one for the JSON parser was measured
slower: the extra materialised row costs more than code generation saves.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.functions.dates import as_date, date_parts
from cardledger.functions.lists import parse_list
from cardledger.functions.numbers import truncate_to_long
from cardledger.functions.text import flatten_line_feeds
from cardledger.spec import CARD_SPEC, SNAPSHOT_DATE, DatasetSpec


def _typed_columns(df: DataFrame, spec: DatasetSpec) -> list[Column]:
    """Kept columns in declared order, cleaned and typed except list cells,
    which stay raw. Fails naming a missing column."""
    present = set(df.columns)
    missing = [c for c in spec.columns if c not in present]
    if missing:
        raise ValueError(f"input lacks kept columns: {', '.join(missing)}")
    out = []
    for name in spec.columns:
        if name in spec.integer_columns:
            out.append(truncate_to_long(name).alias(name))
        elif name in spec.text_columns:
            out.append(flatten_line_feeds(name).alias(name))
        else:
            out.append(F.col(f"`{name}`"))
    return out


def cleaned_columns(df: DataFrame, spec: DatasetSpec = CARD_SPEC) -> list[Column]:
    """Expressions of the kept columns, cleaned and typed, in declared order.

    Fails naming any kept column the input lacks.
    """
    typed = _typed_columns(df, spec)
    return [parse_list(c).alias(c) if c in spec.list_columns else e for c, e in zip(spec.columns, typed)]


def cleanse_with(df: DataFrame, spec: DatasetSpec = CARD_SPEC, leading=(), trailing=()) -> DataFrame:
    """Cleansed kept columns between extra ``leading`` and ``trailing`` columns."""
    return df.select(*leading, *cleaned_columns(df, spec), *trailing)


def cleanse_snapshot(df: DataFrame, date, spec: DatasetSpec = CARD_SPEC) -> DataFrame:
    """Typed catalog rows of one run date from that date's landed raw rows.

    One output row per input row (repeats stay); the kept columns in
    declared order followed by the date's partition columns.
    """
    return cleanse_with(df, spec, trailing=date_parts(F.lit(as_date(date))))


def cleanse_dated_rows(df: DataFrame, spec: DatasetSpec = CARD_SPEC, keep_keys: bool = False) -> DataFrame:
    """Cleanse rows of many dates at once, partition columns from each row's
    ``snapshot_date``. With ``keep_keys`` the snapshot date and the row key
    (``uuid``) are kept in front, for grouping and joins."""
    keys = [F.col(SNAPSHOT_DATE), F.col(spec.key_column)] if keep_keys else []
    return cleanse_with(df, spec, keys, date_parts(F.col(SNAPSHOT_DATE)))
