"""Row filters of the export."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardledger.functions.numbers import decimal_text_at_most

# The serving table only takes ids up to this value.
EXPORT_MAX_ID = 1000


def filter_max_id(df: DataFrame, column: str = "id", bound: int | None = EXPORT_MAX_ID) -> DataFrame:
    """Keep rows whose text ``column`` read as a decimal number is at most
    ``bound``; a predicate, not a row limit.

    ``9`` is kept (numeric, not text, comparison), ``00123`` counts as 123,
    ids that are not numbers are dropped. ``bound=None`` keeps every row.
    """
    if bound is None:
        return df
    return df.where(decimal_text_at_most(column, bound))


def export_rows(df: DataFrame, bound: int | None = EXPORT_MAX_ID) -> DataFrame:
    """The rows the daily export sends to the serving table."""
    return filter_max_id(df, "id", bound)
