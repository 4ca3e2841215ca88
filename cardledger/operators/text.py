"""Text cleaning operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.text import flatten_line_feeds, strip_list_escapes
from cardledger.spec import LIST_COLUMNS, TEXT_COLUMNS


def _replace(df: DataFrame, columns, fn) -> DataFrame:
    targets = set(columns)
    missing = targets - set(df.columns)
    if missing:
        raise ValueError(f"input lacks columns: {', '.join(sorted(missing))}")
    return df.select(
        *[fn(c).alias(c) if c in targets else F.col(f"`{c}`") for c in df.columns]
    )


def flatten_newlines(df: DataFrame, columns=TEXT_COLUMNS, null_as: str | None = None) -> DataFrame:
    """In ``columns`` replace each line feed with one space.

    Runs are not collapsed and carriage returns stay. NULL stays NULL unless
    ``null_as`` gives a text for it. Idempotent.
    """
    return _replace(df, columns, lambda c: flatten_line_feeds(c, null_as))


def unescape_list_text(df: DataFrame, columns=LIST_COLUMNS) -> DataFrame:
    """In ``columns`` strip every backslash from doubly-encoded list cells.

    A value starting with ``"[\\"`` and ending with ``\\"]"`` loses all its
    backslashes and keeps its outer quotes; anything else passes unchanged.
    Idempotent. This is the legacy cleansing step; :func:`parse_lists` decodes
    lists without it.
    """
    return _replace(df, columns, strip_list_escapes)
