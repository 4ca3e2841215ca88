"""Text cleaning and matching expressions, built from SQL text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _ref(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _str(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def flatten_line_feeds_sql(c: str, null_as: str | None = None) -> str:
    out = f"translate({c}, char(10), ' ')"
    if null_as is not None:
        out = f"coalesce({out}, {_str(null_as)})"
    return out


def strip_list_escapes_sql(c: str) -> str:
    # The doubly-encoded form starts with "[\" and ends with \"]".
    prefix = _str('"[\\"')
    suffix = _str('\\"]"')
    return f"(CASE WHEN startswith({c}, {prefix}) AND endswith({c}, {suffix}) THEN replace({c}, char(92), '') ELSE {c} END)"


def flatten_line_feeds(name: str, null_as: str | None = None) -> Column:
    """Each line feed becomes one space; runs are kept and carriage returns stay."""
    return F.expr(flatten_line_feeds_sql(_ref(name), null_as))


def strip_list_escapes(name: str) -> Column:
    """Drop every backslash from a doubly-encoded list cell, keeping its outer
    quotes; every other value passes unchanged."""
    return F.expr(strip_list_escapes_sql(_ref(name)))


def contains_ignoring_case(name: str, needle: str) -> Column:
    """Literal, case-insensitive substring match; NULL never matches.

    Both sides are lower-cased; ``%`` and ``_`` are plain characters.
    """
    return F.expr(f"coalesce(contains(lower({_ref(name)}), lower({_str(needle)})), false)")
