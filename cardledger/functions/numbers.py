"""Lenient reading of number-like text.

The export stores numbers as text with junk mixed in (``n/a``, empty cells,
``3.0`` in integer columns). These expressions read such text the way the
catalog needs it without ever raising, whatever the session's ANSI setting.
They are built from SQL text, one JVM call per column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``$`` would also match before a final line break; ``\z`` matches at the end only.
# Decimal number text: an optional sign, digits, and an optional fraction.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Integer text: an optional sign and digits.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
# Page and page-size text accepted by the list route: ASCII digits, not all zeros.
POSITIVE_DIGITS = r"^[0-9]*[1-9][0-9]*\z"

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1


def _ref(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _lit(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\") + "'"


def is_decimal_text_sql(c: str) -> str:
    return f"coalesce({c} RLIKE {_lit(DECIMAL_TEXT)}, false)"


def truncate_to_long_sql(c: str) -> str:
    return (
        f"(CASE WHEN {is_decimal_text_sql(c)} THEN "
        f"try_cast(regexp_extract({c}, {_lit('^([+-]?[0-9]+)')}, 1) AS BIGINT) END)"
    )


def decimal_sort_key_sql(c: str) -> str:
    return f"(CASE WHEN {is_decimal_text_sql(c)} THEN try_cast({c} AS DOUBLE) END)"


def is_decimal_text(name: str) -> Column:
    """True when the text is a decimal number; false for NULL and junk."""
    return F.expr(is_decimal_text_sql(_ref(name)))


def truncate_to_long(name: str) -> Column:
    """Decimal text truncated toward zero as bigint; NULL for anything else.

    ``3.9`` gives 3 and ``-1.5`` gives -1. Values beyond 64 bits give NULL.
    """
    return F.expr(truncate_to_long_sql(_ref(name)))


def decimal_text_at_most(name: str, bound: int) -> Column:
    """True when the text is a decimal number no greater than an integer bound.

    Exact: the integer part is compared as a decimal and a non-zero fraction
    only matters when the integer part equals the bound.
    """
    if int(bound) != bound:
        raise ValueError(f"bound must be an integer, got {bound!r}")
    c = _ref(name)
    b = int(bound)
    whole = f"try_cast(regexp_extract({c}, {_lit('^([+-]?[0-9]+)')}, 1) AS DECIMAL(38,0))"
    negative = f"startswith({c}, '-')"
    fraction = f"({c} RLIKE {_lit(r'[.][0-9]*[1-9]')})"
    return F.expr(
        f"""({is_decimal_text_sql(c)} AND coalesce(CASE
            WHEN {whole} IS NULL THEN {negative}
            WHEN {whole} < {b} THEN true
            WHEN {whole} = {b} THEN {negative} OR NOT {fraction}
            ELSE false END, false))"""
    )


def decimal_sort_key(name: str) -> Column:
    """Numeric value of decimal text as double for ordering; NULL otherwise."""
    return F.expr(decimal_sort_key_sql(_ref(name)))


def narrow_to_int(name: str) -> Column:
    """bigint to int, failing the job for a value outside the 32-bit range."""
    c = _ref(name)
    message = f"concat('value of {name} outside the 32-bit range: ', CAST({c} AS STRING))"
    return F.expr(
        f"CAST(CASE WHEN {c} < {INT32_MIN} OR {c} > {INT32_MAX} THEN raise_error({message}) ELSE {c} END AS INT)"
    )


def valid_positive_digits(name: str) -> Column:
    """True for NULL or plain ASCII digits with value at least 1."""
    c = _ref(name)
    return F.expr(f"({c} IS NULL OR coalesce({c} RLIKE {_lit(POSITIVE_DIGITS)}, false))")
