"""List cells: the export's text forms of a list, and their JSON text.

A list cell arrives in one of these forms:

* doubly-encoded JSON, a JSON string holding a JSON array: ``"[\\"a\\",\\"b\\"]"``
* a JSON array: ``["a","b"]``
* a JSON array wrapped in quotes, as the legacy cleansing step leaves the
  doubly-encoded form: ``"["a","b"]"``
* comma-separated text: ``a, b``
* NULL or empty, meaning no elements.

Decoding is Spark's JSON parser in strict mode, so it stays in the JVM. The
expressions are built from SQL text, one JVM call per column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Strict JSON: Spark otherwise accepts single-quoted strings.
_STRICT = "map('allowSingleQuotes', 'false')"


def _ref(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _json_array_sql(text: str) -> str:
    # JSON allows these characters after the array.
    trimmed = f"trim(TRAILING ' \\t\\n\\r' FROM {text})"
    return f"(CASE WHEN endswith({trimmed}, ']') THEN from_json({text}, 'array<string>', {_STRICT}) END)"


def _doubly_encoded_sql(c: str) -> str:
    wrapped = f"from_json(concat('[', {c}, ']'), 'array<string>', {_STRICT})"
    inner = f"(CASE WHEN size({wrapped}) = 1 THEN {wrapped}[0] END)"
    return _json_array_sql(inner)


def _quoted_json_array_sql(c: str) -> str:
    body = f"substring({c}, 2, length({c}) - 2)"
    return f"(CASE WHEN endswith({c}, '\"') AND length({c}) >= 2 THEN {_json_array_sql(body)} END)"


# JSON string content with no escapes, quotes or control characters.
_PLAIN = '[^"\\\\\\x00-\\x1f]*'
# A JSON array of such strings, without whitespace: ["a","b"].
SIMPLE_JSON_ARRAY = '^\\[("PLAIN"(,"PLAIN")*)?\\]\\z'.replace("PLAIN", _PLAIN)
# The same array doubly encoded as a JSON string: "[\"a\",\"b\"]".
SIMPLE_ESCAPED_ARRAY = '^"\\[(\\\\"PLAIN\\\\"(,\\\\"PLAIN\\\\")*)?\\]"\\z'.replace("PLAIN", _PLAIN)


def _sql_regex(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _plain_split_sql(c: str, sep: str) -> str:
    """Split on ``sep`` with spaces around each element dropped.

    Trimming the cell and the spaces around every separator equals trimming
    every element. Spaces are folded with a cached pattern and the split is
    on one literal character, so no pattern is compiled per row.
    """
    if len(sep) == 1 and sep not in "\\^$.|?*+()[]{} ":
        around = _sql_regex(" *" + _regex_literal(sep) + " *")
        return f"split(regexp_replace(trim({c}), {around}, {_sql_regex(sep)}), {_sql_regex(sep)})"
    return f"split(trim({c}), {_sql_regex(' *' + _regex_literal(sep) + ' *')})"


def parse_list_fast_sql(c: str, sep: str | None = ",") -> str:
    """The forms that need no JSON parser; NULL for the rest.

    NULL, empty and empty-array cells give ``[]``; arrays of plain strings
    (no escapes, quotes or control characters, no whitespace between tokens)
    are split directly, on the quote character that cannot occur inside
    their elements; text that does not look like JSON is split on ``sep``
    with spaces around each element dropped.
    """
    plain = f"array({c})" if sep is None else _plain_split_sql(c, sep)
    escaped_comma = _sql_regex(chr(92) + '",' + chr(92) + '"')
    return f"""(CASE
        WHEN {c} IS NULL OR {c} = '' OR {c} = '[]' OR {c} = '"[]"' THEN CAST(array() AS array<string>)
        WHEN {c} RLIKE {_sql_regex(SIMPLE_JSON_ARRAY)}
            THEN split(replace(substring({c}, 3, length({c}) - 4), '","', '"'), '"')
        WHEN {c} RLIKE {_sql_regex(SIMPLE_ESCAPED_ARRAY)}
            THEN split(replace(substring({c}, 5, length({c}) - 8), {escaped_comma}, '"'), '"')
        WHEN NOT (startswith({c}, '[') OR startswith({c}, '"[')) THEN {plain}
    END)"""


def parse_list_json_sql(c: str) -> str:
    """The JSON-looking forms the fast path leaves, through the strict JSON parser.

    A cell that does not decode gives one element, the whole cell.
    """
    return f"""(CASE
        WHEN startswith({c}, '[') THEN coalesce({_json_array_sql(c)}, array({c}))
        ELSE coalesce({_doubly_encoded_sql(c)}, {_quoted_json_array_sql(c)}, array({c}))
    END)"""


def parse_list_sql(c: str, sep: str | None = ",") -> str:
    """SQL of :func:`parse_list` over the column reference ``c``."""
    return f"coalesce({parse_list_fast_sql(c, sep)}, {parse_list_json_sql(c)})"


def parse_list(name: str, sep: str | None = ",") -> Column:
    """A list cell in any export form as ``array<string>``; never NULL.

    NULL or empty gives ``[]``. JSON forms give their decoded elements. A
    cell that starts like JSON but does not decode gives one element, the
    whole cell. Other text is split on ``sep`` with each element trimmed of
    spaces; ``sep=None`` keeps the cell whole.
    """
    return F.expr(parse_list_sql(_ref(name), sep))


def is_malformed_list(name: str) -> Column:
    """True for a cell that starts like JSON (``[`` or ``"[``) yet is neither
    a JSON array nor a doubly-encoded JSON array."""
    c = _ref(name)
    return F.expr(
        f"""coalesce(CASE
            WHEN startswith({c}, '[') THEN {_json_array_sql(c)} IS NULL
            WHEN startswith({c}, '"[') THEN {_doubly_encoded_sql(c)} IS NULL
            ELSE false END, false)"""
    )


def list_to_json(name: str) -> Column:
    """Compact JSON array text of an array: ``["a","b"]``, ``[]`` when empty."""
    return F.to_json(F.col(_ref(name)))


def json_to_list(name: str) -> Column:
    """Inverse of :func:`list_to_json`."""
    return F.from_json(F.col(_ref(name)), "array<string>")


def _regex_literal(sep: str) -> str:
    special = set(r"\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in sep)
