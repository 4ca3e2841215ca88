"""Shared fragments of the DuckDB reference SQL.

The fragments restate, in DuckDB's dialect, what the catalog's cleaning
rules compute, so that reference queries can be written against the raw
tables.
"""

from __future__ import annotations

from cardledger.spec import CATALOG_COLUMNS, EXPORT_COLUMNS, LIST_COLUMNS

# Rows of every date's latest landing.
LATEST_LANDINGS = """
    SELECT * FROM card_rows c
    WHERE c.landed_at = (SELECT max(m.landed_at) FROM card_rows m WHERE m.snapshot_date = c.snapshot_date)
"""

# Rows of the latest landing of the greatest snapshot date.
CURRENT_LANDING = f"""
    SELECT * FROM ({LATEST_LANDINGS}) l
    WHERE l.snapshot_date = (SELECT max(snapshot_date) FROM card_rows)
"""



def landing_of(date: str) -> str:
    """Rows of the latest landing of one date."""
    return f"SELECT * FROM ({LATEST_LANDINGS}) l WHERE l.snapshot_date = DATE '{date}'"


DECIMAL_TEXT_SQL = r"regexp_full_match({c}, '[+-]?[0-9]+(\.[0-9]+)?')"


def is_decimal(c: str) -> str:
    return "coalesce(" + DECIMAL_TEXT_SQL.format(c=c) + ", false)"


def truncate_to_long(c: str) -> str:
    return (
        f"CASE WHEN {is_decimal(c)} THEN "
        f"TRY_CAST(regexp_extract({c}, '^([+-]?[0-9]+)', 1) AS BIGINT) END"
    )


def at_most(c: str, bound: int) -> str:
    return f"({is_decimal(c)} AND coalesce(TRY_CAST({c} AS DOUBLE) <= {bound}, false))"


def _json_array(e: str) -> str:
    return f"(CASE WHEN json_valid({e}) THEN json_type({e}) = 'ARRAY' AND rtrim({e}) LIKE '%]' ELSE false END)"


def parse_list(c: str) -> str:
    inner = f"json_extract_string({c}, '$')"
    body = f"substr({c}, 2, length({c}) - 2)"
    return f"""(CASE
        WHEN {c} IS NULL OR {c} = '' THEN []::VARCHAR[]
        WHEN starts_with({c}, '[') THEN
            CASE WHEN {_json_array(c)} THEN json_transform({c}, '["VARCHAR"]') ELSE [{c}] END
        WHEN starts_with({c}, '"[') THEN
            CASE WHEN json_valid({c}) AND json_type({c}) = 'VARCHAR' AND {_json_array(inner)}
                   THEN json_transform({inner}, '["VARCHAR"]')
                 WHEN ends_with({c}, '"') AND length({c}) >= 2 AND {_json_array(body)}
                   THEN json_transform({body}, '["VARCHAR"]')
                 ELSE [{c}] END
        ELSE list_transform(string_split({c}, ','), lambda x: trim(x, ' '))
    END)"""


def is_malformed_list(c: str) -> str:
    inner = f"json_extract_string({c}, '$')"
    return f"""(CASE
        WHEN starts_with({c}, '[') THEN NOT {_json_array(c)}
        WHEN starts_with({c}, '"[') THEN NOT coalesce(CASE WHEN json_valid({c}) AND json_type({c}) = 'VARCHAR' THEN {_json_array(inner)} END, false)
        ELSE false END)"""


def cleaned_columns(alias: str = "r") -> str:
    """The 25 catalog columns of raw rows ``alias``, cleaned and typed."""
    out = []
    for name in CATALOG_COLUMNS:
        ref = f'{alias}."{name}"'
        if name in LIST_COLUMNS:
            out.append(f'{parse_list(ref)} AS "{name}"')
        elif name in ("convertedManaCost", "edhrecRank"):
            out.append(f'{truncate_to_long(ref)} AS "{name}"')
        elif name in ("flavorText", "text"):
            out.append(f"replace({ref}, chr(10), ' ') AS \"{name}\"")
        else:
            out.append(f'{ref} AS "{name}"')
    return ",\n        ".join(out)


def partition_columns(date_expr: str) -> str:
    return (
        f"CAST(year({date_expr}) AS INTEGER) AS partition_year, "
        f"CAST(month({date_expr}) AS INTEGER) AS partition_month, "
        f"CAST(day({date_expr}) AS INTEGER) AS partition_day"
    )


def cleansed(source: str, alias: str = "r") -> str:
    """Cleansed rows (25 columns and partition columns) of a raw-row source."""
    return f"SELECT {cleaned_columns(alias)}, {partition_columns(alias + '.snapshot_date')} FROM ({source}) {alias}"


def relational_columns(alias: str = "c") -> str:
    out = []
    for name in CATALOG_COLUMNS:
        ref = f'{alias}."{name}"'
        if name in LIST_COLUMNS:
            out.append(f'CAST(to_json({ref}) AS VARCHAR) AS "{name}"')
        elif name in ("convertedManaCost", "edhrecRank"):
            out.append(f'CAST({ref} AS INTEGER) AS "{name}"')
        else:
            out.append(f"{ref}")
    out += [f"{alias}.partition_year", f"{alias}.partition_month", f"{alias}.partition_day"]
    return ", ".join(out)


def export_columns(alias: str = "r") -> str:
    return ", ".join(f'{alias}."{c}"' for c in EXPORT_COLUMNS)


def quoted(names) -> str:
    return ", ".join(f'"{n}"' for n in names)
