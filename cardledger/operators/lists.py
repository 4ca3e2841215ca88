"""List-cell operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.lists import parse_list
from cardledger.spec import LIST_COLUMNS


def parse_lists(df: DataFrame, columns=LIST_COLUMNS, sep: str | None = ",") -> DataFrame:
    """Turn list cells in any export form into ``array<string>`` columns.

    See :func:`cardledger.functions.lists.parse_list` for the forms.
    """
    targets = set(columns)
    missing = targets - set(df.columns)
    if missing:
        raise ValueError(f"input lacks columns: {', '.join(sorted(missing))}")
    return df.select(
        *[parse_list(c, sep).alias(c) if c in targets else F.col(f"`{c}`") for c in df.columns]
    )
