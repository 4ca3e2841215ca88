"""The serving layer's lookups and searches as DataFrame queries.

Lookups return every match (no key is unique). Searches are literal,
case-insensitive and accent-sensitive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.text import contains_ignoring_case
from cardledger.operators.ordering import page_of


def find_by_id(df: DataFrame, value: str) -> DataFrame:
    """Rows whose id equals ``value`` as text (case-sensitive, untrimmed)."""
    return df.where(F.col("id") == F.lit(value))


def find_by_multiverse_id(df: DataFrame, value: str) -> DataFrame:
    """Rows whose multiverseId equals ``value`` as text; NULL never matches."""
    return df.where(F.col("multiverseId") == F.lit(value))


def search_name(df: DataFrame, needle: str) -> DataFrame:
    """Rows whose name contains ``needle``, ignoring case."""
    return df.where(contains_ignoring_case("name", needle))


def search_artist(df: DataFrame, needle: str) -> DataFrame:
    """Rows whose artist contains ``needle``, ignoring case."""
    return df.where(contains_ignoring_case("artist", needle))


def list_page(df: DataFrame, page: int | None = None, page_size: int = 100) -> DataFrame:
    """All catalog rows, or one numbered page of them in the stable order."""
    return page_of(df, page, page_size)


def search_name_paged(df: DataFrame, needle: str, page: int = 1, page_size: int = 100) -> DataFrame:
    """One page of :func:`search_name` in the stable order."""
    return page_of(search_name(df, needle), page, page_size)


def search_artist_paged(df: DataFrame, needle: str, page: int = 1, page_size: int = 100) -> DataFrame:
    """One page of :func:`search_artist` in the stable order."""
    return page_of(search_artist(df, needle), page, page_size)
