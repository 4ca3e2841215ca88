"""Run-date expressions and dated storage paths."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value: dt.date | str) -> dt.date:
    """A run date from a date or ``YYYY-MM-DD`` text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_parts(date_col: Column) -> list[Column]:
    """Integer year, month and day of a date column, named as partition columns."""
    return [
        F.year(date_col).cast("int").alias("partition_year"),
        F.month(date_col).cast("int").alias("partition_month"),
        F.dayofmonth(date_col).cast("int").alias("partition_day"),
    ]


def dated_path(root: str, date: dt.date | str) -> str:
    """``root/YYYY/MM/DD`` with zero-padded month and day."""
    d = as_date(date)
    return f"{root.rstrip('/')}/{d.year:04d}/{d.month:02d}/{d.day:02d}"


def partition_path(root: str, date: dt.date | str) -> str:
    """Hive-style partition directory of a run date under a table root."""
    d = as_date(date)
    return (
        f"{root.rstrip('/')}/partition_year={d.year}/partition_month={d.month}"
        f"/partition_day={d.day}"
    )


def by_day(values: dict[dt.date, object], date_col: Column, data_type: str) -> Column:
    """The value given for a row's date, NULL for other dates.

    The values lie in an array by day, so a row costs one access, however many dates there are.
    Dates more than a century apart, such as a mistyped year, go into a map instead.
    """
    if not values:
        return F.lit(None).cast(data_type)
    first = min(values)
    if (max(values) - first).days > 36_525:
        pairs = [F.lit(x) for pair in values.items() for x in pair]
        return F.try_element_at(F.create_map(*pairs), date_col).cast(data_type)
    days = [values.get(first + dt.timedelta(days=i)) for i in range((max(values) - first).days + 1)]
    return F.get(F.array(*map(F.lit, days)).cast(f"array<{data_type}>"), F.datediff(date_col, F.lit(first)))
