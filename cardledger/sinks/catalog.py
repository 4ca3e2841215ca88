"""The date-partitioned catalog table in Spark's catalog.

The table is external: its location points at curated files, dropping it
never deletes them, and each run date's partition is attached to the
directory its curated rows were written to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.functions.dates import as_date
from cardledger.functions.lists import json_to_list
from cardledger.spec import CARD_SPEC, LIST_COLUMNS, PARTITION_COLUMNS


def _q(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def _s(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def register_table(
    spark: SparkSession,
    name: str,
    schema: T.StructType,
    location: str,
    fmt: str = "parquet",
    partition_columns=PARTITION_COLUMNS,
    comment: str = CARD_SPEC.table_comment,
    replace: bool = False,
    options: dict[str, str] | None = None,
) -> None:
    """Create the external catalog table over ``location`` if it is absent.

    ``schema`` lists the data columns; the integer partition columns follow.
    With ``replace`` an existing table is dropped first; its files stay.
    """
    if replace:
        spark.sql(f"DROP TABLE IF EXISTS {_q(name)}")
    cols = [f"{_q(f.name)} {f.dataType.simpleString()}" for f in schema.fields if f.name not in partition_columns]
    cols += [f"{_q(p)} int" for p in partition_columns]
    opts = ""
    if options:
        opts = " OPTIONS (" + ", ".join(f"{_s(k)} = {_s(v)}" for k, v in options.items()) + ")"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_q(name)} ({', '.join(cols)}) USING {fmt}{opts} "
        f"PARTITIONED BY ({', '.join(_q(p) for p in partition_columns)}) "
        f"COMMENT {_s(comment)} LOCATION {_s(location)}"
    )


def _spec(date) -> str:
    d = as_date(date)
    return f"partition_year = {d.year}, partition_month = {d.month}, partition_day = {d.day}"


def attach_partitions(spark: SparkSession, name: str, locations: dict) -> None:
    """Point each run date's partition at its location without moving files.

    Safe to repeat; a partition attached elsewhere is re-pointed. New partitions are added
    in one statement, however many they are.
    """
    if not locations:
        return
    known = {r[0] for r in spark.sql(f"SHOW PARTITIONS {_q(name)}").collect()}
    path = {d: "/".join(part.replace(" ", "") for part in _spec(d).split(",")) for d in locations}
    new = [f"PARTITION ({_spec(d)}) LOCATION {_s(where)}" for d, where in locations.items() if path[d] not in known]
    if new:
        spark.sql(f"ALTER TABLE {_q(name)} ADD IF NOT EXISTS {' '.join(new)}")
    for d, where in locations.items():
        if path[d] in known:
            spark.sql(f"ALTER TABLE {_q(name)} PARTITION ({_spec(d)}) SET LOCATION {_s(where)}")
    spark.sql(f"REFRESH TABLE {_q(name)}")


def attach_partition(spark: SparkSession, name: str, date, location: str) -> None:
    """Point the run date's partition at ``location``; see :func:`attach_partitions`."""
    attach_partitions(spark, name, {date: location})


def read_catalog(spark: SparkSession, name: str, list_columns=LIST_COLUMNS) -> DataFrame:
    """The table's rows, with lists as arrays also where its files hold them as JSON text."""
    rows = spark.table(name)
    as_text = {f.name for f in rows.schema.fields if f.name in list_columns and isinstance(f.dataType, T.StringType)}
    return rows.select(*[json_to_list(c).alias(c) if c in as_text else F.col(f"`{c}`") for c in rows.columns])


def read_catalog_date(spark: SparkSession, name: str, date) -> DataFrame:
    """Rows of one date's partition; the filter prunes every other partition."""
    d = as_date(date)
    return read_catalog(spark, name).where(
        (F.col("partition_year") == d.year) & (F.col("partition_month") == d.month) & (F.col("partition_day") == d.day)
    )


def table_columns(spark: SparkSession, name: str) -> DataFrame:
    """The table's columns in order: col_name, data_type, is_partition."""
    cols = spark.catalog.listColumns(name)
    rows = [(c.name, c.dataType, bool(c.isPartition)) for c in cols]
    return spark.createDataFrame(rows, "col_name string, data_type string, is_partition boolean")


def table_comment(spark: SparkSession, name: str) -> str | None:
    return spark.catalog.getTable(name).description
