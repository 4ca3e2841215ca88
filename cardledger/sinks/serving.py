"""The relational serving table.

The serving layer reads a flat, 28-column table of relational types. The
production target is a relational database reached over JDBC; a Parquet
directory with the same behaviour serves setups without one. Both refuse an
empty refresh, which would wipe the table, and are emptied only after the
caller has written and registered the curated data.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardledger.workspace import list_subdirectories, path_exists, scratch_dir


class EmptyExportError(RuntimeError):
    """A refresh would have emptied the serving table."""


@dataclass(frozen=True)
class JdbcTarget:
    url: str
    table: str
    options: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class ParquetTarget:
    path: str


def ensure_jdbc_table(df: DataFrame, url: str, table: str, options: dict[str, str] | None = None) -> None:
    """Create the serving table with ``df``'s columns if it is absent.

    An existing table keeps its definition and rows (save mode ``ignore``).
    """
    df.limit(0).write.mode("ignore").format("jdbc").options(url=url, dbtable=table, **(options or {})).save()


def refresh_jdbc_table(
    df: DataFrame,
    url: str,
    table: str,
    options: dict[str, str] | None = None,
    allow_empty: bool = False,
    batch_size: int = 10_000,
    partitions: int | None = None,
) -> None:
    """Empty the serving table and load ``df`` into it, in batches from executors.

    The table is truncated, not dropped, so its definition stays. The rows are
    written to shared storage first: a value that fails to convert then fails
    before the table is touched. An empty ``df`` is refused unless
    ``allow_empty``. ``partitions`` caps the number of concurrent connections.
    """
    staged = scratch_dir(df.sparkSession, "serving-load")
    df.write.parquet(staged)
    df = df.sparkSession.read.schema(df.schema).parquet(staged)
    if not allow_empty and df.isEmpty():
        raise EmptyExportError(f"refusing to replace {table} with an empty export")
    opts = {"truncate": "true", "batchsize": str(batch_size), **(options or {})}
    if partitions is not None:
        opts["numPartitions"] = str(partitions)
    df.write.mode("overwrite").format("jdbc").options(url=url, dbtable=table, **opts).save()


_VERSION = "version="


def _complete_versions(spark: SparkSession, target: ParquetTarget) -> list[str]:
    root = target.path.rstrip("/")
    names = [d for d in list_subdirectories(spark, root) if d.startswith(_VERSION)]
    return [f"{root}/{d}" for d in sorted(names) if path_exists(spark, f"{root}/{d}/_SUCCESS")]


def ensure_serving_table(spark: SparkSession, target: ParquetTarget, schema: T.StructType) -> None:
    """Create an empty Parquet serving table if none exists at the path."""
    if not _complete_versions(spark, target):
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{target.path.rstrip('/')}/{_VERSION}000000")


def refresh_serving_table(df: DataFrame, target: ParquetTarget | JdbcTarget, allow_empty: bool = False) -> None:
    """Replace the serving table's rows with ``df``, refusing an empty load.

    The Parquet table is versioned: the rows go to the next version folder
    and readers take the newest complete one, so a refresh that fails part
    way leaves the previous rows served.
    """
    if isinstance(target, JdbcTarget):
        refresh_jdbc_table(df, target.url, target.table, target.options, allow_empty)
        return
    if not allow_empty and df.isEmpty():
        raise EmptyExportError(f"refusing to replace {target.path} with an empty export")
    versions = _complete_versions(df.sparkSession, target)
    number = int(versions[-1].rsplit(_VERSION, 1)[1]) + 1 if versions else 0
    df.write.mode("overwrite").parquet(f"{target.path.rstrip('/')}/{_VERSION}{number:06d}")


def read_serving_table(spark: SparkSession, target: ParquetTarget | JdbcTarget) -> DataFrame:
    """The serving table's current rows."""
    if isinstance(target, JdbcTarget):
        return spark.read.format("jdbc").options(url=target.url, dbtable=target.table, **target.options).load()
    versions = _complete_versions(spark, target)
    if not versions:
        raise FileNotFoundError(f"no serving table at {target.path}")
    return spark.read.parquet(versions[-1])
