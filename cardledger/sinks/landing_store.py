"""Storage of raw landings that frees the space of replaced ones.

Each landing has a folder of its own. A landing is superseded once its date has one that
landed later. Cleanups remove superseded landings, but never under a running read: a read
leaves a mark in the store while it lasts, and a cleanup first withdraws the superseded
landings, so that new reads leave them out, and then removes those that no older read can
hold. What a cleanup leaves, because of a read or because it was stopped, the next one removes.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.spec import LANDED_AT, SNAPSHOT_DATE
from cardledger.workspace import create_file, list_names, remove_created

_FOLDER = "landing"


class LandingStore:
    """Landings under a new folder of ``parent``.

    Only the object that created the store adds and removes landings, and it removes nothing
    but what it wrote. Any session may read them with :func:`stored_landings`.
    """

    def __init__(self, spark: SparkSession, parent: str, schema: T.StructType) -> None:
        self.spark, self.schema = spark, schema
        self.root = f"{parent.rstrip('/')}/landings-{uuid.uuid4().hex[:12]}"
        self._held_by: dict[str, set[str]] = {}

    def add(self, rows: DataFrame) -> None:
        """Store landed rows, copies included. A landing that is stored again replaces itself."""
        # The digits of landed_at sort as the times do, and need no escaping in a path.
        landed = F.regexp_replace(F.col(LANDED_AT).cast("string"), "[^0-9]", "")
        named = rows.withColumn(_FOLDER, F.concat_ws("_", F.col(SNAPSHOT_DATE).cast("string"), landed))
        writer = named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(_FOLDER).parquet(f"{self.root}/rows")

    def reading(self):
        """The stored landings, kept until the ``with`` block ends; see :func:`stored_landings`."""
        return stored_landings(self.spark, self.root, self.schema)

    def remove_superseded(self) -> list[str]:
        """Remove superseded landings that no running read holds. Returns those that remain."""
        stored = list_names(self.spark, f"{self.root}/rows/{_FOLDER}=*")
        latest = {name.split("_")[0]: name for name in sorted(stored)}
        superseded = [name for name in stored if latest[name.split("_")[0]] != name]
        for name in superseded:
            create_file(self.spark, f"{self.root}/withdrawn/{name}")
        # Reads that begin from here on leave the withdrawn landings out, so they hold none.
        reads = set(list_names(self.spark, f"{self.root}/reads/*"))
        for name in superseded:
            self._held_by[name] = self._held_by.get(name, reads) & reads
            if not self._held_by[name]:
                remove_created(self.spark, f"{self.root}/rows/{name}")
        return [name for name in superseded if self._held_by[name]]


@contextmanager
def stored_landings(spark: SparkSession, root: str, schema: T.StructType) -> Iterator[DataFrame]:
    """All rows of the store that no cleanup has withdrawn, kept until the ``with`` block ends.

    Run every action on the rows within the block. A reader that is killed leaves its mark,
    and the landings it held stay stored.
    """
    mark = f"{root}/reads/{uuid.uuid4().hex}"
    create_file(spark, mark)
    try:
        withdrawn = set(list_names(spark, f"{root}/withdrawn/*"))
        names = [name for name in list_names(spark, f"{root}/rows/{_FOLDER}=*") if name not in withdrawn]
        folders = [f"{root}/rows/{name}" for name in names]
        yield spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    finally:
        remove_created(spark, mark)
