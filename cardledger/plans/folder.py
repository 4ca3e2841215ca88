"""Loading a whole folder of downloaded export tarballs into the catalog table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.plans.publish import publish_snapshot
from cardledger.sinks.catalog import read_catalog
from cardledger.sinks.files import land_raw
from cardledger.sources.archives import archives_from_storage, read_archived_csv
from cardledger.sources.csv import scan_snapshot
from cardledger.spec import CARD_SPEC, LANDED_AT, SNAPSHOT_DATE, DatasetSpec

CARD_MEMBER = "export/cards.csv"


def load_tarball_folder(
    spark: SparkSession, folder: str, landings: DataFrame, table: str, root: str, fmt: str = "csv", spec: DatasetSpec = CARD_SPEC
) -> DataFrame:
    """Replay every landing in the order it arrived, each as a run of its date.

    ``landings`` lists the files: archive_path (below ``folder``), snapshot_date and landed_at;
    those that share both times belong to one landing. A run lands the raw records under
    ``root/raw``, writes curated files in ``fmt`` and points the date's partition at them, so a
    stopped download is replaced by its repetition, and a failed run changes nothing. Returns
    the table's rows.
    """
    each = landings.groupBy(SNAPSHOT_DATE, LANDED_AT).agg(F.sort_array(F.collect_set("archive_path")).alias("paths"))
    for landing in each.orderBy(LANDED_AT, SNAPSHOT_DATE).collect():
        archives = archives_from_storage(spark, [f"{folder.rstrip('/')}/{p}" for p in landing["paths"]])
        records = read_archived_csv(archives, CARD_MEMBER, spec.raw_columns)
        date = landing[SNAPSHOT_DATE]
        land_raw(records.drop("archive_path"), f"{root.rstrip('/')}/raw", date)
        landed = scan_snapshot(spark, f"{root.rstrip('/')}/raw", date)
        publish_snapshot(spark, landed, table, f"{root.rstrip('/')}/curated", date, spec, fmt)
    return read_catalog(spark, table)
