"""Command line for the daily load, for ``spark-submit``.

    spark-submit --py-files cardledger.zip cardledger/__main__.py daily-load \\
        --tables /data/catalog --date 2026-03-06 --root /shared/catalog-load

``--tables`` is the folder of the input tables (``snapshot_archives`` is
read from it). Instead, ``--archives`` names a folder of downloaded
``.tar.gz`` files, all taken to be of the run date. The load writes under
``--root``, curated files in ``--format``. With ``--jdbc-url`` and
``--jdbc-table`` (and ``--jdbc-option user=...`` etc.) the serving table is
a relational table; otherwise it is the Parquet table under
``--root/serving``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cardledger.functions.dates import as_date
from cardledger.jobs.archives import snapshot_archives
from cardledger.plans.daily import DailyLoad, run_daily_load
from cardledger.sinks.serving import JdbcTarget
from cardledger.sources.archives import archives_from_storage


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="cardledger")
    commands = parser.add_subparsers(dest="command", required=True)
    daily = commands.add_parser("daily-load", help="load one run date from its archives to the serving table")
    source = daily.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding snapshot_archives.parquet")
    source.add_argument("--archives", help="folder of the date's downloaded .tar.gz files")
    daily.add_argument("--date", required=True, help="run date, YYYY-MM-DD")
    daily.add_argument("--root", required=True, help="shared folder for raw, curated and serving data")
    daily.add_argument("--table", default="cards", help="catalog table name")
    daily.add_argument("--format", default="parquet", help="format of the curated files, such as parquet or csv")
    daily.add_argument("--jdbc-url")
    daily.add_argument("--jdbc-table")
    daily.add_argument(
        "--jdbc-option", action="append", default=[], metavar="KEY=VALUE",
        help="JDBC connection option such as user or driver; repeat as needed",
    )
    args = parser.parse_args(argv)
    options = dict(item.split("=", 1) for item in args.jdbc_option)

    spark = SparkSession.builder.appName("cardledger-daily-load").getOrCreate()
    target = JdbcTarget(args.jdbc_url, args.jdbc_table, options) if args.jdbc_url and args.jdbc_table else None
    load = DailyLoad(root=args.root, table=args.table, serving_target=target, curated_format=args.format)
    archives = archives_from_storage(spark, args.archives) if args.archives else snapshot_archives(spark, args.tables)
    served = run_daily_load(spark, archives, load, as_date(args.date))
    print(f"serving table holds {served.count()} rows for {args.date}")


if __name__ == "__main__":
    main()
