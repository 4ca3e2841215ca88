"""The command line runs one day's load."""

import os

from cardledger.__main__ import main
from cardledger.jobs.cleaning import serving_export_rows
from cardledger.sinks.serving import ParquetTarget, read_serving_table


def test_daily_load_command(spark, sf001, tmp_dir, capsys):
    main(["daily-load", "--tables", sf001, "--date", "2026-03-07", "--root", tmp_dir, "--table", "cards_cli_test"])
    assert "for 2026-03-07" in capsys.readouterr().out
    served = read_serving_table(spark, ParquetTarget(f"{tmp_dir}/serving"))
    assert sorted(r["id"] for r in served.collect()) == sorted(r["id"] for r in serving_export_rows(spark, sf001, "2026-03-07").collect())
