"""The legacy curated text and the old table's positional reading of it."""

import glob
import os
import re

from cardledger.jobs import files
from cardledger.plans.legacy import HIVE_NULL, legacy_name, write_legacy_text
from cardledger.spec import CARD_SPEC


def brute_force_positional(path: str, date_parts):
    """Split the file at every line break and '#', bind fields by position."""
    names = [legacy_name(c) for c in CARD_SPEC.export_order_catalog_columns()]
    header = "#".join(names)
    rows = []
    for part in sorted(glob.glob(os.path.join(path, "*.csv"))):
        text = open(part, encoding="utf-8").read()
        for line in re.split(r"\r\n|\r|\n", text):
            if line == "" and text.endswith(("\n", "\r")):
                continue
            if line == header:
                continue
            fields = line.split("#")
            row = []
            for i, name in enumerate(CARD_SPEC.columns):
                raw = fields[i] if i < len(fields) else None
                if raw == HIVE_NULL:
                    raw = None
                if name in CARD_SPEC.list_columns:
                    row.append(None if raw is None else ([] if raw == "" else [raw]))
                elif name in CARD_SPEC.integer_columns:
                    m = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]+)?", raw or "")
                    row.append(int(m.group(1)) if m else None)
                else:
                    row.append(raw)
            rows.append(tuple(row) + date_parts)
    return rows


def test_positional_read_matches_brute_force(spark, sf001, tmp_dir):
    got = files.legacy_catalog_positional_read(spark, sf001, "2026-03-06", tmp_dir).collect()
    want = brute_force_positional(tmp_dir, (2026, 3, 6))
    assert sorted(map(repr, (tuple(r) for r in got))) == sorted(map(repr, want))


def test_legacy_file_is_one_file_with_a_header(spark, sf001, tmp_dir):
    files.legacy_curated_text(spark, sf001, "2026-03-06", tmp_dir)
    parts = glob.glob(os.path.join(tmp_dir, "*.csv"))
    assert len(parts) == 1
    first = open(parts[0], encoding="utf-8").readline().rstrip("\n")
    assert first.split("#")[7] == "flavortext"


def test_only_blanks_are_trimmed(spark, tmp_dir):
    rows = spark.createDataFrame([("1", " \t\x01a b\x01\r\n"), ("2", "\n \t"), ("3", "\u00a0"), ("4", None)], "id string, name string")
    assert {r["id"]: r["name"] for r in write_legacy_text(rows, tmp_dir).collect()} == {"1": "\x01a b\x01", "2": None, "3": "\u00a0", "4": None}
