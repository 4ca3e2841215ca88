"""Archive readers on tarballs built here and on the shipped archives."""

import datetime as dt
import io
import os
import tarfile

import pytest
from cardledger.jobs.cleaning import card_rows, serving_export_rows
from cardledger.jobs.tables import backfill_snapshot_dates
from cardledger.plans.folder import load_tarball_folder
from cardledger.sinks.catalog import read_catalog_date
from cardledger.sources.landings import latest_landings
from cardledger.spec import EXPORT_COLUMNS


def tarball(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as tar:
        for name, data in members.items():
            info = tarfile.TarInfo(name)
            info.size = len(data)
            tar.addfile(info, io.BytesIO(data))
    return buf.getvalue()


# Made-up exports: names, ids and texts are invented for the test.
CARDS_A = (
    b'id,name,text,uuid\r\n'
    b'1,Alpha,"two\r\nlines",u1\r\n'
    b'2,Caf\xe9 Bar,"say ""hi""",u2\r\n'
    b'3,,plain,u3,extra\r\n'
)
CARDS_B = "uuid,text,name,id\n".encode() + "u4,already \ufffd here,Zoë,4\n".encode() + b"u5,short\n"
DECOY = b"artist,name,type\nx,Token,Creature\n"


def archives_frame(spark):
    rows = [
        ("downloads/a.tar.gz", tarball({"export/meta.json": b"{}", "export/tokens.csv": DECOY, "export/cards.csv": CARDS_A})),
        ("downloads/b.tar.gz", tarball({"export/cards.csv": CARDS_B, "export/sets.csv": b"code\nS\n"})),
        ("downloads/c.tar.gz", tarball({"export/sets.csv": b"code\nT\n"})),
    ]
    return spark.createDataFrame(rows, "archive_path string, content binary")


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_folder_of_stopped_and_repeated_downloads(spark, tmp_dir, fmt):
    def export(*names):
        rows = [",".join(str(i) if c == "id" else f'"{n}"' if c in ("name", "text") else '"[""Flash"",""#1""]"' if c == "keywords" else "" for c in EXPORT_COLUMNS) for i, n in enumerate(names)]
        return tarball({"export/cards.csv": "\n".join([",".join(EXPORT_COLUMNS), *rows, ""]).encode()})

    files = [
        ("d/6/run-1/a.tar.gz", 6, 7, export("cut # off")), ("d/7/a.tar.gz", 7, 8, export("seven\r\nlines", "é | \\ x")),
        ("d/6/a.tar.gz", 6, 9, export("six")), ("d/6/b.tar.gz", 6, 9, export("more", "more")),
    ]
    for path, _, _, content in files:
        os.makedirs(os.path.dirname(f"{tmp_dir}/{path}"), exist_ok=True)
        with open(f"{tmp_dir}/{path}", "wb") as out:
            out.write(content)
    listed = spark.createDataFrame([(p, dt.date(2026, 3, d), dt.datetime(2026, 3, at)) for p, d, at, _ in files], "archive_path string, snapshot_date date, landed_at timestamp_ntz")
    for _ in range(2):
        table = load_tarball_folder(spark, tmp_dir, listed, f"cards_folder_{fmt}", f"{tmp_dir}/out", fmt)
        found = sorted((r["partition_day"], r["name"], tuple(r["keywords"])) for r in table.collect())
        assert found == [(d, n, ("Flash", "#1")) for d, n in ((6, "more"), (6, "more"), (6, "six"), (7, "seven\r\nlines"), (7, "é | \\ x"))]


@pytest.mark.parametrize("fmt", ["csv", "parquet"])
def test_curated_files_keep_any_text(spark, tmp_dir, fmt):
    # Made-up names that text formats give a meaning of their own.
    names = ["\\N", "null", '""', "#", " a ", "\\", "two\nlines", "\x01"]
    records = [",".join('"' + names[i].replace('"', '""') + '"' if c == "name" else str(i) if c == "id" else "" for c in EXPORT_COLUMNS) for i in range(len(names))]
    with open(f"{tmp_dir}/a.tar.gz", "wb") as out:
        out.write(tarball({"export/cards.csv": "\n".join([",".join(EXPORT_COLUMNS), *records]).encode()}))
    listed = spark.createDataFrame([("a.tar.gz", dt.date(2026, 3, 2), dt.datetime(2026, 3, 2))], "archive_path string, snapshot_date date, landed_at timestamp_ntz")
    table = load_tarball_folder(spark, tmp_dir, listed, f"cards_text_{fmt}", f"{tmp_dir}/out", fmt)
    assert [r["name"] for r in table.orderBy("id").collect()] == names
    assert table.where("artist is not null").isEmpty()
