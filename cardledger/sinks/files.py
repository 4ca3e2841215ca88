"""File sinks: the raw landing zone and the curated output."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.functions.dates import dated_path
from cardledger.functions.lists import list_to_json
from cardledger.sources.csv import CURATED_WRITE, EXPORT_WRITE, RAW_WRITE


def land_raw(df: DataFrame, root: str, date, columns=None) -> str:
    """Store a day's uncleaned records as CSV under ``root/YYYY/MM/DD``.

    Rows, not bytes, are kept: values come back unchanged, NULL as NULL and
    the empty string as the empty string (raw dialect). Landing the date
    again replaces that date's directory and no other. The write runs in
    parallel, one file per task. Returns the directory written.
    """
    target = dated_path(root, date)
    out = df if columns is None else df.select(*[F.col(f"`{c}`") for c in columns])
    out.write.mode("overwrite").options(**RAW_WRITE).csv(target)
    return target


def _arrays_as_json(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(list_to_json(f.name).alias(f.name))
        else:
            cols.append(F.col(f"`{f.name}`"))
    return df.select(*cols)


def write_curated(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    sep: str = "#",
    single_file: bool = False,
    dialect: dict[str, str] = CURATED_WRITE,
) -> str:
    """Write curated rows to ``path`` in ``fmt``, replacing earlier content.

    The write is parallel unless ``single_file`` is asked for, which funnels
    the rows through one task after the upstream work ran in parallel. For
    the text format (``csv``) lists are written as JSON text, by default in the curated
    dialect that :func:`cardledger.sources.csv.scan_delimited` reads back.
    """
    out = df
    if fmt == "csv":
        out = _arrays_as_json(out)
    if single_file:
        out = out.repartition(1)
    writer = out.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**dialect).option("sep", sep)
    writer.save(path)
    return path


def write_export_csv(df: DataFrame, path: str) -> str:
    """Write rows as CSV in the export's own dialect (comma, header, doubled
    quotes; NULL and the empty string both an empty field)."""
    df.write.mode("overwrite").options(**EXPORT_WRITE).csv(path)
    return path
