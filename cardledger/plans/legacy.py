"""The original cleansing job's output and the original catalog table's
reading of it, reproduced for parity checks against the old system.

The old job kept the 25 columns in export order, respelled ``flavorText``
as ``flavortext``, turned each line feed in the two text columns into a
space and NULL there into the text ``None``, stripped the backslashes of
doubly-encoded list cells, and wrote one ``#``-separated quoted file with a
header. The old table read that file as plain text: one record per line,
fields split at every ``#`` with no quoting, bound to its declared columns
by position, with each non-empty list cell read as a one-element list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.functions.dates import as_date, date_parts
from cardledger.functions.numbers import truncate_to_long_sql
from cardledger.functions.text import flatten_line_feeds, strip_list_escapes
from cardledger.sources.csv import infer_column_types
from cardledger.spec import CARD_SPEC, DatasetSpec

# The old writer's options: header, '#' separator, '"' quotes, UTF-8 and
# otherwise Spark's CSV defaults.
LEGACY_TEXT_OPTIONS = {
    "header": "true", "sep": "#", "quote": '"', "encoding": "UTF-8", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
# Hive's text format writes and reads NULL as this text.
HIVE_NULL = "\\N"


def legacy_name(name: str) -> str:
    return "flavortext" if name == "flavorText" else name


def legacy_cleanse(df: DataFrame, spec: DatasetSpec = CARD_SPEC) -> DataFrame:
    """The old cleansing step: export-order columns, all text, quirks included.

    The old job let the CSV reader guess types: empty values are NULL, in a column that holds
    only integers they lose leading zeros, and in one of decimals all are written as doubles.
    """
    names = spec.export_order_catalog_columns()
    guessed = {r["column_name"]: r["data_type"] for r in infer_column_types(df.select(*names)).collect()}
    numbers = {"int": "bigint", "bigint": "bigint", "double": "double"}
    read = {c: F.nullif(F.col(f"`{c}`"), F.lit("")) for c in names}
    df = df.select(*[(read[c].try_cast(numbers[guessed[c]]).cast("string") if guessed[c] in numbers else read[c]).alias(c) for c in names])
    cols: list[Column] = []
    for name in spec.export_order_catalog_columns():
        if name in spec.text_columns:
            cols.append(flatten_line_feeds(name, null_as="None").alias(legacy_name(name)))
        elif name in spec.list_columns:
            cols.append(strip_list_escapes(name).alias(name))
        else:
            cols.append(F.col(f"`{name}`"))
    return df.select(*cols)


def write_legacy_text(df: DataFrame, path: str, single_file: bool = True) -> DataFrame:
    """Write the legacy text (replacing earlier output), as the old job did in one file or
    else in parallel, and read it back as text columns with the same options. Values lose spaces,
    tabs and line breaks at both ends; one left empty is NULL."""
    blank = F.lit(" \t\n\r")
    df = df.select(*(F.nullif(F.btrim(f"`{c}`", blank), F.lit("")).alias(c) for c in df.columns))
    (df.repartition(1) if single_file else df).write.format("csv").options(**LEGACY_TEXT_OPTIONS).mode("overwrite").save(path)
    schema = ", ".join(f"`{c}` string" for c in df.columns)
    return df.sparkSession.read.schema(schema).options(**LEGACY_TEXT_OPTIONS).option("multiLine", "true").csv(path)


def _hive_field(fields: Column, i: int) -> Column:
    raw = F.try_element_at(fields, F.lit(i + 1))
    return F.when(raw == F.lit(HIVE_NULL), F.lit(None).cast("string")).otherwise(raw)


def positional_read(spark: SparkSession, path: str, date, spec: DatasetSpec = CARD_SPEC) -> DataFrame:
    """Read legacy text as the old Hive table did.

    Lines split at line feeds and carriage returns, the header line is
    skipped, fields split at every ``#`` and bind to the declared columns by
    position (missing trailing fields are NULL). Integers are read
    leniently, a non-empty list cell is a one-element list and an empty one
    an empty list. Partition columns come from the run date.
    """
    header = "#".join(legacy_name(c) for c in spec.export_order_catalog_columns())
    lines = spark.read.text(path).where(F.col("value") != F.lit(header))
    fields = F.split(F.col("value"), "#", -1)
    staged = lines.select(fields.alias("__f"))
    cols: list[Column] = []
    for i, name in enumerate(spec.columns):
        raw = _hive_field(F.col("__f"), i)
        if name in spec.list_columns:
            value = F.when(raw.isNull(), F.lit(None).cast("array<string>")).when(
                raw == "", F.array().cast("array<string>")
            ).otherwise(F.array(raw))
        elif name in spec.integer_columns:
            value = F.expr(truncate_to_long_sql(f"try_element_at(__f, {i + 1})"))
        else:
            value = raw
        cols.append(value.alias(name))
    return staged.select(*cols, *date_parts(F.lit(as_date(date))))
