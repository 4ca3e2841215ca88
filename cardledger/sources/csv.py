"""CSV readers for the export, the raw landing zone and the curated text.

Three dialects are used:

* **export**: comma, header, ``"`` quoting escaped by doubling, line breaks
  inside quoted fields, UTF-8. NULL and empty are both an empty field, so an
  empty field reads as NULL.
* **raw**: the export dialect, written so that NULL and the empty string
  stay apart. NULL is an unquoted empty field and the empty string a quoted
  one (``""``).
* **curated**: ``#`` separator, header, ``"`` quoting escaped by doubling,
  NULL written as ``\\N``. Only a value that is literally ``\\N`` is lost.

Whitespace trimming is off everywhere. Multi-line files cannot be split, so
these readers scale by file count: land many files, not one big one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardledger.functions.dates import dated_path
from cardledger.functions.lists import json_to_list
from cardledger.functions.numbers import DECIMAL_TEXT, INTEGER_TEXT

# Never a whole field in practice: used where only unquoted empty fields are NULL.
_NO_NULL_TEXT = "\u0000"

_COMMON = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

EXPORT_READ = {**_COMMON, "sep": ",", "header": "true", "multiLine": "true"}
EXPORT_WRITE = {**_COMMON, "sep": ",", "header": "true", "emptyValue": ""}

RAW_READ = {**_COMMON, "sep": ",", "header": "true", "multiLine": "true", "nullValue": _NO_NULL_TEXT}
RAW_WRITE = {**_COMMON, "sep": ",", "header": "true"}

CURATED_NULL = "\\N"
CURATED_READ = {**_COMMON, "header": "true", "multiLine": "true", "nullValue": CURATED_NULL}
CURATED_WRITE = {**_COMMON, "header": "true", "nullValue": CURATED_NULL}


def read_quoted_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType | None = None,
    encoding: str = "UTF-8",
    corrupt_column: str | None = None,
    empty_as_null: bool = True,
) -> DataFrame:
    """Read header CSV in the export dialect into string columns, bound by
    header name.

    Bytes invalid in ``encoding`` become U+FFFD. A short record is padded
    with NULL and a long one cut; with ``corrupt_column`` such a record's
    raw text is kept in that column instead. A given ``schema`` selects and
    orders columns by name after reading.
    """
    options = dict(EXPORT_READ if empty_as_null else RAW_READ)
    options["encoding"] = encoding
    reader = spark.read.options(**options)
    if corrupt_column is not None:
        header = spark.read.options(**options).csv(path).columns
        fields = [T.StructField(c, T.StringType(), True) for c in header]
        fields.append(T.StructField(corrupt_column, T.StringType(), True))
        reader = reader.schema(T.StructType(fields)).option("mode", "PERMISSIVE").option(
            "columnNameOfCorruptRecord", corrupt_column
        )
    df = reader.csv(path)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    return df


def scan_snapshot(spark: SparkSession, root: str, date) -> DataFrame:
    """All ``*.csv`` files of one landed day under ``root/YYYY/MM/DD``.

    Reads the raw dialect, so NULL and empty strings come back apart. A day
    with no directory raises rather than returning no rows.
    """
    return spark.read.options(**RAW_READ).option("pathGlobFilter", "*.csv").csv(dated_path(root, date))


# Inferred types from narrowest to widest; a value's rank is the first it fits.
_RANKED_TYPES = ("int", "bigint", "double", "boolean", "string")


def _rank_sql(c: str) -> str:
    integer = "'" + INTEGER_TEXT.replace("\\", "\\\\") + "'"
    decimal = "'" + DECIMAL_TEXT.replace("\\", "\\\\") + "'"
    return f"""(CASE
        WHEN {c} IS NULL OR {c} = '' THEN NULL
        WHEN {c} RLIKE {integer} THEN
            CASE WHEN try_cast({c} AS INT) IS NOT NULL THEN 0 WHEN try_cast({c} AS BIGINT) IS NOT NULL THEN 1 ELSE 2 END
        WHEN {c} RLIKE {decimal} THEN 2
        WHEN lower({c}) IN ('true', 'false') THEN 3
        ELSE 4 END)"""


def infer_column_types(df: DataFrame, sampling_ratio: float = 1.0, seed: int = 0) -> DataFrame:
    """Infer a type for every string column of ``df`` from its values.

    Empty and NULL values are ignored. A column is ``int`` when every value
    is integer text within 32 bits, else ``bigint`` within 64 bits, else
    ``double`` when every value is decimal text, else ``boolean`` when every
    value is true or false in any case, else ``string``. Each value gets the
    rank of the narrowest type it fits; one global aggregate keeps the least
    and greatest rank per column (partial aggregation per task, one row at
    the end). Numbers widen to the greatest rank; booleans only stay
    booleans when every value is one.
    Output: ordinal, column_name, data_type, one row per column.
    """
    src = df if sampling_ratio >= 1.0 else df.sample(fraction=sampling_ratio, seed=seed)
    aggs = []
    for i, name in enumerate(df.columns):
        rank = _rank_sql("`" + name.replace("`", "``") + "`")
        aggs.append(F.expr(f"min({rank})").alias(f"lo{i}"))
        aggs.append(F.expr(f"max({rank})").alias(f"hi{i}"))
    folded = src.agg(*aggs)
    names = "array(" + ", ".join(f"'{t}'" for t in _RANKED_TYPES) + ")"
    entries = []
    for i, name in enumerate(df.columns):
        dtype = F.expr(
            f"CASE WHEN hi{i} IS NULL THEN 'string' WHEN hi{i} <= 2 THEN {names}[hi{i}] "
            f"WHEN hi{i} = 3 AND lo{i} = 3 THEN 'boolean' ELSE 'string' END"
        )
        entries.append(F.struct(F.lit(i).alias("ordinal"), F.lit(name).alias("column_name"), dtype.alias("data_type")))
    return (
        folded.select(F.explode(F.array(*entries)).alias("e"))
        .select("e.ordinal", "e.column_name", "e.data_type")
    )


def infer_csv_types(spark: SparkSession, path: str, sampling_ratio: float = 1.0, method: str = "rules") -> DataFrame:
    """Derive each column's type from the data of an export-dialect CSV.

    Output: column_name, data_type in header order. ``method="rules"``
    applies the rules of :func:`infer_column_types`; ``method="spark"`` uses
    Spark's own CSV schema inference (which may also find decimals, dates and
    timestamps), with the same sampling ratio.
    """
    if method == "spark":
        inferred = (
            spark.read.options(**EXPORT_READ)
            .option("inferSchema", "true")
            .option("samplingRatio", str(sampling_ratio))
            .csv(path)
            .schema
        )
        rows = [(f.name, f.dataType.simpleString()) for f in inferred.fields]
        return spark.createDataFrame(rows, "column_name string, data_type string")
    if method != "rules":
        raise ValueError(f"method must be rules or spark, not {method!r}")
    raw = spark.read.options(**EXPORT_READ).csv(path)
    return infer_column_types(raw, sampling_ratio).orderBy("ordinal").drop("ordinal")


def scan_delimited(
    spark: SparkSession, path: str, schema: T.StructType, sep: str = "#"
) -> DataFrame:
    """Read curated text back as a typed table.

    The header line is skipped and columns bind by header name. Lists are
    stored as JSON array text, integers as decimal text; NULL is ``\\N``.
    """
    raw = spark.read.options(**CURATED_READ).option("sep", sep).csv(path)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"curated text at {path} lacks columns: {', '.join(missing)}")
    out = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.ArrayType):
            out.append(json_to_list(f.name).alias(f.name))
        elif isinstance(f.dataType, T.StringType):
            out.append(c.alias(f.name))
        else:
            out.append(c.cast(f.dataType).alias(f.name))
    return raw.select(*out)
