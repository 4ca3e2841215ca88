"""A stored copy of the catalog that answers lookups and searches without scanning it.

Rows are sorted by name, with Bloom filters on the identifiers, so that a lookup skips most
of the files. An inverted index beside them lists the distinct texts of each searched column
under every piece of three letters that they contain. A search reads the entries of one
piece of its needle, checks these texts in full, and reads the rows that hold them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PIECE = 3
#: Texts whose rows are selected by a filter on the files; more are selected by a join.
MAX_LITERAL_TEXTS = 1000
_SEARCHED, _IDENTIFIERS = ("name", "artist"), ("id", "multiverseId")


def _pieces(text: Column) -> Column:
    """The distinct pieces of PIECE letters of a text, and the shorter ones that short needles ask for."""
    lengths = F.sequence(F.lit(1), F.lit(PIECE))
    pieces = F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.transform(lengths, lambda n: F.substring(text, i, n)))
    return F.array_distinct(F.flatten(pieces))


def write_search_index(catalog: DataFrame, path: str) -> None:
    """Write the catalog (with name, artist, id and multiverseId) and its index to a new folder."""
    keys = [F.lower(c).alias(f"{c}_key") for c in _SEARCHED]
    writer = catalog.select("*", *keys).repartitionByRange("name_key", "id").sortWithinPartitions("name_key", "id").write
    for column in (*_IDENTIFIERS, "artist_key"):
        writer = writer.option(f"parquet.bloom.filter.enabled#{column}", "true")
    writer.parquet(f"{path}/rows")
    texts = F.explode(F.array(*(F.struct(F.lit(c).alias("field"), F.lower(c).alias("text")) for c in _SEARCHED)))
    distinct = catalog.select(texts.alias("t")).select("t.*").where("text <> ''").distinct()
    entries = distinct.select("field", F.explode(_pieces(F.col("text"))).alias("piece"), "text")
    # The text is part of the order, so that a piece of most texts spreads over several files.
    order = ["field", "piece", "text"]
    entries.repartitionByRange(*order).sortWithinPartitions(*order).write.parquet(f"{path}/pieces")


def _rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/rows")


def _as_stored(rows: DataFrame) -> DataFrame:
    return rows.drop(*(f"{c}_key" for c in _SEARCHED))


def find_indexed(spark: SparkSession, path: str, column: str, value: str) -> DataFrame:
    """Rows whose ``id`` or ``multiverseId`` equals the value."""
    return _as_stored(_rows(spark, path).where(F.col(column) == F.lit(value)))


def search_indexed(spark: SparkSession, path: str, column: str, needle: str) -> DataFrame:
    """Rows whose ``name`` or ``artist`` contains the needle, ignoring case."""
    rows, key = _rows(spark, path), f"{column}_key"
    needle = spark.sql("SELECT lower(:needle)", {"needle": needle}).first()[0]
    if not needle:
        return _as_stored(rows.where(F.col(key).isNotNull()))
    entries = spark.read.parquet(f"{path}/pieces").where((F.col("field") == column) & (F.col("piece") == needle[:PIECE]))
    texts = entries.where(F.contains("text", F.lit(needle))).select(F.col("text").alias(key))
    found = [r[key] for r in texts.limit(MAX_LITERAL_TEXTS + 1).collect()]
    if len(found) > MAX_LITERAL_TEXTS:
        return _as_stored(rows.join(texts, key, "left_semi").select(rows.columns))
    return _as_stored(rows.where(F.col(key).isin(found)))
