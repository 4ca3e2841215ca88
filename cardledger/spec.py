"""Column layout of the card catalog at each stage of the load.

A :class:`DatasetSpec` names the columns an operator works on, so the same
operators run on any table with the same shape. ``CARD_SPEC`` is the card
catalog itself.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# The 39 columns of the daily cards.csv export, in export (header) order.
EXPORT_COLUMNS = (
    "artist", "asciiName", "availability", "borderColor", "colorIdentity", "colors",
    "convertedManaCost", "edhrecRank", "faceName", "finishes", "flavorText",
    "frameVersion", "id", "isReprint", "keywords", "layout", "manaCost", "manaValue",
    "multiverseId", "name", "number", "originalText", "power", "printings", "rarity",
    "purchaseUrls", "imageId", "onlineId", "marketProductId", "shopProductId",
    "setCode", "side", "subtypes", "supertypes", "text", "toughness", "type", "types",
    "uuid",
)

# The 25 columns the catalog keeps, in declared (table) order.
CATALOG_COLUMNS = (
    "id", "artist", "availability", "borderColor", "colors", "convertedManaCost",
    "edhrecRank", "finishes", "flavorText", "keywords", "layout", "manaCost",
    "manaValue", "multiverseId", "name", "number", "power", "rarity", "setCode",
    "subtypes", "supertypes", "text", "toughness", "type", "types",
)

# Catalog columns that hold lists.
LIST_COLUMNS = ("availability", "colors", "finishes", "keywords", "subtypes", "supertypes", "types")

# Catalog columns that hold integers.
INTEGER_COLUMNS = ("convertedManaCost", "edhrecRank")

# Free-text catalog columns whose line feeds are flattened.
TEXT_COLUMNS = ("flavorText", "text")

# Partition columns derived from the run date.
PARTITION_COLUMNS = ("partition_year", "partition_month", "partition_day")

SNAPSHOT_DATE = "snapshot_date"
LANDED_AT = "landed_at"


@dataclass(frozen=True)
class DatasetSpec:
    """Names and types of one dataset's columns through the load."""

    columns: tuple[str, ...]
    list_columns: tuple[str, ...] = ()
    integer_columns: tuple[str, ...] = ()
    text_columns: tuple[str, ...] = ()
    partition_columns: tuple[str, ...] = PARTITION_COLUMNS
    id_column: str = "id"
    key_column: str = "uuid"
    raw_columns: tuple[str, ...] = field(default_factory=tuple)
    table_comment: str = ""

    def catalog_schema(self, lists_as_text: bool = False) -> T.StructType:
        """Typed schema of the cleaned rows, without partition columns."""
        fields = []
        for name in self.columns:
            if name in self.list_columns and not lists_as_text:
                dtype: T.DataType = T.ArrayType(T.StringType())
            elif name in self.integer_columns:
                dtype = T.LongType()
            else:
                dtype = T.StringType()
            fields.append(T.StructField(name, dtype, True))
        return T.StructType(fields)

    def partitioned_schema(self) -> T.StructType:
        """Typed schema of the cleaned rows followed by the partition columns."""
        schema = self.catalog_schema()
        for name in self.partition_columns:
            schema = schema.add(name, T.IntegerType(), True)
        return schema

    def relational_schema(self) -> T.StructType:
        """Schema of the serving table: lists as text, integers narrowed to int."""
        fields = []
        for name in self.columns:
            dtype = T.IntegerType() if name in self.integer_columns else T.StringType()
            fields.append(T.StructField(name, dtype, True))
        for name in self.partition_columns:
            fields.append(T.StructField(name, T.IntegerType(), True))
        return T.StructType(fields)

    def raw_schema(self) -> T.StructType:
        """All-string schema of the export's columns, in export order."""
        return T.StructType([T.StructField(c, T.StringType(), True) for c in self.raw_columns])

    def export_order_catalog_columns(self) -> tuple[str, ...]:
        """The kept columns in the order they appear in the export."""
        return tuple(c for c in self.raw_columns if c in self.columns)


CARD_SPEC = DatasetSpec(
    columns=CATALOG_COLUMNS,
    list_columns=LIST_COLUMNS,
    integer_columns=INTEGER_COLUMNS,
    text_columns=TEXT_COLUMNS,
    raw_columns=EXPORT_COLUMNS,
    table_comment="Trading card catalog, one partition per run date",
)
