"""Browsing the catalog: cards with their printings, filter values, and sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.operators.ordering import page_of

LIST_FACETS = ("availability", "colors", "finishes", "keywords", "subtypes", "supertypes", "types")
CELL_FACETS = ("borderColor", "layout", "rarity")


def card_printings(cards: DataFrame, sets: DataFrame) -> DataFrame:
    """One row per card name (without surrounding spaces): name, n_printings, set_codes,
    first_release and last_release.

    ``sets`` gives each code's releaseDate as text; what is no valid date is ignored. Repeated
    rows collapse before the join, so a name on very many rows is no burden.
    """
    valid = F.when(F.col("releaseDate").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.col("releaseDate").try_cast("date"))
    released = sets.select(F.col("code").alias("setCode"), valid.alias("released"))
    printings = cards.select(F.trim("name").alias("name"), "setCode", "uuid").distinct()
    return printings.join(released, "setCode", "left").groupBy("name").agg(
        F.count_distinct("uuid").alias("n_printings"),
        F.sort_array(F.collect_set("setCode")).alias("set_codes"),
        F.min("released").alias("first_release"),
        F.max("released").alias("last_release"),
    )


def catalog_facets(typed: DataFrame) -> DataFrame:
    """facet, value and n_printings (distinct uuids) for every value of the filter columns.

    ``typed`` has cleansed columns and uuid. NULL, empty text and empty lists are no values.
    """
    def value_of(facet: str, value: Column) -> Column:
        return F.struct(F.lit(facet).alias("facet"), value.alias("value"))

    def values_of(facet: str) -> Column:
        return F.transform(F.coalesce(facet, F.array().cast("array<string>")), lambda v: value_of(facet, v))

    lists = [values_of(c) for c in LIST_FACETS]
    cells = F.array(*(value_of(c, F.col(c)) for c in CELL_FACETS))
    values = typed.select("uuid", F.explode(F.concat(*lists, cells)).alias("v")).select("uuid", "v.facet", "v.value")
    return values.where("value <> ''").groupBy("facet", "value").agg(F.count_distinct("uuid").alias("n_printings"))


def largest_set(cards: DataFrame) -> str | None:
    """The setCode on most rows; of several the least."""
    top = cards.groupBy("setCode").count().orderBy(F.desc("count"), "setCode").first()
    return top["setCode"] if top else None


def set_page(typed: DataFrame, set_code: str | None, page: int = 1, page_size: int = 100) -> DataFrame:
    """One page of a set's rows by collector number: its leading digits as a number, then its text.

    ``typed`` has cleansed columns and uuid, which is not returned.
    """
    leading = F.regexp_extract("number", "^([0-9]+)", 1).try_cast("decimal(38,0)")
    rows = typed.where(F.col("setCode") == F.lit(set_code)).select("uuid", *[c for c in typed.columns if c != "uuid"])
    return page_of(rows, page, page_size, before=[leading.asc_nulls_last(), F.col("number").asc_nulls_last()]).drop("uuid")


def shop_links(cards: DataFrame) -> DataFrame:
    """Where each printing is sold: uuid, shop, name and url, one row for every shop in purchaseUrls.

    A cell that isn't one JSON object has no links, nor has a member whose value is no text or
    empty.
    """
    # As the only element of an array, an object can't be followed by anything else.
    cell = F.try_parse_json(F.concat(F.lit("["), F.col("purchaseUrls"), F.lit("]")))
    links = F.when(F.try_variant_get(cell, "$[1]", "variant").isNull(), F.try_variant_get(cell, "$[0]", "map<string, variant>"))
    found = cards.select("uuid", "name", F.explode(links).alias("shop", "link"))
    texts = found.where(F.schema_of_variant("link") == "STRING").withColumn("url", F.try_variant_get("link", "$", "string"))
    return texts.where("url <> ''").select("uuid", "shop", "name", "url").distinct()
