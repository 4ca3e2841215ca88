"""A corpus from raw documents to token files: filtered, without copies and test items, mixed and encoded.

STAGES lists the steps in order. Each takes (spark, docs, tables_dir) and returns a table;
all but the last return the columns of ``docs``. ``run`` applies them to the documents of a
folder and stores what each returns before the next one starts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm import decontamination, jaccard_join, quality_rules, source_mixing, token_files
from cardledger.llm.tables import broadcast_if_small, stored
from cardledger.workspace import scratch_dir


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return quality_rules.good_documents(docs)


def keep_distinct(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest doc_id.

    Documents without words are no copies of each other. Of rows that repeat a doc_id and its
    text one stays.
    """
    row = F.xxhash64("doc_id", "text")
    # Rows are told apart by their hash, since a doc_id may stand on several texts.
    groups = stored(jaccard_join.near_copies(docs.select(row.alias("doc_id"), "text")), "near-copies")
    groups = groups.select(F.col("doc_id").alias("row"), F.col("component_id").alias("group"))
    linked = groups.where(F.col("row") != F.col("group"))
    members = stored(linked.unionByName(linked.select(F.col("group").alias("row"), "group")).distinct(), "copied-rows")
    named = docs.select("doc_id", row.alias("row")).join(broadcast_if_small(members), "row")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    stays = named.groupBy("group").agg(first.alias("first")).select(F.col("first.row").alias("row"))
    copies = stored(members.join(stays, "row", "left_anti").select(F.col("row").alias("copy")), "copies")
    copies = broadcast_if_small(copies)
    kept = docs.join(copies, row == copies["copy"], "left_anti")
    repeated = stored(groups.groupBy("row").count().where("count > 1").select(F.col("row").alias("repeated")), "repeated-documents")
    if repeated.isEmpty():
        return kept
    several = row == repeated["repeated"]
    once = kept.join(repeated, several, "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, several, "left_anti").unionByName(once)


def keep_untested(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that contain no item of the benchmark."""
    return decontamination.without_items(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    mixed = source_mixing.mix(source_mixing.measured(docs))
    return mixed.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's place in the token files written of the corpus."""
    path = scratch_dir(spark, "corpus-tokens")
    token_files.write_token_shards(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return token_files.token_file_documents(spark, path)


STAGES = [
    ("quality rules", keep_good),
    ("n-gram Jaccard join", keep_distinct),
    ("benchmark decontamination", keep_untested),
    ("source mixing", mix_sources),
    ("token files", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after the other, over the documents of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
