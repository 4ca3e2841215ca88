"""The corpus operators applied to the tables of one folder.

Each function takes (spark, tables_dir), reads the Parquet tables there, and returns what
its operator makes of all rows. Tokenizer files are taken from the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardledger.llm import (
    collocations,
    decontamination,
    html_text,
    jaccard_join,
    kd_sharding,
    language_id,
    quality_rules,
    simhash,
    source_mixing,
    token_counts,
    token_files,
    whitening,
)
from cardledger.llm.tables import stored
from cardledger.workspace import scratch_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def group_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return jaccard_join.near_copies(_table(spark, tables_dir, "documents"))


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, as learned from three quarters of the labels."""
    return language_id.identified(_table(spark, tables_dir, "documents"))


def find_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that documents contain, one row for each document and item."""
    return decontamination.contaminations(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 16 shards of even size, each of similar documents."""
    return kd_sharding.shard_by_metadata(_table(spark, tables_dir, "documents"))


def judge_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text statistics of every document, and whether the quality rules keep it."""
    verdicts = quality_rules.document_verdicts(_table(spark, tables_dir, "documents"))
    return verdicts.select("doc_id", *quality_rules.COUNTS, "base_failed", "kept", "distance", "lang", "source")


def extract_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.with_main_text(_table(spark, tables_dir, "pages"))


def count_document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it is longer than a 512-token window."""
    return token_counts.with_token_counts(_table(spark, tables_dir, "documents"), _tokenizer())


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words the mix of sources takes from every document, repeats counted."""
    documents = _table(spark, tables_dir, "documents")
    rows = stored(source_mixing.measured(documents).withColumn("doc", F.struct("doc.doc_id")), "document-sizes")
    mixed = source_mixing.mix(rows)
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place, length and checksum in the binary token files made of the corpus."""
    path = scratch_dir(spark, "token-shards")
    token_files.write_token_shards(_table(spark, tables_dir, "documents"), path, _tokenizer())
    return token_files.token_file_documents(spark, path)


def mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The phrases of each language whose words stand together most exclusively."""
    return collocations.collocations(_table(spark, tables_dir, "documents"))


def group_by_fingerprint(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fingerprint of every document, and its group of documents with close ones."""
    return simhash.fingerprint_groups(_table(spark, tables_dir, "documents"))


def whiten_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along the 16 leading components of all distinct ones."""
    return whitening.whitened(_table(spark, tables_dir, "embeddings"))
