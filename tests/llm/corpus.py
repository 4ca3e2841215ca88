"""Small corpora made up for the tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

ODD_TEXTS = [
    None, "", " ", "\n\t\r", "a", "É", "no  double  spaces ", "x " * 30_000, "ß" * 5_000, "<|endoftext|>", "a <|endoftext|> b", "  \x1c",
    "12 34.5", "日本語のテキスト", "it's\r\n\r\nme", "😀😀 #*$%&|<>",
]


def documents(spark: SparkSession, rows: list[tuple], **more: str) -> DataFrame:
    """Documents from (doc_id, text) or (doc_id, text, lang, source), with more constant string columns."""
    full = [(*r, *(None,) * (4 - len(r)), len(r[1] or "")) for r in rows]
    out = spark.createDataFrame(full, SCHEMA)
    for name, value in more.items():
        out = out.selectExpr("*", f"'{value}' as `{name}`")
    return out


def odd_documents(spark: SparkSession) -> DataFrame:
    """Null and repeated keys, repeated rows, odd texts, and extra columns whose names operators use themselves."""
    rows = [(i, text, ["en", None][i % 2], [None, "", "s"][i % 3]) for i, text in enumerate(ODD_TEXTS)]
    rows += [rows[4], rows[4], (4, "another text under the same key", "en", "s"), (None, "text without a key", None, None), (None, None, None, None)]
    names = "size token shard counts kind kinds target copies row word wanted bad copy repeated unit bits block".split()
    return documents(spark, rows, **dict.fromkeys(names, "x"))
