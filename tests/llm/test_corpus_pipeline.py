import random

import corpus_pipeline
from tests.llm.corpus import documents, odd_documents


def test_stages_take_effect(spark, tmp_dir):
    rng = random.Random(4)
    words = [f"{a}{b}{c}" for a in "bdfg" for b in "aeiou" for c in ("n", "rt", "st", "lk")]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    item = prose(30)
    rows = [(i, prose(rng.choice([40, 120])), "en", f"s{i % 3}") for i in range(300)]
    rows += [(300, rows[7][1], "en", "s0"), (301, rows[8][1] + " end", "en", "s1"), (302, "few words", "en", "s0"), (303, f"{prose(50)} {item} {prose(9)}", "en", "s2")]
    docs = documents(spark, rows, size="x")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    removed = [{302}, {300, 301}, {303}]
    for (_, stage), gone in zip(corpus_pipeline.STAGES, removed, strict=False):
        out = stage(spark, docs, tmp_dir)
        assert out.columns == docs.columns
        assert {r["doc_id"] for r in docs.select("doc_id").collect()} - {r["doc_id"] for r in out.collect()} == gone
        docs = out
    mixed = corpus_pipeline.mix_sources(spark, docs, tmp_dir)
    assert mixed.columns == docs.columns
    taken = mixed.count()
    assert corpus_pipeline.encode(spark, mixed, tmp_dir).count() == taken


def test_odd_rows(spark, tmp_dir):
    odd_documents(spark).write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([(1, None)], "item_id bigint, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, tmp_dir).collect()
        assert stage(spark, docs.limit(0), tmp_dir).collect() == [], name
    assert corpus_pipeline.run(spark, tmp_dir).columns == ["doc_id", "start", "n_tokens", "ids_crc32"]


def test_one_of_repeated_rows_stays(spark, tmp_dir):
    docs = documents(spark, [(1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f"), (None, "a b c d e f"), (3, None), (3, None), (4, "")])
    assert sorted((r["doc_id"], r["text"]) for r in corpus_pipeline.keep_distinct(spark, docs, tmp_dir).collect()) == [(1, "a b c d e f"), (3, None), (4, "")]


def test_copies_are_removed_by_row(spark, tmp_dir):
    rows = [
        (3, "a b c d e f"), (5, "a b c d e f"), (5, "g h i j k l"), (9, "g h i j k l"), (None, "a b c d e f"), (None, "m n o p q r"),
        (7, "s t u v w x y z 1 2 3 4 5 6 7 8 9"), (7, "s t u v w x y z 1 2 3 4 5 6 7 8 9 10"),
    ]
    kept = [(r["doc_id"], r["text"][0]) for r in corpus_pipeline.keep_distinct(spark, documents(spark, rows), tmp_dir).collect()]
    assert sorted(kept, key=str) == [(3, "a"), (5, "g"), (7, "s"), (None, "m")]
