import random

from cardledger.llm import language_id
from tests.llm.corpus import documents, odd_documents

SYLLABLES = {"aa": "ka lo mi tu re".split(), "bb": "sch ung über ein ß".split(), "cc": "ção ñe ll que ó".split()}


def text(rng, language, words):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3))) for _ in range(words))


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(7)
    truth = {i: rng.choice(list(SYLLABLES)) for i in range(900)}
    rows = [(i, text(rng, lang, rng.choice([4, 20, 200])), lang if i % 9 else None) for i, lang in truth.items()]
    out = language_id.identified(documents(spark, rows)).collect()
    held = [r for r in out if r["held_out"]]
    assert 150 < len(held) < 300
    assert sum(r["lang_pred"] == truth[r["doc_id"]] for r in held) >= 0.97 * len(held)
    assert all(0 <= r["score"] <= 1 for r in out)


def test_whole_texts_count(spark):
    rng = random.Random(8)
    network = language_id.fit([(lang, text(rng, lang, 60)) for lang in SYLLABLES for _ in range(60)])
    docs = documents(spark, [(1, text(rng, "aa", 100) + " " + text(rng, "bb", 3000)), (2, "12 34 ² ½"), (3, None), (4, "")])
    found = [r["found"] for r in docs.select(language_id.language_column(docs, network).alias("found")).collect()]
    assert found[0]["lang_pred"] == "bb"
    assert [tuple(f) for f in found[1:]] == [("und", 0.0)] * 3


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert {r["lang_pred"] for r in language_id.identified(docs).collect()} <= {"en", "und"}
    assert language_id.identified(docs.limit(0)).collect() == []
    unlabelled = documents(spark, [(1, "some text"), (2, None)])
    assert {tuple(r)[2:] for r in language_id.identified(unlabelled).collect()} == {("und", 0.0)}
