import random
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from cardledger.llm import quality_rules
from tests.llm.corpus import documents, odd_documents

WORD = re.compile("[^\x20\x09-\x0d]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(["a", "A", "b", "é#", " ", "\n", "\t", "😀", "|", "a b", "a b a b a b a"])).map(" ".join), max_size=6))
def test_counts_equal_plain_python(texts):
    assert list(quality_rules.text_counts(pa.array([*texts, None]))) == [plain_counts(t) for t in [*texts, None]]


def prose(rng, n):
    return " ".join(rng.choice(["the", "of", "in", "a", *(f"{w}{rng.randrange(99)}" for w in ("letter", "house", "to", "wander", "green"))]) for _ in range(n))


def test_outliers_go_and_ordinary_documents_stay(spark):
    rng = random.Random(2)
    rows, bad = [], set()
    for i in range(1500):
        text = prose(rng, rng.choice([30, 100, 400]))
        if i % 6 == 0:
            bad.add(i)
            text = [" ".join(w + "***" for w in text.split()), " ".join(w * 6 for w in text.split())][i % 4 // 2]
        rows.append((i, text, "en", "stu"[i % 5 % 3]))
    rows += [(2000, "too few words", "en", "s"), (2001, "say it again and again " * 50, "en", "s")]
    out = {r["doc_id"]: r for r in quality_rules.document_verdicts(documents(spark, rows)).collect()}
    assert {d for d, r in out.items() if r["base_failed"]} == {2000, 2001}
    assert {d for d, r in out.items() if not r["kept"]} == bad | {2000, 2001}
    kept = quality_rules.good_documents(documents(spark, rows))
    assert {r["doc_id"] for r in kept.collect()} == {r[0] for r in rows} - bad - {2000, 2001}


def test_estimate_ignores_a_quarter_of_outliers(spark):
    rng = np.random.default_rng(0)
    values = rng.normal([1.5, 0.3, 0.2, 0.4], 0.1, (3000, 4))
    values[:700] += 4
    rows = spark.createDataFrame([(1, *map(float, v)) for v in values], "kind bigint, word_length double, symbols double, repeated_lines double, repeated_words double")
    found = quality_rules.outlier_limits(rows).first()
    assert np.abs(np.array(found["centre"]) - [1.5, 0.3, 0.2, 0.4]).max() < 0.03


def test_small_sources_are_held_against_their_language(spark):
    rng = random.Random(9)
    rows = [(i, prose(rng, 150), "en", f"s{i % 3}") for i in range(900)]
    # Made-up junk: half of its words are symbols.
    rows += [(1000 + i, " ".join(prose(rng, 60).split() + rng.choices(["#$%", "<<>>", "**|**"], k=60)), "en", "junk") for i in range(100)]
    kept = {r["doc_id"] for r in quality_rules.document_verdicts(documents(spark, rows)).where("kept").collect()}
    assert not any(doc >= 1000 for doc in kept) and len(kept) > 890


def test_odd_rows(spark):
    docs = odd_documents(spark)
    out = quality_rules.document_verdicts(docs).collect()
    assert sorted(tuple(r[c] for c in quality_rules.COUNTS) for r in out) == sorted(plain_counts(r["text"]) for r in docs.select("text").collect() if len(r["text"] or "") < 10**4) + [
        plain_counts_of_repeats(r["text"]) for r in docs.select("text").collect() if len(r["text"] or "") >= 10**4
    ]
    assert quality_rules.good_documents(docs).columns == docs.columns
    assert quality_rules.document_verdicts(docs.limit(0)).collect() == []


def plain_counts_of_repeats(text):
    """Counts of a single word repeated many times."""
    n = len(text.split())
    return n, n * len(text.split()[0]), 0, 0, n if n > 5 else 0
