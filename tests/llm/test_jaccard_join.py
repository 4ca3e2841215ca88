"""The Jaccard join against a comparison of all pairs."""

import random
import re

import pytest

from cardledger.llm import jaccard_join

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def brute_force(rows, width=5):
    sets = []
    for _, text in rows:
        words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(rows)))

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group[root(i)] = root(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[root(i)] = min(doc, least.get(root(i), doc))
    return sorted(((doc, len(sets[i]), least.get(root(i)) if sets[i] else doc) for i, (doc, _) in enumerate(rows)), key=str)


def result(spark, rows):
    docs = spark.createDataFrame([(doc, text, None, "s", 1) for doc, text in rows], SCHEMA)
    return sorted((tuple(r) for r in jaccard_join.near_copies(docs).select("doc_id", "n_shingles", "component_id").collect()), key=str)


def edited(rng, words, share):
    """The words with about this share of them replaced."""
    return [rng.choice("pqrstuvw") * 3 if rng.random() < share else w for w in words]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_comparison_of_all_pairs(spark, seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(40)]
    passage = rng.choices(vocabulary, k=60)
    texts = []
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([3, 6, 12, 40, 150]))
        texts.append(base)
        texts += [edited(rng, base, rng.choice([0.0, 0.01, 0.03, 0.06])) for _ in range(rng.randint(0, 6))]
    texts += [passage + rng.choices(vocabulary, k=rng.choice([5, 12, 15, 18, 22, 80])) for _ in range(20)]
    large = rng.choices(vocabulary, k=120)
    texts += [edited(rng, large, 0.025) for _ in range(40)]
    rng.shuffle(texts)
    rows = [(100 + i, " ".join(t)) for i, t in enumerate(texts)]
    assert result(spark, rows) == brute_force(rows)


def test_odd_rows(spark):
    rows = [
        (5, None), (6, ""), (7, " \n\t"), (8, "One two"), (3, "oNE  two"), (9, "one two three"), (4, "É a b c d e"), (2, "é a b c d e"),
        (10, "x " * 5000), (11, "x " * 70), (12, "a b c d e f g"), (12, "k l m n o p q"), (1, "K L M n o p q"), (None, "a b c d e f g"),
    ]
    assert result(spark, rows) == brute_force(rows)


def test_empty_table(spark):
    assert result(spark, []) == []


def test_pages_with_a_common_template_are_no_candidates(spark, monkeypatch):
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(5000)]
    template = rng.choices(vocabulary, k=400)
    rows = [(i, " ".join(template + rng.choices(vocabulary, k=100))) for i in range(150)]
    found, meetings = [], jaccard_join._meetings

    def watched(*given):
        pairs = meetings(*given)
        found.append(pairs.count())
        return pairs

    monkeypatch.setattr(jaccard_join, "_meetings", watched)
    assert [r[0] for r in result(spark, rows)] == [r[2] for r in result(spark, rows)]
    assert found == [0] * 4
