import random
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardledger.llm import source_mixing
from tests.llm.corpus import documents, odd_documents


def targets(sizes):
    """Budgets by repeated sharing: what goes beyond three times a source's size is shared again."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode("utf-8")) + [None] * (None in sizes)
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    out, open_, left = dict.fromkeys(names, 0.0), set(names), float(sum(sizes.values()))
    while left > 1e-6 and open_:
        total = sum(weight[s] for s in open_)
        for s in open_:
            out[s] += left * weight[s] / total
        left = sum(max(0.0, out[s] - 3 * sizes[s]) for s in names)
        out = {s: min(out[s], 3.0 * sizes[s]) for s in names}
        open_ = {s for s in open_ if out[s] < 3 * sizes[s]}
    return out


def mixed(docs):
    rows = source_mixing.mix(source_mixing.measured(docs))
    return rows.select("doc.doc_id", "source", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies").collect()


def test_taken_words_meet_the_targets(spark):
    rng = random.Random(3)
    share = {"a": 30, "b": 900, "é": 200, "Z": 40, None: 300, "": 60, "only empty": 2}
    rows = [(i, "" if s == "only empty" else "word " * rng.choice([1, 2, 7, 30, 31, 200]), None, s) for i, s in enumerate(s for s, n in share.items() for _ in range(n))]
    docs = documents(spark, rows)
    out = mixed(docs)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in out:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        assert r["taken"] <= 3 * r["size"]
    want = targets(sizes)
    for r in out:
        assert r["source_size"] == sizes[r["source"]]
        assert abs(r["target"] - want[r["source"]]) < 1e-6 * max(1, want[r["source"]])
    assert all(abs(taken[s] - want[s]) <= 1 for s in sizes)
    assert sorted(mixed(docs.repartition(3)), key=str) == sorted(out, key=str)


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 9), min_size=1, max_size=8), st.floats(0, 1))
def test_fill_reaches_the_best_sum(counts, part):
    lengths, numbers = np.array(sorted(counts)), np.array([counts[k] for k in sorted(counts)])
    budget = int((lengths * numbers).sum() * part)
    reach = {0}
    for length, n in counts.items():
        reach = {s + k * length for s in reach for k in range(n + 1)}
    taken = source_mixing.fill(lengths, numbers, budget)
    assert ((0 <= taken) & (taken <= numbers)).all()
    got = int((taken * lengths).sum())
    assert got <= budget and budget - got <= lengths.max()
    assert source_mixing._knapsack(lengths, numbers, budget) @ lengths == max(s for s in reach if s <= budget)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert len(mixed(docs)) == docs.count()
    assert mixed(docs.limit(0)) == []
