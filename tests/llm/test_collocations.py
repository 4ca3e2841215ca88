"""Phrase counts and scores against a plain count of everything."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from cardledger.llm import collocations, quotient_filter, shingles
from tests.llm.corpus import documents, odd_documents


def brute_force(rows, least, top):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            found = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for k in range(1, 5):
                counts[lang or "und"].update(tuple(found[i : i + k]) for i in range(len(found) - k + 1))
    out = []
    for lang, c in counts.items():
        candidates = {p: a for p, a in c.items() if a >= least and len(p) > 1}
        ranked = []
        for p, a in candidates.items():
            around = [f for q, f in candidates.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q)))]
            if not any(100 * f >= 80 * a for f in around):
                score, _, left, right = min((2_000_000 * a // (c[p[:k]] + c[p[k:]]), k, c[p[:k]], c[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:top]):
            out.append((lang, i + 1, p.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def mined(docs, **options):
    return sorted(tuple(r) for r in collocations.collocations(docs, **options).collect())


def test_equals_plain_count(spark, monkeypatch):
    # Many ranges and small blocks, as on a large corpus.
    monkeypatch.setattr(collocations, "_TASK_KEYS", 50)
    monkeypatch.setattr(collocations, "_TASK_PHRASES", 20)
    dice = random.Random(5)
    words = ["New", "york", "city", "a", "B", "ß", "x9", "-", "the"]
    rows = [(i, "".join(dice.choice(words) + dice.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(60)), dice.choice(["en", "de", None, "und"]), "s") for i in range(80)]
    for top in (7, 2000):
        assert mined(documents(spark, rows), least=4, top=top) == brute_force([(r[2], r[1]) for r in rows], 4, top)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert mined(docs, least=2) == brute_force([(r.lang, r.text) for r in docs.collect()], 2, 2000)
    assert mined(docs.limit(0)) == []


def test_filters_are_lossless():
    dice = np.random.default_rng(3)
    keys = dice.integers(0, 2**63, 5000).astype(np.uint64)
    assert (quotient_filter.unmix(shingles.mix(keys)) == keys).all()
    for n in (0, 1, 2, 3, 300, 5000):
        own, counts = np.unique(keys[:n]), dice.integers(1, 1000, n)
        for shared in (0, 1, 5):
            part = own >> np.uint64(63 - shared) == 0
            read = quotient_filter.unpack(quotient_filter.pack(own[part], counts[part], shared))
            assert (read[0] == own[part]).all() and (read[1] == counts[part]).all()
    keys, counts = quotient_filter.merge([(np.array([1, 5], dtype=np.uint64), np.array([1, 2])), (np.array([5, 9], dtype=np.uint64), np.array([300, 4]))])
    assert keys.tolist() == [1, 5, 9] and counts.tolist() == [1, 302, 4]
