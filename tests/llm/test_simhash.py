"""Fingerprint groups against a comparison of all pairs."""

import random

import xxhash

from cardledger.llm import simhash
from tests.llm.corpus import documents, odd_documents


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum((2 * sum(h >> bit & 1 for h in hashes) > len(hashes)) << bit for bit in range(64))


def brute_force(rows):
    """(doc_id, fingerprint, component_id) of rows (doc_id, fingerprint), every pair compared."""
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (rows[i][1] ^ rows[j][1]).bit_count() <= 2 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {}
    for (doc, _), g in zip(rows, group, strict=True):
        least[g] = min((x for x in (doc, least.get(g)) if x is not None), default=None)
    return sorted(((doc, f"{bits:016x}", least[g]) for (doc, bits), g in zip(rows, group, strict=True)), key=str)


def grouped(docs):
    return sorted((tuple(r) for r in simhash.fingerprint_groups(docs).collect()), key=str)


def test_equals_all_pairs(spark):
    dice = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for i in range(60):
        text = dice.choices(words, k=dice.choice([1, 2, 5, 300]))
        rows.append((3 * i, " ".join(text)))
        text[dice.randrange(len(text))] = "changed"
        rows.append((3 * i + 1, " \n".join(text).upper()))
    want = brute_force([(doc, plain_fingerprint(text)) for doc, text in rows])
    assert grouped(documents(spark, rows)) == want
    assert any(doc != component for doc, _, component in want)


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert grouped(docs) == brute_force([(r.doc_id, plain_fingerprint(r.text)) for r in docs.collect()])
    assert grouped(docs.limit(0)) == []


def test_links_of_close_fingerprints(spark):
    # Fingerprints in chains of one, two and three changed bits, the sign bit among them.
    dice = random.Random(2)
    prints = set()
    for _ in range(20):
        bits = dice.getrandbits(64)
        for _ in range(15):
            prints.add(bits)
            for place in dice.choices([0, 63, *range(64)], k=dice.choice([1, 2, 3])):
                bits ^= 1 << place
    signed = [p - (p >> 63 << 64) for p in sorted(prints)]
    edges = simhash.close_fingerprints(spark.createDataFrame([(p,) for p in signed], "bits bigint")).collect()
    assert all(((e.a ^ e.b) % 2**64).bit_count() <= 2 for e in edges)
    names = {p: i for i, p in enumerate(signed)}
    linked = {i: i for i in names.values()}
    for e in edges:
        old, new = linked[names[e.a]], linked[names[e.b]]
        linked = {i: new if g == old else g for i, g in linked.items()}
    want = [component for _, _, component in sorted(brute_force([(i, p % 2**64) for p, i in names.items()]), key=lambda r: r[0])]
    firsts = {}
    assert [firsts.setdefault(linked[i], i) for i in sorted(linked)] == want
