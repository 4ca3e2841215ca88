import random
import zlib
from collections import Counter, defaultdict

from cardledger.llm.kd_sharding import shard_by_metadata
from tests.llm.corpus import documents, odd_documents


def test_shards_are_even_whole_and_numbered(spark):
    rng = random.Random(5)
    rows = [(i, "w" * rng.choice([10, 50, 200, 900]) + str(i), rng.choice(["en", "de", None]), f"s{rng.randrange(6)}") for i in range(4000)]
    rows += [(5000 + i, f"copy {i // 3} " * 20, "en", f"s{i % 6}") for i in range(300)]
    out = shard_by_metadata(documents(spark, rows)).collect()
    texts = {r[0]: r[1].encode() for r in rows}
    assert {r["doc_id"]: (r["size"], r["text_crc32"]) for r in out} == {d: (len(t) + 1, zlib.crc32(t)) for d, t in texts.items()}
    sums, slots, shards = Counter(), defaultdict(list), defaultdict(set)
    for r in out:
        sums[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
        shards[texts[r["doc_id"]]].add(r["shard"])
        assert (r["law"], r["grown_shard"]) == ("bytes", None)
    mean = sum(sums.values()) / 16
    assert set(sums) == set(range(16)) and all(abs(s - mean) < 0.05 * mean for s in sums.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())


def test_a_text_with_very_many_copies_is_spread(spark):
    rows = [(i, "the same text " * 8 if i % 2 else f"text {i} " * 12) for i in range(6000)]
    sums = Counter()
    for r in shard_by_metadata(documents(spark, rows)).collect():
        sums[r["shard"]] += r["size"]
    assert max(sums.values()) < 1.15 * min(sums.values())


def test_large_groups_of_copies_stay_whole(spark):
    # Copies of one text fill most of a shard, those of others a half.
    counts = {"a": 240, "b": 130, "c": 130, "d": 30}
    rows = [(f"{name} same text " * 8)[:90] for name, n in counts.items() for _ in range(n)]
    rows += [f"text {i} ".ljust(90, "x") for i in range(4000 - len(rows))]
    sums, shards = Counter(), defaultdict(set)
    for r in shard_by_metadata(documents(spark, list(enumerate(rows)))).collect():
        sums[r["shard"]] += r["size"]
        shards[rows[r["doc_id"]]].add(r["shard"])
    assert all(len(s) == 1 for s in shards.values())
    assert len(sums) == 16 and max(sums.values()) < 1.05 * min(sums.values())


def test_odd_rows(spark):
    docs = odd_documents(spark)
    out = shard_by_metadata(docs).collect()
    assert sorted((r["doc_id"] or -1, r["size"]) for r in out) == sorted((r["doc_id"] or -1, len((r["text"] or "").encode()) + 1) for r in docs.collect())
    assert shard_by_metadata(docs.limit(0)).collect() == []
