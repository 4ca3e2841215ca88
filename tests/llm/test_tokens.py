"""Token counts and binary token files against the tokenizers library."""

import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardledger.llm import perfect_hash, token_counts, token_files
from tests.llm.corpus import ODD_TEXTS, documents, odd_documents

PIECES = ["a", "The", " ", "  ", "\n", "\t", " ", "\x1c", "\x85", "é", "12", "²", "'s", "'", "<|endoftext|>", "ing", "!", "日本", "\r\n", "😀", "_"]


def test_counts_equal_the_library(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as file:
        counter = token_counts.MergeCounter(file.read())

    @settings(max_examples=400, deadline=None)
    @given(st.one_of(st.text(), st.lists(st.sampled_from(PIECES), max_size=20).map("".join)))
    def check(text):
        assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False))

    check()


def test_count_table(spark, tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    docs = odd_documents(spark)
    rows = token_counts.with_token_counts(docs, tokenizer_file).collect()
    texts = [r["text"] or "" for r in docs.collect()]
    want = [len(tokenizer.encode(t, add_special_tokens=False)) for t in texts]
    assert [r["n_tokens"] for r in rows] == want
    assert [r["n_bytes"] for r in rows] == [len(t.encode()) for t in texts]
    assert [r["over_limit"] for r in rows] == [n > 512 for n in want]
    assert token_counts.with_token_counts(docs.limit(0), tokenizer_file).collect() == []


def test_other_tokenizers_are_refused(tokenizer_file):
    with open(tokenizer_file.replace("byte_bpe_50k", "word_bpe_49k"), encoding="utf-8") as file, pytest.raises(ValueError, match="byte-level"):
        token_counts.MergeCounter(file.read())


def test_ids_of_many_texts_equal_the_library(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()

    @settings(max_examples=200, deadline=None)
    @given(st.lists(st.one_of(st.text(), st.lists(st.sampled_from(PIECES), max_size=20).map("".join)), max_size=5))
    def check(texts):
        encoder.parts = token_files.SpacedParts(encoder.parts._heads.work)
        found = [np.frombuffer(ids, dtype="<u4").tolist() for ids in encoder.ids(texts)]
        assert found == [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]

    encoder = token_files.Encoder(spec)
    check()
    # A special token with a space, made up for the test, joins two parts.
    tokenizer.add_special_tokens([" <a b>"])
    encoder = token_files.Encoder(tokenizer.to_str())
    parts = [" x", " <a", " b>"]
    assert encoder._encode_spaced(parts) == encoder._encode(parts)


def encoded(tokenizer_file, rows):
    """(doc_id, start, n_tokens, checksum) and ids of (doc_id, text) rows in order."""
    tokenizer, start, out, every = Tokenizer.from_file(tokenizer_file), 0, [], []
    for doc, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        out.append((doc, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        every.append(ids)
        start += len(ids)
    return out, every


def test_token_files_round_trip(spark, tokenizer_file, tmp_dir, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD_BYTES", 500)
    rows = [(7 * i - 50, f"{ODD_TEXTS[i % len(ODD_TEXTS)] or ''} number {i}"[:4000]) for i in range(200)]
    token_files.write_token_shards(documents(spark, rows[::-1]).repartition(5), f"{tmp_dir}/tokens", tokenizer_file)
    got = token_files.token_file_documents(spark, f"{tmp_dir}/tokens").collect()
    want, ids = encoded(tokenizer_file, rows)
    assert sorted(map(tuple, got)) == want
    keys = [rows[3][0], rows[150][0], rows[199][0], 5, 10**12]
    found = token_files.fetch_token_ids(spark, f"{tmp_dir}/tokens", keys).collect()
    assert {r["doc_id"]: r["ids"] for r in found} == {rows[i][0]: ids[i] for i in (3, 150, 199)}


def test_token_files_of_odd_rows(spark, tokenizer_file, tmp_dir):
    docs = odd_documents(spark)
    token_files.write_token_shards(docs, f"{tmp_dir}/odd", tokenizer_file)
    got = token_files.token_file_documents(spark, f"{tmp_dir}/odd").collect()
    want, _ = encoded(tokenizer_file, [(r["doc_id"], r["text"]) for r in docs.collect()])
    assert sorted(((r["doc_id"], r["n_tokens"], r["ids_crc32"]) for r in got), key=str) == sorted(((d, n, c) for d, _, n, c in want), key=str)
    at = 0
    for r in sorted(got, key=lambda r: r["start"]):
        assert r["start"] == at
        at += r["n_tokens"]
    assert [r["doc_id"] for r in sorted(got, key=lambda r: r["start"]) if r["doc_id"] is not None] == sorted(r["doc_id"] for r in got if r["doc_id"] is not None)
    token_files.write_token_shards(docs.limit(0), f"{tmp_dir}/none", tokenizer_file)
    assert token_files.token_file_documents(spark, f"{tmp_dir}/none").collect() == []


def test_documents_are_found_through_the_index():
    ids = [np.array(x, dtype="<u4").tobytes() for x in ([1, 0], [2, 3, 0], [0], [4, 0])]
    row = token_files._shard(0, 0, 0, [None, -3, -3, 9], ids, 2)
    found = [(doc, start, list(x)) for doc, start, x in token_files._documents_of(row)]
    assert found == [(None, 0, [1, 0]), (-3, 2, [2, 3, 0]), (-3, 5, [0]), (9, 6, [4, 0])]
    assert len(list(token_files._documents_of(token_files._shard(0, 0, 0, [None], ids[:1], 2)))) == 1
    with pytest.raises(ValueError, match="index"):
        list(token_files._documents_of(row | {"fingerprints": bytes(8)}))


@pytest.mark.parametrize("n", [0, 1, 2, 700, 20_000])
def test_perfect_hash_is_minimal(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 2**63, n, dtype=np.uint64))
    sizes, bits = perfect_hash.build(keys)
    slots = perfect_hash.all_slots(sizes, bits, keys)
    assert sorted(slots) == list(range(len(keys)))
    assert (perfect_hash.slots(sizes, bits, keys[:500]) == slots[:500]).all()
