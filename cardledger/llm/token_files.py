"""Texts as token ids in binary shards, with constant-time access by document key.

A shard is one row of a Parquet table, so that Spark commits, prunes and recovers shards
like any other data, on any storage. It holds the ids of consecutive documents as one raw
little-endian payload, and an index: a minimal perfect hash maps a document key to a slot,
where a fingerprint of the key and the document's place in the payload are stored.
"""

from __future__ import annotations

import itertools
import os
import struct
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardledger.llm import perfect_hash, shingles, worker_code
from cardledger.llm.spaced_parts import SpacedParts
from cardledger.llm.token_counts import byte_letters

#: A shard is closed once its payload has this many bytes.
SHARD_BYTES = 4 << 20
#: Parts encoded as one text. The tokenizer holds over a hundred bytes for each token of a text.
JOINED_PARTS = 20_000

SHARD_SCHEMA = (
    "partition int, shard int, before bigint, n_ids bigint, first_doc bigint, last_doc bigint, id_bytes int, "
    "doc_ids array<bigint>, ends array<bigint>, payload binary, "
    "level_sizes array<bigint>, level_bits binary, fingerprints binary, places binary"
)


class Encoder:
    """Ids of texts as uint32 bytes, by the tokenizer with this JSON description."""

    def __init__(self, spec: str):
        # Spark runs a worker for every core, so the tokenizer needs no threads of its own.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.parts = SpacedParts(lambda part: self._encode([part])[0])
        vocabulary, space = self.tokenizer.get_vocab(), byte_letters()[ord(" ")]
        self.spaced = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.spaced[[i for token, i in vocabulary.items() if token.startswith(space)]] = True

    def _encode(self, parts: list[str]) -> list[bytes]:
        # The batch call leaves out the offsets, which cost more than the ids.
        found = (encoding.ids for encoding in self.tokenizer.encode_batch_fast(parts, add_special_tokens=False))
        return [struct.pack(f"<{len(ids)}I", *ids) for ids in found]

    def _encode_spaced(self, parts: list[str]) -> list[bytes]:
        """Ids of parts that each hold one space, before a printing character at their start.

        Encoded as one text, they cost less than one by one. Each begins at a token with a space.
        """
        (joined,) = self._encode(["".join(parts)])
        starts = np.flatnonzero(self.spaced[np.frombuffer(joined, dtype="<u4")]) * 4
        if len(starts) != len(parts):  # A special token that holds a space can join parts.
            return self._encode(parts)
        return [joined[start:end] for start, end in itertools.pairwise([*starts.tolist(), len(joined)])]

    def _encode_all(self, parts: list[str]) -> list[bytes]:
        runs = (parts[first : first + JOINED_PARTS] for first in range(0, len(parts), JOINED_PARTS))
        return [ids for run in runs for ids in self._encode_spaced(run)]

    def ids(self, texts: list[str]) -> list[bytes]:
        return [b"".join(parts) for parts in self.parts.of_all(texts, self._encode_all)]


def _shard(partition: int, shard: int, before: int, doc_ids: list, ids: list[bytes], id_bytes: int) -> dict:
    """One row of SHARD_SCHEMA. The index holds the first place of each key that is not null."""
    ends = np.cumsum([len(x) // 4 for x in ids])
    payload = np.frombuffer(b"".join(ids), dtype="<u4").astype(f"<u{id_bytes}")
    known = [i for i, doc in enumerate(doc_ids) if doc is not None]
    keys, first = np.unique(np.array([doc_ids[i] for i in known], dtype=np.int64), return_index=True)
    keys = keys.view(np.uint64)
    sizes, bits = perfect_hash.build(keys)
    slots = perfect_hash.all_slots(sizes, bits, keys)
    prints, places = np.empty(len(keys), dtype="<u4"), np.empty(len(keys), dtype="<u4")
    prints[slots] = perfect_hash.fingerprints(keys)
    places[slots] = np.array(known, dtype=np.int64)[first]
    return {
        "partition": partition, "shard": shard, "before": before, "n_ids": int(ends[-1]),
        "first_doc": min((doc_ids[i] for i in known), default=None), "last_doc": max((doc_ids[i] for i in known), default=None),
        "id_bytes": id_bytes, "doc_ids": doc_ids, "ends": ends, "payload": payload.tobytes(),
        "level_sizes": sizes, "level_bits": bits.tobytes(), "fingerprints": prints.tobytes(), "places": places.tobytes(),
    }


def write_token_shards(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Write every text's ids, closed by ``end_id``, to a new table at ``path`` in ascending doc_id order.

    A null text counts as empty. Repeated doc_ids all stay, in the order of their texts'
    hashes; documents with a null doc_id come first and are in no index.
    """
    from tokenizers import Tokenizer

    worker_code.ship(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    id_bytes = 2 if max(end_id + 1, Tokenizer.from_str(content).get_vocab_size()) <= 1 << 16 else 4
    spec = docs.sparkSession.sparkContext.broadcast(content)
    schema = pa.schema([
        ("partition", pa.int32()), ("shard", pa.int32()), ("before", pa.int64()), ("n_ids", pa.int64()),
        ("first_doc", pa.int64()), ("last_doc", pa.int64()), ("id_bytes", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("payload", pa.binary()),
        ("level_sizes", pa.list_(pa.int64())), ("level_bits", pa.binary()), ("fingerprints", pa.binary()), ("places", pa.binary()),
    ])
    end = np.array([end_id], dtype="<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, partition = worker_code.remembered(Encoder, spec.value), TaskContext.get().partitionId()
        doc_ids, ids, size, shard, before = [], [], 0, 0, 0
        for batch in itertools.chain.from_iterable(map(shingles.portions, batches)):
            found = encoder.ids([text or "" for text in batch["text"].to_pylist()])
            for doc, own in zip(batch["doc_id"].to_pylist(), found, strict=True):
                doc_ids.append(doc)
                ids.append(own + end)
                size += len(ids[-1])
                if size * id_bytes // 4 >= SHARD_BYTES:
                    row = _shard(partition, shard, before, doc_ids, ids, id_bytes)
                    yield pa.RecordBatch.from_pylist([row], schema=schema)
                    doc_ids, ids, size, shard, before = [], [], 0, shard + 1, before + row["n_ids"]
        if doc_ids:
            yield pa.RecordBatch.from_pylist([_shard(partition, shard, before, doc_ids, ids, id_bytes)], schema=schema)

    order = ["doc_id", F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(encode, SHARD_SCHEMA).write.option("compression", "zstd").parquet(path)


def _documents_of(row: dict) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """doc_id, place of the first id in the shard, and ids of each document of a shard, found through its index."""
    payload, ends = np.frombuffer(row["payload"], dtype=f"<u{row['id_bytes']}"), [0, *row["ends"]]
    known = [doc for doc in row["doc_ids"] if doc is not None]
    keys, times = np.unique(np.array(known, dtype=np.int64), return_counts=True)
    hashed = keys.view(np.uint64)
    slots = perfect_hash.all_slots(np.array(row["level_sizes"], dtype=np.int64), np.frombuffer(row["level_bits"], dtype=np.uint8), hashed)
    if (np.frombuffer(row["fingerprints"], dtype="<u4")[slots] != perfect_hash.fingerprints(hashed)).any():
        raise ValueError(f"the index of shard {row['shard']} of partition {row['partition']} doesn't fit its documents")
    places = np.frombuffer(row["places"], dtype="<u4")[slots]
    # Documents without a key come first, and those that repeat one follow its first.
    found = [(None, 0, len(row["doc_ids"]) - len(known)), *zip(keys.tolist(), places.tolist(), times.tolist(), strict=True)]
    for doc, place, n in found:
        for at in range(place, place + n):
            yield doc, ends[at], payload[ends[at] : ends[at + 1]]


def token_file_documents(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document, read back from the shards.

    ``start`` is the number of ids of all documents before it; the checksum is that of the
    ids as little-endian unsigned 32-bit integers.
    """
    worker_code.ship(spark)
    shards = spark.read.parquet(path)
    names = ["partition", "doc_id", "start", "n_tokens", "ids_crc32"]
    schema = pa.schema([(name, pa.int64()) for name in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = [
                    (doc, row["before"] + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                    for doc, start, ids in _documents_of(row)
                ]
                columns = [[row["partition"]] * len(found), *map(list, zip(*found, strict=True))]
                yield pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    # One row for each partition of the write: few, however many documents there are.
    sums = shards.groupBy("partition").agg(F.sum("n_ids").alias("n"))
    bases = sums.select("partition", (F.sum("n").over(Window.orderBy("partition")) - F.col("n")).alias("base"))
    index = ["level_sizes", "level_bits", "fingerprints", "places"]
    payloads = shards.select("partition", "shard", "before", "id_bytes", "doc_ids", "ends", "payload", *index)
    found = payloads.mapInArrow(read, ", ".join(f"{name} bigint" for name in names))
    return found.join(F.broadcast(bases), "partition").select("doc_id", (F.col("start") + F.col("base")).alias("start"), "n_tokens", "ids_crc32")


def fetch_token_ids(spark: SparkSession, path: str, doc_ids: Sequence[int]) -> DataFrame:
    """doc_id and ids (with the end id) of the given documents, found through the shards' indexes.

    Only shards whose key range holds a wanted key are read. Of a key repeated within a
    shard its first document is returned; unknown keys have no row.
    """
    worker_code.ship(spark)
    wanted = sorted({int(x) for x in doc_ids})
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int64()))])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys = np.array([k for k in wanted if row["first_doc"] <= k <= row["last_doc"]], dtype=np.int64).view(np.uint64)
                slots = perfect_hash.slots(np.array(row["level_sizes"]), np.frombuffer(row["level_bits"], dtype=np.uint8), keys)
                known = (slots >= 0) & (np.frombuffer(row["fingerprints"], dtype="<u4")[slots] == perfect_hash.fingerprints(keys))
                places = np.frombuffer(row["places"], dtype="<u4")[slots[known]]
                payload, ends = np.frombuffer(row["payload"], dtype=f"<u{row['id_bytes']}"), [0, *row["ends"]]
                ids = [payload[ends[p] : ends[p + 1]].tolist() for p in places]
                yield pa.RecordBatch.from_arrays([pa.array(keys[known].view(np.int64)), pa.array(ids, type=pa.list_(pa.int64()))], schema=schema)

    ranges = F.exists(F.lit(wanted).cast("array<bigint>"), lambda k: k.between(F.col("first_doc"), F.col("last_doc")))
    index = ["first_doc", "last_doc", "id_bytes", "ends", "payload", "level_sizes", "level_bits", "fingerprints", "places"]
    return spark.read.parquet(path).where(ranges).select(*index).mapInArrow(find, "doc_id bigint, ids array<bigint>")
