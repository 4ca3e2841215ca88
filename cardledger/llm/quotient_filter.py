"""Counts of 64-bit keys in counting quotient filters: sorted, compact and lossless.

A key is mixed invertibly, so that keys spread evenly. The leading bits of the result are
its quotient, which is not stored but told by the place of a set bit; the rest, the
remainder, is stored in full. So a filter gives back the very keys and counts it was made
of, and sorted filters of many shards merge into one.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence

import numpy as np

from cardledger.llm.shingles import mix

_HEADER = struct.Struct("<QBB")
#: Counts from here on take eight bytes more.
_LARGE = 255


def unmix(x: np.ndarray) -> np.ndarray:
    """The values that ``mix`` turns into ``x``."""
    x = x ^ (x >> np.uint64(31)) ^ (x >> np.uint64(62))
    x = x * np.uint64(pow(0x94D049BB133111EB, -1, 1 << 64))
    x = x ^ (x >> np.uint64(27)) ^ (x >> np.uint64(54))
    x = x * np.uint64(pow(0xBF58476D1CE4E5B9, -1, 1 << 64))
    return x ^ (x >> np.uint64(30)) ^ (x >> np.uint64(60))


def pack(keys: np.ndarray, counts: np.ndarray, shared: int = 0) -> bytes:
    """A filter of ascending mixed keys that have their first ``shared`` bits in common."""
    n = len(keys)
    quotient_bits = min(max(n.bit_length() - 1, 0), 63 - shared)
    rest = 64 - shared - quotient_bits
    quotients = (keys >> np.uint64(rest)) & np.uint64((1 << quotient_bits) - 1) if quotient_bits else np.zeros(n, dtype=np.uint64)
    places = np.zeros(n + (1 << quotient_bits), dtype=np.uint8)
    places[quotients.astype(np.int64) + np.arange(n)] = 1
    remainders = keys.astype("<u8").view(np.uint8).reshape(n, 8)[:, : -(-rest // 8)]
    large = counts[counts >= _LARGE].astype("<u8")
    parts = (np.packbits(places), remainders, np.minimum(counts, _LARGE).astype(np.uint8), large)
    return _HEADER.pack(n, quotient_bits, shared) + b"".join(p.tobytes() for p in parts)


def unpack(data: bytes, prefix: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """The mixed keys in ascending order, and their counts; ``prefix`` is the value of the shared first bits."""
    n, quotient_bits, shared = _HEADER.unpack_from(data)
    rest = 64 - shared - quotient_bits
    width, slots = -(-rest // 8), n + (1 << quotient_bits)
    read = np.frombuffer(data, dtype=np.uint8, offset=_HEADER.size)
    places, read = read[: -(-slots // 8)], read[-(-slots // 8) :]
    quotients = np.flatnonzero(np.unpackbits(places, count=slots)) - np.arange(n)
    remainders = np.zeros((n, 8), dtype=np.uint8)
    remainders[:, :width] = read[: n * width].reshape(n, width)
    keys = remainders.view("<u8").ravel().astype(np.uint64) & np.uint64((1 << rest) - 1)
    if rest < 64:
        keys |= (quotients.astype(np.uint64) | np.uint64(prefix << quotient_bits)) << np.uint64(rest)
    small, large = read[n * width : n * (width + 1)], read[n * (width + 1) :].tobytes()
    counts = small.astype(np.int64)
    counts[small == _LARGE] = np.frombuffer(large, dtype="<u8").astype(np.int64)
    return keys, counts


def merge(filters: Sequence[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Keys and summed counts of several filters' contents."""
    keys, counts = (np.concatenate(side) for side in zip(*filters, strict=True))
    # The stable sort takes each filter as the sorted run that it is.
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[: len(keys)])
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts
