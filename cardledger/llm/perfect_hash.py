"""Minimal perfect hashing: n distinct keys onto the slots 0 to n-1, in about 3 bits a key.

Every key hashes to a bit of the first level. Bits that only one key reached are set; the
other keys go on to a smaller next level. A key's slot is the number of set bits before its
own.
"""

from __future__ import annotations

import numpy as np

from cardledger.llm.shingles import mix

_ROOM = 1.5
_BLOCK = 512


def _positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sizes of the levels and their bits, one level after the other, for distinct uint64 keys."""
    sizes, levels = [], []
    while len(keys):
        size = max(_BLOCK, -(-int(_ROOM * len(keys)) // _BLOCK) * _BLOCK)
        at = _positions(keys, len(sizes), size)
        reached = np.bincount(at, minlength=size)
        sizes.append(size)
        levels.append(reached == 1)
        keys = keys[reached[at] > 1]
    return np.array(sizes, dtype=np.int64), np.packbits(np.concatenate([*levels, np.zeros(0, dtype=bool)]))


def slots(sizes: np.ndarray, bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Slot of each key; a key that was not built in gets any slot, or -1."""
    out = np.full(len(keys), -1, dtype=np.int64)
    before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits).reshape(-1, _BLOCK // 8).sum(axis=1, dtype=np.int64))])
    start, open_ = 0, np.arange(len(keys))
    for level, size in enumerate(sizes):
        at = start + _positions(keys[open_], level, int(size))
        hit = (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1
        for i, bit in zip(open_[hit], at[hit], strict=True):
            block = int(bit) // _BLOCK
            inside = np.unpackbits(bits[block * _BLOCK // 8 : (int(bit) >> 3) + 1], count=int(bit) - block * _BLOCK)
            out[i] = before[block] + int(inside.sum())
        open_ = open_[~hit]
        start += int(size)
    return out


def all_slots(sizes: np.ndarray, bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Slots of many built-in keys at once, from one running count over all bits."""
    out = np.empty(len(keys), dtype=np.int64)
    flags = np.unpackbits(bits)
    ranks = np.cumsum(flags, dtype=np.int64)
    start, open_ = 0, np.arange(len(keys))
    for level, size in enumerate(sizes):
        at = start + _positions(keys[open_], level, int(size))
        hit = flags[at] == 1
        out[open_[hit]] = ranks[at[hit]] - 1
        open_ = open_[~hit]
        start += int(size)
    return out


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 bits of each key that its slot does not depend on; tells a foreign key apart."""
    return (mix(keys ^ np.uint64(0xA5A5A5A55A5A5A5A)) >> np.uint64(32)).astype(np.uint32)
