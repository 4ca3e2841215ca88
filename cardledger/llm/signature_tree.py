"""Pairs of sets that may overlap enough, found by descending a signature tree in pairs.

A node stands for up to FANOUT nodes below it. It holds the union of their token bitmaps
and the range of their set sizes. Two nodes are left together once no set under the one
can be similar enough to a set under the other.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8
BITS = 2048
#: Node pairs looked at together; bounds the working memory.
CHUNK = 8192


def bitmap(tokens: np.ndarray) -> np.ndarray:
    """BITS bits as uint64 words, with the bit of each token's hash set."""
    flags = np.zeros(BITS, dtype=np.uint8)
    flags[(tokens & np.uint64(BITS - 1)).astype(np.int64)] = 1
    return np.packbits(flags).view(np.uint64)


class _Level:
    """Nodes as columns: bitmaps, least and most tokens, most tokens hidden behind a shared bit, most
    tokens that other sets hold too, and groups."""

    def __init__(self, bits, low, high, hidden, common, first, last):
        self.bits, self.low, self.high, self.hidden, self.common, self.first, self.last = bits, low, high, hidden, common, first, last

    def above(self) -> _Level:
        at = np.arange(0, len(self.low), FANOUT)
        return _Level(
            np.bitwise_or.reduceat(self.bits, at), np.minimum.reduceat(self.low, at), np.maximum.reduceat(self.high, at),
            np.maximum.reduceat(self.hidden, at), np.maximum.reduceat(self.common, at), np.minimum.reduceat(self.first, at), np.maximum.reduceat(self.last, at),
        )

    def spare(self, i: np.ndarray, j: np.ndarray, per_cent: int) -> np.ndarray:
        """Greatest possible overlap less the least that is needed; negative if the pair can't match.

        Sets of a and b tokens match at ``per_cent`` or more of their union if they share
        per_cent / (100 + per_cent) of a + b. Only tokens with a common bit can be shared,
        besides those hidden behind another token's bit, and only those that some other set holds.
        """
        most = np.bitwise_count(self.bits[i] & self.bits[j]).sum(axis=1, dtype=np.int64) + np.minimum(self.hidden[i], self.hidden[j])
        most = np.minimum(most, np.minimum(self.common[i], self.common[j]))
        spare = most - -(-per_cent * (self.low[i] + self.low[j]) // (100 + per_cent))
        apart = (100 * self.high[i] < per_cent * self.low[j]) | (100 * self.high[j] < per_cent * self.low[i])
        joined = (self.first[i] == self.last[i]) & (self.first[j] == self.last[j]) & (self.first[i] == self.first[j])
        return np.where(apart | joined, -1, spare)


def candidates(
    sizes: np.ndarray, common: np.ndarray, bits: np.ndarray, groups: np.ndarray, per_cent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Index pairs of sets from different groups that can match, with their spare overlap.

    ``common`` is how many of its tokens a set has in common with any other sets, all together.
    """
    order = np.argsort(sizes, kind="stable")
    sizes, common, bits, groups = sizes[order].astype(np.int64), common[order].astype(np.int64), bits[order], groups[order]
    levels = [_Level(bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64), common, groups, groups)]
    while len(levels[-1].low) > FANOUT:
        levels.append(levels[-1].above())
    left, right = np.triu_indices(len(levels[-1].low))
    waiting, found = [(len(levels) - 1, left, right)], []
    while waiting:
        depth, i, j = waiting.pop()
        if len(i) > CHUNK:
            waiting.append((depth, i[CHUNK:], j[CHUNK:]))
            i, j = i[:CHUNK], j[:CHUNK]
        if depth == 0:
            i, j = i[i < j], j[i < j]
        spare = levels[depth].spare(i, j, per_cent)
        i, j, spare = i[spare >= 0], j[spare >= 0], spare[spare >= 0]
        if depth == 0:
            found.append((order[i], order[j], spare))
            continue
        below, step = len(levels[depth - 1].low), np.arange(FANOUT)
        left = np.repeat(i[:, None] * FANOUT + step, FANOUT, axis=1).ravel()
        right = np.tile(j[:, None] * FANOUT + step, FANOUT).ravel()
        inside = (left < below) & (right < below) & (left <= right)
        waiting.append((depth - 1, left[inside], right[inside]))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.empty(0, dtype=np.int64),) * 3


def best_of_each(left: np.ndarray, right: np.ndarray, spare: np.ndarray) -> np.ndarray:
    """Positions of the pairs that are the most promising one of their left or right set."""
    order = np.argsort(-spare, kind="stable")
    return np.unique(np.concatenate([order[np.unique(side[order], return_index=True)[1]] for side in (left, right)]))
