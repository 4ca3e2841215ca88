"""Word shingles of whole texts as 64-bit hashes, computed on Arrow buffers.

Words are the runs of bytes other than ASCII white space, by default with A-Z lower-cased. A
shingle is a window of consecutive words. All arithmetic is modulo 2**64, so a hash
depends on nothing but the words and is the same in every process.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5
#: Bytes of text hashed at a time; bounds the working memory, not the texts.
CHUNK_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo 2**64."""
    out = np.ones(max(n, 1), dtype=np.uint64)
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done : done + more] = out[:more] * np.uint64(pow(base, done, 1 << 64))
        done += more
    return out


_TABLES: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if not _TABLES or len(_TABLES["up"]) < n:
        size = max(n, CHUNK_BYTES)
        _TABLES["up"], _TABLES["down"] = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    return _TABLES["up"], _TABLES["down"]


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Bytes of consecutive texts in pieces of about CHUNK_BYTES, never cutting a text.

    Yields the index of the first text, the bytes, and the texts' offsets in them. A
    null counts as an empty text.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.empty(0, dtype=np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def portions(batch: pa.RecordBatch, most: int = 8 * CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of a batch with a column ``text`` in runs of at most ``most`` bytes of text, or one row."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(batch):
        last = int(np.searchsorted(ends, (ends[first - 1] if first else 0) + most, side="right"))
        yield batch.slice(first, max(last, first + 1) - first)
        first = max(last, first + 1)


def word_spans(data: np.ndarray, offsets: np.ndarray, spaces: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """Places of the first and the last byte of every word; ``spaces`` tells for each byte whether it parts words."""
    solid = ~spaces[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = solid[edges]
    finishes = solid.copy()
    finishes[:-1] &= ~solid[1:]
    finishes[edges - 1] = solid[edges - 1]
    return np.flatnonzero(begins), np.flatnonzero(finishes)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: bool = True) -> np.ndarray:
    """Hash of the bytes from each start to its end; with ``fold``, A-Z count as a-z."""
    up, down = _power_tables(len(data))
    sums = np.cumsum((_BYTE_VALUES[_LOWER] if fold else _BYTE_VALUES)[data] * up[: len(data)], dtype=np.uint64)
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    return mix((sums[ends] - before) * down[starts])


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and for each text the index of its first word (one more at the end).

    With ``fold``, A-Z count as a-z.
    """
    if not len(data):
        return np.empty(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    starts, ends = word_spans(data, offsets)
    return span_hashes(data, starts, ends, fold), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, firsts: np.ndarray, width: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every window of ``width`` words, and each text's first window as in word_hashes.

    A text with fewer words has one window, its whole sequence; one without words has none.
    """
    counts = np.diff(firsts)
    factors = _powers(0xD6E8FEB86659FD93, width + 1)[1:]
    padded = np.concatenate([words, np.zeros(width - 1, dtype=np.uint64)])
    windows = np.zeros(len(words), dtype=np.uint64)
    for k in range(width):
        windows += padded[k : k + len(words)] * factors[k]
    for i in np.flatnonzero((counts > 0) & (counts < width)):
        windows[firsts[i]] = np.sum(words[firsts[i] : firsts[i + 1]] * factors[: counts[i]], dtype=np.uint64)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    new_firsts = np.concatenate([[0], np.cumsum(made)])
    keep = np.arange(new_firsts[-1]) + np.repeat(firsts[:-1] - new_firsts[:-1], made)
    return mix(windows[keep]), new_firsts


def shingle_sets(texts: pa.Array, width: int = SHINGLE_WORDS) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes in ascending order."""
    for _, data, offsets in text_chunks(texts):
        hashes, firsts = shingle_hashes(*word_hashes(data, offsets), width)
        for i in range(len(offsets) - 1):
            yield np.unique(hashes[firsts[i] : firsts[i + 1]])
