"""The language of a text, by a small convolutional network over its bytes.

Filters of several widths slide over the bytes of a fixed-length window. The highest
response of each filter in the window goes into a softmax over the languages. The network
is trained with numpy on a bounded sample of labelled texts. To label a text, all its
windows are scored in batches and their probabilities averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm import worker_code
from cardledger.llm.shingles import text_chunks

WINDOW = 256
WIDTHS, FILTERS = (2, 3, 4), 16
#: At most so many texts of each language are learned from, one window of each.
SAMPLE = 600
EPOCHS, BATCH, RATE = 14, 64, 0.01
UNKNOWN = "und"
#: Windows scored together; bounds the working memory.
_TOGETHER = 64


class ByteNetwork:
    """One table of filter weights per width (offset, byte, filter) and a dense layer."""

    def __init__(self, languages: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.languages = languages
        self.tables = [rng.normal(0, 0.1, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.dense = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(languages))).astype(np.float32)
        self.bias = np.zeros(len(languages), dtype=np.float32)

    def _responses(self, windows: np.ndarray) -> list[np.ndarray]:
        """Response of every filter at every place, for each width."""
        return [sum(table[k][windows[:, k : WINDOW - w + 1 + k]] for k in range(w)) for w, table in zip(WIDTHS, self.tables, strict=True)]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Of each language (column) for each window of WINDOW bytes (row)."""
        return self._softmax(np.concatenate([np.maximum(r.max(axis=1), 0) for r in self._responses(windows)], axis=1))

    def _softmax(self, pooled: np.ndarray) -> np.ndarray:
        scores = pooled @ self.dense + self.bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def train(self, windows: np.ndarray, labels: np.ndarray, seed: int = 0) -> None:
        """Gradient descent with per-weight step sizes; only the highest response of a filter learns."""
        rng = np.random.default_rng(seed)
        weights = [*self.tables, self.dense, self.bias]
        means, squares, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        for _ in range(EPOCHS):
            order = rng.permutation(len(windows))
            for batch in np.split(order, range(BATCH, len(order), BATCH)):
                step += 1
                for w, slope, mean, square in zip(weights, self._slopes(windows[batch], labels[batch]), means, squares, strict=True):
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope**2 - square)
                    w -= RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)

    def _slopes(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        responses = self._responses(windows)
        places = [r.argmax(axis=1) for r in responses]
        highest = np.concatenate([np.take_along_axis(r, p[:, None], axis=1)[:, 0] for r, p in zip(responses, places, strict=True)], axis=1)
        pooled = np.maximum(highest, 0)
        error = self._softmax(pooled)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.dense.T) * (highest > 0)
        slopes = []
        for i, (w, table, place) in enumerate(zip(WIDTHS, self.tables, places, strict=True)):
            slope = np.zeros_like(table)
            rows, filters = np.arange(len(windows))[:, None], np.arange(FILTERS)
            for k in range(w):
                np.add.at(slope[k], (windows[rows, place + k], filters), back[:, i * FILTERS : (i + 1) * FILTERS])
            slopes.append(slope)
        return [*slopes, pooled.T @ error, error.sum(axis=0)]


def padded_windows(data: np.ndarray) -> np.ndarray:
    """All bytes of a text as rows of WINDOW bytes, the last one filled up with spaces."""
    windows = np.full((-(-len(data) // WINDOW), WINDOW), 0x20, dtype=np.uint8)
    windows.ravel()[: len(data)] = data
    return windows


def labelled_sample(docs: DataFrame, per_language: int = SAMPLE) -> list[tuple[str, str]]:
    """(language, part of a text) for at most ``per_language`` texts of each language, by a hash of doc_id.

    A part starts anywhere in its text and is up to WINDOW characters long.
    """
    labelled = docs.where("lang is not null and length(trim(text)) > 0")
    counts = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    draw = F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / (1 << 30)
    start = F.pmod(F.xxhash64(F.lit("start"), "doc_id"), F.greatest(F.length("text") - WINDOW, F.lit(0)) + 1) + 1
    # Few rows are left for the window: about twice what is wanted.
    drawn = labelled.join(F.broadcast(counts), "lang").withColumn("draw", draw).where(F.col("draw") * F.col("n") < 2 * per_language)
    parts = drawn.select("lang", "draw", F.substring("text", start.cast("int"), F.lit(WINDOW)).alias("part"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("draw", "part"))
    rows = parts.withColumn("place", place).where(F.col("place") <= per_language)
    return sorted((r["lang"], r["part"]) for r in rows.select("lang", "part").collect())


def fit(sample: list[tuple[str, str]], seed: int = 0) -> ByteNetwork | None:
    """A network trained on (language, text); None if there is nothing to learn from.

    Every other text is cut short, so that short texts are told apart as well.
    """
    if not sample:
        return None
    rng = np.random.default_rng(seed)
    network = ByteNetwork(sorted({language for language, _ in sample}), seed)
    texts = [np.frombuffer(text.encode("utf-8")[:WINDOW], dtype=np.uint8) for _, text in sample]
    cut = [t if i % 2 else t[: rng.integers(8, WINDOW)] for i, t in enumerate(texts)]
    labels = np.array([network.languages.index(language) for language, _ in sample])
    network.train(np.concatenate([padded_windows(t) for t in cut]), labels, seed)
    return network


def _predict(network: ByteNetwork, texts: pa.Array) -> Iterator[tuple[str, float]]:
    for first, data, offsets in text_chunks(texts):
        windows = [padded_windows(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        every = np.concatenate(windows)
        scores = [network.probabilities(every[i : i + _TOGETHER]) for i in range(0, len(every), _TOGETHER)]
        scores = np.concatenate(scores) if scores else np.empty((0, len(network.languages)))
        at = 0
        for i, own in enumerate(windows):
            text = texts[first + i].as_py()
            if not text or not any(map(str.isalpha, text)):
                yield UNKNOWN, 0.0
            else:
                # The last window counts by the part of it that the text fills.
                share = np.full(len(own), float(WINDOW))
                share[-1] = (offsets[i + 1] - offsets[i] - 1) % WINDOW + 1
                mean = share @ scores[at : at + len(own)] / share.sum()
                yield network.languages[int(mean.argmax())], float(min(1.0, mean.max()))
            at += len(own)


def language_column(docs: DataFrame, network: ByteNetwork | None) -> Column:
    """Struct (lang_pred, score) of the column ``text``, from all its bytes.

    A null text, one without a letter, and every text without a network are ``und`` with
    score 0.
    """
    worker_code.ship(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        found = _predict(sent.value, pa.array(texts, type=pa.large_string())) if sent.value else ((UNKNOWN, 0.0) for _ in texts)
        return pd.DataFrame(found, columns=["lang_pred", "score"])

    return predict("text")


def identified(docs: DataFrame, seed: int = 0) -> DataFrame:
    """doc_id, held_out, lang_pred and score of every row of ``docs``.

    A quarter of the documents, by a checksum of doc_id, is held out from learning. The
    languages are the labels of the others. Labels are never used to predict.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    network = fit(labelled_sample(docs.select("doc_id", "text", "lang").where(~held_out)), seed)
    found = docs.select("doc_id", held_out.alias("held_out"), language_column(docs, network).alias("found"))
    return found.select("doc_id", "held_out", "found.lang_pred", "found.score")
