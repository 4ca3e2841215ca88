"""Quality rules: fixed limits first, then robust outliers among documents of one kind.

Each document is a vector of text statistics. For every language and source, the minimum
covariance determinant gives the centre and spread of the most concentrated part of these
vectors, so that bad documents can't widen the limits that they are held against. Documents
too far from the centre, by Mahalanobis distance, are rejected.

The estimate is found by concentration steps over all documents: distances from the current
centre, their quantile in each group, and new moments of the nearer part. Each step is an
aggregation with one row of sums per group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm import shingles, worker_code
from cardledger.llm.tables import broadcast_if_small, stored

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: A document with fewer words, or more than this percentage of them in repeated windows, fails outright.
MIN_WORDS, MAX_REPEATED = 10, 20
#: Part of each group that the estimate rests on, and concentration steps from the first guess.
CORE, STEPS = 0.75, 3
#: Sources with fewer documents are held against all of their language, and small languages against the whole corpus.
MIN_GROUP = 200
#: Kinds whose few dozen numbers each may be sent to every executor.
MAX_BROADCAST_KINDS = 100_000
#: Squared distance beyond which a document is rejected: what one in 10 million of normal ones exceeds.
FAR = 40.0

_SYMBOLS = np.isin(np.arange(256), [ord(c) for c in "#*$%&|<>"])
_FEATURES = ("word_length", "symbols", "repeated_lines", "repeated_words")
#: Least spread of each feature, so that a group in which it hardly varies doesn't reject small changes.
#: Repetition within the fixed limit is no fault of its own, only together with others.
_LEAST = (0.05, 0.05, 0.2, 0.2)


def text_counts(texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
    """COUNTS of each text."""
    for _, data, offsets in shingles.text_chunks(texts):
        words, firsts = shingles.word_hashes(data, offsets, fold=False)
        windows, window_firsts = shingles.shingle_hashes(words, firsts)
        # Code points are the bytes that don't continue one.
        char = np.concatenate([[0], np.cumsum(((data & 0xC0) != 0x80) & ~shingles.SPACES[data])])
        symbol = np.concatenate([[0], np.cumsum(_SYMBOLS[data])])
        for i in range(len(offsets) - 1):
            start, end = offsets[i], offsets[i + 1]
            own = windows[window_firsts[i] : window_firsts[i + 1]]
            repeated = np.zeros(firsts[i + 1] - firsts[i] + 1, dtype=np.int64)
            if len(own) > 1:
                _, at, times = np.unique(own, return_inverse=True, return_counts=True)
                found = np.flatnonzero(times[at] > 1)
                np.add.at(repeated, found, 1)
                np.add.at(repeated, found + shingles.SHINGLE_WORDS, -1)
            lines = [line for line in data[start:end].tobytes().split(b"\n") if line.strip(b" \t\n\r\x0b\x0c")]
            yield (
                int(firsts[i + 1] - firsts[i]), int(char[end] - char[start]), int(symbol[end] - symbol[start]),
                len(lines) - len(set(lines)), int(np.count_nonzero(np.cumsum(repeated[:-1]))),
            )


def with_counts(docs: DataFrame, columns: list[Column]) -> DataFrame:
    """``columns`` of ``docs`` with COUNTS of its whole texts; a null text counts as empty."""
    worker_code.ship(docs.sparkSession)

    @F.pandas_udf("struct<" + ", ".join(f"{c}: bigint" for c in COUNTS) + ">")
    def count(texts: pd.Series) -> pd.DataFrame:
        worker_code.forget()
        return pd.DataFrame(text_counts(pa.array(texts, type=pa.large_string())), columns=list(COUNTS), dtype="int64")

    return docs.select(*columns, count("text").alias("counts")).select("*", "counts.*").drop("counts")


def _features() -> list[Column]:
    """Statistics that don't depend on a text's length, on scales where ordinary texts lie evenly around their centre."""
    words = F.greatest("n_words", F.lit(1))
    return [
        F.log((F.col("word_chars") + 1) / words).alias("word_length"),
        F.sqrt(F.col("n_symbols") / words).alias("symbols"),
        F.sqrt(F.col("n_dup_lines") / F.sqrt(words)).alias("repeated_lines"),
        F.sqrt(F.col("n_repeat_words") / words).alias("repeated_words"),
    ]


def _moments(rows: DataFrame) -> DataFrame:
    """kind, and the number, sums and sums of products of its rows' features."""
    products = [F.col(a) * F.col(b) for a in _FEATURES for b in _FEATURES]
    sums = [F.array(*(F.sum(x) for x in part)).alias(name) for name, part in (("sums", map(F.col, _FEATURES)), ("products", products))]
    return rows.groupBy("kind").agg(F.count("*").alias("n"), *sums)


def _estimates(moments: DataFrame) -> DataFrame:
    """kind, centre and inverse covariance (a flat array) from its moments."""

    def estimate(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n = len(_FEATURES)
        for part in parts:
            centre = np.stack(part["sums"].to_list()) / part["n"].to_numpy()[:, None] if len(part) else np.empty((0, n))
            products = np.stack(part["products"].to_list()).reshape(-1, n, n) if len(part) else np.empty((0, n, n))
            spread = products / part["n"].to_numpy()[:, None, None] - centre[:, :, None] * centre[:, None, :]
            inverse = np.linalg.inv(spread + np.diag(np.square(_LEAST)))
            yield pd.DataFrame({"kind": part["kind"], "centre": list(centre), "inverse": list(inverse.reshape(-1, n * n))})

    return moments.mapInPandas(estimate, "kind bigint, centre array<double>, inverse array<double>")


def _distances(rows: DataFrame, estimates: DataFrame) -> DataFrame:
    """Add ``distance``: squared Mahalanobis distance from the centre of the row's kind, null without an estimate."""
    n = len(_FEATURES)
    off = [F.col(f) - F.col("centre")[i] for i, f in enumerate(_FEATURES)]
    terms = [off[i] * off[j] * F.col("inverse")[i * n + j] * (1 if i == j else 2) for i in range(n) for j in range(i, n)]
    return rows.join(broadcast_if_small(estimates, MAX_BROADCAST_KINDS), "kind", "left").withColumn("distance", sum(terms[1:], terms[0])).drop("centre", "inverse")


def outlier_limits(rows: DataFrame) -> DataFrame:
    """kind, centre and inverse covariance of the most concentrated CORE of each kind's rows.

    rows: kind and the features. The first guess is the middle half of every feature.
    """
    middle = rows.groupBy("kind").agg(*(F.percentile_approx(f, [0.25, 0.75]).alias(f"{f}_range") for f in _FEATURES))
    inside = [F.col(f).between(F.col(f"{f}_range")[0], F.col(f"{f}_range")[1]).cast("int") for f in _FEATURES]
    near = rows.join(broadcast_if_small(stored(middle, "middles"), MAX_BROADCAST_KINDS), "kind").where(sum(inside[1:], inside[0]) >= len(_FEATURES) - 1)
    estimates = stored(_estimates(_moments(near)), "estimates")
    for _ in range(STEPS):
        far = _distances(rows, estimates)
        cuts = stored(far.groupBy("kind").agg(F.percentile_approx("distance", CORE).alias("cut")), "distance-cuts")
        estimates = stored(_estimates(_moments(far.join(broadcast_if_small(cuts, MAX_BROADCAST_KINDS), "kind").where("distance <= cut"))), "estimates")
    return estimates


def _kinds(rows: DataFrame) -> DataFrame:
    """Add ``kinds``: language and source, the language alone, and 0 for all, of which the first two need MIN_GROUP rows.

    A row is judged by the first of its kinds and counts in the estimates of all of them.
    """
    named = [F.coalesce(F.concat(F.lit("="), c), F.lit("")) for c in ("lang", "source")]
    keyed = rows.withColumn("both", F.xxhash64(*named)).withColumn("language", F.xxhash64(named[0]))
    for key in ("both", "language"):
        counts = keyed.groupBy(key).agg((F.count("*") >= MIN_GROUP).alias(f"large_{key}"))
        keyed = keyed.join(broadcast_if_small(stored(counts, "kinds"), MAX_BROADCAST_KINDS), key)
    large = [F.when(F.col(f"large_{key}"), F.col(key)) for key in ("both", "language")]
    kinds = F.array_compact(F.array(*large, F.lit(0).cast("bigint")))
    return keyed.withColumn("kinds", kinds).drop("both", "language", "large_both", "large_language")


def judged(rows: DataFrame) -> DataFrame:
    """Add base_failed, distance and kept to stored rows with lang, source and COUNTS.

    Only documents that pass the fixed limits shape the estimates. A row's other columns stay.
    """
    worker_code.ship(rows.sparkSession)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    placed = stored(_kinds(rows.withColumn("base_failed", failed)).select("*", F.col("kinds")[0].alias("kind"), *_features()), "text-features")
    estimates = outlier_limits(placed.where("not base_failed").select(F.explode("kinds").alias("kind"), *_FEATURES))
    measured = _distances(placed, estimates)
    return measured.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= FAR, F.lit(True))).drop("kind", "kinds", *_FEATURES)


def document_verdicts(docs: DataFrame) -> DataFrame:
    """doc_id, COUNTS, base_failed and kept of every whole text, with lang, source, distance and ``row``.

    ``row`` is a hash of doc_id and text. A null text counts as empty, and so fails.
    """
    columns = ["doc_id", "lang", "source", F.xxhash64("doc_id", "text").alias("row")]
    return judged(stored(with_counts(docs, columns), "text-counts"))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with all their columns."""
    bad = stored(document_verdicts(docs).where("not kept").select(F.col("row").alias("bad")), "rejected-documents")
    bad = broadcast_if_small(bad)
    return docs.join(bad, F.xxhash64("doc_id", "text") == bad["bad"], "left_anti")
