"""Whitened embeddings: their leading principal components, each scaled to unit variance.

Entries are put on a grid of whole numbers first, so that sums are exact and equal vectors
are recognised. The components are fitted to every distinct vector once: a vector repeated a
million times has no more say than any other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.llm import spectrum, worker_code
from cardledger.llm.tables import stored

#: Steps of the grid in one unit, and the grid value of zero.
STEPS, ZERO = 64, 1_000_000
#: Entries farther from zero than this many steps count as this far.
_FARTHEST = float(2**36)
#: Entries of the vectors that a worker handles together.
_ENTRIES = 1_000_000


def on_grid(embedding: Column) -> Column:
    """The entries as whole numbers of grid steps; null for a vector with null or non-finite entries."""
    usable = F.forall(embedding, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    steps = F.transform(embedding, lambda c: F.greatest(F.least(STEPS * c.cast("double"), F.lit(_FARTHEST)), F.lit(-_FARTHEST)))
    return F.when(usable, F.transform(steps, lambda c: F.floor(c) + ZERO))


def _matrices(batch: pa.RecordBatch, size: int) -> Iterator[tuple[slice, np.ndarray]]:
    """The column ``x`` of a batch as matrices, each with the rows it stands for."""
    rows = max(1, _ENTRIES // max(1, size))
    for first in range(0, len(batch), rows):
        part = batch["x"].slice(first, rows)
        yield slice(first, first + len(part)), part.flatten().to_numpy(zero_copy_only=False).reshape(len(part), size)


def _sums(vectors: DataFrame, size: int, kind: str, terms: Callable[[np.ndarray], np.ndarray]) -> list:
    """Sums over all vectors of what ``terms`` returns for a matrix of them, as many numbers as that has."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(terms(matrix) for batch in batches for _, matrix in _matrices(batch, size))
        if not np.isscalar(total):
            yield pa.RecordBatch.from_arrays([pa.array([total.ravel()])], names=["terms"])

    number = "bigint" if kind == "decimal(38,0)" else kind
    parts = vectors.select("x").mapInArrow(add, f"terms array<{number}>").select(F.posexplode("terms").alias("at", "term"))
    summed = parts.groupBy("at").agg(F.sum(F.col("term").cast(kind)).alias("total"))
    return [r["total"] for r in summed.orderBy("at").collect()]


def whitened(vectors: DataFrame, most: int = 16) -> DataFrame:
    """Each vector along the leading components: one row for every usable row of ``vectors`` and component.

    vectors: vec_id and embedding. Rows whose embedding is null or has null or non-finite
    entries are left out; shorter vectors are filled up with zeros. Repeated rows and ids stay.

    Columns: vec_id, component (from 1, by falling variance), n (distinct vectors), deviation
    (exact squared distance from the mean, times n squared; null beyond 64 bits), whitened,
    explained (the component's part of all variance), and identity_error (how far the whitened
    distinct vectors' covariance is from the identity, at most). Directions in which the
    vectors don't vary are no components, so equal vectors alone give no rows.
    """
    worker_code.ship(vectors.sparkSession)
    placed = vectors.select("vec_id", on_grid(F.col("embedding")).alias("x")).where(F.col("x").isNotNull())
    size = placed.agg(F.max(F.size("x"))).first()[0] or 0
    placed = placed.withColumn("x", F.concat("x", F.array_repeat(F.lit(ZERO).cast("bigint"), size - F.size("x"))))
    distinct = stored(placed.select("x").distinct(), "distinct-vectors")
    n = distinct.count()
    totals = [int(t) for t in _sums(distinct, size, "decimal(38,0)", lambda x: (x - ZERO).sum(axis=0))]
    # The nearest whole numbers to the mean, and what is left: products of whole numbers add up exactly.
    centre = np.array([round(t / n) for t in totals], dtype=np.int64) + ZERO
    left = np.array([(t - n * round(t / n)) / n for t in totals])

    def products(x: np.ndarray) -> np.ndarray:
        off = (x - centre).astype(float)
        return off.T @ off

    covariance = np.array(_sums(distinct, size, "double", products)).reshape(size, size) / max(n, 1) - np.outer(left, left)
    values, components = spectrum.leading(covariance, most)
    scaled = components.T / np.sqrt(values)

    def along(x: np.ndarray) -> np.ndarray:
        return ((x - centre) - left) @ scaled

    def moments(x: np.ndarray) -> np.ndarray:
        return along(x).T @ along(x)

    found = len(values)
    spread = np.array(_sums(distinct, size, "double", moments)).reshape(found, found) / max(n, 1)
    error = float(np.max(np.abs(spread - np.eye(found)), initial=0))
    explained = values / np.trace(covariance) if found else values
    # Whole-number arithmetic wraps at 64 bits, so a sum that fits is exact whatever it passes through.
    offset = np.array([(t + n * ZERO) % 2**64 for t in totals], dtype=np.uint64).view(np.int64)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in _matrices(batch, size):
                off = n * x - offset
                fits = np.square(((x - centre) - left) * n).sum(axis=1) < 2.0**63
                columns = [
                    batch["vec_id"][rows].take(pa.array(np.repeat(np.arange(len(x)), found))),
                    pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(x))),
                    pa.array(np.repeat((off * off).sum(axis=1), found), mask=np.repeat(~fits, found)),
                    pa.array(along(x).ravel()),
                    pa.array(np.tile(explained, len(x))),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "component", "deviation", "whitened", "explained"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    out = placed.mapInArrow(project, f"vec_id {kind}, component int, deviation bigint, whitened double, explained double")
    return out.select("vec_id", "component", F.lit(n).cast("bigint").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))
