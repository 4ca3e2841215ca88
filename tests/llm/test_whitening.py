"""Whitened vectors against NumPy's own eigenvectors."""

import numpy as np

from cardledger.llm import spectrum, whitening

SCHEMA = "vec_id bigint, embedding array<float>, x string, n string"


def expected(rows):
    """Grid vectors of the usable rows and, of the distinct ones, number, sums, mean, eigenvalues and eigenvectors."""
    grid = np.array([[int(np.floor(64 * np.float64(np.float32(c)))) + 1_000_000 for c in v] for v in rows])
    distinct = np.unique(grid, axis=0)
    mean = distinct.mean(axis=0)
    values, vectors = np.linalg.eigh((distinct - mean).T @ (distinct - mean) / len(distinct))
    return grid, len(distinct), distinct.sum(axis=0), mean, values[::-1], vectors[:, ::-1]


def test_equals_eigenvectors(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((300, 20)) * np.linspace(0.1, 2, 20)).tolist()
    vectors += [vectors[0]] * 50
    odd = [None, [None] * 20, [float("nan")] * 20, [*vectors[1][:-1], float("inf")]]
    rows = [(i, v, "x", "n") for i, v in enumerate([*vectors, *odd])]
    out = whitening.whitened(spark.createDataFrame(rows, SCHEMA), most=5).toPandas().sort_values(["vec_id", "component"])
    grid, n, sums, mean, values, directions = expected(vectors)
    assert len(out) == 5 * len(vectors) and set(out["n"]) == {n}
    assert out["deviation"].tolist()[::5] == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums, strict=True)) for x in grid]
    want, got = (grid - mean) @ directions[:, :5] / np.sqrt(values[:5]), out["whitened"].to_numpy().reshape(-1, 5)
    assert np.abs(np.abs(want) - np.abs(got)).max() < 1e-9
    assert np.abs(out["explained"].to_numpy()[:5] - values[:5] / values.sum()).max() < 1e-12
    assert out["identity_error"].max() < 1e-9


def test_vectors_without_spread(spark):
    def run(vectors):
        return whitening.whitened(spark.createDataFrame([(i, v, "x", "n") for i, v in enumerate(vectors)], SCHEMA)).collect()

    assert run([]) == [] and run([None]) == [] and run([[1.0, 2.0]] * 3) == [] and run([[], []]) == []
    short = run([[1.0], [1.0, 2.0], [3.0, 0.0]])
    assert len(short) == 6 and {r.component for r in short} == {1, 2}
    # One huge entry hides all other differences.
    assert [(r.component, r.deviation) for r in run([[1.0, 2.0], [1e30, 0.0], [0.0, 1.0]])] == [(1, None)] * 3


def test_numbers_of_eigenvalues():
    rng = np.random.default_rng(6)
    for size in (1, 2, 5, 40):
        rows = rng.standard_normal((2 * size, size))
        matrix = rows.T @ rows
        values, vectors = spectrum.leading(matrix, 16)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:16], rtol=1e-12)
        assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-10)
        assert spectrum.count_above(*spectrum.tridiagonal(matrix), values[-1] * (1 + 1e-9)) == len(values) - 1
    values, vectors = spectrum.leading(np.diag([3.0, 3, 3, 1, 0]), 16)
    assert np.allclose(values, [3, 3, 3, 1]) and np.allclose(vectors @ vectors.T, np.eye(4))
