"""Whitening against numpy's own eigenvalue routine, and its exact parts against whole numbers."""

import numpy as np
import pytest

from llm import whitening


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [3, 3, 3, 1, 0, 0], [1e9, 1, 1e-3], [2], [0, 0], [7, 7 - 1e-9, 1]])
def test_components_of_known_spectra(values):
    turn = np.linalg.qr(np.random.default_rng(2).normal(size=(len(values),) * 2))[0]
    matrix = (turn * np.array(values, float)) @ turn.T
    matrix = (matrix + matrix.T) / 2
    found, vectors = whitening.leading_components(matrix, 16)
    assert found == pytest.approx([v for v in values if v > 0], rel=1e-6, abs=1e-6 * max(values) * 1e-6)
    assert vectors @ vectors.T == pytest.approx(np.eye(len(found)), abs=1e-9)
    assert matrix @ vectors.T == pytest.approx(vectors.T * found, abs=1e-9 * max(values))


def test_counts_match_eigenvalues():
    for seed in range(40):
        a = np.random.default_rng(seed).normal(size=(1 + seed, 1 + seed))
        a = a + a.T - np.diag(np.diag(a)) * (seed % 2)  # half of them without a diagonal
        for shift in (-1.0, 0.0, 0.7):
            assert whitening.eigenvalues_above(a, shift) == (np.linalg.eigvalsh(a) > shift).sum()


def vectors(spark, rows, n=60):
    random = np.random.default_rng(4)
    made = [(i, (random.normal(size=5) * [3, 2, 1, 1, 0.5]).tolist()) for i in range(n)]
    return spark.createDataFrame(made + rows, "vec_id long, embedding array<double>"), made


def test_whitening_matches_numpy(spark):
    odd = [(100, None), (101, [1.0, None, 0.0, 0.0, 0.0]), (102, [float("nan")] * 5), (103, [float("inf")] * 5), (104, []), (105, [1e300] * 5)]
    copies = [(200, [0.5] * 5), (201, [0.5] * 5), (201, [0.5] * 5), (None, [0.5] * 5)]
    docs, made = vectors(spark, odd + copies + [(300, [1.0, 2.0]), (301, [3.0, 1.0])])
    rows = whitening.whiten(docs).collect()
    assert sorted(str(r.vec_id) for r in rows) == sorted(str(i) for i, _ in made + copies + [(300, 0), (301, 0)])
    x = np.floor(64 * np.array([v for _, v in made + copies[:1]])).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(0)
    values, basis = np.linalg.eigh(np.cov(x.T.astype(float), bias=True))
    white = (x - sums / n) @ basis[:, ::-1] / np.sqrt(values[::-1])
    found = {r.vec_id: r for r in rows}
    for i, row in enumerate(white):
        got = found[i if i < 60 else 200]
        assert got.n == n and got.deviation == ((n * x[i].astype(object) - sums) ** 2).sum()
        assert np.abs(got.whitened) == pytest.approx(np.abs(row), abs=1e-8)
        assert got.explained == pytest.approx(values[::-1] / values.sum())
        assert got.identity_error < 1e-9
    pair = found[300]  # two vectors vary in one direction
    assert pair.n == 2 and len(pair.whitened) == 1 and abs(pair.whitened[0]) == pytest.approx(1)


def test_deviation_stays_exact_beyond_a_long():
    n, sums = 10**9, np.array([10**15 + 7, 10**15])
    model = whitening.Whitening(n, sums, np.ones(0), np.zeros((0, 2)), 1.0)
    rows = np.array([[1_000_064, 999_936], [2**40, 5]])
    assert model.deviation(rows) == [sum((n * int(x) - int(s)) ** 2 for x, s in zip(row, sums)) for row in rows]


def test_single_vectors_and_empty_tables(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert [(r.n, r.deviation, r.whitened) for r in whitening.whiten(one).collect()] == [(1, 0, [])]
    assert whitening.whiten(one.limit(0)).count() == 0
