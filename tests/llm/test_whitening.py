import math

import numpy as np
import pytest

from clickrank.llm import bidiagonal, whitening

SCHEMA = "vec_id long, embedding array<float>, component int, n string"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, 0, "x") for i, v in enumerate(vectors)], SCHEMA).repartition(5)


@pytest.mark.parametrize("values", [range(1, 13), [5, 5, 5, 2, 2, 1, 0, 0], [10.0**-i for i in range(12)], [3]])
def test_singular_vectors(values):
    draw, n = np.random.default_rng(1), len(values)
    left, right = (np.linalg.qr(draw.normal(size=(n, n)))[0] for _ in range(2))
    a = left @ np.diag(np.array(values, float)) @ right
    squares, vectors = bidiagonal.right_singular_vectors(a, n)
    assert np.allclose(squares, np.sort(np.array(values, float) ** 2)[::-1], atol=1e-13 * squares[0])
    assert vectors.shape[1] == np.count_nonzero(values)
    assert np.allclose(vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-10)
    assert np.allclose(a.T @ (a @ vectors), vectors * squares[: vectors.shape[1]], atol=1e-12 * squares[0])


def test_whitening_equals_plain_eigenvectors(spark):
    draw = np.random.default_rng(2)
    vectors = (draw.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1] + 0.7).astype("float32").tolist()
    vectors += vectors[:100] * 3 + [None, [1.0, None] * 3, [math.nan] * 6, [math.inf] * 6, [0.5, -0.0]]
    rows = whitening.whiten(table(spark, vectors)).collect()

    kept = [i for i, v in enumerate(vectors) if v and all(c is not None and math.isfinite(c) for c in v)]
    x = np.array([[math.floor(256 * c) for c in vectors[i]] + [0] * (6 - len(vectors[i])) for i in kept])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    got = {(r.vec_id, r.component): r for r in rows}
    assert len(got) == len(rows) == 4 * len(kept)
    for component in range(1, 5):
        expected = (x - sums / n) @ directions[:, -component] / np.sqrt(values[-component])
        found = np.array([got[i, component].whitened for i in kept])
        assert min(np.abs(found - expected).max(), np.abs(found + expected).max()) < 1e-9
        assert math.isclose(got[0, component].explained, values[-component] / values.sum(), rel_tol=1e-9)
    for i, row in zip(kept, x.tolist()):
        assert got[i, 1].deviation == sum((n * c - s) ** 2 for c, s in zip(row, sums.tolist()))
    assert {(r.n, r.identity_error < 1e-9) for r in rows} == {(n, True)}


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 5, [[]]])
def test_vectors_without_spread_give_no_rows(spark, vectors):
    assert whitening.whiten(table(spark, vectors)).collect() == []


def test_fewer_directions_than_asked(spark):
    rows = whitening.whiten(table(spark, [[1.0, 2.0], [3.0, 5.0], [2.0, 3.5]])).collect()
    assert {r.component for r in rows} == {1} and all(math.isclose(r.explained, 1) for r in rows)


def test_huge_entries_have_no_exact_deviation(spark):
    rows = whitening.whiten(table(spark, [[1e30, 0.0], [-1e30, 1.0], [0.0, 0.0]])).collect()
    assert rows and all(r.deviation is None for r in rows if r.vec_id < 2)
