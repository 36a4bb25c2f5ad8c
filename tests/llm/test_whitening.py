"""Whitening against numpy's eigenvectors, and on odd vectors."""

from __future__ import annotations

import numpy as np

from sitepulse.llm.whitening import BITS, greatest_roots, null_vectors, polynomial_modulo, whiten

SCHEMA = "vec_id long, embedding array<float>, n string"


def _table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "own")
                                  for i, v in enumerate(vectors)], SCHEMA)


def test_whitened_vectors_equal_numpy(spark):
    draw = np.random.default_rng(1)
    vectors = (draw.normal(size=(400, 12)) * np.arange(1, 13)).astype(np.float32)
    vectors = np.vstack([vectors, vectors[:150], vectors[:1].repeat(50, 0)])  # copies must not count
    rows = whiten(_table(spark, vectors), ["vec_id", "n"], most=5).toPandas()
    x = np.floor(64 * vectors.astype(float))
    fit = np.unique(x, axis=0)
    values, sides = np.linalg.eigh(np.cov(fit.T, bias=True))
    white = (x - fit.mean(0)) @ sides[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
    got = rows.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert np.allclose(np.abs(got), np.abs(white), atol=1e-9)
    whole = fit.astype(np.int64)
    deviation = ((x.astype(np.int64) * len(fit) - whole.sum(0)) ** 2).sum(1)
    assert [int(d) for d in rows[rows.component == 1].sort_values("vec_id").deviation] == deviation.tolist()
    assert np.allclose(rows.groupby("component").explained.first(), values[::-1][:5] / values.sum(), rtol=1e-12)
    assert rows.identity_error.nunique() == 1 and rows.identity_error[0] < 1e-9


def test_equal_and_missing_variances(spark):
    """Two directions with the same variance are kept apart, and one without variance is no component."""
    vectors = [(1, 0, 0, 5), (-1, 0, 0, 5), (0, 1, 0, 5), (0, -1, 0, 5), (0, 0, 3, 5), (0, 0, -3, 5)]
    rows = whiten(_table(spark, vectors), ["vec_id"]).toPandas()
    white = rows.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert white.shape == (6, 3) and np.allclose(white.T @ white / 6, np.eye(3))


def test_odd_vectors(spark):
    """Vectors with missing, infinite or too few entries are left out; huge entries stay exact."""
    odd = [None, [], [None, 1], [float("nan"), 1], [float("inf"), 1], [1], [1e20, 0]]
    good = [(2e9, 1), (-2e9, 1), (0, 2), (5, 7), (5, 7)]
    rows = whiten(_table(spark, [*odd, *good]), ["vec_id", "n"]).collect()
    assert sorted({r.vec_id for r in rows}) == list(range(len(odd), len(odd) + len(good)))
    x = [[int(np.float32(a)) * 64, b * 64] for a, b in good]
    total = [sum(c) for c in zip(*x[:4])]
    assert {r.vec_id: int(r.deviation) for r in rows} == {
        len(odd) + i: sum((4 * a - s) ** 2 for a, s in zip(v, total)) for i, v in enumerate(x)}
    for none in [[], [(1, 2)], [(1, 2), (1, 2)]]:
        assert whiten(_table(spark, none), ["vec_id"]).count() == 0


def test_polynomial_roots_and_vectors_of_a_small_matrix():
    matrix = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 3]], object)  # roots 3, 3 and 1
    assert polynomial_modulo(matrix, 101).tolist() == [-9 % 101, 15, -7 % 101, 1]
    assert all(abs(root - (exact << BITS)) <= 1 for root, exact in zip(greatest_roots([-9, 15, -7, 1], 3), (3, 3, 1), strict=True))
    sides = null_vectors(matrix, 3 << BITS, 2)
    assert np.allclose(matrix.astype(float) @ sides, 3 * sides) and np.allclose(sides.T @ sides, np.eye(2))
