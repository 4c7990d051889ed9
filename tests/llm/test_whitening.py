"""Whitening against numpy's eigenvectors and exact fractions, over vectors built here."""

import math

import numpy as np
import pytest

from rankwise.llm import spectrum, whitening

ODD = [None, [], [1.0] * 5, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [None] + [1.0] * 5]


@pytest.mark.parametrize("rows, length", [(300, 6), (4, 6), (500, 20)])
def test_coordinates_match_numpy(spark, rows, length):
    rng = np.random.default_rng(rows)
    vectors = (rng.normal(size=(rows, length)) @ rng.normal(size=(length, length)) + 5).tolist()
    vectors += vectors[:1] * 50  # copies count once in the fit
    table = [(i, v, 1) for i, v in enumerate(vectors)] + [(None, vectors[1], 1)] + [(9000 + i, v, 1) for i, v in enumerate(ODD)]
    found = whitening.whitened(spark.createDataFrame(table, "vec_id long, embedding array<double>, n int").repartition(4)).collect()
    assert len(found) == rows + 51 and {r.n for r in found} == {rows}
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for v in vectors], object)
    sums = x[:rows].sum(axis=0)
    by_id = {r.vec_id: r for r in found}
    assert all(by_id[i].deviation == sum((rows * a - s)**2 for a, s in zip(x[i], sums)) for i in range(rows + 50))
    centred = (x - 1_000_000).astype(float)
    centred -= centred[:rows].mean(axis=0)
    variance, axes = np.linalg.eigh(centred[:rows].T @ centred[:rows] / rows)
    want = (centred @ axes / np.sqrt(np.abs(variance)))[:, ::-1][:, :min(16, length, rows - 1)]
    got = np.array([by_id[i].whitened for i in range(rows + 50)])
    assert got.shape == want.shape and np.allclose(np.abs((got * want)[:rows].mean(axis=0)), 1, atol=1e-8)
    assert np.allclose(np.abs(got), np.abs(want), atol=1e-6)
    assert np.allclose(found[0].explained, variance[::-1][:got.shape[1]] / variance.sum()) and 0 <= found[0].identity_error < 1e-9


def test_small_and_equal_vectors(spark):
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert whitening.whitened(empty).count() == 0
    equal = whitening.whitened(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<float>")).collect()
    assert [(r.n, r.deviation, r.whitened) for r in equal] == [(1, 0, [])] * 2
    far = whitening.whitened(spark.createDataFrame([(1, [1e30, 0.0]), (2, [-1e30, 1.0])], "vec_id long, embedding array<float>")).collect()
    assert sorted(r.whitened[0] for r in far) == pytest.approx([-1, 1])


def test_polynomial_of_repeated_and_zero_roots(spark):
    """(x - 7)**3 * (x - 3) * x, from a matrix that is not diagonal."""
    axes = np.array([[1, 1, 1, 1, 0], [1, -1, 1, -1, 0], [1, 1, -1, -1, 0], [1, -1, -1, 1, 0], [0, 0, 0, 0, 2]])
    matrix = (axes.T @ np.diag([7, 7, 3, 0, 7]) @ axes).astype(object)  # 4 times the roots
    polynomial = spectrum.characteristic_polynomial(spark, matrix)
    assert polynomial == [int(c) for c in np.round(np.poly([28, 28, 28, 12, 0]))[::-1]]
    roots = spectrum.largest_roots(polynomial, 16)
    assert [r / 2**spectrum.ROOT_BITS for r in roots] == pytest.approx([28, 28, 28, 12])
    found = spectrum.eigenvectors(matrix, roots)
    assert np.allclose(found @ found.T, np.eye(4)) and np.allclose(found @ matrix.astype(float), [[28], [28], [28], [12]] * found)


def test_embeddings_report(spark, tmp_path):
    vectors = np.random.default_rng(3).normal(size=(60, 4)).tolist()
    spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = whitening.whitened_embeddings(spark, str(tmp_path))
    assert dict(found.dtypes) == {"vec_id": "bigint", "component": "int", "n": "bigint", "deviation": "bigint", "whitened": "double",
                                  "explained": "double", "identity_error": "double"}
    assert sorted((r.vec_id, r.component) for r in found.collect()) == [(i, c) for i in range(60) for c in range(1, 5)]
