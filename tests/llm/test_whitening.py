"""Whitening against floating-point linear algebra and exact sums. All vectors are made up."""

import math

import numpy as np
import pytest

from feedlang.llm import spectrum, whitening


def test_polynomial_and_roots_of_known_matrices():
    matrix = np.array([[2, 1, 0], [1, 2, 0], [0, 0, 3]], object)
    polynomial = spectrum.characteristic_polynomial(matrix)
    assert polynomial == [-9, 15, -7, 1]
    assert [spectrum.roots_above(polynomial, bound) for bound in (0, 1, 2, 3)] == [3, 2, 2, 0]
    roots = spectrum.largest_roots(polynomial, 3)
    assert [(root.times, root.value / 2**root.shift) for root in roots] == [(2, 3.0), (1, 1.0)]
    vectors = spectrum.eigenvectors(matrix, roots[0])
    assert np.allclose(vectors @ vectors.T, np.eye(2)) and np.allclose(vectors @ matrix.astype(float), 3 * vectors)
    assert spectrum.largest_roots(spectrum.characteristic_polynomial(np.zeros((2, 2), object)), 2) == []
    assert spectrum.characteristic_polynomial(np.array([[7]], object)) == [-7, 1]


def test_close_eigenvalues_are_told_apart():
    """Eigenvalues that differ by one part in 10 ** 18, which floating-point numbers don't show."""
    matrix = np.diag(np.array([10**18, 10**18 + 1, 5], object))
    top = spectrum.largest_roots(spectrum.characteristic_polynomial(matrix), 2)
    assert [spectrum.eigenvectors(matrix, root).round(9).tolist() for root in top] in (
        [[[0, a, 0]], [[b, 0, 0]]] for a in (1, -1) for b in (1, -1)
    )


def test_products_of_large_numbers_are_exact():
    vectors = np.array([[2**62, -3], [-(2**61) + 1, 2**40]], np.int64)
    exact = vectors.astype(object)
    assert (whitening.products(vectors) == exact.T @ exact).all()


def write(spark, folder, rows):
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, n string").write.parquet(
        f"{folder}/embeddings.parquet"
    )
    return whitening.whitened_embeddings(spark, folder)


def test_whitened_vectors(spark, scratch):
    draw = np.random.default_rng(3)
    vectors = (draw.normal(size=(60, 6)) @ draw.normal(size=(6, 6))).astype(np.float32).tolist()
    odd = [None, [], [math.nan] * 6, [math.inf] * 6, [None, *[1.0] * 5], [1.0, 2.0]]
    rows = [(number, vector, "own") for number, vector in enumerate([*vectors, *vectors[:7], vectors[0], *odd])]
    found = write(spark, scratch, rows).collect()
    assert len(found) == 4 * 68

    grid = np.floor(np.array([*vectors, *vectors[:7], vectors[0]], float) * 256)
    fitted = np.unique(grid, axis=0)
    centred = fitted - fitted.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(fitted))
    white = (grid - fitted.mean(axis=0)) @ axes[:, ::-1] / np.sqrt(values[::-1])
    sign = {}
    for row in found:
        expected = white[row.vec_id, row.component - 1]
        side = sign.setdefault(row.component, np.sign(expected * row.whitened))
        assert row.whitened * side == pytest.approx(expected, abs=1e-9)
        assert row.deviation == sum(int(x) ** 2 for x in len(fitted) * grid[row.vec_id] - fitted.sum(axis=0))
        assert row.explained == pytest.approx(values[-row.component] / values.sum())
        assert row.n == len(fitted) and row.identity_error < 1e-9


def test_vectors_without_variance(spark, scratch):
    line = [(number, [float(number), 0.0], "own") for number in range(3)]
    assert {row.component for row in write(spark, f"{scratch}/line", line).collect()} == {1}
    assert write(spark, f"{scratch}/same", [(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")]).count() == 0
    assert write(spark, f"{scratch}/none", []).count() == 0
