"""Whitening against a direct eigendecomposition of all vectors, and its parts on hard spectra."""

from __future__ import annotations

import numpy as np
import pytest

from fleetpulse.llm.spectrum import eigenvalues_above, leading_eigenpairs
from fleetpulse.llm.whitening import whitened_components


def with_eigenvalues(values: list[float], seed: int) -> np.ndarray:
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    matrix = turn @ np.diag(values) @ turn.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize(
    "values",
    [[4.0], [1.0] * 5, [5.0] * 20 + [3.0] * 30, [2.0, 2.0 - 1e-7, 1.0, 0.0], list(10.0 ** -np.arange(0, 8, 0.2)), [0.0] * 3],
)
def test_leading_eigenpairs_on_hard_spectra(values):
    matrix = with_eigenvalues(values, len(values))
    found, vectors = leading_eigenpairs(matrix, 32)
    expected = [v for v in sorted(values, reverse=True) if v > 1e-10 * sum(values)][:32]
    assert len(found) == len(expected) and np.allclose(found, expected, rtol=0, atol=1e-13 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-7)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12 * max(max(values), 1e-300))


def test_inertia_counts_eigenvalues():
    matrix = with_eigenvalues([-3.0, -1.0, 0.5, 0.5, 7.0], 1)
    assert [eigenvalues_above(matrix, at) for at in (-4, -2, 0, 0.5 + 1e-6, 6, 8)] == [5, 4, 3, 1, 1, 0]
    assert eigenvalues_above(np.array([[0.0, 1.0], [1.0, 0.0]]), 0.0) == 1


def test_whitened_components_equal_a_direct_solution(spark):
    draw = np.random.default_rng(4)
    vectors = draw.standard_normal((300, 6)) @ draw.standard_normal((6, 6)) + 3
    rows = [(i, [float(c) for c in v]) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, []), (902, [1.0, None] * 3), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (905, [1e300] * 6), (906, [1.0])]
    table = spark.createDataFrame([(*row, "made up") for row in rows + odd + rows[:1]], "vec_id long, embedding array<double>, n string")
    found = whitened_components(table.repartition(5), components=4).toPandas().sort_values(["vec_id", "component"])
    x = np.floor(64 * np.vstack([vectors[:1], vectors])) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1][:, :4]
    expected = centred @ axes / np.sqrt(values[:4])
    assert len(found) == 4 * n
    found = found.drop_duplicates(["vec_id", "component"])
    result, expected = found.whitened.to_numpy().reshape(-1, 4), expected[1:]
    assert np.allclose(result * np.sign((result * expected).sum(axis=0)), expected, atol=1e-9)
    assert (found.deviation.to_numpy()[::4] == ((n * x[1:] - sums) ** 2).sum(axis=1).astype(int)).all()
    assert np.allclose(found.explained[:4], values[:4] / values.sum()) and (found.n == n).all()
    assert found.identity_error.max() < 1e-10


def test_vectors_without_variance_have_no_components(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0])] * 3, [(1, None)]):
        assert whitened_components(spark.createDataFrame(rows, schema)).collect() == []
