"""Whitening against a dense eigendecomposition."""

import numpy as np
import pytest

from changeloom.llm import whitening

rng = np.random.default_rng(4)


def components(matrix):
    values, axes = np.linalg.eigh(matrix)
    return values[::-1], axes[:, ::-1]


@pytest.mark.parametrize("values", [
    np.linspace(68, 57, 64), np.r_[1e4, np.linspace(68, 57, 99)], 0.8 ** np.arange(120), np.r_[np.ones(3), np.zeros(90)],
    np.r_[[5.0] * 4, np.linspace(3, 1, 80)]])
def test_components_of_known_spectra(values):
    axes = np.linalg.qr(rng.standard_normal((len(values),) * 2))[0]
    matrix, passes = axes * values @ axes.T, []
    found, vectors, images = whitening.leading_components(lambda q: (passes.append(1), matrix @ q)[1], len(values), 32)
    assert np.abs(found - np.sort(values)[::-1][:32]).max() < 1e-11 * values.max()
    assert np.linalg.norm(matrix @ vectors - vectors * found, axis=0).max() < 1e-10 * values.max()
    assert len(passes) < 60


def test_whitened_vectors(spark):
    x = rng.standard_normal((700, 70)) @ np.diag(np.linspace(3, 1, 70)) + 5
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(None, x[0].tolist()), (5, x[1].tolist()), (900, None), (901, [None] + [1.0] * 69), (902, [float("nan")] * 70),
           (903, [1.0, 2.0]), (904, []), (905, [float("inf")] + [0.0] * 69)]
    df = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, n int").repartition(5)
    found = whitening.whiten(df, "vec_id", "embedding").toPandas()
    assert len(found) == 702 * 32 and not set(found.vec_id.dropna()) - set(range(700))
    ints = np.floor(64 * np.vstack([x, x[:2]])).astype(int) + 1_000_000
    mean = ints.mean(axis=0)
    values, axes = components((ints - mean).T @ (ints - mean) / 702)
    once = found[found.vec_id.between(6, 699)].sort_values(["vec_id", "component"])
    got = once.whitened.to_numpy().reshape(-1, 32)
    want = (ints[6:700] - mean) @ axes[:, :32] / np.sqrt(values[:32])
    assert np.abs(np.abs(got) - np.abs(want)).max() < 1e-8
    assert np.abs(np.abs((got * want).sum(axis=0)) - (want * want).sum(axis=0)).max() < 1e-6
    assert np.allclose(once.explained[:32], values[:32] / values.sum(), rtol=1e-10)
    total = ints.sum(axis=0)
    assert once.deviation[::32].tolist() == [int(((702 * v - total) ** 2).sum()) for v in ints[6:700]]
    assert found.n.unique() == [702] and found.identity_error.nunique() == 1 and found.identity_error[0] < 1e-9


def test_vectors_without_variance(spark):
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0]), (2, [1.0])], [(1, None)]):
        assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), "vec_id", "embedding").count() == 0
    few = whitening.whiten(spark.createDataFrame([("a", [1.0, 2.0]), ("b", [3.0, 2.0]), ("c", [1e300, 2.0])], "k string, v array<double>"), "k", "v").collect()
    assert {r.component for r in few} == {1} and {r.k for r in few} == {"a", "b", "c"}
