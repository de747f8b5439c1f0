"""Whitening against a plain eigenvalue decomposition.  All vectors are made up for the tests."""

import math

import numpy as np
import pytest

from streamtally.llm import whitening

VECTORS = "vec_id long, embedding array<float>, n int"


def save(spark, folder, vectors):
    spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)], VECTORS).repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return whitening.whitened_embeddings(spark, str(folder)).toPandas()


def test_equals_the_eigenvectors_of_the_covariance(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = (rng.normal(size=(400, 12)) * np.linspace(0.1, 3, 12) @ rng.normal(size=(12, 12))).astype(np.float32).tolist()
    rows += rows[:5] * 3
    odd = [None, [], [None, *rows[0][1:]], [math.nan, *rows[0][1:]], [math.inf, *rows[0][1:]]]
    got = save(spark, tmp_path, rows + odd)
    x = np.floor(1024 * np.array(rows)).astype(int) + 100_000
    n, centred = len(x), x - x.mean(axis=0)
    variances, axes = np.linalg.eigh(centred.T @ centred / n)
    variances, axes = variances[::-1], axes[:, ::-1]
    assert len(got) == 8 * n and set(got.vec_id) == set(range(n)) and set(got.n) == {n}
    values = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = centred @ axes[:, :8] / np.sqrt(variances[:8])
    assert np.allclose(values * np.sign((values * expected).sum(axis=0)), expected, atol=1e-8)
    assert np.allclose(got.groupby("component").explained.first(), variances[:8] / variances.sum())
    assert got.identity_error.nunique() == 1 and got.identity_error[0] < 1e-9
    exact = ((n * x.astype(object) - x.sum(axis=0)) ** 2).sum(axis=1)
    assert got.groupby("vec_id").deviation.first().tolist() == exact.tolist()


def test_dependent_columns_and_a_constant_one(spark, tmp_path):
    base = np.random.default_rng(1).normal(size=(60, 2))
    got = save(spark, tmp_path, np.column_stack([base, base[:, 0], np.full(60, 9.5), base @ [1, 1]]).round(2).tolist())
    # The fifth column is a sum only up to rounding, so it may leave one more direction with hardly any spread.
    assert got.component.max() in (2, 3) and got.identity_error[0] < 1e-4


def test_large_entries_stay_exact():
    rows = np.array([[4 * 10**12, -3], [10**12, 5]])
    centre = whitening.Centre(10**7, [5 * 10**18 + 1, 7])
    assert centre.deviations(rows).tolist() == [sum((10**7 * int(v) - s) ** 2 for v, s in zip(r, centre.sums)) for r in rows]


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 9])
def test_without_any_spread_there_is_no_component(spark, tmp_path, vectors):
    assert len(save(spark, tmp_path, vectors)) == 0
