"""Whitening against an eigendecomposition of the whole covariance.  All vectors are made up."""

import numpy as np
import pytest

from spark_validity.llm import whitening

SCHEMA = "vec_id long, embedding array<double>, key string, x int"


def made_vectors(dimensions=70, rows=400):
    rand = np.random.default_rng(1)
    mixing = rand.standard_normal((dimensions, dimensions)) * np.geomspace(3, 0.2, dimensions)
    return rand.standard_normal((rows, dimensions)) @ mixing.T / 8


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "clash", 0) for i, v in enumerate(vectors)], SCHEMA)


def test_components_equal_those_of_the_whole_covariance(spark):
    vectors = made_vectors()
    rows = whitening.whole_numbers(table(spark, vectors).repartition(3))
    found = whitening.whiten(rows, whitening.fit_whitening(rows, 8)).toPandas().sort_values(["key", "component"])

    x = np.floor(64 * vectors).astype(np.int64) + 1_000_000
    n, sums = len(x), x.sum(axis=0)
    apart = (x - 1_000_000) - (x - 1_000_000).mean(axis=0)
    values, directions = np.linalg.eigh(apart.T @ apart / n)
    values, directions = values[::-1], directions[:, ::-1]
    wanted = apart @ directions[:, :8] / np.sqrt(values[:8])
    white = found["whitened"].to_numpy().reshape(n, 8)
    assert np.abs(white * np.sign((white * wanted).sum(axis=0)) - wanted).max() < 1e-9
    assert (found["deviation"].to_numpy().reshape(n, 8) == ((n * x - sums) ** 2).sum(axis=1)[:, None]).all()
    assert found["explained"].to_numpy()[:8] == pytest.approx(values[:8] / values.sum(), rel=1e-9)
    assert found["identity_error"].max() < 1e-9


def test_unusable_vectors_are_left_out(spark):
    good = [[1.0, 2.0], [3.0, -1.0], [0.5, 0.5], [1.0, 2.0]]
    bad = [None, [], [1.0, None], [float("nan"), 1.0], [1.0, float("inf")], [1.0, 2.0, 3.0]]
    rows = whitening.whole_numbers(table(spark, good + bad))
    found = whitening.whiten(rows, whitening.fit_whitening(rows)).collect()
    assert sorted((r["key"], r["component"], r["n"]) for r in found) == [(i, c, 4) for i in range(4) for c in (1, 2)]


@pytest.mark.parametrize(("vectors", "components"), [([], 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 5.0], [2.0, 5.0]], 1)])
def test_directions_without_variance_give_no_component(spark, vectors, components):
    rows = whitening.whole_numbers(table(spark, vectors))
    found = whitening.whiten(rows, whitening.fit_whitening(rows))
    assert found.count() == len(vectors) * components
