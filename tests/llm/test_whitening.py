"""Whitening compared with the eigenvectors of the whole covariance matrix."""

import math

import numpy as np
import pytest

from authlens.llm import whitening

VECTORS = "vec_id long, embedding array<float>, x int, part int"


def _expected(vectors, components):
    """Whole numbers, number of distinct ones, exact deviations, variances and directions."""
    x = {i: tuple(math.floor(64 * c) + 1_000_000 for c in v) for i, v in vectors}
    fit = np.array(sorted(set(x.values())), dtype=object)
    n, sums = len(fit), fit.sum(axis=0)
    centred = ((fit * n - sums) / n).astype(float)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    deviation = {i: sum((n * c - s) ** 2 for c, s in zip(v, sums)) for i, v in x.items()}
    return n, deviation, values[::-1][:components], directions[:, ::-1][:, :components], values.sum(), {
        i: ((np.array(v, dtype=object) * n - sums) / n).astype(float) for i, v in x.items()}


@pytest.mark.parametrize("row", [np.arange(5.0), np.array([0, 0, 1e-9, 0, 3.0]), np.zeros(5), np.array([1e-170, 0, 0, 0, 1.0])])
@pytest.mark.parametrize("values", [np.zeros(5), np.array([0, 1, 1, 1, 2.0]), np.array([0, 1e-12, 1, 1 + 1e-15, 5])])
def test_rank_one_update(values, row):
    vectors = np.linalg.qr(np.random.default_rng(1).normal(size=(5, 5)))[0]
    whole = vectors * values @ vectors.T + np.outer(row, row)
    new_values, new_vectors = whitening.add_row(values, vectors, row)
    assert np.allclose(new_vectors * new_values @ new_vectors.T, whole, atol=1e-13 * max(1, np.abs(whole).max()))
    assert np.allclose(new_vectors.T @ new_vectors, np.eye(5), atol=1e-13)
    assert np.all(np.diff(new_values) >= 0)


def test_components_equal_those_of_the_covariance(spark):
    rng = np.random.default_rng(2)
    rows = (rng.normal(size=(3000, 20)) * np.geomspace(3, 0.1, 20)) @ np.linalg.qr(rng.normal(size=(20, 20)))[0]
    good = [(i, [float(np.float32(c)) for c in row]) for i, row in enumerate(rows)]
    good += [(5000 + i, good[7][1]) for i in range(1000)] + [(7, good[7][1])]
    odd = [(9001, None), (9002, []), (9003, [None] * 20), (9004, [float("nan")] * 20), (9005, [float("inf")] * 20), (9006, [1.0] * 3)]
    frame = spark.createDataFrame([(*v, 1, 2) for v in good + odd], VECTORS).repartition(20)
    found = whitening.whiten(frame, 16).toPandas()
    n, deviation, variances, directions, total, centred = _expected(good, 16)
    assert len(found) == 16 * len(good) and set(found.n) == {n}
    assert found.deviation.tolist() == [deviation[i] for i in found.vec_id]
    assert found.identity_error.max() < 1e-9 and found.identity_error.nunique() == 1
    for component, part in found.groupby("component"):
        assert np.allclose(part.explained, variances[component - 1] / total, rtol=1e-10)
        value = np.array([centred[i] for i in part.vec_id]) @ directions[:, component - 1] / np.sqrt(variances[component - 1])
        sign = np.sign(value[0] * part.whitened.iloc[0])
        assert np.allclose(part.whitened, sign * value, atol=1e-8)


def test_directions_without_variance_and_empty_tables(spark):
    # Made-up vectors on a line: one component only.
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 0.0], 0, 0) for i in range(5)], VECTORS)
    found = whitening.whiten(line).toPandas()
    assert found.component.tolist() == [1] * 5 and np.allclose(found.explained, 1)
    assert whitening.whiten(line.where("vec_id = 1")).count() == 0
    assert whitening.whiten(line.where("vec_id < 0")).count() == 0


def test_spectra_of_many_tasks_merge(spark):
    rows = np.random.default_rng(4).normal(size=(700, 6)) * np.arange(1, 7)
    frame = spark.createDataFrame([(r.tolist(),) for r in rows], "x array<double>").repartition(40)
    nothing = np.vstack([np.zeros(6), np.eye(6)])
    values, *vectors = whitening._folded(frame, 6, nothing, whitening._add_rows, whitening._merge_spectra)
    assert np.allclose(np.array(vectors) * values @ np.array(vectors).T, rows.T @ rows, rtol=1e-10)
