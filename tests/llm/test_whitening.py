"""Whitening against exact and brute-force results. All vectors are made up for the tests."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketrank.llm import whitening


def with_values(values, seed=0):
    """A symmetric matrix with these eigenvalues, and its eigenvectors."""
    rng = np.random.default_rng(seed)
    q = np.linalg.qr(rng.normal(size=(len(values), len(values))))[0].astype(whitening.FINE)
    for _ in range(3):  # orthogonal to extended precision
        q = q @ (3 * np.eye(len(values)) - q.T @ q) / 2
    return (q * np.array(values, whitening.FINE)) @ q.T, q


@pytest.mark.parametrize("values", [
    [9, 7, 4, 2, 1], [5, 1 + 1e-9, 1, 1 - 1e-9, 1e-3], [3, 3, 3, 1, 0], [1] * 6, [1e6, 2, 1, 1e-6], [2, 1 + 1e-6, 1 + 5e-7, 1, 1, 1]])
def test_refined_vectors_reach_double_precision(values):
    a, q = with_values(values)
    start = np.linalg.eigh(a.astype(np.float32))[1]
    got, x = whitening.refine_eigenvectors(a, start)
    top = max(values)
    assert np.abs(got - np.sort(values)[::-1]).max() < 1e-16 * top * len(values)
    assert np.abs(x.T @ x - np.eye(len(values))).max() < 1e-17
    assert np.abs(a @ x - x * got).max() < 1e-17 * top * len(values)
    alone = [i for i, v in enumerate(values) if sum(abs(v - w) < 1e-12 * top for w in values) == 1]
    assert all(abs(abs(x[:, i] @ q[:, i]) - 1) < 1e-16 for i in alone)
    assert all(np.minimum(abs(x[:, i] - q[:, i]), abs(x[:, i] + q[:, i])).max() < 1e-9 for i in alone)


def test_whitened_rows_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    data = (rng.normal(size=(300, 6)) * [5, 3, 2, 1, 1, 0.5] + 40).tolist()
    odd = [None, [1.0, None, 2.0, 3.0, 4.0, 5.0], [float("nan")] * 6, [float("inf")] + [0.0] * 5, [-0.0, 0.001, 1e6, -1e6, 2.0, 3.0]]
    rows = [(i, v, 7) for i, v in enumerate(data + odd + data[:1] * 200)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened int").withColumn(
        "x", whitening.whole_numbers("embedding", 256)).drop("embedding").repartition(5)
    model = whitening.fit_whitening(df, "x", 4)
    got = {r["vec_id"]: r for r in whitening.whiten(df, "x", model).collect()}
    x = {i: [int(np.floor(256 * c)) for c in v] for i, v, _ in rows if v and all(c is not None and np.isfinite(c) for c in v)}
    fit = np.array(sorted({tuple(v) for v in x.values()}), object)
    n, sums = len(fit), fit.sum(0)
    assert set(got) == set(x) and model.n == n and (model.sums == sums).all()
    centred = np.array(fit - sums / n, float)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    for i, v in x.items():
        assert int(got[i]["deviation"]) == sum((n * a - s) ** 2 for a, s in zip(v, sums))
        want = (np.array(v, float) - np.array(sums / n, float)) @ vectors[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
        assert np.abs(got[i]["whitened"]) == pytest.approx(np.abs(want), rel=1e-6, abs=1e-6)
    assert model.identity_error < 1e-9 and model.trace == pytest.approx(values.sum())


def test_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, [3, 4]), (2, [3, 4]), (3, None)], "id long, x array<long>")
    model = whitening.fit_whitening(df, "x", 4)  # one distinct vector has no variance
    assert [(r["whitened"], int(r["deviation"])) for r in whitening.whiten(df, "x", model).collect()] == [([], 0)] * 2
    assert whitening.fit_whitening(df.filter("id = 3"), "x", 4) is None
    line = whitening.fit_whitening(spark.createDataFrame([([1],), ([3, 4],)], "x array<long>"), "x", 4)
    assert len(line.values) == 1 and line.values[0] == pytest.approx(5)


def test_result_does_not_depend_on_partitions(spark):
    rng = np.random.default_rng(2)
    df = spark.createDataFrame([(rng.integers(-90, 90, 5).tolist(),) for _ in range(200)], "x array<long>")
    one, many = (whitening.fit_whitening(df.repartition(k, F.rand(k)), "x", 4) for k in (1, 7))
    assert (one.vectors == many.vectors).all() and (one.values == many.values).all()
