"""Whitening against a plain eigendecomposition, on vectors made up here."""

import numpy as np

from sparktally.llm import whitening


def test_components_match_a_plain_eigendecomposition(spark):
    rng = np.random.default_rng(4)
    basis = np.linalg.qr(rng.standard_normal((8, 8)))[0]
    rows = np.rint(rng.standard_normal((600, 8)) * 300 * 0.5 ** np.arange(8) @ basis + 1_000_000).astype(int)
    odd = [None, [], [1] * 7, [None] + [1] * 7]
    table = spark.createDataFrame([(i, v) for i, v in enumerate(rows.tolist() + rows[:200].tolist() * 2 + odd)], "whole int, v array<long>")
    model = whitening.fit_whitening(table, "v", 5)
    distinct = np.unique(rows, axis=0)
    centred = distinct - distinct.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(distinct))
    values, vectors = values[::-1], vectors[:, ::-1]
    assert model.rows == len(distinct) and model.sums.tolist() == distinct.sum(axis=0).tolist() and model.identity_error < 1e-9
    assert np.allclose(model.explained, values[:5] / values.sum(), rtol=1e-9)
    found = {r["whole"]: r["whitened"] for r in whitening.whiten(table, model, "v").collect()}
    assert len(found) == 1004 and all(found[i] is None for i in range(1000, 1004))
    plain = (rows - distinct.mean(axis=0)) @ vectors[:, :5] / np.sqrt(values[:5])
    got = np.array([found[i] for i in range(600)])
    assert np.allclose(got * np.sign((got * plain).sum(axis=0)), plain, atol=1e-7)


def test_dependent_constant_and_missing_dimensions(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((50, 2))
    flat = np.column_stack([x, x.sum(axis=1), np.full(50, 7.0)])
    model = whitening.fit_whitening(spark.createDataFrame([(v,) for v in flat.tolist() + [[float("nan"), 1.0, 1.0, 1.0]]], "v array<double>"), "v")
    assert model.rows == 50 and model.axes.shape == (4, 2) and model.identity_error < 1e-9
    same = whitening.fit_whitening(spark.createDataFrame([([1.0, 2.0],)] * 3, "v array<double>"), "v")
    assert same.rows == 1 and same.axes.shape == (2, 0)
    assert whitening.fit_whitening(spark.createDataFrame([], "v array<double>"), "v") is None
