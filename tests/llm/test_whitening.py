"""Whitening against an eigenvalue solver; all vectors are made up."""

from __future__ import annotations

import numpy as np

from fundlens.llm.whitening import fit_whitening, whiten

VECTORS = "vec_id long, embedding array<float>, white string"


def test_equals_eigenvectors(spark):
    draw = np.random.default_rng(5)
    vectors = (draw.normal(size=(400, 12)) * np.geomspace(3, .2, 12)) @ draw.normal(size=(12, 12)) / 4
    vectors[:, 3] = 0.5
    rows = [(2**60 + n, v.astype(np.float32).tolist(), "x") for n, v in enumerate(vectors)]
    odd = [(None, rows[0][1], "x"), (1, None, None), (2, [None] * 12, None), (3, [float("nan")] * 12, None),
           (4, [float("inf")] * 12, None), (5, [], None), rows[1]]
    df = spark.createDataFrame(rows + odd, VECTORS).repartition(5)
    fitted = fit_whitening(df)
    found = {(r.vec_id, tuple(r.embedding)): r.white for r in whiten(df, fitted, most=9).collect()}

    used = np.array([v for _, v, _ in [*rows, odd[0], odd[-1]]], np.float64)
    steps = np.floor(64 * used).astype(int) + 1_000_000
    n, centred = len(steps), steps - steps.mean(0)
    values, parts = np.linalg.eigh(centred.T @ centred / n)
    assert len(fitted.variances) == 11 and fitted.identity_error < 1e-9
    assert np.allclose(fitted.variances, values[::-1][:11])
    assert len(found) == 401 and (None, tuple(rows[0][1])) in found
    for (key, vector, _), row, step in zip([*rows, odd[0]], centred, steps):
        white = found[key, tuple(vector)]
        assert white.n == n and white.deviation == sum((n * int(x) - int(s)) ** 2 for x, s in zip(step, steps.sum(0)))
        assert [c.component for c in white.components] == list(range(1, 10))
        want = row @ parts[:, ::-1][:, :9] / np.sqrt(values[::-1][:9])
        assert np.allclose(np.abs([c.whitened for c in white.components]), np.abs(want), atol=1e-8)
        assert np.allclose([c.explained for c in white.components], values[::-1][:9] / values.sum())


def test_fewer_vectors_than_entries(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0, 3.0, 0.0], ""), (2, [2.0, 0.0, 3.0, 1.0], ""),
                                (3, [0.0, 0.0, 1.0, 5.0], "")], VECTORS)
    fitted = fit_whitening(df)
    assert len(fitted.variances) == 2 and fitted.identity_error < 1e-6
    assert all(len(r.white.components) == 2 for r in whiten(df, fitted).collect())


def test_nothing_to_whiten(spark):
    for rows in ([], [(1, None, "")], [(1, [], "")], [(1, [1.0, 2.0], "")], [(1, [1.0], ""), (2, [1.0], "")]):
        df = spark.createDataFrame(rows, VECTORS)
        assert whiten(df, fit_whitening(df)).collect() == []
