"""Whitened vectors against a dense eigendecomposition of vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from pathlens.llm import whitening

ROWS = "vec_id long, embedding array<double>, component string, n string"


def by_hand(vectors, count=4, scale=256):
    x = np.floor(scale * np.array(vectors, float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    covariance = centred.T @ centred / n
    values, turn = np.linalg.eigh(covariance)
    values, turn = values[::-1][:count], turn[:, ::-1][:, :count]
    return n, ((n * x - sums) ** 2).sum(axis=1), (x - sums / n) @ turn / np.sqrt(values), values / np.trace(covariance)


def compare(rows, ids, vectors, count=4):
    n, deviation, whitened, explained = by_hand(vectors, count)
    got = {(r.vec_id, r.component): r for r in rows}
    assert len(got) == len(rows) == len(ids) * count
    for k in range(count):
        own = [got[i, k + 1] for i in ids]
        values = np.array([r.whitened for r in own])
        sign = np.sign(values @ whitened[:, k])
        assert np.allclose(sign * values, whitened[:, k], rtol=0, atol=1e-9)
        assert [r.deviation for r in own] == deviation.tolist() and {r.n for r in own} == {n}
        assert own[0].explained == pytest.approx(explained[k], rel=1e-9) and own[0].identity_error < 1e-9


def test_matches_a_dense_solution(spark, data_root):
    for folder in ("sf0.01", "odd"):
        table = spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet")
        good = [
            r for r in table.collect()
            if r.embedding is not None and all(c is not None and np.isfinite(c) for c in r.embedding)
        ]
        good = list({r.vec_id: r for r in good}.values())
        rows = list({(r.vec_id, r.component): r for r in whitening.whiten(table).collect()}.values())
        compare(rows, [r.vec_id for r in good], [r.embedding for r in good])


def test_copies_and_unusable_vectors(spark):
    rng = np.random.default_rng(3)
    vectors = [v.tolist() for v in rng.normal(size=(80, 6)) * [9, 5, 3, 1, 1, 1]]
    vectors += [vectors[0]] * 40
    odd = [None, [], [1.0] * 5, [float("nan")] * 6, [float("inf")] + [0.0] * 5, [None] * 6]
    rows = [(k, v, "x", "y") for k, v in enumerate(vectors + odd)]
    compare(whitening.whiten(spark.createDataFrame(rows, ROWS)).collect(), range(120), vectors)


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_no_variance_gives_no_rows(spark, vectors):
    table = spark.createDataFrame([(k, v, "", "") for k, v in enumerate(vectors)], ROWS)
    assert whitening.whiten(table).collect() == []


def test_fewer_dimensions_than_components(spark):
    table = spark.createDataFrame([(k, [float(k), 3.0], "", "") for k in range(9)], ROWS)
    rows = whitening.whiten(table).collect()
    assert {r.component for r in rows} == {1} and len(rows) == 9
    assert sum(r.whitened**2 for r in rows) == pytest.approx(9)


def test_close_eigenvalues_are_told_apart():
    rng = np.random.default_rng(5)
    turn = np.linalg.qr(rng.normal(size=(200, 200)))[0]
    values = 1 + np.linspace(0.5, 0, 200)
    matrix = turn * values @ turn.T
    found = whitening.leading_spectrum(lambda q: (matrix @ q, float(values.sum())), 200, 4)
    assert np.allclose(found.values, values[:4], rtol=1e-12)
    assert np.allclose(np.abs((turn[:, :4] * found.vectors).sum(axis=0)), 1, atol=1e-9)
