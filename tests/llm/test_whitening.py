"""Whitened vectors against full numpy computations; all vectors are made up for the test."""

import numpy as np
import pytest

from cohortlens.llm.spectrum import count_above, leading_eigenpairs
from cohortlens.llm.whitening import whiten


def symmetric(values, seed=0):
    turn = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values), len(values))))[0]
    v = turn * np.array(values, float) @ turn.T
    return (v + v.T) / 2


@pytest.mark.parametrize("values", [
    [5] * 4 + [3] * 3 + [1] * 3 + [0] * 10, [1] * 20, [1e6, 1e-3] + [0] * 8, [2 + 1e-9, 2, 1] + [0.5] * 5, list(range(40, 0, -1)), [7],
])
def test_eigenpairs(values):
    v = symmetric(values)
    found, vectors = leading_eigenpairs(v, 16)
    wanted = [x for x in values if x][:16]
    assert np.allclose(found, wanted, rtol=1e-12, atol=1e-13 * max(values))
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-14)
    assert np.abs(v @ vectors - vectors * found).max() <= 1e-13 * max(values)
    for shift in np.random.default_rng(1).uniform(-1, max(values) + 1, 20):
        assert count_above(v, shift) == (np.linalg.eigvalsh(v) > shift).sum()


def test_no_variance():
    assert leading_eigenpairs(np.zeros((4, 4)), 16)[0].size == 0


def expected(vectors, components=16):
    """Per vector and component: deviation and whitened value, and the shares of variance."""
    x = np.floor(np.array(vectors, float) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    count = min(components, int((values > 1e-9 * values[-1]).sum()))
    values, axes = values[::-1][:count], axes[:, ::-1][:, :count]
    deviations = [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
    return n, deviations, (x - sums / n) @ axes / np.sqrt(values), values / np.trace(centred.T @ centred / n)


def test_whitening(spark):
    random = np.random.default_rng(5)
    spread = random.standard_normal((300, 20)) * np.linspace(4, 0.5, 20)
    usual = np.concatenate([spread, spread[:50], np.repeat(spread[:1], 90, axis=0)])
    short = random.standard_normal((40, 3))
    odd = [None, [], [None] + [1.0] * 19, [float("nan")] * 20, [1.0] * 19 + [float("-inf")], [1e300] * 20, [1.0] * 7, [1.0] * 7]
    given = [*usual.tolist(), *short.tolist(), *odd]
    rows = [(i, v, 0.5, "clash") for i, v in enumerate(given)]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>, n double, component string")
    found = {(r.vec_id, r.component): r for r in whiten(docs.repartition(5)).collect()}
    assert len(found) == len(usual) * 16 + len(short) * 3
    for vectors, first in ((usual, 0), (short, len(usual))):
        n, deviations, white, shares = expected(vectors)
        for c in range(white.shape[1]):
            own = [found[first + i, c + 1] for i in range(len(vectors))]
            assert [(r.n, int(r.deviation)) for r in own] == [(n, d) for d in deviations]
            values = np.array([r.whitened for r in own])
            assert np.allclose(values * np.sign(values[0] * white[0, c]), white[:, c], atol=1e-9)
            assert all(abs(r.explained / shares[c] - 1) < 1e-10 and r.identity_error < 1e-10 for r in own)


def test_null_and_repeated_ids(spark):
    rows = [(None, [1.0, 2.0]), (4, [1.0, 2.0]), (4, [3.0, 2.0]), (None, None)]
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    assert sorted((r.vec_id or 0, r.component, r.n, round(abs(r.whitened), 9)) for r in found) == [(0, 1, 2, 1), (4, 1, 2, 1), (4, 1, 2, 1)]


def test_large_numbers_stay_exact(spark):
    given = [[2.0**33, 0.0], [0.0, 1.0], [5.0, -(2.0**33)]] * 2
    found = whiten(spark.createDataFrame(list(enumerate(given)), "vec_id long, embedding array<double>")).collect()
    _, deviations, _, _ = expected(given)
    assert {(r.vec_id, int(r.deviation)) for r in found} == set(enumerate(deviations))


def test_tables_without_spread(spark):
    for rows in ([], [(1, [1.0, 2.0])] * 3, [(1, None)]):
        assert whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0
