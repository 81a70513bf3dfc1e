"""Whitening against a covariance worked out with exact fractions."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from custlake.llm.whitening import whiten


def table(spark, points, extra=()):
    rows = [(k, list(map(float, p)), "mine") for k, p in enumerate(points)]
    rows += [(len(rows) + k, v, "mine") for k, v in enumerate(extra)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>, n string")


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(5)
    points = rng.normal(size=(300, 6)) @ rng.normal(size=(6, 6)) + 3
    points[200:] = points[0]
    return points


def test_components_are_whitened(spark, points):
    odd = [None, [1.0, None] * 3, [float("nan")] * 6, [float("-inf")] * 6]
    got = whiten(table(spark, points, odd), components=4).orderBy("vec_id", "component").collect()
    assert [(r.vec_id, r.component) for r in got] == [(k, c) for k in range(300) for c in range(1, 5)]

    whole = [[math.floor(64 * x) + 1_000_000 for x in p] for p in points.tolist()]
    fitted = sorted({tuple(x) for x in whole})
    n = len(fitted)
    sums = [sum(x) for x in zip(*fitted)]
    apart = [[Fraction(n * v - s, n) for v, s in zip(x, sums)] for x in fitted]
    covariance = np.array([[float(sum(r[i] * r[j] for r in apart) / n) for j in range(6)] for i in range(6)])
    values, directions = np.linalg.eigh(covariance)
    for r in got:
        x, value, direction = whole[r.vec_id], values[-r.component], directions[:, -r.component]
        assert r.n == n == 200
        assert r.deviation == sum((n * v - s) ** 2 for v, s in zip(x, sums))
        want = (np.array(x) - np.array(sums) / n) @ direction / math.sqrt(value)
        assert abs(r.whitened) == pytest.approx(abs(want), abs=1e-6)
        assert r.explained == pytest.approx(value / np.trace(covariance), rel=1e-9)
        assert r.identity_error < 1e-6


def test_large_numbers_stay_exact(spark):
    points = [[3e7, 1.0], [-4e9, 2.0], [7.5, 3.0]]
    whole = [[64 * x + 1_000_000 for x in p] for p in points]
    sums = [sum(x) for x in zip(*whole)]
    for r in whiten(table(spark, points), components=1).collect():
        assert r.deviation == sum((3 * int(v) - int(s)) ** 2 for v, s in zip(whole[r.vec_id], sums))


def test_few_uneven_and_no_vectors(spark):
    assert whiten(table(spark, [[1, 2]]).limit(0)).count() == 0
    alone = whiten(table(spark, [[1, 2], [1, 2]])).collect()
    assert len(alone) == 4 and all(r.n == 1 and r.deviation == 0 and r.whitened is None for r in alone)
    uneven = whiten(table(spark, [[1, 2], [5], [], [1, 2, 0]]), components=2).orderBy("vec_id", "component").collect()
    assert [r.n for r in uneven] == [3] * 8
    assert [r.whitened for r in uneven[:2]] == [r.whitened for r in uneven[6:]]
