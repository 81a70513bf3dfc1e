"""Vector searches against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from custlake.llm.common import sample_values
from custlake.llm.nearest import build_index, nearest
from custlake.llm.top_products import SortedLists, top_products

ODD = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] * 24]


def table(spark, count, copies=0):
    rng = np.random.default_rng(3)
    points = rng.normal(size=(count, 24))
    points[: count // 3] = points[0] + 0.05 * points[: count // 3]
    points[count - copies:] = points[1]
    points = points.astype(np.float32).astype(float)
    rows = [(k, p.tolist(), 0.5) for k, p in enumerate(points)]
    rows += [(count + k, v, 0.5) for k, v in enumerate(ODD)]
    return points, spark.createDataFrame(rows, "vec_id long, embedding array<float>, score double")


def asked(found):
    out = {}
    for r in found.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    return out


@pytest.mark.parametrize("block_rows", [4096, 70])
def test_top_products_are_exact(spark, block_rows):
    points, rows = table(spark, 600, copies=40)
    whole = np.vstack([np.floor(256 * points), np.zeros((2, 24))]).astype(int)[:601]
    got = asked(top_products(rows, rows.where("vec_id % 5 = 0"), block_rows=block_rows))
    assert set(got) == set(range(0, 600, 5))
    for q, best in got.items():
        scores = whole @ whole[q]
        want = sorted((int(-s), k) for k, s in enumerate(scores) if k != q)[:5]
        assert best == [(n + 1, k, -s) for n, (s, k) in enumerate(want)]


def test_bounds_hold_however_far_the_lists_are_read():
    rng = np.random.default_rng(5)
    points, queries = rng.integers(-4, 5, (90, 7)).astype(float), rng.integers(-4, 5, (30, 7)).astype(float)
    queries[0], points[:20] = 0, points[0]
    lists, scores = SortedLists(points), queries @ points.T
    for end in (1, 40, 89, 90):
        lowest, highest = lists.bounds(queries, end)
        assert (lowest <= scores).all() and (scores <= highest).all()
    assert (lowest == highest).all()
    own = rng.random(scores.shape) < 0.1
    fifth = np.sort(np.where(own, -np.inf, scores))[:, -5, None]
    marks = lists.best(queries, own, 5)
    assert not (marks & own).any() and marks[(scores >= fifth) & ~own].all()


def test_rows_that_share_a_key_are_not_found_for_it(spark):
    rows = spark.createDataFrame([(k // 3, [float(k % 5), 1.0]) for k in range(24)] + [(None, [9.0, 9.0])],
                                 "vec_id long, embedding array<double>")
    for r in top_products(rows, rows, k=30).groupBy("query_id").agg(
            F.count(F.lit(1)).alias("found"), F.max(F.expr("vec_id = query_id")).alias("own")).collect():
        # Each of three equal keys asks, and their answers are ranked together.
        assert (r.found, r.own) == (30, False)


@pytest.mark.parametrize("cell_rows", [4096, 50])
def test_nearest_finds_nine_in_ten(spark, cell_rows):
    points, rows = table(spark, 1500, copies=40)
    index = build_index(rows, lists=16)
    got = asked(nearest(rows, rows.where("vec_id % 10 = 0"), index, probes=12, cell_rows=cell_rows))
    points = points / np.linalg.norm(points, axis=1)[:, None]
    hits = total = 0
    assert set(got) == set(range(0, 1500, 10))
    for q, best in got.items():
        scores = points @ points[q]
        scores[q] = -9
        fifth = np.sort(scores)[-5]
        assert [r for r, _, _ in best] == [1, 2, 3, 4, 5]
        assert all(abs(s - scores[k]) < 1e-12 for _, k, s in best)
        assert best == sorted(best, key=lambda b: (-b[2], b[1]))
        hits += sum(s >= fifth - 1e-12 for _, _, s in best)
        total += 5
    assert hits / total >= 0.9


def test_samples_take_a_repeated_value_once(spark):
    rows = spark.range(6000).selectExpr("array(float(greatest(id, 4000)), 1f) as vector")
    assert sample_values(rows, 5000, "vector").count() == 2000
    assert 100 < sample_values(rows, 200, "vector").count() < 300


def test_few_or_no_rows(spark):
    _, rows = table(spark, 3)
    for few in (rows.where("vec_id < 3"), rows.limit(0)):
        count = 6 if few.count() else 0
        assert top_products(few, few).count() == count
        assert nearest(few, few, build_index(few)).count() == count


def test_vectors_of_unequal_length_end_in_zeros(spark):
    points = [[1.0, 2.0, 3.0], [2.0], [], [1.0, 2.0], [-1.0, 0.5, 0.0]]
    rows = spark.createDataFrame(list(enumerate(points)), "vec_id long, embedding array<double>")
    whole = np.array([p + [0.0] * (3 - len(p)) for p in points])
    for q, best in asked(top_products(rows, rows)).items():
        scores = (256 * whole @ (256 * whole[q])).astype(int)
        assert [(k, s) for _, k, s in best] == sorted(
            [(k, int(s)) for k, s in enumerate(scores) if k != q], key=lambda b: (-b[1], b[0]))
    used = [0, 1, 3, 4]  # the empty vector points nowhere
    for few in (rows, rows.where("vec_id in (1, 2)")):
        got = asked(nearest(rows, rows, build_index(few)))
        assert {q: {k for _, k, _ in best} for q, best in got.items()} == {q: {*used} - {q} for q in used}
        assert got[0][0][1:] == (3, pytest.approx(5 / 70 ** 0.5))
