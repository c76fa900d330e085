"""Vector search against brute force."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pytest
from panelkit.llm.curve_neighbours import hilbert_keys, nearest
from panelkit.llm.exact_topk import exact_top
from pyspark.sql import functions as F

SCHEMA = "vec_id long, embedding array<float>, id string, score string"


@pytest.fixture(scope="module")
def points():
    random = np.random.default_rng(2)
    x = np.concatenate([random.normal(size=(60, 12)) * 0.3 + c for c in random.normal(size=(10, 12))]).astype(np.float32)
    x[5] = x[300]
    return x


def table(spark, points, odd=()):
    rows = [(i, [float(v) for v in p], "x", "y") for i, p in enumerate(points)]
    return spark.createDataFrame(rows + [(1000 + i, v, "x", "y") for i, v in enumerate(odd)], SCHEMA)


ODD = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0]]


@pytest.mark.parametrize("dimensions", [2, 3])
def test_hilbert_curve_visits_neighbours(dimensions):
    side = 8
    grid = np.stack(np.meshgrid(*[np.arange(side)] * dimensions), -1).reshape(-1, dimensions)
    keys = hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(side**dimensions))
    path = grid[np.argsort(keys)]
    assert all(np.abs(a - b).sum() == 1 for a, b in pairwise(path))


def test_neighbours_have_exact_scores_and_recall(spark, points):
    got = nearest(table(spark, points, [*ODD, [0.0] * 12]), F.col("vec_id") % 20 == 0, 10).orderBy("query_id", "rank").collect()
    x, found, total = points.astype(float), 0, 0
    for q in range(0, 600, 20):
        mine = [r for r in got if r["query_id"] == q]
        scores = x @ x[q]
        assert [r["rank"] for r in mine] == list(range(1, 11)) and q not in [r["vec_id"] for r in mine]
        assert np.allclose([r["score"] for r in mine], scores[[r["vec_id"] for r in mine]], rtol=1e-12)
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:10]
        found, total = found + len({r["vec_id"] for r in mine} & set(best)), total + 10
    assert found / total >= 0.9 and {r["query_id"] for r in got} == set(range(0, 600, 20))


def test_exact_top_equals_brute_force(spark, points):
    got = exact_top(table(spark, points, [*ODD, [0.0] * 12]), F.col("vec_id") % 100 == 0, 10).orderBy("query_id", "rank").collect()
    x = np.floor(np.vstack([points.astype(float), np.zeros(12)]) * 1024).astype(np.int64)
    ids, want = np.array([*range(600), 1006]), []
    for q in range(0, 600, 100):
        scores = x @ x[q]
        want += [(q, k + 1, int(ids[i]), int(scores[i])) for k, i in enumerate([i for i in np.lexsort((ids, -scores)) if ids[i] != q][:10])]
    assert [tuple(r) for r in got] == want


def test_ties_few_rows_and_empty_tables(spark):
    same = table(spark, np.ones((5, 3), np.float32))
    for search in (nearest, exact_top):
        assert [r["vec_id"] for r in search(same, F.col("vec_id") == 2, 3).orderBy("rank").collect()] == [0, 1, 3]
        assert search(same, F.col("vec_id") == 2, 30).count() == 4
        assert search(same.limit(0), F.col("vec_id") == 2, 3).count() == 0


def test_small_tables_give_every_other_vector(spark):
    few = np.random.default_rng(5).normal(size=(12, 8)).astype(np.float32)
    got = nearest(table(spark, few), F.col("vec_id") < 6, 20).orderBy("query_id", "rank").collect()
    scores = few.astype(float) @ few.astype(float).T
    want = [(q, [int(i) for i in np.argsort(-scores[q]) if i != q]) for q in range(6)]
    assert [(q, [r["vec_id"] for r in got if r["query_id"] == q]) for q in range(6)] == want
    assert [r["rank"] for r in got] == [*range(1, 12)] * 6
