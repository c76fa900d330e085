"""Outliers over all columns together, and the ranks they get."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.operators.outliers import unusual_rows
from panelkit.operators.standings import nth_smallest, row_standings, standings


def _found(spark, x):
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, v array<double>")
    return unusual_rows(df.repartition(3), "id", "v").toPandas().sort_values("id")


def test_rows_off_the_pattern_are_found(spark):
    rng = np.random.default_rng(5)
    a = rng.normal(size=400)
    x = np.column_stack([a, a + rng.normal(size=400) / 10, np.full(400, 3.0)])
    x[:60, 1] = -x[:60, 0] + 1  # each value alone is usual
    got = _found(spark, x)
    core, far = got["in_core"].to_numpy(), got["distance"].to_numpy()
    assert core.sum() == 300
    kept = x[core, :2]
    apart = x[:, :2] - kept.mean(axis=0)
    spread = np.cov(kept.T, bias=True)
    assert np.allclose(far, np.sqrt(((apart @ np.linalg.inv(spread)) * apart).sum(axis=1)))
    assert (got["outlier_rank"].to_numpy() == 1 + (far[None] > far[:, None]).sum(axis=1)).all()
    best = np.inf  # the smallest core that independent starts reach
    for seed in range(200):
        rows = np.random.default_rng(seed + 10_000).permutation(400)[:3]
        for _ in range(50):
            part = x[rows, :2]
            away = x[:, :2] - part.mean(axis=0)
            rows = np.argsort(((away @ np.linalg.pinv(np.cov(part.T, bias=True))) * away).sum(axis=1))[:300]
        best = min(best, np.linalg.det(np.cov(x[rows, :2].T, bias=True)))
    assert np.linalg.det(spread) <= 1.05 * best


def test_repeated_equal_and_no_rows(spark):
    x = np.repeat([[1.0, 2.0], [5.0, 1.0]], [30, 10], axis=0)
    got = _found(spark, x)
    assert got["in_core"].sum() == 30 and np.isfinite(got["distance"]).all()
    assert set(_found(spark, x[:5])["outlier_rank"]) == {1}
    df = spark.createDataFrame([], "id long, v array<double>")
    assert unusual_rows(df, "id", "v").count() == 0


@pytest.mark.parametrize("kind", ["long", "double"])
def test_standings_equal_a_plain_count(spark, kind):
    rng = np.random.default_rng(2)
    groups = [None, "a", "b"]
    rows = [(groups[g], int(v)) for g, v in zip(rng.integers(0, 3, 3000), np.where(rng.random(3000) < 0.3, 7, rng.integers(0, 2000, 3000)))]
    df = spark.createDataFrame(rows, "g string, v long").withColumn("v", F.col("v").cast(kind))
    got = {(r.g, r.v): (r.rows, r.ahead, int(r.ahead_total)) for r in standings(df, ["g"], "v").collect()}
    for g in groups:
        mine = np.array([v for h, v in rows if h == g])
        for v in set(mine):
            assert got.pop((g, v)) == ((mine == v).sum(), (mine > v).sum(), mine[mine > v].sum())
    assert not got
    ordered = sorted(v for _, v in rows)
    assert [nth_smallest(df, "v", n) for n in (1, 1500, 3000)] == [ordered[0], ordered[1499], ordered[-1]]


def test_standings_of_rows_move_each_row_once(spark):
    rng = np.random.default_rng(6)
    rows = [("ab"[i % 2], i, int(v)) for i, v in enumerate(np.where(rng.random(4000) < 0.3, 7, rng.integers(0, 900, 4000)))]
    out = row_standings(spark.createDataFrame(rows, "g string, id long, v long"), "g", F.col("v") * 2)
    got = {r.id: (r.ahead, int(r.reached), int(r.total)) for r in out.collect()}
    for g in "ab":
        mine = np.array([v for h, _, v in rows if h == g])
        for _, i, v in (r for r in rows if r[0] == g):
            assert got[i] == ((mine > v).sum(), 2 * mine[mine >= v].sum(), 2 * mine.sum())
    plan = out._jdf.queryExecution().sparkPlan().toString()
    assert len(got) == 4000 and plan.count("RepartitionBy") + plan.count("Exchange") == 1 and "SortMergeJoin" not in plan
