"""Estimated values, nearest rows and types, against brute force and data with a known answer."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.operators.likeness import dealt_to_cells, estimated, nearest_rows, standardised, typed_rows
from panelkit.plans.likeness import current_profiles, district_typology

COLUMNS = ["a", "b", "c"]


def _estimates(spark, rows):
    df = spark.createDataFrame(rows, "id long, round string, a double, b double, c double")
    return {r.id: r.estimates for r in estimated(df, COLUMNS, "round").collect()}


def test_estimates_follow_the_other_columns_but_not_the_value_itself(spark):
    rng = np.random.default_rng(0)
    rows = [(i, "x", float(a), float(b), float(20 + a / 2 + b / 4)) for i, (a, b) in enumerate(rng.uniform(0, 80, (200, 2)))]
    rows[0] = (*rows[0][:4], None)
    rows[1] = (*rows[1][:4], 250.0)  # out of range: not known
    before = _estimates(spark, rows)
    for i in (0, 1):
        assert before[i][2] == pytest.approx(20 + rows[i][2] / 2 + rows[i][3] / 4, abs=0.2)
    rows[5] = (5, "x", 99.0, *rows[5][3:])
    after = _estimates(spark, rows)
    assert after[5][0] == pytest.approx(before[5][0], abs=1e-6)
    assert after[6][0] != before[6][0]


def test_estimates_without_a_fit_are_the_mean_of_the_other_values(spark):
    out = _estimates(spark, [(1, "x", 10.0, 50.0, None), (2, "y", 30.0, None, None), (3, "z", None, None, None)])
    assert out[1][0] == pytest.approx(30) and out[2][0] == pytest.approx(10) and out[3][0] == pytest.approx(20)
    assert out[1][1] is None and out[2][1] == pytest.approx(50)
    assert all(e[2] is None for e in out.values())


@pytest.mark.parametrize("block,allowed", [(1000, 1.0), (150, 1.1)])
def test_nearest_rows(spark, block, allowed):
    x = np.random.default_rng(1).normal(size=(600, 4))
    x[:100] = x[0]  # repeated rows
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, v array<double>")
    got = nearest_rows(df, "id", "v", 3, block=block).toPandas().sort_values(["id", "position"])
    true = np.sort(np.sqrt(((x[:, None] - x) ** 2).sum(2)) + np.diag([np.inf] * 600), axis=1)[:, :3]
    assert len(got) == 1800 and (got["id"] != got["peer"]).all() and not got.duplicated(["id", "peer"]).any()
    assert (got["distance"].to_numpy().reshape(-1, 3).sum(0) <= allowed * true.sum(0) + 1e-6).all()
    assert np.allclose(np.sqrt(((x[got["id"]] - x[got["peer"]]) ** 2).sum(1)), got["distance"])


def test_nearest_rows_stay_near_in_tables_of_many_blocks(spark):
    x = np.random.default_rng(4).normal(size=(8000, 8))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, v array<double>")
    got = nearest_rows(df, "id", "v", 3, block=100, orders=2).where("id < 500").toPandas().sort_values(["id", "position"])
    square = (x * x).sum(1)
    far = square[:500, None] + square - 2 * x[:500] @ x.T
    far[np.arange(500), np.arange(500)] = np.inf
    true = np.sqrt(np.sort(far, axis=1)[:, :3])
    assert (got["distance"].to_numpy().reshape(-1, 3).sum(0) <= 1.1 * true.sum(0)).all()


def test_rows_compared_with_each_one_do_not_grow_with_the_table_or_its_copies(spark):
    x = np.random.default_rng(3).normal(size=(16000, 6))
    x[:6000] = x[0]  # repeated rows
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, v array<double>")
    for size in (8000, 16000):
        dealt = dealt_to_cells(df.where(f"id >= {16000 - size}"), "id", "v", 100, 2)
        cells = dealt.groupBy("cell").agg(F.count_if("own").alias("own"), F.count("key").alias("all"))
        rows, pairs = cells.agg(F.sum("own"), F.sum(F.col("own") * F.col("all"))).first()
        assert rows == size and pairs <= 600 * size
    copies = nearest_rows(df, "id", "v", 3, block=100, orders=2).where("id < 6000").selectExpr("count(*)", "max(distance)").first()
    assert tuple(copies) == (18000, 0.0)


def test_few_or_no_rows(spark):
    df = spark.createDataFrame([(1, [0.0]), (2, [3.0])], "id long, v array<double>")
    assert sorted(tuple(r) for r in nearest_rows(df, "id", "v", 5).collect()) == [(1, 1, 2, 3.0), (2, 1, 1, 3.0)]
    assert nearest_rows(df.where("id > 2"), "id", "v", 5).count() == typed_rows(df.where("id > 2"), "id", "v", 6).count() == 0


def test_types_are_numbered_by_size(spark):
    sizes = [50, 40, 30, 20]
    rows = [(t * 100 + i, "x", float(25 * t), float(t % 2 * 90), float(i % 3)) for t, n in enumerate(sizes) for i in range(n)]
    df = standardised(spark.createDataFrame(rows, "id long, round string, a double, b double, c double"), ["a", "b"])
    out = typed_rows(df, "id", "z", 4).collect()
    assert {(r.id // 100 + 1, r.type) for r in out} == {(1, 1), (2, 2), (3, 3), (4, 4)}
    assert max(r.distance for r in out) < 1e-6


def test_more_starts_do_not_read_the_table_more_often(spark):
    df = spark.createDataFrame([(i, [float(i % 4 * 10), float(i % 3)]) for i in range(200)], "id long, v array<double>")
    spark.sparkContext.setJobGroup("types", "ten starts")
    assert typed_rows(df, "id", "v", 4, starts=10).count() == 200
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("types")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(jobs) < 40


def test_district_types_are_as_close_as_the_best_of_many_starts(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    profiles = {r.district_code: r.z for r in current_profiles(spark, data_dir).collect()}
    rows = district_typology(spark, data_dir).collect()
    x, kind = np.array([profiles[r.district_code] for r in rows]), np.array([r.type for r in rows])
    means = np.stack([x[kind == t].mean(axis=0) for t in range(1, 7)])
    apart = ((x[:, None] - means) ** 2).sum(axis=2)
    own = apart[np.arange(len(x)), kind - 1]
    assert len(x) == len(profiles) and (own > apart.min(axis=1) + 1e-9).mean() <= 0.01
    best = np.inf
    for seed in range(40):
        centres = x[np.random.default_rng(seed).permutation(len(x))[:6]]
        for _ in range(100):
            nearest = ((x[:, None] - centres) ** 2).sum(axis=2)
            near = nearest.argmin(axis=1)
            centres = np.stack([x[near == t].mean(axis=0) if (near == t).any() else centres[t] for t in range(6)])
        best = min(best, nearest.min(axis=1).sum())
    assert own.sum() <= 1.05 * best
