"""Intervals of changes against redrawing the entities many times."""

from __future__ import annotations

import os

import numpy as np
import pytest

from panelkit.operators.intervals import change_intervals
from panelkit.plans.comparability import state_balance_effect, state_change_intervals


def redrawn(base: np.ndarray, current: np.ndarray, times: int = 40_000) -> tuple[float, float]:
    """Quantiles of the change of means; NaN marks a missing value."""
    random, n, out = np.random.default_rng(5), len(base), []
    for _ in range(times // 2000):
        weights = random.multinomial(n, np.full(n, 1 / n), size=2000).astype(float)
        mean = lambda x: weights @ np.nan_to_num(x) / (weights @ ~np.isnan(x))
        out.append(mean(current) - mean(base))
    return tuple(np.quantile(np.concatenate(out), [0.025, 0.975]))


def test_intervals_equal_redrawing(spark):
    random, tables = np.random.default_rng(1), {}
    for state, n in (("even", 150), ("skewed", 130), ("moved", 400)):
        base = random.uniform(20, 60, n) if state == "even" else np.minimum(random.exponential(8, n), 100)
        current = np.clip(base * 0.7 + random.normal(10, 5, n), 0, 100)
        base[random.random(n) < 0.1] = np.nan
        current[random.random(n) < 0.15] = np.nan
        tables[state] = base.round(2), current.round(2)
    rows, code = [], 0
    for state, (base, current) in tables.items():
        for b, c in zip(base.tolist(), current.tolist()):
            code += 1
            rows += [(code, year, state, None if x != x else x) for year, x in (("then", b), ("now", c))]
    rows += [(9001, "now", None, 5.0), (9002, "now", "one", 5.0), (9002, "then", "one", 7.0), (9003, "then", "one", 120.0)]
    df = spark.createDataFrame(rows, "code long, year string, state string, x double")
    got = {r["state"]: r for r in change_intervals(df, "state", "code", "year", "then", "now", ["x"]).collect()}
    for state, (base, current) in tables.items():
        low, high = redrawn(base, current)
        r = got[state]
        assert (r["base_count"], r["current_count"]) == tuple(int((~np.isnan(x)).sum()) for x in (base, current))
        assert r["change"] == pytest.approx(np.nanmean(current) - np.nanmean(base))
        assert abs(r["low"] - low) < 0.04 * (high - low) and abs(r["high"] - high) < 0.04 * (high - low)
    assert got[None]["change"] is None and got[None]["low"] is None
    assert (got["one"]["base_count"], got["one"]["change"], got["one"]["low"], got["one"]["high"]) == (1, -2.0, -2.0, -2.0)


def test_state_intervals(spark, data_root):
    rows = state_change_intervals(spark, os.path.join(data_root, "sf0.001")).collect()
    keys = {(r["state_name"], r["indicator"]) for r in rows}
    assert len(rows) == len(keys) == 22 * len({s for s, _ in keys})
    assert all((r["change"] is None) == (r["low"] is None) == (r["high"] is None) for r in rows)
    assert all(r["low"] <= r["high"] for r in rows if r["change"] is not None)


def test_balance_effect_moves_rows_before_it_sums_them(spark, data_root):
    plan = state_balance_effect(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange hashpartitioning(state_name") > plan.rindex("partial_sum(")
