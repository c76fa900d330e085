"""Segments of districts: the cuts are those of a plain search over all columns and values."""

from __future__ import annotations

import os

import numpy as np
import pytest

from panelkit.operators.segments import segmented
from panelkit.plans.segments import CONDITIONS, stunting_segments


def _deviations(y):
    return ((y - y.mean()) ** 2).sum() if len(y) else 0.0


def _plain(x, y, most, least):
    """Squared deviations left after cutting one part at a time where it helps most."""
    parts = [np.arange(len(y))]
    while len(parts) < most:
        best = (1e-9, None)
        for p, rows in enumerate(parts):
            for j in range(x.shape[1]):
                for v in np.unique(x[rows, j]):
                    low = x[rows, j] <= v
                    if least <= low.sum() <= len(rows) - least:
                        gain = _deviations(y[rows]) - _deviations(y[rows[low]]) - _deviations(y[rows[~low]])
                        best = max(best, (gain, (p, j, v)), key=lambda b: b[0])
        if best[1] is None:
            break
        p, j, v = best[1]
        rows = parts.pop(p)
        parts += [rows[x[rows, j] <= v], rows[x[rows, j] > v]]
    return sum(_deviations(y[p]) for p in parts), len(parts)


def test_segments_equal_a_plain_search(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 12, (300, 3))
    y = 10 * (x[:, 0] > 5) + 4 * (x[:, 1] > 7) * (x[:, 0] <= 5) + rng.integers(0, 4, 300)
    df = spark.createDataFrame([(*map(int, a), int(b)) for a, b in zip(x, y)], "a long, b long, c long, y long")
    found = segmented(df, ["a", "b", "c"], "y", 5, 0.02)
    left, n = 0.0, 0
    for s in found:
        inside = np.ones(300, bool)
        for c, (above, up_to) in s.bounds.items():
            v = x[:, "abc".index(c)]
            inside &= (v > (-1 if above is None else above)) & (v <= (99 if up_to is None else up_to))
        assert inside.sum() == s.rows >= 6 and y[inside].sum() == s.total
        left, n = left + _deviations(y[inside]), n + inside.sum()
    assert n == 300 and (pytest.approx(left), len(found)) == _plain(x, y, 5, 6)
    assert [s.total / s.rows for s in found] == sorted((s.total / s.rows for s in found), reverse=True)


def test_equal_rows_and_no_rows(spark):
    df = spark.createDataFrame([(1, 5)] * 10, "a long, y long")
    assert [(s.rows, dict(s.bounds)) for s in segmented(df, ["a"], "y", 8, 0.01)] == [(10, {})]
    assert segmented(df.where("a > 1"), ["a"], "y", 8, 0.01) == []


def test_stunting_segments(spark, data_root):
    rows = stunting_segments(spark, os.path.join(data_root, "sf0.001")).collect()
    sizes = {r.segment: (r.districts, r.mean_stunting) for r in rows}
    assert sorted(sizes) == list(range(1, len(sizes) + 1)) and 2 <= len(sizes) <= 8
    assert min(n for n, _ in sizes.values()) >= 0.01 * sum(n for n, _ in sizes.values())
    assert {r.indicator for r in rows} <= set(CONDITIONS)
