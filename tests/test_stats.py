"""Pairwise correlation checked against a brute-force computation on built rows."""

from __future__ import annotations

import math
import random

from panelkit.operators.stats import correlation_pairs


def _pearson(xs, ys):
    pairs = [(x, y) for x, y in zip(xs, ys) if x is not None and y is not None]
    n = len(pairs)
    if n < 2:
        return n, None
    mx = sum(x for x, _ in pairs) / n
    my = sum(y for _, y in pairs) / n
    sxx = sum((x - mx) ** 2 for x, _ in pairs)
    syy = sum((y - my) ** 2 for _, y in pairs)
    if len({x for x, _ in pairs}) == 1 or len({y for _, y in pairs}) == 1:
        return n, None
    sxy = sum((x - mx) * (y - my) for x, y in pairs)
    return n, max(-1.0, min(1.0, sxy / math.sqrt(sxx * syy)))


def test_correlation_pairs_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        g = ["a", "b", None][i % 3]
        a = round(rng.uniform(0, 100), 2) if rng.random() > 0.1 else None
        b = None if a is None or rng.random() < 0.2 else round(a * 0.5 + rng.uniform(0, 5), 2)
        const = 50.1
        rare = 3.0 if i in (4, 5) else None  # present in a single row of group "b" and one of "a"
        rows.append((g, a, b, const, rare))
    cols = ["a", "b", "const", "rare"]
    df = spark.createDataFrame(rows, "g string, a double, b double, const double, rare double").repartition(5)
    got = {(r.g, r.indicator_a, r.indicator_b): (r.n, r.correlation) for r in correlation_pairs(df, ["g"], cols).collect()}
    assert len(got) == 3 * 6
    for g in ("a", "b", None):
        sub = [r for r in rows if r[0] == g]
        for i in range(len(cols)):
            for j in range(i + 1, len(cols)):
                n, r = _pearson([s[i + 1] for s in sub], [s[j + 1] for s in sub])
                gn, gr = got[(g, cols[i], cols[j])]
                assert gn == n
                if r is None:
                    assert gr is None, (g, cols[i], cols[j], gr)
                else:
                    assert math.isclose(gr, r, rel_tol=1e-9, abs_tol=1e-12)
