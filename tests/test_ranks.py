"""Ranks of many groups checked against a plain count of larger means."""

from __future__ import annotations

import random
from decimal import Decimal

from panelkit.operators.groups import rank_in_rounds


def test_ranks_of_many_groups(spark):
    pick = random.Random(4)
    means = {(f"g{i}", p): Decimal(pick.randrange(-50, 1050)) / 10 for i in range(500) for p in ("old", "new") if pick.random() < 0.9}
    rows = [(g, p, m + d) for (g, p), m in means.items() for d in (-1, 1)] + [("empty", "old", None), (None, "old", Decimal(99)), ("g1", "other", Decimal(99))]
    got = rank_in_rounds(spark.createDataFrame(rows, "g string, p string, v decimal(6,1)"), "g", "p", "old", "new", "v").collect()

    def rank(group, period):
        own = means.get((group, period))
        return None if own is None else 1 + sum(m > own for (_, p), m in means.items() if p == period)

    want = {g: (rank(g, "old"), rank(g, "new")) for g, _ in means}
    assert {r["g"]: (r["base_rank"], r["current_rank"]) for r in got} == want
    assert len(got) == len(want)
    assert all(r["rank_change"] == (None if None in want[r["g"]] else want[r["g"]][0] - want[r["g"]][1]) for r in got)
