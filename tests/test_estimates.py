"""Approximate reports and name grouping, checked against brute-force answers."""

from __future__ import annotations

import os
import re
import unicodedata
from collections import defaultdict

import duckdb
import pytest

from panelkit.plans import states
from panelkit.schema import INDICATORS


def _rows(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW district_panel AS SELECT * FROM read_parquet('{data_dir}/district_panel.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_distinct_estimate_within_bounds(spark, data_root, tables):
    data_dir = os.path.join(data_root, tables)
    exact = {
        (y, s): (n, d)
        for y, s, n, d in _rows(data_dir, "SELECT year, state_name, COUNT(*), COUNT(DISTINCT district_code) FROM district_panel GROUP BY 1, 2")
    }
    got = {(r.year, r.state_name): (r.rows, r.districts_estimate) for r in states.approx_distinct_districts(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for key, (n, d) in exact.items():
        rows, est = got[key]
        assert rows == n
        if d < 20:
            assert est == d, key
        else:
            assert abs(est - d) <= 0.05 * d, key


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_quartiles_within_rank_error(spark, data_root, tables):
    data_dir = os.path.join(data_root, tables)
    values = defaultdict(list)
    cols = ", ".join(INDICATORS)
    for row in _rows(data_dir, f"SELECT year, state_name, {cols} FROM district_panel WHERE year IN ('2014-15', '2019-20')"):
        for name, v in zip(INDICATORS, row[2:]):
            if v is not None:
                values[(row[0], row[1], name)].append(v)
    got = states.approx_state_quantiles(spark, data_dir).collect()
    assert {(r.year, r.state_name, r.indicator) for r in got} == set(values)
    for r in got:
        vs = sorted(values[(r.year, r.state_name, r.indicator)])
        n = len(vs)
        assert r.n == n
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            positions = [i + 1 for i, v in enumerate(vs) if v == q]
            assert positions, (r, p)
            best = min(abs(pos - p * n) for pos in positions)
            assert best <= 0.01 * n + 1, (r, p)


def _normal(s: str) -> str:
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", s).lower()).strip()


def test_name_variants_on_made_up_names(spark):
    from panelkit.operators.quality import name_variants
    from panelkit.functions.text import normalized_name

    # Made-up district names: composed and decomposed accents, odd spacing, case, full-width letters.
    names = ["Bel\u00e9m", "Bele\u0301m", " bel\u00e9m ", "Nova  Vila", "nova vila", "\uff2e\uff2f\uff36\uff21 VILA", "Solo", None]
    df = spark.createDataFrame([(n,) for n in names], "district_name string")
    got = {r.normalized_name: (list(r.spellings), r.rows) for r in name_variants(df, "district_name", normalized_name).collect()}
    assert set(got) == {"belém", "nova vila"}
    assert got["nova vila"] == (sorted(["Nova  Vila", "nova vila", "ＮＯＶＡ VILA"]), 3)
    assert got["belém"][1] == 3
