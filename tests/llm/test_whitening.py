"""Principal components and whitened vectors against a direct eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest
from panelkit.llm.whitening import components, polar_factor, whitened
from pyspark.sql import functions as F

SCHEMA = "vec_id long, embedding array<float>, id string, vector string, n int"


def table(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "x", "y", 1) for i, v in vectors], SCHEMA)


def test_polar_factor_has_the_signs_of_the_eigenvalues():
    random = np.random.default_rng(1)
    basis = np.linalg.qr(random.normal(size=(20, 20)))[0]
    values = np.concatenate((10.0 ** -np.arange(10), -(10.0 ** -np.arange(10))))
    assert np.allclose(polar_factor(basis * values @ basis.T), basis * np.sign(values) @ basis.T, atol=1e-6)


@pytest.mark.parametrize("values", [[5, 4, 3, 2, 1], [1, 2, 3], [7, 7, 7], [9, 9, 1, 1, 1], [1, 0, 0, 0], [1e6, 1, 1e-3], [3], list(range(1, 41))])
def test_components_equal_the_eigendecomposition(values):
    random = np.random.default_rng(len(values))
    basis = np.linalg.qr(random.normal(size=(len(values),) * 2))[0]
    a = basis * np.array(values, float) @ basis.T
    a = (a + a.T) / 2
    for most in (1, 3, len(values)):
        value, vector = components(a, most)
        assert np.allclose(value, sorted(values, reverse=True)[:most], atol=1e-12 * max(values))
        assert np.allclose(vector.T @ vector, np.eye(len(value)), atol=1e-13) and np.allclose(a @ vector, vector * value, atol=1e-12 * max(values))
    assert np.allclose(components(np.diag(np.array(values, float)), 2)[0], sorted(values, reverse=True)[:2])


def test_whitened_vectors_equal_a_direct_computation(spark):
    random = np.random.default_rng(2)
    x = (random.normal(size=(300, 6)) * [3, 2, 1, 0.5, 0.2, 0.1]).astype(np.float32)
    x[40:60] = x[7]
    odd = [(900, None), (901, [float("nan")] * 6), (902, [1.0] * 5 + [None]), (903, [float("inf")] * 6), (None, x[0]), (5, x[5])]
    got = whitened(table(spark, [*enumerate(x), *odd]), 4).orderBy("vec_id", "component").collect()
    whole = np.floor(x.astype(float) * 256)
    distinct = np.unique(whole, axis=0)
    value, vector = np.linalg.eigh(np.cov(distinct.T, bias=True))
    value, vector = value[::-1], vector[:, ::-1]
    want = (whole - distinct.mean(0)) @ vector[:, :4] / np.sqrt(value[:4])
    assert len(got) == 4 * 301 and {r["n"] for r in got} == {len(distinct)} and [r["component"] for r in got[:4]] == [1, 2, 3, 4]
    signs = np.sign([r["whitened"] for r in got[:4]]) * np.sign(want[0])
    far = (len(distinct) * whole - distinct.sum(0)) ** 2
    for r in got:
        c = r["component"] - 1
        assert abs(r["whitened"] * signs[c] - want[r["vec_id"], c]) < 1e-10 and abs(r["explained"] - value[c] / value.sum()) < 1e-12
        assert int(r["deviation"]) == int(far[r["vec_id"]].sum()) and r["identity_error"] < 1e-9


def test_tables_without_variance_have_no_components(spark):
    same = table(spark, [(i, [1.0, 2.0]) for i in range(5)])
    assert whitened(same, 4).count() == whitened(same.limit(0), 4).count() == whitened(same.filter(F.lit(False)), 2).count() == 0
    line = table(spark, [(i, [float(i), float(2 * i)]) for i in range(5)])
    assert {r["component"] for r in whitened(line, 4).collect()} == {1}
