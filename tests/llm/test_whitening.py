"""Whitening against NumPy's own eigenvectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from satscope.llm.whitening import fit_whitening, fixed_point, orthogonal_columns, pivoted_cholesky

SCHEMA = "id long, v array<long>, whitened string"


def mixed(n: int, d: int) -> np.ndarray:
    draw = np.random.default_rng(4)
    return np.floor(draw.standard_normal((n, d)) @ draw.standard_normal((d, d)) * 50).astype(np.int64) + 10**6


def test_factor_with_orthogonal_columns_has_the_eigenvalues():
    x = np.random.default_rng(1).standard_normal((40, 9)) * np.logspace(0, -5, 9)
    v = np.cov(x.T)
    factor, order = pivoted_cholesky(v)
    assert np.allclose(np.triu(factor, 1), 0) and np.allclose(factor @ factor.T, v[np.ix_(order, order)], rtol=1e-12, atol=0)
    assert np.sort((orthogonal_columns(factor) ** 2).sum(0)) == pytest.approx(np.linalg.eigvalsh(v), rel=1e-9)


def test_components_match_those_of_numpy(spark):
    x = mixed(300, 6)
    rows = spark.createDataFrame([(i, v.tolist(), "") for i, v in enumerate(x)] + [(900, None, ""), (901, [1, 2], "")], SCHEMA).repartition(3)
    fit = fit_whitening(rows.select("v"))
    assert fit.n == 300 and fit.sums == x.sum(0).tolist()
    e, q = np.linalg.eigh(np.cov(x.T, bias=True))
    assert fit.variances == pytest.approx(e[::-1], rel=1e-9)
    got = {r["id"]: r["white"] for r in fit.apply(rows, "v", 4, "white").collect()}
    assert sorted(got) == list(range(300))
    ours, theirs = np.array([got[i] for i in range(300)]), (x - x.mean(0)) @ q[:, ::-1][:, :4] / np.sqrt(e[::-1][:4])
    assert np.abs(ours) == pytest.approx(np.abs(theirs), abs=1e-7)
    assert np.cov(ours.T, bias=True) == pytest.approx(np.eye(4), abs=1e-9)


def test_directions_without_variance_have_no_component(spark):
    rows = spark.createDataFrame([(1, [3, 3, 7], ""), (2, [5, 5, 7], ""), (2, [5, 5, 7], "")], SCHEMA)
    fit = fit_whitening(rows.select("v"))
    assert len(fit.variances) == 1 and fit.variances[0] == pytest.approx(16 / 9)
    same = fit_whitening(rows.where("id = 2").select("v"))
    assert [r["white"] for r in same.apply(rows.where("id = 2"), "v", 2, "white").collect()] == [[], []]


def test_empty_table(spark):
    rows = spark.createDataFrame([], SCHEMA)
    fit = fit_whitening(rows.select("v"))
    assert fit.n == 0 and fit.apply(rows, "v", 2, "white").count() == 0


def test_fixed_point_refuses_what_is_no_number(spark):
    rows = [([0.5, -0.3],), ([None, 1.0],), ([float("nan")],), ([float("inf")],), (None,), ([],)]
    got = [r[0] for r in spark.createDataFrame(rows, "v array<float>").select(fixed_point(F.col("v"), 10)).collect()]
    assert got == [[5, -4], None, None, None, None, []]
