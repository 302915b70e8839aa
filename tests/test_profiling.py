"""Correlations against numpy, column profiles, class balance and the home cell."""

from __future__ import annotations

import random

import numpy as np
import pytest

from satscope.operators import profiling
from satscope.operators.rollups import home_cell


def test_correlation_matrix_pairwise_complete(spark):
    rng = random.Random(3)
    rows = []
    for _ in range(300):
        a = rng.gauss(0, 1)
        b = a * 0.5 + rng.gauss(0, 1)
        c = rng.gauss(0, 1)
        rows.append(tuple(None if rng.random() < 0.1 else v for v in (a, b, c)))
    rows.append((1.0, 1.0, 1.0))
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(5)
    got = {(r["column_a"], r["column_b"]): (r["n"], r["corr"]) for r in profiling.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert set(got) == {("a", "b"), ("a", "c"), ("b", "c")}
    cols = {"a": 0, "b": 1, "c": 2}
    for (x, y), (n, value) in got.items():
        pairs = [(r[cols[x]], r[cols[y]]) for r in rows if r[cols[x]] is not None and r[cols[y]] is not None]
        want = np.corrcoef(np.array(pairs).T)[0, 1]
        assert n == len(pairs)
        assert value == pytest.approx(want, rel=1e-9, abs=1e-12)


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "a double, b double")
    values = [r["corr"] for r in profiling.correlation_matrix(df, ["a", "b"]).collect()]
    assert values == [None]


def test_class_balance_counts_missing_labels(spark):
    df = spark.createDataFrame([(0,), (1,), (1,), (None,)], "CSI int")
    got = {r[0]: r[1] for r in profiling.class_balance(df).collect()}
    assert got == {0: 1, 1: 2, None: 1}


def test_column_profile(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (2, "b")], "x int, s string")
    got = {r["column"]: r for r in profiling.column_profile(df).collect()}
    assert (got["x"]["row_count"], got["x"]["non_null"], got["x"]["n_distinct"]) == (3, 3, 2)
    # The null counts as one more distinct value.
    assert (got["s"]["data_type"], got["s"]["non_null"], got["s"]["n_distinct"]) == ("string", 2, 3)


def test_home_cell_ties_go_to_smallest_cell(spark):
    rows = [(1, 20), (1, 10), (1, 20), (1, 10), (1, 30), (2, 5)]
    df = spark.createDataFrame(rows, "SK_ID long, CELL_LAC_ID long")
    got = {r["SK_ID"]: (r["CELL_LAC_ID"], r["mode_rows"], r["n_rows"]) for r in home_cell(df).collect()}
    assert got == {1: (10, 2, 5), 2: (5, 1, 1)}
