"""Roll-ups against brute-force pandas results on small rows with ties and nulls."""

from __future__ import annotations

import pandas as pd
import pytest

from satscope.operators.rollups import numeric_profile, session_daily_rollup
from satscope.operators.cleaning import DateFill


def test_numeric_profile_matches_pandas(spark):
    rows = [
        (1, 2.0, None), (1, 2.0, 5.0), (1, 1.0, 5.0), (1, 1.0, 3.0),
        (2, None, None), (2, 7.5, -1.0),
        (3, 4.0, 4.0),
    ]
    df = spark.createDataFrame(rows, "SK_ID long, a double, b double")
    got = {r["SK_ID"]: r.asDict() for r in numeric_profile(df, "SK_ID", ["a", "b"]).collect()}
    pdf = pd.DataFrame(rows, columns=["SK_ID", "a", "b"])
    for key, group in pdf.groupby("SK_ID"):
        for c in ["a", "b"]:
            values = group[c].dropna()
            want = {
                "count": float(len(values)),
                "mean": values.mean() if len(values) else None,
                "max": values.max() if len(values) else None,
                "min": values.min() if len(values) else None,
                "sum": values.sum() if len(values) else None,
                # Most frequent value; the smallest one on ties.
                "mode": min(values.mode()) if len(values) else None,
            }
            for stat, value in want.items():
                cell = got[key][f"_{c}_{stat}"]
                assert (cell is None) if value is None else cell == pytest.approx(value), (key, c, stat)


def test_session_daily_rollup_keeps_positive_days(spark):
    rows = [
        (1, 10, "01.02 10:00:00", "1,5"),
        (1, 10, "01.02 23:59:59", "2"),
        (1, 10, "02.02 00:00:00", "0"),
        (1, 10, None, "4"),
        (2, 10, "bad", "-1"),
        (2, 10, "03.02 01:00:00", "1"),
    ]
    df = spark.createDataFrame(rows, "SK_ID long, CELL_LAC_ID long, START_TIME string, DATA_VOL_MB string")
    fill = DateFill("START_TIME", "day_month_time", "01.02 10:00:00")
    got = sorted(tuple(r) for r in session_daily_rollup(df, "DATA_VOL_MB", fill).collect())
    # Missing and unparseable start times take the fill date; subscriber 2's total there is -1, so that day is dropped.
    assert got == [(1, 10, 2, 1, 7.5), (2, 10, 2, 3, 1.0)]
