"""The aligned feature tables on the smallest tables: which columns stay, and what they hold."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from satscope.plans.features import aligned_train_test
from satscope.sources.tables import load_study_tables


@pytest.fixture(scope="module")
def aligned(spark, small_dir):
    tables = load_study_tables(spark, small_dir)
    # COST is constant for train subscribers only, ROAM for all.
    train = F.col("SK_ID").isin([r["SK_ID"] for r in tables.survey_train.collect()])
    snapshots = tables.snapshots.withColumns({"COST": F.when(train, "7").otherwise(F.col("COST")), "ROAM": F.lit("0")})
    return aligned_train_test(replace(tables, snapshots=snapshots))


def test_constant_columns_leave_both_splits(aligned):
    columns = set(aligned.table.columns)
    assert not {"COST", "_COST_mean"} & columns
    assert {"SK_ID", "SNAP_DATE_month", "CSI", "ROAM", "ITC", "INTERNET_TYPE_ID", "COSTS", "REVENUE", "_REVENUE_mode"} <= columns


def test_rows_are_complete_and_unique(aligned, spark, small_dir):
    table = aligned.table
    n = table.count()
    assert table.dropna(subset=[c for c in table.columns if c != "CSI"]).count() == n
    assert table.select("split", "SK_ID", "SNAP_DATE_month").distinct().count() == n
    tested = load_study_tables(spark, small_dir).survey_test.select("SK_ID")
    assert aligned.split("test").select("SK_ID").distinct().count() == tested.distinct().count()


def test_codes_fit_their_sizes(aligned):
    for c in aligned.categorical:
        low, high = aligned.table.agg(F.min(c), F.max(c)).first()
        assert 0 <= low and high == aligned.encoding.sizes[c] - 1
