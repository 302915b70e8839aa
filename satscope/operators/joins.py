"""Joins of the feature build: survey, snapshots, usage, cell KPIs, sessions.

All joins are equi-joins with SQL null semantics (a null key never matches).
Spark picks the strategy at run time: with adaptive execution a side whose
measured size is under the broadcast threshold is broadcast, otherwise the
join is sort-merge and a skewed key (such as a transit-hub cell) is split
across tasks.  Nothing is broadcast by hint, because the monthly KPI table
grows with the number of cells and has no fixed bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from satscope.functions.parsing import measure_or_zero, with_month_day
from satscope.operators.cleaning import DateFill, date_parts, drop_constant_columns, fit_date_fills, parse_measures
from satscope.sources.schemas import (
    CATEGORY_COLUMNS,
    CELL,
    KEY,
    KPI_SCORE_COLUMNS,
    LABEL,
    MONTH,
    SNAPSHOT_MEASURES,
    USAGE_MEASURES,
)

SNAPSHOT_JOIN_COLUMNS = (
    [KEY, LABEL, "CONTACT_DATE_month", "CONTACT_DATE_day", MONTH, "SNAP_DATE_day"]
    + CATEGORY_COLUMNS
    + SNAPSHOT_MEASURES
)


#: Date text of the joined survey and snapshot rows, and its format.
SNAPSHOT_DATES = {"CONTACT_DATE": "day_month", "SNAP_DATE": "day_month_year"}


def _snapshot_rows(survey: DataFrame, snapshots: DataFrame) -> DataFrame:
    return survey.select(KEY, LABEL, "CONTACT_DATE").join(snapshots, KEY, "left")


def fit_snapshot_dates(survey: DataFrame, snapshots: DataFrame) -> list[DateFill]:
    """Fills for missing contact and snapshot dates, fitted in one pass over the joined rows."""
    return fit_date_fills(_snapshot_rows(survey, snapshots), SNAPSHOT_DATES)


def join_snapshots(
    survey: DataFrame, snapshots: DataFrame, prune: bool = False, protect: Sequence[str] = (), dates: list[DateFill] | None = None
) -> DataFrame:
    """Survey rows left-joined to every snapshot of the same subscriber.

    Measures are parsed with null as 0.  Missing or unparseable contact and
    snapshot dates take the most frequent valid text over the joined rows
    (smallest text on ties) and are then split into month and day.  The
    label and categories are never filled.  With ``dates``, fills learned from
    earlier rows are used.  With ``prune``, columns with fewer than two distinct
    values are dropped, except those in ``protect``.
    """
    rows = parse_measures(_snapshot_rows(survey, snapshots), SNAPSHOT_MEASURES, fill=0.0)
    for fill in dates if dates is not None else fit_snapshot_dates(survey, snapshots):
        rows = date_parts(rows, fill.column, fill.kind, fill=fill)
    rows = rows.select(*SNAPSHOT_JOIN_COLUMNS)
    return drop_constant_columns(rows, protect) if prune else rows


def usage_rows(consumption: DataFrame) -> DataFrame:
    """Consumption with MON reduced to its month and measures parsed, null as 0."""
    months = with_month_day(consumption, "MON", "day_month", month_name="_mon", day_name="_mon_day")
    return months.select(
        KEY, CELL, F.col("_mon").alias("MON"), *[measure_or_zero(c).alias(c) for c in USAGE_MEASURES]
    )


def join_consumption(left: DataFrame, consumption: DataFrame, how: str) -> DataFrame:
    """Attach per-cell monthly usage on subscriber and snapshot month.

    ``how`` is ``'inner'`` for the train split and ``'left'`` for the test
    split, which keeps each subscriber-month without usage once.
    """
    usage = usage_rows(consumption).withColumnRenamed(KEY, "_usage_key")
    cond = (F.col(KEY) == F.col("_usage_key")) & (F.col(MONTH) == F.col("MON"))
    return left.join(usage, cond, how).drop("_usage_key", "MON")


def join_cell_kpi(left: DataFrame, kpi_monthly: DataFrame, how: str) -> DataFrame:
    """Attach monthly cell scores on cell and month (inner for train, left for test)."""
    kpi = kpi_monthly.select(
        F.col(CELL).alias("_kpi_cell"), "T_DATE_month", *KPI_SCORE_COLUMNS
    )
    cond = (F.col(CELL) == F.col("_kpi_cell")) & (F.col(MONTH) == F.col("T_DATE_month"))
    return left.join(kpi, cond, how).drop("_kpi_cell", "T_DATE_month")


def split_join_type(split: str) -> str:
    """Train keeps matched rows only; test keeps every subscriber."""
    return {"train": "inner", "test": "left"}[split]


def join_voice_sessions(left: DataFrame, voice_daily: DataFrame) -> DataFrame:
    """One row per active voice day of each subscriber-month-cell row.

    Rows without activity are kept once with null day and duration.  The
    month key is kept.
    """
    right = voice_daily.select(
        F.col(KEY).alias("_v_key"), F.col(CELL).alias("_v_cell"),
        F.col("START_TIME_month").alias("_v_month"), "START_TIME_day", "VOICE_DUR_MIN",
    )
    cond = (
        (F.col(KEY) == F.col("_v_key"))
        & (F.col(CELL) == F.col("_v_cell"))
        & (F.col(MONTH) == F.col("_v_month"))
    )
    return left.join(right, cond, "left").drop("_v_key", "_v_cell", "_v_month")


def join_data_sessions(left: DataFrame, data_daily: DataFrame) -> DataFrame:
    """Attach each day's data volume on subscriber, cell, month and day.

    At most one daily row matches, so the row count does not change; rows
    without a voice day get no data volume.
    """
    right = data_daily.select(
        F.col(KEY).alias("_d_key"), F.col(CELL).alias("_d_cell"),
        F.col("START_TIME_month").alias("_d_month"), F.col("START_TIME_day").alias("_d_day"),
        "DATA_VOL_MB",
    )
    cond = (
        (F.col(KEY) == F.col("_d_key"))
        & (F.col(CELL) == F.col("_d_cell"))
        & (F.col(MONTH) == F.col("_d_month"))
        & (F.col("START_TIME_day") == F.col("_d_day"))
    )
    return left.join(right, cond, "left").drop("_d_key", "_d_cell", "_d_month", "_d_day")


def union_align(train: DataFrame, test: DataFrame, tag: str = "split") -> DataFrame:
    """Append ``test`` to ``train`` by column name, padding missing columns with null.

    Each row is tagged with its origin so either table can be recovered by
    filtering on ``tag``.
    """
    a = train.withColumn(tag, F.lit("train"))
    b = test.withColumn(tag, F.lit("test"))
    return a.unionByName(b, allowMissingColumns=True)
