"""Group-bys of the study: session days, subscriber-months, profiles, home cells.

Every roll-up is a hash aggregate whose partial phase runs before the
shuffle, so a subscriber or a cell holding a large share of the rows sends
only one pre-summed row per task and key across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from satscope.functions.columns import first_max_position, safe_ratio, zero_if_null
from satscope.functions.parsing import measure_or_zero
from satscope.operators.cleaning import DateFill, MedianFill, fit_date_fill, fit_median_fill, present
from satscope.session import saved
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

SESSION_KEYS = [KEY, CELL, "START_TIME_month", "START_TIME_day"]


def fit_session_time_fill(sessions: DataFrame) -> DateFill:
    """Fill for missing or unparseable start times: the most frequent valid text."""
    return fit_date_fill(sessions, "START_TIME", "day_month_time")


def session_days(sessions: DataFrame, measure: str, time_fill: DateFill) -> DataFrame:
    """Session rows as (SK_ID, CELL_LAC_ID, month, day, measure), measure null as 0."""
    dated = time_fill.month_day(sessions)
    return dated.select(
        KEY, CELL, "START_TIME_month", "START_TIME_day", measure_or_zero(measure).alias(measure)
    )


def session_daily_rollup(sessions: DataFrame, measure: str, time_fill: DateFill | None = None) -> DataFrame:
    """Daily totals of ``measure`` per subscriber, cell, month and day, kept when above 0.

    Every row counts, repeated and late rows included.
    """
    time_fill = time_fill or fit_session_time_fill(sessions)
    days = session_days(sessions, measure, time_fill)
    return (
        days.groupBy(*SESSION_KEYS)
        .agg(F.sum(measure).alias(measure))
        .where(F.col(measure) > 0)
    )


# Means per subscriber-month; every other column of the fanned-out rows is summed.
MEAN_COLUMNS = CATEGORY_COLUMNS + [LABEL, "CONTACT_DATE_day"]
SUM_COLUMNS = (
    SNAPSHOT_MEASURES
    + USAGE_MEASURES
    + KPI_SCORE_COLUMNS
    + ["BAD_INTERNET", "DATA_SPEED", "COSTS", "CONTACT_DATE_month", "SNAP_DATE_day"]
)
ROLLUP_COLUMNS = [KEY, MONTH] + MEAN_COLUMNS + SUM_COLUMNS


#: Snapshot columns that :func:`with_row_features` and the joins need, even where they are constant.
ROW_FEATURE_INPUTS = [KEY, LABEL, MONTH, "INTERNET_TYPE_ID", "ITC", "VAS", "RENT_CHANNEL", "ROAM"]


def with_row_features(rows: DataFrame) -> DataFrame:
    """Per-row features: bad-internet flag, data speed and total costs.

    ``BAD_INTERNET`` is 1 when the device's internet type is below the
    position of the cell's best technology in the order (4G, 3G, 2G); 4G
    wins ties and a null type gives 0.
    """
    best = first_max_position(
        "CELL_AVAILABILITY_4G_sum", "CELL_AVAILABILITY_3G_sum", "CELL_AVAILABILITY_2G_sum"
    )
    return rows.withColumns(
        {
            "BAD_INTERNET": F.when(F.col("INTERNET_TYPE_ID") < best, F.lit(1.0)).otherwise(F.lit(0.0)),
            "DATA_SPEED": safe_ratio("SUM_DATA_MB", "SUM_DATA_MIN"),
            "COSTS": F.col("ITC") + F.col("VAS") + F.col("RENT_CHANNEL") + F.col("ROAM"),
        }
    )


def fit_rollup_fill(rows: DataFrame) -> MedianFill:
    """Exact medians for numeric columns that still have nulls (not categories, label or keys)."""
    skip = set(CATEGORY_COLUMNS) | {LABEL, KEY, MONTH, CELL, "split"}
    numeric = [c for c, t in rows.dtypes if c not in skip and t in ("double", "int", "bigint")]
    return fit_median_fill(rows, numeric, exact=True, only_if_null=True)


def subscriber_month_rollup(
    rows: DataFrame,
    fill: MedianFill | None = None,
    overrides: dict[str, str] | None = None,
    extra_sums: Sequence[str] = (),
) -> DataFrame:
    """One row per subscriber and snapshot month from the per-cell rows.

    Remaining numeric nulls take exact column medians first; then categories,
    label and contact day are averaged (nulls ignored) and every other column
    is summed with nulls as 0.  Sums run over the fanned-out rows, so a
    snapshot's revenue counts once per cell.  Columns that ``rows`` lacks are
    left out.  ``overrides`` maps a column to ``'mean'`` or ``'sum'`` to change
    its aggregate.
    """
    if fill is None:
        # The exact-median fit scans the rows several times: save them once
        # so that neither the fit passes nor the roll-up recompute the joins.
        rows = saved(rows, "subscriber-cell-months")
        fill = fit_rollup_fill(rows)
    featured = with_row_features(fill.apply(rows))
    overrides = overrides or {}
    aggs = []
    for c in present(featured, MEAN_COLUMNS + SUM_COLUMNS + list(extra_sums)):
        how = overrides.get(c, "mean" if c in MEAN_COLUMNS else "sum")
        if how == "mean":
            aggs.append(F.avg(F.col(c).cast("double")).alias(c))
        else:
            aggs.append(F.coalesce(F.sum(F.col(c).cast("double")), F.lit(0.0)).alias(c))
    return featured.groupBy(KEY, MONTH).agg(*aggs)


PROFILE_STATS = ["count", "mean", "max", "min", "sum", "mode"]


def _stat(stat: str, c: str, window=None):
    x = F.col(c)
    agg = {
        "count": F.count(x),
        "mean": F.avg(x),
        "max": F.max(x),
        "min": F.min(x),
        "sum": F.sum(x),
        "mode": F.mode(x, True),
    }[stat]
    if window is not None:
        agg = agg.over(window)
    return agg.cast("double")


def numeric_profile(df: DataFrame, key: str, columns: Sequence[str], prefix: str = "") -> DataFrame:
    """Count, mean, max, min, sum and mode of each column per ``key``.

    Columns are named ``<prefix>_<column>_<stat>``.  The mode is the most
    frequent value, the smallest winning ties.  One aggregate for all stats.
    """
    return df.groupBy(key).agg(
        *[_stat(s, c).alias(f"{prefix}_{c}_{s}") for c in columns for s in PROFILE_STATS]
    )


def with_numeric_profile(df: DataFrame, key: str, columns: Sequence[str], prefix: str = "") -> DataFrame:
    """Add each row's per-key profile (see :func:`numeric_profile`) as columns.

    Written as an unordered window per key, which is the aggregate joined
    back without a second shuffle of the rows.  Groups are one row per
    subscriber and month, so a window partition is small.
    """
    w = Window.partitionBy(key)
    return df.select(
        "*", *[_stat(s, c, w).alias(f"{prefix}_{c}_{s}") for c in columns for s in PROFILE_STATS]
    )


def home_cell(sessions: DataFrame) -> DataFrame:
    """Each subscriber's most used cell: most rows, the smallest cell id on ties.

    Two hash aggregates: rows per (subscriber, cell), then the maximum of
    (count, -cell) per subscriber.  Neither collects a subscriber's rows, so
    a subscriber or hub cell with a large share of the sessions is cheap.
    """
    per_cell = sessions.groupBy(KEY, CELL).agg(F.count(F.lit(1)).alias("n"))
    best = per_cell.groupBy(KEY).agg(
        F.max(F.struct(F.col("n"), (-F.col(CELL)).alias("neg_cell"))).alias("best"),
        F.sum("n").alias("n_rows"),
    )
    return best.select(
        KEY,
        (-F.col("best.neg_cell")).alias(CELL),
        F.col("best.n").cast("long").alias("mode_rows"),
        F.col("n_rows").cast("long"),
    )


def subscriber_cell_quality(rows: DataFrame) -> DataFrame:
    """Per subscriber and month: revenue, usage, data speed and cell KPI totals."""
    featured = rows.withColumn("DATA_SPEED", safe_ratio(zero_if_null("SUM_DATA_MB"), zero_if_null("SUM_DATA_MIN")))
    cols = ["REVENUE"] + USAGE_MEASURES + ["DATA_SPEED"] + KPI_SCORE_COLUMNS
    return featured.groupBy(KEY, MONTH).agg(
        *[F.coalesce(F.sum(F.col(c)), F.lit(0.0)).alias(c) for c in cols]
    )
