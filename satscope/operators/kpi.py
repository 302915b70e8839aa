"""Cell quality KPIs: per-day scores and the monthly roll-up.

Every score is a column expression over one daily row, so the whole daily
stage is a single projection fused into the scan, followed by one hash
aggregate (with map-side partial sums) per cell and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from satscope.functions.parsing import with_measures
from satscope.operators.cleaning import DateFill, fit_date_fill
from satscope.sources.schemas import CELL, KPI_MEASURES, KPI_SCORE_COLUMNS


def _m(c: str) -> Column:
    return F.col(c)


def parsed_measures(daily_kpi: DataFrame, keep: tuple[str, ...] = (CELL, "T_DATE")) -> DataFrame:
    """The 33 used measures parsed with null as 0, in one projection.

    Score expressions below refer to these parsed columns, so each text is
    parsed once however many scores use it.
    """
    return with_measures(daily_kpi.select(*keep, *KPI_MEASURES), KPI_MEASURES, fill=0.0)


def backfilled_availability() -> dict[str, Column]:
    """Availability per generation (parsed, null as 0), repaired.

    A 2G availability of 0 becomes 1 when 3G or 4G is non-zero (before repair
    values), and a 3G availability of 0 becomes 1 when 4G is non-zero.
    """
    a2, a3, a4 = _m("CELL_AVAILABILITY_2G"), _m("CELL_AVAILABILITY_3G"), _m("CELL_AVAILABILITY_4G")
    return {
        "CELL_AVAILABILITY_2G": F.when((a2 == 0) & ((a3 != 0) | (a4 != 0)), F.lit(1.0)).otherwise(a2),
        "CELL_AVAILABILITY_3G": F.when((a3 == 0) & (a4 != 0), F.lit(1.0)).otherwise(a3),
        "CELL_AVAILABILITY_4G": a4,
    }


def _half_if_zero(c: Column) -> Column:
    return F.when(c == 0, F.lit(0.5)).otherwise(c)


def availability_score_columns() -> dict[str, Column]:
    """Availability plus success rates per generation; a total of 0 becomes 0.5."""
    a = backfilled_availability()
    return {
        "CELL_AVAILABILITY_2G_sum": _half_if_zero(a["CELL_AVAILABILITY_2G"] + _m("CSSR_2G") + _m("PSSR_2G")),
        "CELL_AVAILABILITY_3G_sum": _half_if_zero(a["CELL_AVAILABILITY_3G"] + _m("CSSR_3G") + _m("PSSR_3G")),
        "CELL_AVAILABILITY_4G_sum": _half_if_zero(a["CELL_AVAILABILITY_4G"] + _m("PSSR_LTE")),
    }


def failure_score_columns() -> dict[str, Column]:
    """Blocking and drop rates folded into one total per generation."""
    return {
        "DROP_RATE_2G_sum": _m("TBF_DROP_RATE_2G") + _m("TCH_DROP_RATE_2G"),
        "BLOCKING_RATE_3G_sum": _m("RAB_CS_BLOCKING_RATE_3G") + _m("RAB_CS_DROP_RATE_3G")
        + _m("RAB_PS_BLOCKING_RATE_3G") + _m("RAB_PS_DROP_RATE_3G") + _m("RRC_BLOCKING_RATE_3G"),
        "BLOCKING_RATE_LTE_sum": _m("ERAB_PS_BLOCKING_RATE_LTE") + _m("ERAB_PS_BLOCKING_RATE_PLMN_LTE")
        + _m("ERAB_PS_DROP_RATE_LTE") + _m("RRC_BLOCKING_RATE_LTE"),
    }


def load_score_columns() -> dict[str, Column]:
    """Quality, resource-block and volume measures folded into pair sums."""
    return {
        "PART_CQI_LTE": _m("PART_CQI_QPSK_LTE") + _m("PART_MCS_QPSK_LTE"),
        "RBU_AVAIL": _m("RBU_AVAIL_DL") + _m("RBU_AVAIL_UL"),
        "RBU_OTHER_LTE": _m("RBU_OTHER_DL") + _m("RBU_OTHER_UL"),
        "RBU_OWN_LTE": _m("RBU_OWN_DL") + _m("RBU_OWN_UL"),
        "VOLUME_LTE": _m("DL_VOLUME_LTE") + _m("UL_VOLUME_LTE"),
        "VOLUME_3G": _m("TOTAL_DL_VOLUME_3G") + _m("TOTAL_UL_VOLUME_3G"),
    }


def daily_score_columns() -> dict[str, Column]:
    """All 14 daily scores, in monthly-table order."""
    cols = {
        **availability_score_columns(),
        **failure_score_columns(),
        **load_score_columns(),
        "SHO_FACTOR": _m("SHO_FACTOR"),
        "UTIL_CE_DL_3G": _m("UTIL_CE_DL_3G"),
    }
    return {c: cols[c] for c in KPI_SCORE_COLUMNS}


def fit_kpi_date_fill(daily_kpi: DataFrame) -> DateFill:
    """Fill for missing or unparseable report dates: the most frequent valid date text."""
    return fit_date_fill(daily_kpi, "T_DATE", "day_month")


def daily_kpi_scores(daily_kpi: DataFrame, date_fill: DateFill) -> DataFrame:
    """(CELL_LAC_ID, T_DATE_month, T_DATE_day, 14 scores) per daily report."""
    dated = date_fill.month_day(parsed_measures(daily_kpi))
    return dated.select(
        CELL,
        "T_DATE_month",
        "T_DATE_day",
        *[expr.alias(name) for name, expr in daily_score_columns().items()],
    )


def cell_kpi_monthly(daily_kpi: DataFrame, date_fill: DateFill | None = None) -> DataFrame:
    """Monthly cell KPI table: the daily scores summed per cell and month.

    Every report counts, repeated and re-sent ones included.  The result
    grows with the number of cells, not with subscribers or sessions.
    """
    date_fill = date_fill or fit_kpi_date_fill(daily_kpi)
    daily = daily_kpi_scores(daily_kpi, date_fill)
    return daily.groupBy(CELL, "T_DATE_month").agg(
        *[F.sum(c).alias(c) for c in KPI_SCORE_COLUMNS]
    )


def kpi_monthly_rollup(daily_kpi: DataFrame, date_fill: DateFill | None = None) -> DataFrame:
    """Each parsed daily measure summed per cell and month, with the report count.

    Nulls are ignored in a sum; a month where a measure is always null gives 0.
    """
    date_fill = date_fill or fit_kpi_date_fill(daily_kpi)
    dated = date_fill.month_day(daily_kpi)
    parsed = with_measures(dated.select(CELL, "T_DATE_month", *KPI_MEASURES), KPI_MEASURES)
    return parsed.groupBy(CELL, "T_DATE_month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in KPI_MEASURES],
    )
