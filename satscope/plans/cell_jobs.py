"""Jobs over the daily cell KPI table: ingest, daily scores, monthly tables.

Each job takes the session and the folder holding the input tables and
returns a DataFrame.  Jobs that write (the monthly KPI table, checkpoints)
write under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from satscope.functions.parsing import with_measures, with_month_day
from satscope.operators.cleaning import date_parts
from satscope.operators.kpi import (
    availability_score_columns,
    backfilled_availability,
    cell_kpi_monthly,
    failure_score_columns,
    kpi_monthly_rollup,
    load_score_columns,
    parsed_measures,
)
from satscope.plans import sqltext as S
from satscope.session import new_work_dir, shared_root
from satscope.sources.checkpoint import input_digest, load_table, save_table, saved_or_build
from satscope.sources.schemas import (
    AVAILABILITY_MEASURES,
    CELL,
    KPI_MEASURES,
    KPI_SCORE_COLUMNS,
)
from satscope.sources.tables import read_table, table_path


def _kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bs_avg_kpi")


def kpi_daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily KPIs typed: date parts and the 33 used measures as doubles; nothing filled."""
    df = with_month_day(_kpi(spark, data_dir), "T_DATE", "day_month")
    return with_measures(df.select(CELL, "T_DATE_month", "T_DATE_day", *KPI_MEASURES), KPI_MEASURES)


def kpi_report_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date text replaced by month and day numbers (measures left out)."""
    df = _kpi(spark, data_dir).select(CELL, "T_DATE")
    return date_parts(df, "T_DATE", "day_month")


def kpi_availability_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    df = parsed_measures(_kpi(spark, data_dir))
    cols = backfilled_availability()
    return df.select(CELL, "T_DATE", *[cols[c].alias(c) for c in AVAILABILITY_MEASURES[:3]])


def kpi_availability_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    df = parsed_measures(_kpi(spark, data_dir))
    return df.select(CELL, "T_DATE", *[e.alias(n) for n, e in availability_score_columns().items()])


def kpi_failure_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    df = parsed_measures(_kpi(spark, data_dir))
    return df.select(CELL, "T_DATE", *[e.alias(n) for n, e in failure_score_columns().items()])


def kpi_load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    df = parsed_measures(_kpi(spark, data_dir))
    return df.select(CELL, "T_DATE", *[e.alias(n) for n, e in load_score_columns().items()])


def kpi_monthly_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parsed daily measure summed per cell and month, with the report count."""
    return kpi_monthly_rollup(_kpi(spark, data_dir))


def write_cell_kpi_monthly(monthly: DataFrame, path: str) -> DataFrame:
    """Save the monthly KPI table (partitioned by month) and return the saved copy."""
    save_table(monthly, path, partition_by=["T_DATE_month"])
    return load_table(monthly.sparkSession, path)


def monthly_cell_kpi_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cell KPI table, written under the checkpoint folder and read back.

    Partitioning the saved table by month lets a later join on one month
    read only that month's files.
    """
    monthly = cell_kpi_monthly(_kpi(spark, data_dir))
    saved = write_cell_kpi_monthly(monthly, new_work_dir(spark, "cell_kpi_monthly"))
    return saved.select(CELL, "T_DATE_month", *KPI_SCORE_COLUMNS)


def reloaded_cell_kpi_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly KPI table, built once for each state of its input and reloaded by later runs."""
    state = input_digest(spark, [table_path(data_dir, "bs_avg_kpi")])
    path = f"{shared_root(spark)}/satscope/cell_kpi_monthly/{state}"
    return saved_or_build(spark, path, lambda: cell_kpi_monthly(_kpi(spark, data_dir)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.

_A2, _A3, _A4 = "CELL_AVAILABILITY_2G", "CELL_AVAILABILITY_3G", "CELL_AVAILABILITY_4G"

_PARSED_KPI = (
    f"SELECT {CELL}, {S.mode_fill('T_DATE', 'day_month', 'bs_avg_kpi')} AS T_DATE, "
    + S.cols(KPI_MEASURES, fmt=S.measure0("{c}") + " AS {c}")
    + " FROM bs_avg_kpi"
)

_BACKFILLED = (
    f"SELECT *, CASE WHEN {_A2} = 0 AND ({_A3} <> 0 OR {_A4} <> 0) THEN 1.0 ELSE {_A2} END AS b2, "
    f"CASE WHEN {_A3} = 0 AND {_A4} <> 0 THEN 1.0 ELSE {_A3} END AS b3 FROM parsed"
)


def _half(expr: str) -> str:
    return f"(CASE WHEN ({expr}) = 0 THEN 0.5 ELSE ({expr}) END)"


_SCORES = {
    "CELL_AVAILABILITY_2G_sum": _half("b2 + CSSR_2G + PSSR_2G"),
    "CELL_AVAILABILITY_3G_sum": _half("b3 + CSSR_3G + PSSR_3G"),
    "CELL_AVAILABILITY_4G_sum": _half(f"{_A4} + PSSR_LTE"),
    "DROP_RATE_2G_sum": "TBF_DROP_RATE_2G + TCH_DROP_RATE_2G",
    "BLOCKING_RATE_3G_sum": "RAB_CS_BLOCKING_RATE_3G + RAB_CS_DROP_RATE_3G + RAB_PS_BLOCKING_RATE_3G"
    " + RAB_PS_DROP_RATE_3G + RRC_BLOCKING_RATE_3G",
    "BLOCKING_RATE_LTE_sum": "ERAB_PS_BLOCKING_RATE_LTE + ERAB_PS_BLOCKING_RATE_PLMN_LTE"
    " + ERAB_PS_DROP_RATE_LTE + RRC_BLOCKING_RATE_LTE",
    "PART_CQI_LTE": "PART_CQI_QPSK_LTE + PART_MCS_QPSK_LTE",
    "RBU_AVAIL": "RBU_AVAIL_DL + RBU_AVAIL_UL",
    "RBU_OTHER_LTE": "RBU_OTHER_DL + RBU_OTHER_UL",
    "RBU_OWN_LTE": "RBU_OWN_DL + RBU_OWN_UL",
    "VOLUME_LTE": "DL_VOLUME_LTE + UL_VOLUME_LTE",
    "VOLUME_3G": "TOTAL_DL_VOLUME_3G + TOTAL_UL_VOLUME_3G",
    "SHO_FACTOR": "SHO_FACTOR",
    "UTIL_CE_DL_3G": "UTIL_CE_DL_3G",
}

# Monthly KPI table as named CTEs (parsed, repaired, daily scores, monthly sums),
# reusable by the reference SQL of other jobs as ``kpi_monthly``.
CELL_KPI_MONTHLY_CTES = [
    f"kpi_parsed AS ({_PARSED_KPI})",
    f"kpi_backfilled AS ({_BACKFILLED.replace('FROM parsed', 'FROM kpi_parsed')})",
    f"kpi_daily AS (SELECT {CELL}, {S.month('T_DATE')} AS T_DATE_month, "
    + ", ".join(f"{e} AS {n}" for n, e in _SCORES.items())
    + " FROM kpi_backfilled)",
    f"kpi_monthly AS (SELECT {CELL}, T_DATE_month, "
    + S.cols(KPI_SCORE_COLUMNS, fmt="sum({c}) AS {c}")
    + f" FROM kpi_daily GROUP BY {CELL}, T_DATE_month)",
]

CELL_KPI_MONTHLY_SQL = "WITH " + ", ".join(CELL_KPI_MONTHLY_CTES) + " SELECT * FROM kpi_monthly"

KPI_MONTHLY_SUMS_SQL = (
    f"WITH f AS (SELECT * REPLACE ({S.mode_fill('T_DATE', 'day_month', 'bs_avg_kpi')} AS T_DATE) "
    f"FROM bs_avg_kpi) SELECT {CELL}, {S.month('T_DATE')} AS T_DATE_month, "
    "count(*) AS n_rows, "
    + S.cols(KPI_MEASURES, fmt="coalesce(sum(" + S.measure("{c}") + "), 0.0) AS {c}")
    + " FROM f GROUP BY ALL"
)

KPI_DAILY_INGEST_SQL = (
    f"SELECT {CELL}, {S.month('T_DATE')} AS T_DATE_month, {S.day('T_DATE')} AS T_DATE_day, "
    + S.cols(KPI_MEASURES, fmt=S.measure("{c}") + " AS {c}")
    + " FROM bs_avg_kpi"
)

KPI_REPORT_DATES_SQL = (
    f"SELECT {CELL}, {S.month('T_DATE')} AS T_DATE_month, {S.day('T_DATE')} AS T_DATE_day FROM bs_avg_kpi"
)

_RAW_WITH_PARSED = (
    f"WITH parsed AS (SELECT {CELL}, T_DATE AS T_DATE, "
    + S.cols(KPI_MEASURES, fmt=S.measure0("{c}") + " AS {c}")
    + f" FROM bs_avg_kpi), backfilled AS ({_BACKFILLED}) "
)

KPI_AVAILABILITY_BACKFILL_SQL = (
    _RAW_WITH_PARSED
    + f"SELECT {CELL}, T_DATE, b2 AS {_A2}, b3 AS {_A3}, {_A4} FROM backfilled"
)

KPI_AVAILABILITY_SCORES_SQL = (
    _RAW_WITH_PARSED
    + f"SELECT {CELL}, T_DATE, "
    + ", ".join(f"{_SCORES[n]} AS {n}" for n in KPI_SCORE_COLUMNS[:3])
    + " FROM backfilled"
)

KPI_FAILURE_SCORES_SQL = (
    _RAW_WITH_PARSED
    + f"SELECT {CELL}, T_DATE, "
    + ", ".join(f"{_SCORES[n]} AS {n}" for n in KPI_SCORE_COLUMNS[3:6])
    + " FROM backfilled"
)

KPI_LOAD_SCORES_SQL = (
    _RAW_WITH_PARSED
    + f"SELECT {CELL}, T_DATE, "
    + ", ".join(f"{_SCORES[n]} AS {n}" for n in KPI_SCORE_COLUMNS[6:12])
    + " FROM backfilled"
)

