"""Streaming jobs over the session and daily KPI tables of an input folder.

Each job fits its date fill on the whole table first (a batch aggregate),
then runs the stream until all available files are consumed and returns the
current totals.  Progress lives in a folder derived from the input path, so
a rerun after a stop resumes and counts every record once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from satscope.operators.kpi import fit_kpi_date_fill
from satscope.operators.rollups import fit_session_time_fill
from satscope.sources.tables import read_table, table_path
from satscope.streaming.totals import kpi_monthly_stream, session_daily_stream, stream_dir


def _session_stream(spark: SparkSession, data_dir: str, table: str, measure: str, name: str) -> DataFrame:
    path = table_path(data_dir, table)
    fill = fit_session_time_fill(read_table(spark, data_dir, table))
    return session_daily_stream(spark, path, table, measure, fill, stream_dir(spark, name, path))


def voice_daily_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily voice minutes per subscriber, cell and day, maintained as sessions arrive."""
    return _session_stream(spark, data_dir, "subs_bs_voice_session", "VOICE_DUR_MIN", "voice_daily")


def data_daily_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily data volume per subscriber, cell and day, maintained as sessions arrive."""
    return _session_stream(spark, data_dir, "subs_bs_data_session", "DATA_VOL_MB", "data_daily")


def cell_kpi_monthly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly cell KPI table, maintained as daily reports arrive."""
    path = table_path(data_dir, "bs_avg_kpi")
    fill = fit_kpi_date_fill(read_table(spark, data_dir, "bs_avg_kpi"))
    return kpi_monthly_stream(spark, path, fill, stream_dir(spark, "kpi_monthly", path))
