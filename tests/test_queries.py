"""Each job over the smallest tables equals its reference SQL, run by DuckDB.

The SQL constants sit beside the jobs in ``satscope.plans``; DuckDB reads
the same Parquet files as views named after the tables.
"""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
import pytest

from satscope.plans import cell_jobs, cleaning_jobs, insight_jobs, intake_jobs, profile_jobs, scoring_jobs, study_jobs

TABLES = [
    "subs_csi_train", "subs_csi_test", "subs_features", "subs_bs_consumption",
    "subs_bs_voice_session", "subs_bs_data_session", "bs_avg_kpi", "fold_scores", "fold_importances",
]

CASES = [
    (study_jobs.train_subscriber_months, study_jobs.TRAIN_SUBSCRIBER_MONTHS_SQL),
    (study_jobs.train_subscriber_cell_quality, study_jobs.TRAIN_SUBSCRIBER_CELL_QUALITY_SQL),
    (study_jobs.join_coverage, study_jobs.JOIN_COVERAGE_SQL),
    (study_jobs.snapshot_cell_technology, study_jobs.SNAPSHOT_CELL_TECHNOLOGY_SQL),
    (study_jobs.survey_ingest, study_jobs.SURVEY_INGEST_SQL),
    (study_jobs.snapshot_ingest, study_jobs.SNAPSHOT_INGEST_SQL),
    (study_jobs.consumption_ingest, study_jobs.CONSUMPTION_INGEST_SQL),
    (study_jobs.voice_session_ingest, study_jobs.VOICE_SESSION_INGEST_SQL),
    (study_jobs.data_session_ingest, study_jobs.DATA_SESSION_INGEST_SQL),
    (study_jobs.subscriber_month_usage, study_jobs.SUBSCRIBER_MONTH_USAGE_SQL),
    (study_jobs.subscriber_month_cell_kpi, study_jobs.SUBSCRIBER_MONTH_CELL_KPI_SQL),
    (study_jobs.voice_session_days, study_jobs.VOICE_SESSION_DAYS_SQL),
    (study_jobs.data_session_days, study_jobs.DATA_SESSION_DAYS_SQL),
    (study_jobs.voice_day_rows, study_jobs.VOICE_DAY_ROWS_SQL),
    (study_jobs.voice_data_day_rows, study_jobs.VOICE_DATA_DAY_ROWS_SQL),
    (study_jobs.survey_union, study_jobs.SURVEY_UNION_SQL),
    (intake_jobs.unreadable_values, intake_jobs.UNREADABLE_VALUES_SQL),
    (intake_jobs.repeated_raw_records, intake_jobs.REPEATED_RECORDS_SQL),
    (intake_jobs.usage_reconciliation, intake_jobs.USAGE_RECONCILIATION_SQL),
    (insight_jobs.train_test_drift, insight_jobs.TRAIN_TEST_DRIFT_SQL),
    (insight_jobs.pre_contact_experience, insight_jobs.PRE_CONTACT_EXPERIENCE_SQL),
    (insight_jobs.cell_dissatisfaction, insight_jobs.CELL_DISSATISFACTION_SQL),
    (cell_jobs.kpi_availability_backfill, cell_jobs.KPI_AVAILABILITY_BACKFILL_SQL),
    (cell_jobs.kpi_availability_scores, cell_jobs.KPI_AVAILABILITY_SCORES_SQL),
    (cell_jobs.kpi_failure_scores, cell_jobs.KPI_FAILURE_SCORES_SQL),
    (cell_jobs.kpi_load_scores, cell_jobs.KPI_LOAD_SCORES_SQL),
    (cell_jobs.monthly_cell_kpi_table, cell_jobs.CELL_KPI_MONTHLY_SQL),
    (cell_jobs.kpi_monthly_sums, cell_jobs.KPI_MONTHLY_SUMS_SQL),
    (cell_jobs.kpi_daily_ingest, cell_jobs.KPI_DAILY_INGEST_SQL),
    (cell_jobs.kpi_report_dates, cell_jobs.KPI_REPORT_DATES_SQL),
    (cell_jobs.reloaded_cell_kpi_monthly, cell_jobs.CELL_KPI_MONTHLY_SQL),
    (profile_jobs.snapshot_measure_correlations, profile_jobs.SNAPSHOT_MEASURE_CORRELATIONS_SQL),
    (profile_jobs.snapshot_column_profile, profile_jobs.SNAPSHOT_COLUMN_PROFILE_SQL),
    (profile_jobs.survey_class_balance, profile_jobs.SURVEY_CLASS_BALANCE_SQL),
    (profile_jobs.subscriber_home_cell, profile_jobs.SUBSCRIBER_HOME_CELL_SQL),
    (profile_jobs.data_session_sample, profile_jobs.DATA_SESSION_SAMPLE_SQL),
    (profile_jobs.rollup_label_correlations, profile_jobs.ROLLUP_LABEL_CORRELATIONS_SQL),
    (profile_jobs.snapshot_constant_columns, profile_jobs.SNAPSHOT_CONSTANT_COLUMNS_SQL),
    (profile_jobs.survey_incomplete_columns, profile_jobs.SURVEY_INCOMPLETE_COLUMNS_SQL),
    (profile_jobs.snapshot_profile_columns, profile_jobs.SNAPSHOT_PROFILE_COLUMNS_SQL),
    (cleaning_jobs.usage_fill_constant, cleaning_jobs.USAGE_FILL_CONSTANT_SQL),
    (cleaning_jobs.usage_parse_decimal_comma, cleaning_jobs.USAGE_PARSE_DECIMAL_COMMA_SQL),
    (cleaning_jobs.voice_minutes_whole, cleaning_jobs.VOICE_MINUTES_WHOLE_SQL),
    (cleaning_jobs.revenue_standardized, cleaning_jobs.REVENUE_STANDARDIZED_SQL),
    (cleaning_jobs.usage_fill_median, cleaning_jobs.USAGE_FILL_MEDIAN_SQL),
    (cleaning_jobs.contact_date_filled, cleaning_jobs.CONTACT_DATE_FILLED_SQL),
    (cleaning_jobs.usage_month_key, cleaning_jobs.USAGE_MONTH_KEY_SQL),
    (cleaning_jobs.snapshot_category_codes, cleaning_jobs.SNAPSHOT_CATEGORY_CODES_SQL),
    (cleaning_jobs.labelled_survey, cleaning_jobs.LABELLED_SURVEY_SQL),
    (cleaning_jobs.usage_data_speed, cleaning_jobs.USAGE_DATA_SPEED_SQL),
    (cleaning_jobs.snapshot_total_costs, cleaning_jobs.SNAPSHOT_TOTAL_COSTS_SQL),
    (scoring_jobs.holdout_roc_curve, scoring_jobs.HOLDOUT_ROC_CURVE_SQL),
    (scoring_jobs.holdout_roc_auc, scoring_jobs.HOLDOUT_ROC_AUC_SQL),
    (scoring_jobs.holdout_mean_auc, scoring_jobs.HOLDOUT_MEAN_AUC_SQL),
    (scoring_jobs.test_month_ensemble, scoring_jobs.TEST_MONTH_ENSEMBLE_SQL),
    (scoring_jobs.test_predictions, scoring_jobs.TEST_PREDICTIONS_SQL),
    (scoring_jobs.exported_test_predictions, scoring_jobs.TEST_PREDICTIONS_SQL),
    (scoring_jobs.ranked_importances, scoring_jobs.RANKED_IMPORTANCES_SQL),
    (scoring_jobs.survey_holdout_split, scoring_jobs.SURVEY_HOLDOUT_SPLIT_SQL),
]


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "item"):
        v = v.item()
    return float(f"{v:.9g}") if isinstance(v, float) else v


def normalized(df: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in rec) for rec in df.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def same(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


@pytest.fixture(scope="module")
def duck(small_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(small_dir, t)}.parquet')")
    yield con
    con.close()


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_equals_sql(spark, small_dir, duck, job, sql):
    got = job(spark, small_dir).toPandas()
    want = duck.execute(sql).fetchdf()
    assert list(got.columns) == list(want.columns)
    a, b = normalized(got), normalized(want)
    assert len(a) == len(b)
    for r, s in zip(a, b):
        assert all(same(x, y) for x, y in zip(r, s)), (r, s)
