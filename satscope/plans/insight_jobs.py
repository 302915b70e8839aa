"""Jobs for people who plan the study or the network: drift, contacts and cells."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satscope.functions.parsing import parse_measure
from satscope.operators.cleaning import fit_date_fill
from satscope.operators.drift import distribution_distances, value_counts
from satscope.operators.experience import FAILURES, SESSION_TOTALS, dissatisfied_users, usage_before, year_day
from satscope.operators.rollups import session_daily_rollup
from satscope.plans import cell_jobs, study_jobs
from satscope.plans import sqltext as S
from satscope.sources.schemas import CATEGORY_COLUMNS, CELL, KEY, LABEL, SNAPSHOT_MEASURES, USAGE_MEASURES
from satscope.sources.tables import load_study_tables

SPLITS = ("train", "test")
FEATURE_TABLES = {"subs_features": (CATEGORY_COLUMNS, SNAPSHOT_MEASURES), "subs_bs_consumption": ([], USAGE_MEASURES)}


def train_test_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each raw feature's values differ between train and test subscribers.

    A model can't be trusted on test subscribers whose features look unlike
    those that it learned from.
    """
    tables = load_study_tables(spark, data_dir)
    members = reduce(DataFrame.unionByName, [
        tables.survey(split).select(KEY, *[F.lit(s == split).alias(s) for s in SPLITS]) for split in SPLITS
    ]).groupBy(KEY).agg(*[F.max(s).alias(s) for s in SPLITS])
    counts = []
    for table, (categories, measures) in zip((tables.snapshots, tables.consumption), FEATURE_TABLES.values(), strict=True):
        rows = table.select(KEY, *categories, *[parse_measure(c).alias(c) for c in measures]).join(members, KEY)
        counts.append(value_counts(rows, categories + measures, SPLITS))
    features = [c for columns in FEATURE_TABLES.values() for part in columns for c in part]
    found = distribution_distances(counts[0].unionByName(counts[1]), features)
    return found.select(
        "feature", *[F.col(f"{what}_{s}").alias(f"{'n' if what == 'count' else what}_{split}")
                     for what in ("count", "null", "mean") for s, split in zip("ab", SPLITS, strict=True)], "distance",
    )


def pre_contact_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage and cell failure rates of the 30 days before each survey contact."""
    tables = load_study_tables(spark, data_dir)
    contacts = []
    for split in SPLITS:
        survey = tables.survey(split)
        dated = fit_date_fill(survey, "CONTACT_DATE").month_day(survey, "month", "day")
        contacts.append(dated.select(F.lit(split).alias("split"), KEY, year_day(F.col("month"), F.col("day")).alias("contact_day")))
    found = usage_before(
        contacts[0].unionByName(contacts[1]), session_daily_rollup(tables.voice_sessions, "VOICE_DUR_MIN"),
        session_daily_rollup(tables.data_sessions, "DATA_VOL_MB"), tables.daily_kpi,
    )
    return found.select("split", KEY, *SESSION_TOTALS, "active_days", "n_cells", "n_reports", *FAILURES)


def cell_dissatisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which cells have more dissatisfied users than expected, next to their failure rates."""
    tables = load_study_tables(spark, data_dir)
    return dissatisfied_users(tables.survey_train, tables.consumption, tables.daily_kpi)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

def _feature_sql(table: str, feature: str) -> str:
    value = S.measure(feature) if feature not in CATEGORY_COLUMNS else feature
    return f"SELECT '{feature}' AS feature, {KEY}, {value} AS x FROM {table}"


TRAIN_TEST_DRIFT_SQL = (
    "WITH v AS ("
    + " UNION ALL ".join(_feature_sql(t, c) for t, columns in FEATURE_TABLES.items() for part in columns for c in part)
    + f"), m AS (SELECT *, {KEY} IN (SELECT {KEY} FROM subs_csi_train) AS a, {KEY} IN (SELECT {KEY} FROM subs_csi_test) AS b FROM v), "
    "t AS (SELECT feature, count(x) FILTER (a) AS n_train, count(x) FILTER (b) AS n_test, "
    "1 - count(x) FILTER (a) / nullif(count(*) FILTER (a), 0) AS null_train, 1 - count(x) FILTER (b) / nullif(count(*) FILTER (b), 0) AS null_test, "
    "avg(x) FILTER (a) AS mean_train, avg(x) FILTER (b) AS mean_test FROM m GROUP BY feature), "
    "c AS (SELECT feature, count(x) FILTER (a) OVER w AS ca, count(x) FILTER (b) OVER w AS cb FROM m WHERE x IS NOT NULL "
    "WINDOW w AS (PARTITION BY feature ORDER BY x RANGE UNBOUNDED PRECEDING)) "
    "SELECT t.*, (SELECT max(abs(ca / nullif(n_train, 0) - cb / nullif(n_test, 0))) FROM c WHERE c.feature = t.feature) AS distance FROM t"
)

_MONTH_STARTS = "[0, 31, 60, 91, 121, 152, 182, 213, 244, 274, 305, 335]"
_REPORTS = f"(SELECT *, {_MONTH_STARTS}[{S.month('T_DATE')}] + {S.day('T_DATE')} AS d FROM ({cell_jobs.KPI_FAILURE_SCORES_SQL}))"
_MEANS = ", ".join(f"avg({c}) AS {c}" for c in FAILURES)

PRE_CONTACT_EXPERIENCE_SQL = (
    "WITH c AS ("
    + " UNION ALL ".join(
        f"SELECT '{s}' AS split, {KEY}, {_MONTH_STARTS}[{S.month('x')}] + {S.day('x')} AS asked FROM "
        f"(SELECT {KEY}, {S.mode_fill('CONTACT_DATE', 'day_month', f'subs_csi_{s}')} AS x FROM subs_csi_{s})" for s in SPLITS)
    + f"), u AS (SELECT * FROM ({study_jobs.VOICE_SESSION_DAYS_SQL}) UNION ALL BY NAME SELECT * FROM ({study_jobs.DATA_SESSION_DAYS_SQL})), "
    f"n AS (SELECT c.split, u.*, {_MONTH_STARTS}[START_TIME_month] + START_TIME_day AS d FROM c JOIN u USING ({KEY}) "
    f"WHERE (asked - {_MONTH_STARTS}[START_TIME_month] - START_TIME_day + 366) % 366 BETWEEN 1 AND 30), "
    f"t AS (SELECT split, {KEY}, coalesce(sum(VOICE_DUR_MIN), 0) AS VOICE_DUR_MIN, coalesce(sum(DATA_VOL_MB), 0) AS DATA_VOL_MB, "
    f"count(DISTINCT d) AS active_days, count(DISTINCT {CELL}) AS n_cells FROM n GROUP BY ALL), "
    f"r AS (SELECT split, {KEY}, count(*) AS n_reports, {_MEANS} FROM (SELECT DISTINCT split, {KEY}, {CELL}, d FROM n) JOIN {_REPORTS} k USING ({CELL}, d) GROUP BY ALL) "
    f"SELECT split, {KEY}, coalesce(VOICE_DUR_MIN, 0.0) AS VOICE_DUR_MIN, coalesce(DATA_VOL_MB, 0.0) AS DATA_VOL_MB, coalesce(active_days, 0) AS active_days, "
    f"coalesce(n_cells, 0) AS n_cells, coalesce(n_reports, 0) AS n_reports, {', '.join(FAILURES)} "
    f"FROM c LEFT JOIN t USING (split, {KEY}) LEFT JOIN r USING (split, {KEY})"
)

CELL_DISSATISFACTION_SQL = (
    f"WITH l AS (SELECT {KEY}, {LABEL} FROM subs_csi_train WHERE {LABEL} IN (0, 1)), "
    f"u AS (SELECT {CELL}, count(*) AS n_users, sum({LABEL})::BIGINT AS n_dissatisfied FROM "
    f"(SELECT DISTINCT {KEY}, {CELL} FROM subs_bs_consumption WHERE {CELL} IS NOT NULL) JOIN l USING ({KEY}) GROUP BY {CELL}), "
    f"r AS (SELECT {CELL}, count(*) AS n_reports, {_MEANS} FROM {_REPORTS} GROUP BY {CELL}) "
    f"SELECT {CELL}, n_users, n_dissatisfied, n_users * (SELECT avg({LABEL}) FROM l) AS expected, coalesce(n_reports, 0) AS n_reports, "
    f"{', '.join(FAILURES)} FROM u LEFT JOIN r USING ({CELL})"
)
