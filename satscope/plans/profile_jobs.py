"""Profiling jobs: correlations, column profiles, label balance, home cells.

Each job takes the session and the folder holding the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satscope.operators.cleaning import distinct_count_report, null_count_report, numeric_column_report, parse_measures
from satscope.operators.profiling import (
    class_balance,
    column_profile,
    correlation_matrix,
    exact_small_distinct,
    top_target_correlations,
)
from satscope.operators.rollups import ROLLUP_COLUMNS, home_cell
from satscope.plans import sqltext as S
from satscope.plans.study_jobs import TRAIN_SUBSCRIBER_MONTHS_SQL, train_subscriber_months
from satscope.sources.schemas import CELL, KEY, LABEL, MONTH, SCHEMAS, SNAPSHOT_MEASURES
from satscope.sources.tables import read_table, table_path


def snapshot_measure_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of the 22 parsed snapshot measures."""
    snaps = parse_measures(read_table(spark, data_dir, "subs_features"), SNAPSHOT_MEASURES)
    return correlation_matrix(snaps, SNAPSHOT_MEASURES)


def snapshot_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, row count, non-null count and exact distinct count of each snapshot column."""
    return column_profile(read_table(spark, data_dir, "subs_features"))


def data_session_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of the largest table with approximate distinct counts.

    HyperLogLog++ keeps a few kilobytes per column whatever the table size;
    columns whose estimate is small are recounted exactly.
    """
    sessions = read_table(spark, data_dir, "subs_bs_data_session")
    return exact_small_distinct(sessions, column_profile(sessions, approximate=True, rsd=0.01))


def survey_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_balance(read_table(spark, data_dir, "subs_csi_train"), LABEL)


def subscriber_home_cell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subscriber's cell with the most data sessions."""
    return home_cell(read_table(spark, data_dir, "subs_bs_data_session"))


def data_session_sample(spark: SparkSession, data_dir: str, n: int = 1000) -> DataFrame:
    """A repeatable first ``n`` data-session rows in key order, for quick runs.

    A distributed top-n: each task keeps its best ``n`` rows and only those
    are merged.
    """
    df = read_table(spark, data_dir, "subs_bs_data_session")
    order = [F.asc_nulls_first(c) for c in (KEY, CELL, "START_TIME", "DATA_VOL_MB")]
    return df.orderBy(*order).limit(n)


def rollup_label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten roll-up features with the highest signed correlation to the label (train)."""
    rollup = train_subscriber_months(spark, data_dir)
    return top_target_correlations(rollup, LABEL, exclude=[KEY, MONTH], k=10)


def snapshot_constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct counts of every snapshot column and whether it is informative."""
    return distinct_count_report(read_table(spark, data_dir, "subs_features"))


def survey_incomplete_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null counts of the survey columns and whether each is kept."""
    return null_count_report(read_table(spark, data_dir, "subs_csi_train"), LABEL)


def snapshot_profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which snapshot columns a per-subscriber profile would use, by their stored types."""
    df = spark.read.parquet(table_path(data_dir, "subs_features"))
    rows = numeric_column_report(df, KEY, drop=[CELL])
    return spark.createDataFrame(rows, "column string, kept boolean")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_SORTED_MEASURES = sorted(SNAPSHOT_MEASURES, key=lambda s: s.encode("utf-8"))


def _corr_sql(y: str, x: str) -> str:
    return (
        f"CASE WHEN regr_count({y}, {x}) >= 2 AND regr_sxx({y}, {x}) * regr_syy({y}, {x}) > 0 "
        f"THEN greatest(-1.0, least(1.0, regr_sxy({y}, {x}) / sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})))) END"
    )


SNAPSHOT_MEASURE_CORRELATIONS_SQL = (
    "WITH p AS (SELECT " + S.cols(SNAPSHOT_MEASURES, fmt=S.measure("{c}") + " AS {c}") + " FROM subs_features) "
    + " UNION ALL ".join(
        f"SELECT '{a}' AS column_a, '{b}' AS column_b, CAST(regr_count({b}, {a}) AS BIGINT) AS n, "
        f"{_corr_sql(b, a)} AS corr FROM p"
        for i, a in enumerate(_SORTED_MEASURES)
        for b in _SORTED_MEASURES[i + 1:]
    )
)

_SNAPSHOT_TYPES = {f.name: f.dataType.simpleString() for f in SCHEMAS["subs_features"].fields}

SNAPSHOT_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, '{t}' AS data_type, CAST(count(*) AS BIGINT) AS row_count, "
    f"CAST(count({c}) AS BIGINT) AS non_null, "
    f"CAST(count(DISTINCT {c}) + CASE WHEN count({c}) < count(*) THEN 1 ELSE 0 END AS BIGINT) AS n_distinct "
    "FROM subs_features"
    for c, t in _SNAPSHOT_TYPES.items()
)

SNAPSHOT_CONSTANT_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, CAST(count(DISTINCT {c}) + CASE WHEN count({c}) < count(*) THEN 1 ELSE 0 END AS BIGINT)"
    f" AS n_distinct, count(DISTINCT {c}) + CASE WHEN count({c}) < count(*) THEN 1 ELSE 0 END >= 2 AS kept "
    "FROM subs_features"
    for c in _SNAPSHOT_TYPES
)

SURVEY_INCOMPLETE_COLUMNS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, CAST(count(*) - count({c}) AS BIGINT) AS null_count, "
    f"(count(*) = count({c}) OR '{c}' = '{LABEL}') AS kept FROM subs_csi_train"
    for c in (KEY, LABEL, "CONTACT_DATE")
)

SNAPSHOT_PROFILE_COLUMNS_SQL = (
    "SELECT column_name AS column, "
    f"(column_name = '{KEY}' OR (column_name <> '{CELL}' AND column_name NOT LIKE '%{KEY}%' "
    "AND column_type IN ('BIGINT', 'INTEGER', 'DOUBLE', 'FLOAT', 'SMALLINT', 'TINYINT'))) AS kept "
    "FROM (DESCRIBE subs_features)"
)

SURVEY_CLASS_BALANCE_SQL = f"SELECT {LABEL}, count(*) AS n_rows FROM subs_csi_train GROUP BY {LABEL}"

SUBSCRIBER_HOME_CELL_SQL = (
    f"WITH c AS (SELECT {KEY}, {CELL}, count(*) AS n FROM subs_bs_data_session GROUP BY ALL), "
    f"r AS (SELECT *, row_number() OVER (PARTITION BY {KEY} ORDER BY n DESC, {CELL} ASC) AS rn, "
    f"sum(n) OVER (PARTITION BY {KEY}) AS n_rows FROM c) "
    f"SELECT {KEY}, {CELL}, CAST(n AS BIGINT) AS mode_rows, CAST(n_rows AS BIGINT) AS n_rows FROM r WHERE rn = 1"
)

DATA_SESSION_SAMPLE_SQL = (
    f"SELECT * FROM subs_bs_data_session ORDER BY {KEY} ASC NULLS FIRST, {CELL} ASC NULLS FIRST, "
    "START_TIME ASC NULLS FIRST, DATA_VOL_MB ASC NULLS FIRST LIMIT 1000"
)

_CANDIDATES = [c for c in ROLLUP_COLUMNS if c not in (KEY, MONTH, LABEL)]

ROLLUP_LABEL_CORRELATIONS_SQL = (
    f"WITH rollup AS ({TRAIN_SUBSCRIBER_MONTHS_SQL}), "
    "wide AS (SELECT " + ", ".join(f"{_corr_sql(LABEL, c)} AS {c}" for c in _CANDIDATES) + " FROM rollup), "
    "long AS (SELECT feature, corr FROM wide UNPIVOT INCLUDE NULLS (corr FOR feature IN ("
    + ", ".join(_CANDIDATES) + "))) "
    "SELECT CAST(row_number() OVER (ORDER BY corr DESC NULLS LAST, feature ASC) AS INTEGER) AS rank, feature, corr "
    "FROM long ORDER BY corr DESC NULLS LAST, feature ASC LIMIT 10"
)
