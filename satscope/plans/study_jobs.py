"""Jobs of the feature build: ingest, joins, roll-ups and coverage.

Each job takes the session and the folder holding the input tables and
returns a DataFrame without running it (fitted fills run their own small
aggregate jobs first).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satscope.functions.columns import first_max_position
from satscope.functions.parsing import parse_measure, with_measures, with_month_day
from satscope.operators.joins import (
    join_cell_kpi,
    join_consumption,
    join_data_sessions,
    join_snapshots,
    join_voice_sessions,
    split_join_type,
    union_align,
    usage_rows,
)
from satscope.operators.kpi import cell_kpi_monthly
from satscope.operators.rollups import (
    ROLLUP_COLUMNS,
    fit_session_time_fill,
    numeric_profile,
    session_daily_rollup,
    subscriber_cell_quality,
    subscriber_month_rollup,
)
from satscope.plans import sqltext as S
from satscope.plans.cell_jobs import CELL_KPI_MONTHLY_CTES
from satscope.plans.features import SessionDays, feature_table, session_days, split_rows
from satscope.sources.schemas import (
    CATEGORY_COLUMNS,
    CELL,
    KEY,
    KPI_SCORE_COLUMNS,
    LABEL,
    MONTH,
    PROFILED_MEASURES,
    SNAPSHOT_MEASURES,
    USAGE_MEASURES,
)
from satscope.sources.tables import load_study_tables, read_table

SPLITS = ("train", "test")


# --- ingest -----------------------------------------------------------------

def survey_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both surveys in one typed table with split, a validated label and contact date parts."""
    tables = load_study_tables(spark, data_dir)
    both = with_month_day(union_align(tables.survey_train, tables.survey_test), "CONTACT_DATE", "day_month")
    return both.select(
        KEY,
        "split",
        F.when(F.col("split") == "train", F.when(F.col(LABEL).isin(0, 1), F.col(LABEL))).cast("int").alias(LABEL),
        "CONTACT_DATE_month",
        "CONTACT_DATE_day",
    )


def snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots typed: snapshot month and day, categories, measures as doubles; nothing filled."""
    df = with_month_day(read_table(spark, data_dir, "subs_features"), "SNAP_DATE", "day_month_year", MONTH)
    return with_measures(df.select(KEY, MONTH, "SNAP_DATE_day", *CATEGORY_COLUMNS, *SNAPSHOT_MEASURES), SNAPSHOT_MEASURES)


def consumption_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage typed: month number and measures as doubles; nothing filled."""
    df = with_month_day(read_table(spark, data_dir, "subs_bs_consumption"), "MON", "day_month", "_mon", "_mon_day")
    return df.select(KEY, CELL, F.col("_mon").alias("MON"), *[parse_measure(c).alias(c) for c in USAGE_MEASURES])


def _session_ingest(spark: SparkSession, data_dir: str, table: str, measure: str) -> DataFrame:
    df = with_month_day(read_table(spark, data_dir, table), "START_TIME", "day_month_time")
    return df.select(KEY, CELL, "START_TIME_month", "START_TIME_day", parse_measure(measure).alias(measure))


def voice_session_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _session_ingest(spark, data_dir, "subs_bs_voice_session", "VOICE_DUR_MIN")


def data_session_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _session_ingest(spark, data_dir, "subs_bs_data_session", "DATA_VOL_MB")


# --- joins ------------------------------------------------------------------

def train_survey_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train survey joined to snapshots, cleaned, with constant columns pruned."""
    tables = load_study_tables(spark, data_dir)
    return join_snapshots(tables.survey("train"), tables.snapshots, prune=True)


def subscriber_month_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-cell monthly usage attached to each snapshot month, both splits."""
    tables = load_study_tables(spark, data_dir)
    parts = []
    for split in SPLITS:
        left = join_snapshots(tables.survey(split), tables.snapshots)
        rows = join_consumption(left, tables.consumption, split_join_type(split))
        parts.append(rows.select(F.lit(split).alias("split"), KEY, MONTH, "SNAP_DATE_day", CELL, *USAGE_MEASURES))
    return parts[0].unionByName(parts[1])


def subscriber_month_cell_kpi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly cell scores attached to each subscriber-month-cell row, both splits."""
    tables = load_study_tables(spark, data_dir)
    kpi = cell_kpi_monthly(tables.daily_kpi)
    parts = [
        split_rows(tables, split, kpi).select(F.lit(split).alias("split"), KEY, MONTH, CELL, *KPI_SCORE_COLUMNS)
        for split in SPLITS
    ]
    return parts[0].unionByName(parts[1])


def train_subscriber_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train split rolled up to one row per subscriber and snapshot month."""
    tables = load_study_tables(spark, data_dir)
    rows = split_rows(tables, "train", cell_kpi_monthly(tables.daily_kpi))
    return subscriber_month_rollup(rows).select(*ROLLUP_COLUMNS)


def train_subscriber_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per train subscriber: count, mean, max, min, sum and mode of each monthly measure.

    This is the profile the feature table joins back onto every month of the
    subscriber, as a table of its own.  Column names are ``_<measure>_<stat>``.
    """
    tables = load_study_tables(spark, data_dir)
    rows = split_rows(tables, "train", cell_kpi_monthly(tables.daily_kpi))
    return numeric_profile(subscriber_month_rollup(rows), KEY, PROFILED_MEASURES)


def train_subscriber_cell_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per surveyed train subscriber and month: usage, revenue and cell quality totals."""
    tables = load_study_tables(spark, data_dir)
    rows = split_rows(tables, "train", cell_kpi_monthly(tables.daily_kpi))
    return subscriber_cell_quality(rows)


def snapshot_cell_technology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot-usage pairs on cells with monthly KPIs, with the best-technology flag."""
    tables = load_study_tables(spark, data_dir)
    snaps = with_month_day(tables.snapshots, "SNAP_DATE", "day_month_year", MONTH, "_snap_day")
    snaps = snaps.select(KEY, MONTH, "INTERNET_TYPE_ID")
    usage = usage_rows(tables.consumption).select(F.col(KEY).alias("_u_key"), "MON", CELL)
    pairs = snaps.join(usage, (F.col(KEY) == F.col("_u_key")) & (F.col(MONTH) == F.col("MON")), "inner")
    kpi = cell_kpi_monthly(tables.daily_kpi)
    rows = join_cell_kpi(pairs.drop("_u_key", "MON"), kpi, "inner")
    best = first_max_position("CELL_AVAILABILITY_4G_sum", "CELL_AVAILABILITY_3G_sum", "CELL_AVAILABILITY_2G_sum")
    return rows.select(
        KEY, MONTH, CELL, "INTERNET_TYPE_ID", best.alias("best_technology"),
        F.when(F.col("INTERNET_TYPE_ID") < best, F.lit(1.0)).otherwise(F.lit(0.0)).alias("BAD_INTERNET"),
    )


def voice_session_days(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = read_table(spark, data_dir, "subs_bs_voice_session")
    return session_daily_rollup(sessions, "VOICE_DUR_MIN")


def data_session_days(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions = read_table(spark, data_dir, "subs_bs_data_session")
    return session_daily_rollup(sessions, "DATA_VOL_MB")


def _cell_kpi_rows_both(tables, kpi) -> DataFrame:
    parts = [
        split_rows(tables, split, kpi).select(F.lit(split).alias("split"), KEY, MONTH, CELL)
        for split in SPLITS
    ]
    return parts[0].unionByName(parts[1])


def voice_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriber-month-cell rows of both splits expanded to active voice days."""
    tables = load_study_tables(spark, data_dir)
    left = _cell_kpi_rows_both(tables, cell_kpi_monthly(tables.daily_kpi))
    voice = session_daily_rollup(tables.voice_sessions, "VOICE_DUR_MIN", fit_session_time_fill(tables.voice_sessions))
    return join_voice_sessions(left, voice).select("split", KEY, MONTH, CELL, "START_TIME_day", "VOICE_DUR_MIN")


def voice_data_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voice-day rows with the same day's data volume attached."""
    tables = load_study_tables(spark, data_dir)
    days = session_days(tables)
    left = _cell_kpi_rows_both(tables, cell_kpi_monthly(tables.daily_kpi))
    rows = join_data_sessions(join_voice_sessions(left, days.voice), days.data)
    return rows.select("split", KEY, MONTH, CELL, "START_TIME_day", "VOICE_DUR_MIN", "DATA_VOL_MB")


def train_features_with_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train feature table with the voice and data session joins enabled."""
    tables = load_study_tables(spark, data_dir)
    sessions: SessionDays = session_days(tables)
    return feature_table(tables, "train", cell_kpi_monthly(tables.daily_kpi), sessions)


def survey_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test survey appended to the train survey by name, tagged with its origin."""
    tables = load_study_tables(spark, data_dir)
    return union_align(tables.survey_train, tables.survey_test).select("split", KEY, LABEL, "CONTACT_DATE")


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subscribers per split before and after each join of the feature build."""
    tables = load_study_tables(spark, data_dir)
    kpi = cell_kpi_monthly(tables.daily_kpi)
    parts = []
    for split in SPLITS:
        how = split_join_type(split)
        survey = tables.survey(split)
        snaps = join_snapshots(survey, tables.snapshots)
        usage = join_consumption(snaps, tables.consumption, how)
        cells = join_cell_kpi(usage, kpi, how)
        for stage, df in (("survey", survey), ("snapshots", snaps), ("consumption", usage), ("cell_kpi", cells)):
            parts.append(
                df.agg(F.count_distinct(KEY).alias("n_subscribers")).select(
                    F.lit(split).alias("split"), F.lit(stage).alias("stage"), F.col("n_subscribers").cast("long")
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_SURVEY = {
    "train": f"SELECT {KEY}, {LABEL}, CONTACT_DATE FROM subs_csi_train",
    "test": f"SELECT {KEY}, CAST(NULL AS INTEGER) AS {LABEL}, CONTACT_DATE FROM subs_csi_test",
}


def snapshot_ctes(split: str) -> list[str]:
    """CTEs ``{split}_snaps``: the survey joined to cleaned snapshots."""
    j, jf = f"{split}_j", f"{split}_jf"
    return [
        f"{j} AS (SELECT s.{KEY}, s.{LABEL}, s.CONTACT_DATE, f.SNAP_DATE, "
        + S.cols(CATEGORY_COLUMNS, fmt="f.{c}")
        + ", "
        + S.cols(SNAPSHOT_MEASURES, fmt=S.measure0("f.{c}") + " AS {c}")
        + f" FROM ({_SURVEY[split]}) s LEFT JOIN subs_features f ON s.{KEY} = f.{KEY})",
        f"{jf} AS (SELECT * REPLACE ({S.mode_fill('CONTACT_DATE', 'day_month', j)} AS CONTACT_DATE, "
        f"{S.mode_fill('SNAP_DATE', 'day_month_year', j)} AS SNAP_DATE) FROM {j})",
        f"{split}_snaps AS (SELECT {KEY}, {LABEL}, {S.month('CONTACT_DATE')} AS CONTACT_DATE_month, "
        f"{S.day('CONTACT_DATE')} AS CONTACT_DATE_day, {S.month('SNAP_DATE', 'day_month_year')} AS {MONTH}, "
        f"{S.day('SNAP_DATE', 'day_month_year')} AS SNAP_DATE_day, "
        + S.cols(CATEGORY_COLUMNS + SNAPSHOT_MEASURES)
        + f" FROM {jf})",
    ]


USAGE_CTE = (
    f"usage AS (SELECT {KEY} AS u_key, {CELL}, {S.month('MON')} AS MON, "
    + S.cols(USAGE_MEASURES, fmt=S.measure0("{c}") + " AS {c}")
    + " FROM subs_bs_consumption)"
)


def row_ctes(split: str) -> list[str]:
    """CTEs ending in ``{split}_rows``: subscriber x month x cell rows with usage and KPIs."""
    how = "INNER" if split == "train" else "LEFT"
    return snapshot_ctes(split) + [
        f"{split}_usage AS (SELECT s.*, u.{CELL}, " + S.cols(USAGE_MEASURES, fmt="u.{c}")
        + f" FROM {split}_snaps s {how} JOIN usage u ON s.{KEY} = u.u_key AND s.{MONTH} = u.MON)",
        f"{split}_rows AS (SELECT r.*, " + S.cols(KPI_SCORE_COLUMNS, fmt="k.{c}")
        + f" FROM {split}_usage r {how} JOIN kpi_monthly k ON r.{CELL} = k.{CELL} AND r.{MONTH} = k.T_DATE_month)",
    ]


def _with(ctes: list[str], select: str) -> str:
    return "WITH " + ", ".join(ctes) + " " + select


_BASE = CELL_KPI_MONTHLY_CTES + [USAGE_CTE]

_BEST = (
    "(CASE WHEN CELL_AVAILABILITY_4G_sum >= CELL_AVAILABILITY_3G_sum AND CELL_AVAILABILITY_4G_sum >= "
    "CELL_AVAILABILITY_2G_sum THEN 1 WHEN CELL_AVAILABILITY_3G_sum >= CELL_AVAILABILITY_2G_sum THEN 2 ELSE 3 END)"
)

_ROLLUP_MEANS = CATEGORY_COLUMNS + [LABEL, "CONTACT_DATE_day"]
_ROLLUP_SUMS = [c for c in ROLLUP_COLUMNS[2:] if c not in _ROLLUP_MEANS]

TRAIN_SUBSCRIBER_MONTHS_SQL = _with(
    _BASE + row_ctes("train") + [
        "filled AS (SELECT * REPLACE ("
        + ", ".join(
            f"coalesce({c}, (SELECT median({c}) FROM train_rows)) AS {c}"
            for c in ["CONTACT_DATE_month", "CONTACT_DATE_day", "SNAP_DATE_day"]
        )
        + ") FROM train_rows)",
        f"featured AS (SELECT *, CASE WHEN INTERNET_TYPE_ID < {_BEST} THEN 1.0 ELSE 0.0 END AS BAD_INTERNET, "
        "CASE WHEN SUM_DATA_MIN = 0 THEN 0.0 ELSE SUM_DATA_MB / SUM_DATA_MIN END AS DATA_SPEED, "
        "ITC + VAS + RENT_CHANNEL + ROAM AS COSTS FROM filled)",
    ],
    f"SELECT {KEY}, {MONTH}, "
    + S.cols(_ROLLUP_MEANS, fmt="avg(CAST({c} AS DOUBLE)) AS {c}")
    + ", "
    + S.cols(_ROLLUP_SUMS, fmt="coalesce(sum(CAST({c} AS DOUBLE)), 0.0) AS {c}")
    + f" FROM featured GROUP BY {KEY}, {MONTH}",
)

_QUALITY = ["REVENUE"] + USAGE_MEASURES + ["DATA_SPEED"] + KPI_SCORE_COLUMNS

TRAIN_SUBSCRIBER_CELL_QUALITY_SQL = _with(
    _BASE + row_ctes("train"),
    f"SELECT {KEY}, {MONTH}, "
    + S.cols(
        _QUALITY,
        fmt="coalesce(sum({c}), 0.0) AS {c}",
    ).replace(
        "sum(DATA_SPEED)", "sum(CASE WHEN SUM_DATA_MIN = 0 THEN 0.0 ELSE SUM_DATA_MB / SUM_DATA_MIN END)"
    )
    + f" FROM train_rows GROUP BY {KEY}, {MONTH}",
)

TRAIN_SURVEY_SNAPSHOTS_UNPRUNED_SQL = _with(snapshot_ctes("train"), "SELECT * FROM train_snaps")

SUBSCRIBER_MONTH_USAGE_SQL = _with(
    [USAGE_CTE]
    + [c for split in SPLITS for c in snapshot_ctes(split)]
    + [
        f"{split}_usage AS (SELECT '{split}' AS split, s.{KEY}, s.{MONTH}, s.SNAP_DATE_day, u.{CELL}, "
        + S.cols(USAGE_MEASURES, fmt="u.{c}")
        + f" FROM {split}_snaps s {'INNER' if split == 'train' else 'LEFT'} JOIN usage u "
        f"ON s.{KEY} = u.u_key AND s.{MONTH} = u.MON)"
        for split in SPLITS
    ],
    "SELECT * FROM train_usage UNION ALL SELECT * FROM test_usage",
)

SUBSCRIBER_MONTH_CELL_KPI_SQL = _with(
    _BASE + row_ctes("train") + row_ctes("test"),
    " UNION ALL ".join(
        f"SELECT '{split}' AS split, {KEY}, {MONTH}, {CELL}, " + S.cols(KPI_SCORE_COLUMNS) + f" FROM {split}_rows"
        for split in SPLITS
    ),
)

JOIN_COVERAGE_SQL = _with(
    _BASE + row_ctes("train") + row_ctes("test"),
    " UNION ALL ".join(
        f"SELECT '{split}' AS split, '{stage}' AS stage, CAST(count(DISTINCT {KEY}) AS BIGINT) AS n_subscribers "
        f"FROM {src}"
        for split in SPLITS
        for stage, src in (
            ("survey", f"subs_csi_{split}"),
            ("snapshots", f"{split}_snaps"),
            ("consumption", f"{split}_usage"),
            ("cell_kpi", f"{split}_rows"),
        )
    ),
)

SNAPSHOT_CELL_TECHNOLOGY_SQL = _with(
    CELL_KPI_MONTHLY_CTES + [USAGE_CTE],
    f"SELECT f.{KEY}, {S.month('f.SNAP_DATE', 'day_month_year')} AS {MONTH}, u.{CELL}, f.INTERNET_TYPE_ID, "
    f"{_BEST} AS best_technology, CASE WHEN f.INTERNET_TYPE_ID < {_BEST} THEN 1.0 ELSE 0.0 END AS BAD_INTERNET "
    f"FROM subs_features f JOIN usage u ON f.{KEY} = u.u_key AND {S.month('f.SNAP_DATE', 'day_month_year')} = u.MON "
    f"JOIN kpi_monthly k ON u.{CELL} = k.{CELL} AND u.MON = k.T_DATE_month",
)


def _session_days_sql(table: str, measure: str) -> str:
    filled = S.mode_fill("START_TIME", "day_month_time", table)
    return (
        f"WITH f AS (SELECT {KEY}, {CELL}, {filled} AS START_TIME, {S.measure0(measure)} AS {measure} "
        f"FROM {table}) "
        f"SELECT {KEY}, {CELL}, {S.month('START_TIME', 'day_month_time')} AS START_TIME_month, "
        f"{S.day('START_TIME', 'day_month_time')} AS START_TIME_day, sum({measure}) AS {measure} "
        f"FROM f GROUP BY ALL HAVING sum({measure}) > 0"
    )


VOICE_SESSION_DAYS_SQL = _session_days_sql("subs_bs_voice_session", "VOICE_DUR_MIN")
DATA_SESSION_DAYS_SQL = _session_days_sql("subs_bs_data_session", "DATA_VOL_MB")

_BOTH_ROWS = (
    "both_rows AS ("
    + " UNION ALL ".join(f"SELECT '{s}' AS split, {KEY}, {MONTH}, {CELL} FROM {s}_rows" for s in SPLITS)
    + ")"
)

VOICE_DAY_ROWS_SQL = _with(
    _BASE + row_ctes("train") + row_ctes("test") + [_BOTH_ROWS, f"voice AS ({VOICE_SESSION_DAYS_SQL})"],
    f"SELECT b.split, b.{KEY}, b.{MONTH}, b.{CELL}, v.START_TIME_day, v.VOICE_DUR_MIN FROM both_rows b "
    f"LEFT JOIN voice v ON b.{KEY} = v.{KEY} AND b.{CELL} = v.{CELL} AND b.{MONTH} = v.START_TIME_month",
)

VOICE_DATA_DAY_ROWS_SQL = _with(
    _BASE + row_ctes("train") + row_ctes("test")
    + [_BOTH_ROWS, f"voice AS ({VOICE_SESSION_DAYS_SQL})", f"data AS ({DATA_SESSION_DAYS_SQL})"],
    f"SELECT b.split, b.{KEY}, b.{MONTH}, b.{CELL}, v.START_TIME_day, v.VOICE_DUR_MIN, d.DATA_VOL_MB "
    f"FROM both_rows b "
    f"LEFT JOIN voice v ON b.{KEY} = v.{KEY} AND b.{CELL} = v.{CELL} AND b.{MONTH} = v.START_TIME_month "
    f"LEFT JOIN data d ON b.{KEY} = d.{KEY} AND b.{CELL} = d.{CELL} AND b.{MONTH} = d.START_TIME_month "
    f"AND v.START_TIME_day = d.START_TIME_day",
)

SURVEY_UNION_SQL = (
    f"SELECT 'train' AS split, {KEY}, {LABEL}, CONTACT_DATE FROM subs_csi_train UNION ALL "
    f"SELECT 'test' AS split, {KEY}, CAST(NULL AS INTEGER) AS {LABEL}, CONTACT_DATE FROM subs_csi_test"
)

SURVEY_INGEST_SQL = (
    f"SELECT {KEY}, 'train' AS split, CASE WHEN {LABEL} IN (0, 1) THEN {LABEL} END AS {LABEL}, "
    f"{S.month('CONTACT_DATE')} AS CONTACT_DATE_month, {S.day('CONTACT_DATE')} AS CONTACT_DATE_day "
    "FROM subs_csi_train UNION ALL "
    f"SELECT {KEY}, 'test' AS split, CAST(NULL AS INTEGER) AS {LABEL}, "
    f"{S.month('CONTACT_DATE')} AS CONTACT_DATE_month, {S.day('CONTACT_DATE')} AS CONTACT_DATE_day "
    "FROM subs_csi_test"
)

SNAPSHOT_INGEST_SQL = (
    f"SELECT {KEY}, {S.month('SNAP_DATE', 'day_month_year')} AS {MONTH}, "
    f"{S.day('SNAP_DATE', 'day_month_year')} AS SNAP_DATE_day, "
    + S.cols(CATEGORY_COLUMNS)
    + ", "
    + S.cols(SNAPSHOT_MEASURES, fmt=S.measure("{c}") + " AS {c}")
    + " FROM subs_features"
)

CONSUMPTION_INGEST_SQL = (
    f"SELECT {KEY}, {CELL}, {S.month('MON')} AS MON, "
    + S.cols(USAGE_MEASURES, fmt=S.measure("{c}") + " AS {c}")
    + " FROM subs_bs_consumption"
)


def _session_ingest_sql(table: str, measure: str) -> str:
    return (
        f"SELECT {KEY}, {CELL}, {S.month('START_TIME', 'day_month_time')} AS START_TIME_month, "
        f"{S.day('START_TIME', 'day_month_time')} AS START_TIME_day, {S.measure(measure)} AS {measure} FROM {table}"
    )


VOICE_SESSION_INGEST_SQL = _session_ingest_sql("subs_bs_voice_session", "VOICE_DUR_MIN")
DATA_SESSION_INGEST_SQL = _session_ingest_sql("subs_bs_data_session", "DATA_VOL_MB")
