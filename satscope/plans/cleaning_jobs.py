"""Cleaning jobs: fills, parsing, encoding, label split and row features.

Each job takes the session and the folder holding the input tables.  Jobs
with fitted state (medians, modes, encodings) fit on the table they clean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satscope.functions.columns import safe_ratio
from satscope.functions.parsing import measure_or_zero
from satscope.operators.cleaning import (
    fill_constant,
    fit_label_encoding,
    fit_median_fill,
    fit_standardize,
    month_key,
    parse_measures,
    split_label,
    truncate_measure,
)
from satscope.operators.stats import most_frequent_value
from satscope.plans import sqltext as S
from satscope.sources.schemas import CELL, KEY, LABEL, USAGE_MEASURES
from satscope.sources.tables import read_table


def _consumption(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "subs_bs_consumption")


def usage_fill_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing usage text replaced by '0'; a listed column the table lacks is skipped."""
    return fill_constant(_consumption(spark, data_dir), USAGE_MEASURES + ["SUM_SMS"], "0")


def usage_parse_decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage measures parsed from locale text, missing as 0."""
    return parse_measures(_consumption(spark, data_dir), USAGE_MEASURES, fill=0.0)


def voice_minutes_whole(spark: SparkSession, data_dir: str) -> DataFrame:
    """Voice durations filled with 0 and truncated toward zero to whole minutes."""
    return truncate_measure(read_table(spark, data_dir, "subs_bs_voice_session"), "VOICE_DUR_MIN")


def revenue_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot revenue as a z-score over the whole table."""
    snaps = read_table(spark, data_dir, "subs_features")
    parsed = snaps.select(KEY, "SNAP_DATE", measure_or_zero("REVENUE").alias("REVENUE"))
    return fit_standardize(parsed, ["REVENUE"]).apply(parsed).select(KEY, "SNAP_DATE", "REVENUE_z")


def usage_fill_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usage measures parsed, nulls filled with each column's exact median."""
    parsed = parse_measures(_consumption(spark, data_dir), USAGE_MEASURES)
    return fit_median_fill(parsed, USAGE_MEASURES, exact=True).apply(parsed)


def usage_fill_approx_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`usage_fill_median` with one-pass approximate medians (rank error 0.1%)."""
    parsed = parse_measures(_consumption(spark, data_dir), USAGE_MEASURES)
    return fit_median_fill(parsed, USAGE_MEASURES, exact=False, accuracy=1_000).apply(parsed)


def contact_date_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing contact dates replaced by the most frequent contact date text.

    Text is counted exactly as written ('01.05' and '1.5' differ); the
    smallest text wins ties.
    """
    survey = read_table(spark, data_dir, "subs_csi_train")
    value = most_frequent_value(survey, "CONTACT_DATE")
    return survey.withColumn("CONTACT_DATE", F.coalesce(F.col("CONTACT_DATE"), F.lit(value)))


def usage_month_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consumption with MON reduced to its month number."""
    return month_key(_consumption(spark, data_dir), "MON")


def snapshot_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """ARPU group and COM_CAT_2 encoded as positions in their sorted text values."""
    snaps = read_table(spark, data_dir, "subs_features")
    encoding = fit_label_encoding(snaps, ["ARPU_GROUP", "COM_CAT_2"])
    return encoding.apply(snaps).select(KEY, "SNAP_DATE", "ARPU_GROUP", "COM_CAT_2")


def labelled_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey rows with a label, the label as an integer, features aligned."""
    survey = read_table(spark, data_dir, "subs_csi_train")
    return split_label(survey, LABEL).select(KEY, "CONTACT_DATE", LABEL)


def usage_data_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data speed per usage row: volume over data minutes, 0 without minutes."""
    df = _consumption(spark, data_dir)
    return df.select(
        KEY, CELL, "MON", safe_ratio(measure_or_zero("SUM_DATA_MB"), measure_or_zero("SUM_DATA_MIN")).alias("DATA_SPEED")
    )


def snapshot_total_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interconnect, value-added, channel-rent and roaming charges added per snapshot."""
    df = read_table(spark, data_dir, "subs_features")
    costs = sum((measure_or_zero(c) for c in ["ITC", "VAS", "RENT_CHANNEL", "ROAM"]), F.lit(0.0))
    return df.select(KEY, "SNAP_DATE", costs.alias("COSTS"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

USAGE_FILL_CONSTANT_SQL = (
    f"SELECT {KEY}, {CELL}, MON, " + S.cols(USAGE_MEASURES, fmt="coalesce({c}, '0') AS {c}") + " FROM subs_bs_consumption"
)

USAGE_PARSE_DECIMAL_COMMA_SQL = (
    f"SELECT {KEY}, {CELL}, MON, " + S.cols(USAGE_MEASURES, fmt=S.measure0("{c}") + " AS {c}")
    + " FROM subs_bs_consumption"
)

VOICE_MINUTES_WHOLE_SQL = (
    f"SELECT {KEY}, {CELL}, START_TIME, CAST(trunc({S.measure0('VOICE_DUR_MIN')}) AS BIGINT) AS VOICE_DUR_MIN "
    "FROM subs_bs_voice_session"
)

REVENUE_STANDARDIZED_SQL = (
    f"WITH p AS (SELECT {KEY}, SNAP_DATE, {S.measure0('REVENUE')} AS REVENUE FROM subs_features), "
    "s AS (SELECT avg(REVENUE) AS m, stddev_samp(REVENUE) AS sd FROM p) "
    f"SELECT {KEY}, SNAP_DATE, CASE WHEN sd > 0 THEN (REVENUE - m) / sd END AS REVENUE_z FROM p, s"
)

USAGE_FILL_MEDIAN_SQL = (
    f"WITH p AS (SELECT {KEY}, {CELL}, MON, " + S.cols(USAGE_MEASURES, fmt=S.measure("{c}") + " AS {c}")
    + " FROM subs_bs_consumption), m AS (SELECT " + S.cols(USAGE_MEASURES, fmt="median({c}) AS m_{c}")
    + f" FROM p) SELECT {KEY}, {CELL}, MON, " + S.cols(USAGE_MEASURES, fmt="coalesce({c}, m_{c}) AS {c}")
    + " FROM p, m"
)

CONTACT_DATE_FILLED_SQL = (
    f"SELECT {KEY}, {LABEL}, coalesce(CONTACT_DATE, (SELECT CONTACT_DATE FROM subs_csi_train "
    "WHERE CONTACT_DATE IS NOT NULL GROUP BY CONTACT_DATE ORDER BY count(*) DESC, CONTACT_DATE ASC LIMIT 1)) "
    "AS CONTACT_DATE FROM subs_csi_train"
)

USAGE_MONTH_KEY_SQL = (
    f"SELECT {KEY}, {CELL}, {S.month('MON')} AS MON, " + S.cols(USAGE_MEASURES) + " FROM subs_bs_consumption"
)


SNAPSHOT_CATEGORY_CODES_SQL = (
    f"WITH med AS (SELECT median(ARPU_GROUP) AS ma, median(COM_CAT_2) AS mc FROM subs_features), "
    "f AS (SELECT s.*, CAST(CAST(coalesce(ARPU_GROUP, ma) AS DOUBLE) AS VARCHAR) AS ta, "
    "CAST(CAST(coalesce(COM_CAT_2, mc) AS DOUBLE) AS VARCHAR) AS tc FROM subs_features s, med), "
    "da AS (SELECT ta, CAST(row_number() OVER (ORDER BY ta) - 1 AS INTEGER) AS ca FROM (SELECT DISTINCT ta FROM f)), "
    "dc AS (SELECT tc, CAST(row_number() OVER (ORDER BY tc) - 1 AS INTEGER) AS cc FROM (SELECT DISTINCT tc FROM f)) "
    f"SELECT f.{KEY}, f.SNAP_DATE, da.ca AS ARPU_GROUP, dc.cc AS COM_CAT_2 FROM f "
    "JOIN da ON f.ta = da.ta JOIN dc ON f.tc = dc.tc"
)

LABELLED_SURVEY_SQL = f"SELECT {KEY}, CONTACT_DATE, CAST({LABEL} AS INTEGER) AS {LABEL} FROM subs_csi_train WHERE {LABEL} IS NOT NULL"

USAGE_DATA_SPEED_SQL = (
    f"SELECT {KEY}, {CELL}, MON, CASE WHEN {S.measure0('SUM_DATA_MIN')} = 0 THEN 0.0 "
    f"ELSE {S.measure0('SUM_DATA_MB')} / {S.measure0('SUM_DATA_MIN')} END AS DATA_SPEED FROM subs_bs_consumption"
)

SNAPSHOT_TOTAL_COSTS_SQL = (
    f"SELECT {KEY}, SNAP_DATE, "
    + " + ".join(S.measure0(c) for c in ["ITC", "VAS", "RENT_CHANNEL", "ROAM"])
    + " AS COSTS FROM subs_features"
)
