"""Jobs that show, before a run, what is wrong with the raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satscope.functions.parsing import measure_or_zero, with_month_day
from satscope.operators.intake import (
    Readable,
    UnreadableValues,
    count_values,
    one_of,
    readable_date,
    readable_measure,
    repeated_records,
    set_aside,
)
from satscope.plans import sqltext as S
from satscope.session import saved
from satscope.sources.schemas import CELL, KEY, KPI_MEASURES, LABEL, SCHEMAS, SNAPSHOT_MEASURES, USAGE_MEASURES
from satscope.sources.tables import STUDY_TABLES, read_table

DATE_COLUMNS = {
    "subs_csi_train": ("CONTACT_DATE", "day_month"),
    "subs_csi_test": ("CONTACT_DATE", "day_month"),
    "subs_features": ("SNAP_DATE", "day_month_year"),
    "subs_bs_consumption": ("MON", "day_month"),
    "subs_bs_voice_session": ("START_TIME", "day_month_time"),
    "subs_bs_data_session": ("START_TIME", "day_month_time"),
    "bs_avg_kpi": ("T_DATE", "day_month"),
}
MEASURES = {
    "subs_features": SNAPSHOT_MEASURES,
    "subs_bs_consumption": USAGE_MEASURES,
    "subs_bs_voice_session": ["VOICE_DUR_MIN"],
    "subs_bs_data_session": ["DATA_VOL_MB"],
    "bs_avg_kpi": KPI_MEASURES,
}

#: What identifies a record, beside its date.
RECORD_KEYS = {
    "subs_features": [KEY], "subs_bs_consumption": [KEY, CELL], "subs_bs_voice_session": [KEY, CELL],
    "subs_bs_data_session": [KEY, CELL], "bs_avg_kpi": [CELL],
}
#: Table, name for its number of rows, and names for the totals of its measures.
USAGE_TOTALS = (
    ("subs_bs_consumption", "n_reported", {"minutes_reported": "SUM_MINUTES", "mb_reported": "SUM_DATA_MB"}),
    ("subs_bs_voice_session", "n_voice", {"minutes_recorded": "VOICE_DUR_MIN"}),
    ("subs_bs_data_session", "n_data", {"mb_recorded": "DATA_VOL_MB"}),
)
USAGE_COLUMNS = [c for _, counted, totals in USAGE_TOTALS for c in (counted, *totals)]


def table_checks(name: str) -> dict[str, Readable]:
    """What the values of a raw table must look like, column by column."""
    date, kind = DATE_COLUMNS[name]
    label = {LABEL: one_of(0, 1)} if name == "subs_csi_train" else {}
    return label | {date: readable_date(kind)} | {c: readable_measure for c in MEASURES.get(name, ())}


def unreadable_values(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Every value that the ingest can't read, with the number of rows that hold it.

    The rows themselves are saved apart, a table for each raw table, with their
    bad values listed.  With ``strict``, any such value is an error.
    """
    found = []
    for name in STUDY_TABLES:
        _, bad = set_aside(read_table(spark, data_dir, name), table_checks(name))
        found.append(count_values(saved(bad, f"unreadable-{name}")).select(F.lit(name).alias("table_name"), "*"))
    values = reduce(DataFrame.unionByName, found)
    if strict and (worst := values.orderBy(F.desc("n_rows")).first()):
        raise UnreadableValues(f"{worst['table_name']}.{worst['column_name']} has {worst['n_rows']} rows with {worst['value']!r}")
    return values


def repeated_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that were delivered more than once and would count twice in every total."""
    found = []
    for name in RECORD_KEYS:
        records = repeated_records(read_table(spark, data_dir, name), RECORD_KEYS[name], *DATE_COLUMNS[name])
        key = lambda c, name=name: (F.col(c) if c in RECORD_KEYS[name] else F.lit(None)).cast("long").alias(c)
        found.append(records.select(F.lit(name).alias("table_name"), key(KEY), key(CELL), "year", "month", "day", "time", "n_rows", "n_versions"))
    return reduce(DataFrame.unionByName, found)


def usage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reported monthly usage beside the totals of session records, by subscriber, cell and month.

    Rows without a cell or a readable month form groups of their own, so every
    column adds up to its table's total.
    """
    parts = []
    for name, counted, totals in USAGE_TOTALS:
        date, kind = DATE_COLUMNS[name]
        dated = with_month_day(read_table(spark, data_dir, name), date, kind, "month", "_day")
        own = {counted: F.lit(1).cast("long")} | {out: measure_or_zero(c) for out, c in totals.items()}
        parts.append(dated.select(KEY, CELL, "month", *[own.get(c, F.lit(0)).cast("long" if c.startswith("n_") else "double").alias(c) for c in USAGE_COLUMNS]))
    return reduce(DataFrame.unionByName, parts).groupBy(KEY, CELL, "month").agg(*[F.sum(c).alias(c) for c in USAGE_COLUMNS])


def _readable_sql(name: str, column: str) -> str:
    if column == LABEL:
        return f"{column} IN (0, 1)"
    date, kind = DATE_COLUMNS[name]
    if column != date:
        return f"{S.measure(column)} IS NOT NULL"
    leap = f" AND NOT (regexp_matches({column}, '^\\s*29[.]0?2[.]') AND CAST(right(trim({column}), 2) AS INT) % 4 <> 0)"
    return S.valid_date(column, kind) + (leap if kind == "day_month_year" else "")


UNREADABLE_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS n_rows FROM {name} "
    f"WHERE {c} IS NOT NULL AND NOT ({_readable_sql(name, c)}) GROUP BY {c}"
    for name in STUDY_TABLES
    for c in table_checks(name)
)


def _repeated_sql(name: str) -> str:
    keys, (date, kind) = RECORD_KEYS[name], DATE_COLUMNS[name]
    number = lambda i: f"CAST(regexp_extract_all({date}, '[0-9]+')[{i}] AS INT)"
    year = f"2000 + {number(3)}" if kind == "day_month_year" else "CAST(NULL AS INT)"
    time = f"printf('%02d:%02d:%02d', {number(3)}, {number(4)}, {number(5)})" if kind == "day_month_time" else "CAST(NULL AS VARCHAR)"
    key = lambda c: c if c in keys else f"CAST(NULL AS BIGINT) AS {c}"
    present = " AND ".join(f"{c} IS NOT NULL" for c in keys)
    content = ", ".join(f"{c} := {c}" for c in SCHEMAS[name].names if c not in (*keys, date))
    return (
        f"SELECT '{name}' AS table_name, {key(KEY)}, {key(CELL)}, {year} AS year, {number(2)} AS month, {number(1)} AS day, {time} AS time, "
        f"count(*) AS n_rows, count(DISTINCT struct_pack({content})) AS n_versions FROM {name} "
        f"WHERE {present} AND {_readable_sql(name, date)} GROUP BY {', '.join(keys)}, 4, 5, 6, 7 HAVING count(*) > 1"
    )


REPEATED_RECORDS_SQL = " UNION ALL ".join(_repeated_sql(name) for name in RECORD_KEYS)

USAGE_RECONCILIATION_SQL = (
    f"SELECT {KEY}, {CELL}, month, " + ", ".join(f"CAST(coalesce(sum({c}), 0) AS {'BIGINT' if c.startswith('n_') else 'DOUBLE'}) AS {c}" for c in USAGE_COLUMNS)
    + " FROM (" + " UNION ALL BY NAME ".join(
        f"SELECT {KEY}, {CELL}, {S.month(*DATE_COLUMNS[name])} AS month, 1 AS {counted}, "
        + ", ".join(f"{S.measure0(c)} AS {out}" for out, c in totals.items()) + f" FROM {name}"
        for name, counted, totals in USAGE_TOTALS)
    + f") GROUP BY {KEY}, {CELL}, month"
)
