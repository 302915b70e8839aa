"""What surveyed subscribers met on the network: before they were asked, and cell by cell."""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from satscope.functions.parsing import LEAP_YEAR_MONTH_DAYS, with_month_day
from satscope.operators.kpi import failure_score_columns, parsed_measures
from satscope.sources.schemas import CELL, KEY, LABEL

FAILURES = ["DROP_RATE_2G_sum", "BLOCKING_RATE_3G_sum", "BLOCKING_RATE_LTE_sum"]
SESSION_TOTALS = ["VOICE_DUR_MIN", "DATA_VOL_MB"]
DAYS = sum(LEAP_YEAR_MONTH_DAYS)


def year_day(month: Column, day: Column) -> Column:
    """Days without a year numbered from 1 to 366, as in a leap year."""
    before = [0, *accumulate(LEAP_YEAR_MONTH_DAYS[:-1])]
    return F.get(F.array(*[F.lit(n) for n in before]), month - 1) + day


def failure_totals(daily_kpi: DataFrame, *keys: str) -> DataFrame:
    """Number of reports and total failure rates per ``keys``, which can be the cell and ``report_day``."""
    dated = with_month_day(daily_kpi, "T_DATE", "day_month", "_month", "_day")
    rows = parsed_measures(dated, keep=(CELL, "_month", "_day")).select(
        CELL, year_day(F.col("_month"), F.col("_day")).alias("report_day"), *[e.alias(n) for n, e in failure_score_columns().items()]
    )
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_reports"), *[F.sum(c).alias(c) for c in FAILURES])


def usage_before(contacts: DataFrame, voice_daily: DataFrame, data_daily: DataFrame, daily_kpi: DataFrame, days: int = 30) -> DataFrame:
    """Each contact with usage and cell failure rates of the ``days`` before it, the contact day left out.

    ``contacts`` has a subscriber key and ``contact_day``, a number from
    :func:`year_day`; its rows and other columns are kept.  Days count back over
    the turn of the year.  Usage is joined on the subscriber, and reports are
    summed per cell and day before they are joined, so neither join multiplies
    rows of a busy cell.
    """
    part = lambda df, c: df.select(
        KEY, CELL, year_day(F.col("START_TIME_month"), F.col("START_TIME_day")).alias("day"),
        *[(F.col(c) if c == total else F.lit(0.0)).alias(total) for total in SESSION_TOTALS],
    )
    cell_days = part(voice_daily, SESSION_TOTALS[0]).unionByName(part(data_daily, SESSION_TOTALS[1])).groupBy(KEY, CELL, "day").agg(
        *[F.sum(c).alias(c) for c in SESSION_TOTALS])
    asked = contacts.select(KEY, "contact_day").where("contact_day IS NOT NULL").distinct()
    distance = F.pmod(F.col("contact_day") - F.col("day"), F.lit(DAYS))
    near = asked.join(cell_days, KEY).withColumn("distance", distance).where(F.col("distance").between(1, days))
    reports = failure_totals(daily_kpi, CELL, "report_day").withColumnRenamed(CELL, "report_cell")
    met = near.join(reports, (F.col(CELL) == F.col("report_cell")) & (F.col("day") == F.col("report_day")), "left")
    n = F.coalesce(F.sum("n_reports"), F.lit(0))
    found = met.groupBy(KEY, "contact_day").agg(
        *[F.sum(c).alias(c) for c in SESSION_TOTALS], F.count_distinct("distance").alias("active_days"), F.count_distinct(CELL).alias("n_cells"),
        n.alias("n_reports"), *[F.try_divide(F.sum(c), n).alias(c) for c in FAILURES],
    )
    none = {c: 0.0 for c in SESSION_TOTALS} | {c: 0 for c in ("active_days", "n_cells", "n_reports")}
    return contacts.join(found, [KEY, "contact_day"], "left").fillna(none)


def dissatisfied_users(survey: DataFrame, consumption: DataFrame, daily_kpi: DataFrame) -> DataFrame:
    """One row per cell with labelled users: how many are dissatisfied, how many were to be expected, and its failure rates.

    A cell's users are the labelled subscribers with any usage on it.  Expected
    is their number times the share of dissatisfied ones among all labelled
    subscribers.
    """
    labelled = survey.where(F.col(LABEL).isin(0, 1)).select(KEY, LABEL)
    share = labelled.agg(F.avg(LABEL)).first()[0]
    pairs = consumption.where(F.col(CELL).isNotNull()).select(KEY, CELL).distinct()
    users = pairs.join(labelled, KEY).groupBy(CELL).agg(F.count(F.lit(1)).alias("n_users"), F.sum(LABEL).alias("n_dissatisfied"))
    n = F.coalesce("n_reports", F.lit(0))
    return users.join(failure_totals(daily_kpi, CELL), CELL, "left").select(
        CELL, "n_users", "n_dissatisfied", (F.col("n_users") * F.lit(share).cast("double")).alias("expected"),
        n.alias("n_reports"), *[F.try_divide(c, n).alias(c) for c in FAILURES],
    )
