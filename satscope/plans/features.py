"""The feature build: from raw tables to aligned train and test feature tables.

``split_rows`` gives one row per surveyed subscriber, snapshot month and cell
used; ``subscriber_features`` rolls those up to one row per subscriber and month
and adds each subscriber's profile; ``aligned_train_test`` encodes categories on
both splits together and keeps the columns complete in both.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from satscope.operators.cleaning import (
    DateFill,
    LabelEncoding,
    MedianFill,
    complete_columns,
    fit_label_encoding,
    present,
)
from satscope.operators.joins import (
    join_cell_kpi,
    join_consumption,
    join_data_sessions,
    join_snapshots,
    join_voice_sessions,
    split_join_type,
    union_align,
)
from satscope.operators.kpi import cell_kpi_monthly
from satscope.operators.rollups import (
    ROW_FEATURE_INPUTS,
    fit_session_time_fill,
    session_daily_rollup,
    subscriber_month_rollup,
    with_numeric_profile,
)
from satscope.session import saved
from satscope.sources.schemas import CATEGORY_COLUMNS, KEY, LABEL, MONTH, PROFILED_MEASURES
from satscope.sources.tables import StudyTables

SESSION_MEASURES = ["VOICE_DUR_MIN", "DATA_VOL_MB"]


@dataclass
class SessionDays:
    """Daily voice and data totals used by the optional session joins."""

    voice: DataFrame
    data: DataFrame


def session_days(tables: StudyTables) -> SessionDays:
    voice = session_daily_rollup(tables.voice_sessions, "VOICE_DUR_MIN", fit_session_time_fill(tables.voice_sessions))
    data = session_daily_rollup(tables.data_sessions, "DATA_VOL_MB", fit_session_time_fill(tables.data_sessions))
    return SessionDays(voice, data)


def split_rows(
    tables: StudyTables, split: str, kpi_monthly: DataFrame, sessions: SessionDays | None = None, prune: bool = False,
    dates: list[DateFill] | None = None,
) -> DataFrame:
    """Subscriber x snapshot month x cell rows of one split, before the roll-up.

    Train joins usage and cell KPIs with inner joins, test with left joins.
    With ``sessions``, rows are expanded to active voice days and matched to
    the day's data volume.  With ``prune``, constant snapshot columns go, except
    keys, the label and what later formulas need.
    """
    how = split_join_type(split)
    rows = join_snapshots(tables.survey(split), tables.snapshots, prune, ROW_FEATURE_INPUTS, dates)
    rows = join_consumption(rows, tables.consumption, how)
    rows = join_cell_kpi(rows, kpi_monthly, how)
    if sessions is not None:
        rows = join_data_sessions(join_voice_sessions(rows, sessions.voice), sessions.data)
    return rows


def subscriber_features(rows: DataFrame, fill: MedianFill | None = None, with_sessions: bool = False) -> DataFrame:
    """One row per subscriber and month: the roll-up of :func:`split_rows` plus the subscriber's profile."""
    extra = ["START_TIME_day"] + SESSION_MEASURES if with_sessions else []
    rollup = subscriber_month_rollup(rows, fill, extra_sums=extra)
    profiled = present(rollup, PROFILED_MEASURES + (SESSION_MEASURES if with_sessions else []))
    return with_numeric_profile(rollup, KEY, profiled)


def feature_table(
    tables: StudyTables, split: str, kpi_monthly: DataFrame, sessions: SessionDays | None = None, prune: bool = False
) -> DataFrame:
    """The saved feature table of one split, so later fits and the final read do not recompute the joins."""
    rows = split_rows(tables, split, kpi_monthly, sessions, prune)
    return saved(subscriber_features(rows, with_sessions=sessions is not None), f"features-{split}")


@dataclass
class AlignedFeatures:
    """Both splits in one frame (tagged by ``split``) and the fitted state."""

    table: DataFrame
    encoding: LabelEncoding
    categorical: list[str]

    def split(self, name: str) -> DataFrame:
        return self.table.where(F.col("split") == name).drop("split")

    def roles(self) -> dict[str, str]:
        """Column roles: key, label, categorical or numeric."""
        out = {}
        for c in self.table.columns:
            if c == "split":
                continue
            if c in (KEY, MONTH):
                out[c] = "key"
            elif c == LABEL:
                out[c] = "label"
            else:
                out[c] = "categorical" if c in self.categorical else "numeric"
        return out


def aligned_train_test(
    tables: StudyTables, kpi_monthly: DataFrame | None = None, sessions: SessionDays | None = None
) -> AlignedFeatures:
    """Feature tables of both splits with one schema.

    Snapshot columns that are constant in either split are left out, except
    keys and formula inputs.  Categories are median-filled and encoded on train
    and test together; then every column with a null in either split is dropped,
    except the label.  The month key is a feature; the subscriber key is not.
    """
    kpi_monthly = kpi_monthly if kpi_monthly is not None else cell_kpi_monthly(tables.daily_kpi)
    train = feature_table(tables, "train", kpi_monthly, sessions, prune=True)
    test = feature_table(tables, "test", kpi_monthly, sessions, prune=True)
    both = union_align(train, test)
    encoding = fit_label_encoding(both, CATEGORY_COLUMNS)
    encoded = encoding.apply(both)
    keep = complete_columns(encoded, label=LABEL)
    table = encoded.select(*keep)
    return AlignedFeatures(table, encoding, present(table, CATEGORY_COLUMNS))
