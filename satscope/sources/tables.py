"""Readers for the study's input tables, always with a declared schema."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satscope.sources.exports import read_export
from satscope.sources.schemas import SCHEMAS

STUDY_TABLES = (
    "subs_csi_train", "subs_csi_test", "subs_features", "subs_bs_consumption",
    "subs_bs_voice_session", "subs_bs_data_session", "bs_avg_kpi",
)


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    ext = {"parquet": "parquet", "csv": "csv"}[fmt]
    return os.path.join(data_dir, f"{name}.{ext}")


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one input table, from Parquet or an export (``csv``), with its declared schema."""
    path = table_path(data_dir, name, fmt)
    if fmt == "parquet":
        return spark.read.schema(SCHEMAS[name]).parquet(path)
    return read_export(spark, path, SCHEMAS[name])


@dataclass(frozen=True)
class StudyTables:
    """The raw inputs of one study, as lazily read DataFrames."""

    survey_train: DataFrame
    survey_test: DataFrame
    snapshots: DataFrame
    consumption: DataFrame
    voice_sessions: DataFrame
    data_sessions: DataFrame
    daily_kpi: DataFrame

    def survey(self, split: str) -> DataFrame:
        """The survey of one split with a uniform (SK_ID, CSI, CONTACT_DATE) layout."""
        if split == "train":
            return self.survey_train
        if split == "test":
            return self.survey_test.select("SK_ID", F.lit(None).cast("int").alias("CSI"), "CONTACT_DATE")
        raise ValueError(f"unknown split {split!r}")


def load_study_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> StudyTables:
    def read(name: str) -> DataFrame:
        return read_table(spark, data_dir, name, fmt)

    return StudyTables(
        survey_train=read("subs_csi_train"),
        survey_test=read("subs_csi_test"),
        snapshots=read("subs_features"),
        consumption=read("subs_bs_consumption"),
        voice_sessions=read("subs_bs_voice_session"),
        data_sessions=read("subs_bs_data_session"),
        daily_kpi=read("bs_avg_kpi"),
    )
