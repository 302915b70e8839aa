"""Holdout split, fold assignment and minority upsampling: sizes and repeatability."""

from __future__ import annotations

import math

import pytest
from satscope.operators.stats import consecutive_index
from pyspark.sql import functions as F


def test_consecutive_index_is_dense(spark):
    df = spark.range(1000).select(((F.col("id") * 7919) % 1000).alias("v")).repartition(6)
    got = sorted((r["v"], r["row_index"]) for r in consecutive_index(df, [F.col("v")]).collect())
    assert [i for _, i in got] == list(range(1, 1001))


def test_consecutive_index_is_exact_on_wide_rows_over_many_ranges(spark):
    df = spark.range(400_000).select(
        (F.hash("id").cast("long") * 1_000_003 + F.col("id")).alias("v"), "id", F.sha2(F.col("id").cast("string"), 256).alias("extra")
    )
    got = consecutive_index(df, [F.col("v")])
    row = got.agg(
        F.count_distinct("row_index").alias("n"), F.min("row_index").alias("lo"), F.max("row_index").alias("hi")
    ).first()
    assert tuple(row) == (400_000, 1, 400_000)
