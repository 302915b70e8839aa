"""Measure and date text parsing on hand-picked values, junk included."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from satscope.functions.parsing import date_month_day, measure_or_zero, parse_measure, with_measures
from satscope.operators.kpi import parsed_measures
from satscope.sources.schemas import SCHEMAS

MEASURES = [
    (",5", 0.5),
    ("-1,5", -1.5),
    ("1,5E-3", 0.0015),
    (" 7 ", 7.0),
    ("12", 12.0),
    ("1,2,3", None),
    ("n/a", None),
    ("#VALUE!", None),
    ("", None),
    (None, None),
    ("+3,", 3.0),
]


@pytest.mark.parametrize("text,want", MEASURES)
def test_parse_measure(spark, text, want):
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(parse_measure("t").alias("v")).first()["v"]
    assert got == pytest.approx(want) if want is not None else got is None


def test_measure_or_zero_fills_junk(spark):
    df = spark.createDataFrame([("abc",), (None,), ("2,25",)], "t string")
    got = [r["v"] for r in df.select(measure_or_zero("t").alias("v")).collect()]
    assert got == [0.0, 0.0, 2.25]


def test_with_measures_reads_each_column_like_parse_measure(spark):
    df = spark.createDataFrame([(i, t, 2.5) for i, (t, _) in enumerate(MEASURES)], "i int, t string, n double")
    got = {r["i"]: r for r in with_measures(df, ["t", "n"]).collect()}
    assert [got[i]["t"] for i in range(len(MEASURES))] == [pytest.approx(want) for _, want in MEASURES]
    assert {r["n"] for r in got.values()} == {2.5}
    filled = with_measures(df, ["t"], fill=0.0)
    assert filled.columns == df.columns and filled.where("t is null").count() == 0


def test_daily_measures_are_parsed_by_compiled_code(spark, tmp_path, capsys):
    """The JVM never compiles a method of over 8,000 bytes."""
    path = str(tmp_path / "kpi")
    spark.createDataFrame([], SCHEMAS["bs_avg_kpi"]).write.parquet(path)
    parsed_measures(spark.read.schema(SCHEMAS["bs_avg_kpi"]).parquet(path)).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:([0-9]+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


DATES = [
    ("01.10", "day_month", (10, 1)),
    ("1.2", "day_month", (2, 1)),
    ("29.02", "day_month", (2, 29)),
    ("31.04", "day_month", (None, None)),
    ("01.13", "day_month", (None, None)),
    ("garbage", "day_month", (None, None)),
    (None, "day_month", (None, None)),
    ("05.11.20", "day_month_year", (11, 5)),
    ("05.11 23:59:59", "day_month_time", (11, 5)),
    ("05.11 24:00:00", "day_month_time", (None, None)),
    ("\t1.2\t3:4:5 ", "day_month_time", (2, 1)),
    (" 1.2.20\n", "day_month_year", (2, 1)),
    (" 31.1 ", "day_month", (1, 31)),
]


@pytest.mark.parametrize("text,kind,want", DATES)
def test_date_month_day(spark, text, kind, want):
    df = spark.createDataFrame([(text,)], "t string")
    month, day = date_month_day(F.col("t"), kind)
    row = df.select(month.alias("m"), day.alias("d")).first()
    assert (row["m"], row["d"]) == want


@pytest.mark.parametrize("text,kind,want", DATES)
def test_with_month_day_agrees_with_column_parser(spark, text, kind, want):
    from satscope.functions.parsing import with_month_day

    df = spark.createDataFrame([(text,)], "t string")
    row = with_month_day(df, "t", kind).first()
    assert (row["t_month"], row["t_day"]) == want


def test_with_month_day_fill_gives_non_null_columns(spark):
    from satscope.functions.parsing import with_month_day

    df = spark.createDataFrame([("03.04",), ("31.02",), (None,), ("x",)], "t string")
    out = with_month_day(df, "t", "day_month", "m", "d", fill=(7, 9))
    assert [(r["m"], r["d"]) for r in out.collect()] == [(4, 3), (7, 9), (7, 9), (7, 9)]
    fields = {f.name: f.nullable for f in out.schema.fields}
    assert fields["m"] is False and fields["d"] is False
