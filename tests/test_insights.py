"""Drift, contacts and cells on small made-up rows whose results can be told by hand."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from satscope.operators.drift import distribution_distances, value_counts
from satscope.operators.experience import dissatisfied_users, usage_before, year_day
from satscope.sources.schemas import KPI_MEASURES


def distances(spark, train: list, test: list, features=("x",)) -> dict:
    rows = [(v, True, False) for v in train] + [(v, False, True) for v in test]
    counts = value_counts(spark.createDataFrame(rows, "x double, a boolean, b boolean"), ["x"], ("a", "b"))
    return {r["feature"]: r for r in distribution_distances(counts, list(features)).collect()}


def test_distance_of_overlapping_values(spark):
    got = distances(spark, [1.0, 2.0], [2.0, 3.0])["x"]
    assert (got["distance"], got["mean_a"], got["mean_b"], got["null_a"]) == (0.5, 1.5, 2.5, 0.0)


def test_distance_equals_the_plain_one_either_way_round(spark):
    draw = random.Random(2)
    train, test = [float(draw.randint(0, 30)) for _ in range(400)], [float(draw.randint(5, 40)) for _ in range(150)]
    share = lambda values, x: sum(v <= x for v in values) / len(values)
    want = max(abs(share(train, x) - share(test, x)) for x in range(41))
    assert distances(spark, train, test)["x"]["distance"] == pytest.approx(want)
    assert distances(spark, test, train)["x"]["distance"] == pytest.approx(want)


def test_sides_without_values_have_no_distance(spark):
    got = distances(spark, [1.0, None, float("nan")], [None], ("x", "unseen"))
    assert (got["x"]["count_a"], got["x"]["count_b"], got["x"]["null_b"], got["x"]["distance"]) == (1, 0, 1.0, None)
    assert got["x"]["null_a"] == pytest.approx(2 / 3)
    assert (got["unseen"]["count_a"], got["unseen"]["null_a"], got["unseen"]["distance"]) == (0, None, None)


@pytest.fixture(scope="module")
def reports(spark):
    rates = {c: "1,0" if c == "TBF_DROP_RATE_2G" else None for c in KPI_MEASURES}
    rows = [(7, "31.12", "2"), (7, "31.12", "4"), (7, "1.1", "9"), (7, "junk", "100"), (8, "31.12", None)]
    df = spark.createDataFrame(rows, "CELL_LAC_ID long, T_DATE string, TCH_DROP_RATE_2G string")
    return df.withColumns({c: F.lit(rates[c]).cast("string") for c in KPI_MEASURES if c != "TCH_DROP_RATE_2G"})


@pytest.mark.parametrize("contact,used,counts", [
    ((1, 31), (1, 30), True), ((1, 31), (1, 1), True), ((1, 31), (12, 31), False), ((1, 31), (1, 31), False), ((1, 1), (12, 31), True),
    ((1, 30), (12, 31), True), ((3, 1), (2, 29), True), ((3, 30), (2, 29), True), ((3, 31), (2, 29), False), ((1, 5), (1, 6), False),
])
def test_only_the_thirty_days_before_count(spark, reports, contact, used, counts):
    day = lambda m, d: year_day(F.lit(m), F.lit(d)).alias("contact_day")
    contacts = spark.range(1).select(F.lit(1).cast("long").alias("SK_ID"), day(*contact))
    usage = spark.createDataFrame([(1, 9, *used, 2.5)], "SK_ID long, CELL_LAC_ID long, START_TIME_month int, START_TIME_day int, v double")
    got = usage_before(contacts, usage.withColumnRenamed("v", "VOICE_DUR_MIN"), usage.withColumnRenamed("v", "DATA_VOL_MB").limit(0), reports).first()
    assert (got["VOICE_DUR_MIN"], got["active_days"], got["n_cells"], got["n_reports"]) == ((2.5, 1, 1, 0) if counts else (0.0, 0, 0, 0))


def test_reports_of_each_cell_and_day_count_once(spark, reports):
    contacts = spark.createDataFrame([("a", 1, 1), ("b", 1, 1), ("b", 2, None)], "split string, SK_ID long, contact_day int")
    schema = "SK_ID long, CELL_LAC_ID long, START_TIME_month int, START_TIME_day int"
    voice = spark.createDataFrame([(1, 7, 12, 31, 1.0), (1, 8, 12, 30, 1.0)], f"{schema}, VOICE_DUR_MIN double")
    data = spark.createDataFrame([(1, 7, 12, 31, 5.0)], f"{schema}, DATA_VOL_MB double")
    got = {(r["split"], r["SK_ID"]): r for r in usage_before(contacts, voice, data, reports).collect()}
    for split in "ab":
        r = got[split, 1]
        assert (r["VOICE_DUR_MIN"], r["DATA_VOL_MB"], r["active_days"], r["n_cells"], r["n_reports"]) == (2.0, 5.0, 2, 2, 2)
        assert (r["DROP_RATE_2G_sum"], r["BLOCKING_RATE_3G_sum"]) == (4.0, 0.0)
    assert len(got) == 3 and got["b", 2]["n_reports"] == 0 and got["b", 2]["DROP_RATE_2G_sum"] is None


def test_dissatisfied_users_against_the_expected(spark, reports):
    survey = spark.createDataFrame([(i, int(i < 2)) for i in range(10)] + [(10, None), (11, 3)], "SK_ID long, CSI int")
    usage = spark.createDataFrame([(0, 7), (0, 7), (1, 7), (2, 7), (3, 7), (10, 7), (11, 9), (4, None), (5, 6)], "SK_ID long, CELL_LAC_ID long")
    got = {r["CELL_LAC_ID"]: r for r in dissatisfied_users(survey, usage, reports).collect()}
    assert set(got) == {6, 7} and got[6]["n_reports"] == 0 and got[6]["DROP_RATE_2G_sum"] is None
    assert (got[7]["n_users"], got[7]["n_dissatisfied"], got[7]["expected"], got[7]["n_reports"]) == (4, 2, pytest.approx(0.8), 4)
    assert got[7]["DROP_RATE_2G_sum"] == pytest.approx(1 + (2 + 4 + 9 + 100) / 4)
