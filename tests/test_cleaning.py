"""Cleaning steps on small hand-built tables with nulls, junk and repeats."""

from __future__ import annotations

import statistics

import pytest
from pyspark.sql import functions as F

from satscope.operators import cleaning
from satscope.operators.stats import exact_medians, most_frequent_value


def test_fill_constant_skips_absent_columns(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, 3.5, None)], "id int, a double, b string")
    out = cleaning.fill_constant(df, ["a", "missing"], 0)
    assert out.columns == df.columns
    assert [r["a"] for r in out.orderBy("id").collect()] == [0.0, 3.5]
    assert [r["b"] for r in out.orderBy("id").collect()] == ["x", None]


def test_truncate_measure_goes_toward_zero(spark):
    df = spark.createDataFrame([("-1,7",), ("2,9",), (None,), ("junk",)], "v string")
    got = [r["v"] for r in cleaning.truncate_measure(df, "v").collect()]
    assert got == [-1, 2, 0, 0]


def test_date_parts_replaces_column(spark):
    df = spark.createDataFrame([("01.10",), ("bad",)], "D string")
    out = cleaning.date_parts(df, "D")
    assert out.columns == ["D_month", "D_day"]
    assert [tuple(r) for r in out.collect()] == [(10, 1), (None, None)]


def test_date_fill_uses_most_frequent_valid_text(spark):
    # Ties go to the smaller text; unparseable text is never the fill.
    df = spark.createDataFrame(
        [("02.01",), ("01.01",), ("01.01",), ("02.01",), ("xx",), ("xx",), ("xx",), (None,)], "D string"
    )
    fill = cleaning.fit_date_fill(df, "D")
    assert fill.value == "01.01"
    got = sorted(r["D"] for r in fill.apply(df).collect())
    assert got == ["01.01"] * 6 + ["02.01"] * 2


@pytest.mark.parametrize(
    "values",
    [
        [1.0, 2.0, 3.0, 4.0],
        [5.0, None, 1.0, 1.0, 9.0],
        [None, None],
        [-2.5],
        [3.0, 3.0, 3.0, 1.0, 100.0, 7.0],
    ],
)
def test_exact_medians_match_statistics(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = exact_medians(df, ["x"])["x"]
    present = [v for v in values if v is not None]
    if present:
        assert got == pytest.approx(statistics.median(present))
    else:
        assert got is None


def test_exact_medians_many_values(spark):
    # Enough distinct values to need several narrowing passes.
    rows = [(float((i * 7919) % 100_003),) for i in range(20_000)]
    df = spark.createDataFrame(rows, "x double").repartition(7)
    assert exact_medians(df, ["x"], max_candidates=500, accuracy=50)["x"] == pytest.approx(
        statistics.median(r[0] for r in rows)
    )


def test_median_fill(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, 5.0), (4, 2.0)], "id int, x double")
    out = cleaning.fit_median_fill(df, ["x"]).apply(df)
    assert [r["x"] for r in out.orderBy("id").collect()] == [1.0, 2.0, 5.0, 2.0]


def test_most_frequent_value_smallest_on_ties(spark):
    df = spark.createDataFrame([(3,), (1,), (3,), (1,), (2,), (None,), (None,), (None,)], "v int")
    assert most_frequent_value(df, "v") == 1


def test_most_frequent_value_behind_many_others_that_do_not_match(spark):
    df = spark.range(3000).selectExpr("explode(array(id, id)) AS v").union(spark.range(5000, 5002))
    assert most_frequent_value(df, "v", F.col("v") >= 5000) == 5000
    assert most_frequent_value(df, "v", F.col("v") < 0) is None


def test_label_encoding_sorted_text_positions(spark, tmp_path):
    # Text order is "10.0" < "2.0" < "3.0"; the null takes the median of 10, 2, 3, 3, which is 3.
    df = spark.createDataFrame([(1, 10), (2, 2), (3, 3), (4, None), (5, 3)], "id int, c int")
    enc = cleaning.fit_label_encoding(df, ["c"])
    assert {r["text"]: r["code"] for r in enc.codes.collect()} == {"10.0": 0, "2.0": 1, "3.0": 2}
    out = enc.apply(df)
    assert [r["c"] for r in out.orderBy("id").collect()] == [0, 1, 2, 2, 2]
    unseen = spark.createDataFrame([(6, 7)], "id int, c int")
    assert enc.apply(unseen).first()["c"] == 3
    enc.save(f"{tmp_path}/codes")
    again = cleaning.LabelEncoding.load(spark, f"{tmp_path}/codes")
    assert [r["c"] for r in again.apply(df).orderBy("id").collect()] == [0, 1, 2, 2, 2]


def test_label_encoding_of_very_many_texts(spark):
    df = spark.range(200_000).select("id", F.when(F.col("id") > 0, F.col("id") * 0.5).alias("c"))
    out = cleaning.fit_label_encoding(df, ["c"]).apply(df)
    # The null takes the median of 0.5 to 99999.5, which is a value of its own row.
    assert out.agg(F.count("c"), F.count_distinct("c"), F.max("c"), F.min("c")).first()[:] == (200_000, 199_999, 199_998, 0)


def test_drop_constant_columns_counts_null_as_value(spark):
    df = spark.createDataFrame(
        [(1, 5, None, None, "a"), (2, 5, 1, None, "a"), (3, 5, 1, None, "a")],
        "id int, const int, half int, allnull int, s string",
    )
    assert cleaning.drop_constant_columns(df).columns == ["id", "half"]
    report = {r["column"]: r["n_distinct"] for r in cleaning.distinct_count_report(df).collect()}
    assert report == {"id": 3, "const": 1, "half": 2, "allnull": 1, "s": 1}


def test_drop_incomplete_columns_keeps_label(spark):
    df = spark.createDataFrame([(1, None, 2, None), (2, 1, 3, 1)], "id int, a int, b int, CSI int")
    assert cleaning.drop_incomplete_columns(df).columns == ["id", "b", "CSI"]


def test_split_label(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, 0.0)], "id int, CSI double")
    out = cleaning.split_label(df)
    assert [tuple(r) for r in out.orderBy("id").collect()] == [(1, 1), (3, 0)]
    assert dict(out.dtypes)["CSI"] == "int"


def test_standardize_uses_sample_sd(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (None,)], "x double")
    fitted = cleaning.fit_standardize(df, ["x"])
    got = [r["x_z"] for r in fitted.apply(df).orderBy("x").collect()]
    assert got[0] is None
    assert got[1:] == pytest.approx([-1.0, 0.0, 1.0])


def test_select_numeric_columns(spark):
    df = spark.createDataFrame([(1, 2, "a", 3.0, 4)], "SK_ID int, SK_ID_OLD int, s string, x double, n int")
    assert cleaning.select_numeric_columns(df, "SK_ID", drop=["n"]).columns == ["SK_ID", "x"]


def test_category_text_has_no_exponent(spark):
    values = {2.0: "2.0", 6.5: "6.5", 1e7: "10000000.0", 12345678.5: "12345678.5", -1e9: "-1000000000.0", 0.0001: "0.0001"}
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "c double")
    got = {r["c"]: r["t"] for r in df.select("c", cleaning.category_text(df["c"]).alias("t")).collect()}
    assert got == values | {None: None}
