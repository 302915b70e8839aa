"""Exports come back as they were written, whatever their text holds."""

from __future__ import annotations

import random

import pytest

from satscope.sources.exports import export_rows, read_export, row_differences, write_export
from satscope.sources.tables import read_table

TEXTS = {
    "leading zero": "01.10", "separator": "a;b", "quotes": 'say "so"', "one quote": '"', "two quotes": '""', "break": "a\nb",
    "return": "a\r\nb\rc", "only a break": "\n", "spaces": "  x  ", "one space": " ", "tab": "\tx\t", "backslash": 'a\\"b\\',
    "quote and separator": '";"', "comma": "1,5", "comment": "#x", "letters": "ä€😀", "null as text": "null", "long": "x;" * 100_000,
}


@pytest.fixture(scope="module")
def written(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("exports") / "texts")
    rows = [(i, text) for i, text in enumerate(TEXTS.values())] + [(100, None), (101, "")]
    table = spark.createDataFrame(rows, "id long, text string")
    write_export(table, path)
    return {r["id"]: r["text"] for r in read_export(spark, path, table.schema).collect()}


@pytest.mark.parametrize("kind", TEXTS)
def test_text_comes_back_byte_for_byte(written, kind):
    assert written[list(TEXTS).index(kind)] == TEXTS[kind]


def test_null_and_empty_text_come_back_as_null(written):
    assert len(written) == len(TEXTS) + 2 and written[100] is None and written[101] is None


def test_random_texts_come_back(spark, tmp_path):
    draw = random.Random(8)
    rows = [(i, "".join(draw.choices('";,\n\r \\a#\t', k=draw.randint(1, 12)))) for i in range(3000)]
    table = spark.createDataFrame(rows, "id long, text string")
    write_export(table, f"{tmp_path}/t")
    assert row_differences(read_export(spark, f"{tmp_path}/t", table.schema), table).isEmpty()


def test_numbers_have_a_decimal_comma(spark, tmp_path):
    numbers = [1.5, -0.1, 1e300, 1.2345678901234567e-9, 12345678.0, None]
    table = spark.createDataFrame([(i, x) for i, x in enumerate(numbers)], "id long, x double").coalesce(1)
    write_export(table, f"{tmp_path}/t")
    assert '"0";"1,5"' in [r["value"] for r in spark.read.text(f"{tmp_path}/t").collect()]
    assert [r["x"] for r in read_export(spark, f"{tmp_path}/t", table.schema).orderBy("id").collect()] == numbers


def test_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "subs_csi_train.csv").write_text("CSI;EXTRA;SK#ID\n1;x;7\n;y;8\n", encoding="utf-8")
    got = read_table(spark, str(tmp_path), "subs_csi_train", "csv")
    assert [tuple(r) for r in got.collect()] == [(7, 1, None), (8, None, None)]


def test_rows_of_tables_without_cells_or_numbers(spark):
    survey = spark.createDataFrame([(1, "01.10"), (2, "")], "SK_ID long, CONTACT_DATE string")
    assert [tuple(r) for r in export_rows(survey, "s").collect()] == [("s", 1, None, "01.10", []), ("s", 2, None, None, [])]


def test_differences_count_repeated_rows(spark):
    ours = spark.createDataFrame([(1,), (1,), (None,), (3,)], "x int")
    theirs = spark.createDataFrame([(1,), (None,), (4,)], "x int")
    assert sorted(map(tuple, row_differences(ours, theirs).collect())) == [(1, 1), (3, 1), (4, -1)]
