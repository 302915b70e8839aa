"""Values that can't be read are counted exactly, and their rows set aside.

All values are made up for these tests.
"""

from __future__ import annotations

import pytest

from satscope.operators.intake import UnreadableValues, count_values, one_of, readable_date, readable_measure, set_aside
from satscope.plans import intake_jobs

CHECKS = {"CSI": one_of(0, 1), "SNAP_DATE": readable_date("day_month_year"), "REVENUE": readable_measure}
FINE = [(0, "29.02.20", "1,5"), (1, "1.3.21", " -,5\t"), (None, None, None), (1, "\n01.03.20 ", "5.E-3"), (1, "31.12.99", "+7,")]
BAD = [
    (2, "01.03.20", "1"), (0, "29.02.21", "1"), (0, "29.2.21", "1"), (0, "31.04.20", "1"), (0, "01.03.2020", "1"), (0, "", "1"), (0, "01.03", "1"),
    (0, "01.03.20", ""), (0, "01.03.20", " "), (0, "01.03.20", "1,2,3"), (0, "01.03.20", ","), (0, "01.03.20", "1E1,5"), (0, "01.03.20", "١"),
    (3, "x", "n/a"), (3, "x", "n/a "),
]


@pytest.fixture(scope="module")
def split(spark):
    return set_aside(spark.createDataFrame(FINE + BAD, "CSI int, SNAP_DATE string, REVENUE string"), CHECKS)


def test_readable_rows_go_on_unchanged(split):
    assert sorted(map(tuple, split[0].collect()), key=str) == sorted(FINE, key=str)


def test_every_bad_value_is_counted_byte_for_byte(split):
    got = {(r["column_name"], r["value"]): r["n_rows"] for r in count_values(split[1]).collect()}
    dates = {("SNAP_DATE", d): 1 for _, d, _ in BAD[1:7]} | {("SNAP_DATE", "x"): 2}
    texts = {("REVENUE", t): 1 for _, _, t in BAD[7:]}
    assert got == dates | texts | {("CSI", "2"): 1, ("CSI", "3"): 2}


def test_strict_mode_stops(spark, small_dir):
    assert intake_jobs.unreadable_values(spark, small_dir).count() > 0
    with pytest.raises(UnreadableValues):
        intake_jobs.unreadable_values(spark, small_dir, strict=True)
