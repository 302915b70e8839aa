"""Jobs that save their result find or replace it when they run again."""

from __future__ import annotations

from satscope.plans import cell_jobs, scoring_jobs


def files_of(df):
    return sorted(df.inputFiles())


def test_monthly_kpi_table_is_reloaded_not_rebuilt(spark, small_dir):
    first = cell_jobs.reloaded_cell_kpi_monthly(spark, small_dir)
    assert files_of(cell_jobs.reloaded_cell_kpi_monthly(spark.newSession(), small_dir)) == files_of(first)


def test_a_new_export_replaces_the_last(spark, small_dir):
    first = scoring_jobs.exported_test_predictions(spark, small_dir)
    second = scoring_jobs.exported_test_predictions(spark, small_dir)
    table = lambda df: {f.rsplit("/", 2)[0] for f in df.inputFiles()}
    assert table(first) == table(second) and not set(files_of(first)) & set(files_of(second))
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
