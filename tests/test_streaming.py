"""The streaming totals equal the batch jobs over the same files."""

from __future__ import annotations

import pytest

from satscope.plans import cell_jobs, study_jobs
from satscope.streaming import jobs as stream_jobs


def _rows(df):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


@pytest.mark.parametrize(
    "stream,batch",
    [
        (stream_jobs.voice_daily_totals_stream, study_jobs.voice_session_days),
        (stream_jobs.data_daily_totals_stream, study_jobs.data_session_days),
        (stream_jobs.cell_kpi_monthly_stream, cell_jobs.monthly_cell_kpi_table),
    ],
)
def test_stream_equals_batch(spark, small_dir, stream, batch):
    s = stream(spark, small_dir)
    b = batch(spark, small_dir)
    assert sorted(s.columns) == sorted(b.columns)
    assert _rows(s.select(*b.columns)) == _rows(b)


def test_stream_rerun_counts_each_record_once(spark, small_dir):
    first = _rows(stream_jobs.cell_kpi_monthly_stream(spark, small_dir))
    second = _rows(stream_jobs.cell_kpi_monthly_stream(spark, small_dir))
    assert first == second


def _sessions(spark, folder, rows):
    schema = "SK_ID bigint, CELL_LAC_ID bigint, START_TIME string, DATA_VOL_MB string"
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{folder}/subs_bs_data_session.parquet")


def _totals(spark, folder):
    return sorted(tuple(r) for r in stream_jobs.data_daily_totals_stream(spark, folder).collect())


def test_files_that_wait_are_read_in_one_batch(spark, tmp_path):
    for day in (1, 2, 3):
        _sessions(spark, tmp_path, [(1, 7, f"0{day}.10 10:00:00", "1,5"), (1, 7, "01.10 10:00:00", "1")])
    assert _totals(spark, str(tmp_path)) == [(1, 7, 10, 1, 4.5), (1, 7, 10, 2, 1.5), (1, 7, 10, 3, 1.5)]
    path = stream_jobs.table_path(str(tmp_path), "subs_bs_data_session")
    batches = spark.read.text(f"{stream_jobs.stream_dir(spark, 'data_daily', path)}/batches/*/_commits")
    assert batches.count() == 1


def test_undated_records_follow_the_current_fill(spark, tmp_path):
    _sessions(spark, tmp_path, [(1, 7, "01.10 10:00:00", "1"), (1, 7, None, "2")])
    assert _totals(spark, str(tmp_path)) == [(1, 7, 10, 1, 3.0)]
    _sessions(spark, tmp_path, [(1, 7, "02.10 10:00:00", "4")] * 2)
    assert _totals(spark, str(tmp_path)) == [(1, 7, 10, 1, 1.0), (1, 7, 10, 2, 10.0)]
