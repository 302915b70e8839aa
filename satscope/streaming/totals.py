"""Running totals maintained by Structured Streaming as records arrive.

Session records and daily cell reports are read as a file stream.  Every
micro-batch sums its own records per key and writes the sums as a committed
table named by the batch id.  A replayed batch after a restart writes a new
version of the same table, so each record counts exactly once.  The running
totals are the sums of all batches; they are written as a table of their own
whenever the stream has consumed its input.  No state has to be loaded, so a
batch costs no more after years of records than on the first day.

Start times and report dates carry no year, so no record is ever too late
and no watermark drops anything.  Records without a readable date are kept
apart until the totals are written, so they always take the fill that is
current then.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from satscope.operators.cleaning import DateFill
from satscope.operators.kpi import daily_kpi_scores
from satscope.operators.rollups import SESSION_KEYS, session_days
from satscope.session import shared_root
from satscope.sources.checkpoint import _fs, latest_version, load_table, qualified_path, save_table
from satscope.sources.schemas import CELL, KPI_SCORE_COLUMNS, SCHEMAS

#: A micro-batch reads files of up to so many bytes, and at least one file.
BATCH_BYTES = 4 << 30


def stream_dir(spark: SparkSession, name: str, source: str) -> str:
    """A folder for one stream over one source, stable across restarts."""
    digest = hashlib.sha1(qualified_path(spark, source).encode("utf-8")).hexdigest()[:16]
    return f"{shared_root(spark)}/satscope/streams/{name}/{digest}"


def _sums(rows: DataFrame, keys: Sequence[str], values: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(v).alias(v) for v in values])


def _batch_writer(keys: Sequence[str], values: Sequence[str], out_dir: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        save_table(_sums(batch, keys, values), f"{out_dir}/batch-{batch_id:012d}")

    return write


def run_sum_stream(source: DataFrame, keys: Sequence[str], values: Sequence[str], work_dir: str) -> None:
    """Sum ``values`` per ``keys`` batch by batch until all available input is consumed."""
    query = (
        source.writeStream.foreachBatch(_batch_writer(keys, values, f"{work_dir}/batches"))
        .option("checkpointLocation", f"{work_dir}/progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def batch_sums(spark: SparkSession, work_dir: str, empty: DataFrame) -> DataFrame:
    """The sums of all committed batches, one row per batch and key; ``empty`` if there are none."""
    out_dir = f"{work_dir}/batches"
    fs, hpath = _fs(spark, out_dir)
    batches = sorted(st.getPath().getName() for st in fs.listStatus(hpath)) if fs.exists(hpath) else []
    paths = []
    for name in batches:
        marker = latest_version(spark, f"{out_dir}/{name}") if name.startswith("batch-") else None
        if marker is not None:
            paths.append(f"{out_dir}/{name}/{marker['version']}")
    return spark.read.schema(empty.schema).parquet(*paths) if paths else empty


def current_totals(sums: DataFrame, keys: Sequence[str], values: Sequence[str], fill: DateFill) -> DataFrame:
    """The total of every key over all batches, undated records counted under the fill's date."""
    parts = dict(zip((f"{fill.column}_month", f"{fill.column}_day"), fill.parts(sums.sparkSession), strict=True))
    dated = sums.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast("int")) for c, v in parts.items() if c in keys})
    return _sums(dated, keys, values)


def file_stream(spark: SparkSession, path: str, table: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The table's files as a stream, oldest first, up to ``batch_bytes`` at a time.

    ``path`` is the table's folder, or a single file, which is then streamed
    from its folder with a file-name filter.
    """
    reader = (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxBytesPerTrigger", batch_bytes)
        .option("latestFirst", "false")
    )
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return reader.option("pathGlobFilter", hpath.getName()).parquet(hpath.getParent().toString())
    return reader.parquet(path)


def _maintained(
    records: DataFrame, keys: Sequence[str], values: Sequence[str], fill: DateFill, work_dir: str, where: str = "true"
) -> DataFrame:
    spark = records.sparkSession
    run_sum_stream(records, keys, values, work_dir)
    empty = spark.createDataFrame([], records.select(*keys, *values).schema)
    totals = current_totals(batch_sums(spark, work_dir, empty), keys, values, fill)
    save_table(totals.where(where), f"{work_dir}/current")
    return load_table(spark, f"{work_dir}/current")


def session_daily_stream(
    spark: SparkSession, path: str, table: str, measure: str, time_fill: DateFill, work_dir: str
) -> DataFrame:
    """Daily totals of ``measure`` per subscriber, cell, month and day, kept when above 0."""
    days = session_days(file_stream(spark, path, table), measure, time_fill.unfilled())
    return _maintained(days, SESSION_KEYS, [measure], time_fill, work_dir, f"{measure} > 0")


def kpi_monthly_stream(spark: SparkSession, path: str, date_fill: DateFill, work_dir: str) -> DataFrame:
    """The monthly cell KPI table maintained from a stream of daily reports."""
    daily = daily_kpi_scores(file_stream(spark, path, "bs_avg_kpi"), date_fill.unfilled()).drop("T_DATE_day")
    return _maintained(daily, [CELL, "T_DATE_month"], KPI_SCORE_COLUMNS, date_fill, work_dir)
