"""Cleaning steps: parsing, filling, encoding and column pruning.

Steps that learn from data come as a ``fit_*`` function returning a small
state object and an ``apply`` method on that state, so the state can be saved
and reused on new data (the test split, a later month).  Fitting runs one or a
few aggregate jobs and brings back only the fitted numbers.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from satscope.functions.parsing import date_month_day, is_parseable_date, parse_measure, with_measures, with_month_day
from satscope.operators.stats import approx_medians, consecutive_index, exact_medians, most_frequent_value
from satscope.session import saved
from satscope.sources.checkpoint import load_table, save_table, table_metadata

#: Up to so many codes of a column are listed in the plan.
LISTED_CODES = 1000


def present(df: DataFrame, columns: Iterable[str]) -> list[str]:
    """The listed columns that ``df`` has, in the listed order."""
    have = set(df.columns)
    return [c for c in columns if c in have]


def fill_constant(df: DataFrame, columns: Sequence[str], value) -> DataFrame:
    """Replace nulls in the listed columns with ``value``; absent columns are skipped.

    Other values, junk and blank text included, are kept as they are.
    """
    types = dict(df.dtypes)
    return df.withColumns(
        {c: F.coalesce(F.col(c), F.lit(value).cast(types[c])) for c in present(df, columns)}
    )


def parse_measures(df: DataFrame, columns: Sequence[str], fill: float | None = None) -> DataFrame:
    """Parse locale measure text to doubles; junk is null, then ``fill`` if given."""
    return with_measures(df, present(df, columns), fill)


def truncate_measure(df: DataFrame, column: str, fill: float = 0.0) -> DataFrame:
    """Parse a measure, fill nulls and truncate toward zero to a whole number.

    A value outside the 64-bit range becomes null rather than failing.
    """
    value = F.coalesce(parse_measure(column), F.lit(float(fill)))
    return df.withColumn(column, value.try_cast("bigint"))


def date_parts(df: DataFrame, column: str, kind: str = "day_month", fill: "DateFill | None" = None) -> DataFrame:
    """Replace date text ``column`` by ``<column>_month`` and ``<column>_day``.

    Does nothing when the column is absent.  With ``fill``, text that does
    not parse takes the parts of the fill value.  See
    :func:`satscope.functions.parsing.date_month_day` for the formats.
    """
    if column not in df.columns:
        return df
    parts = fill.parts(df.sparkSession) if fill is not None else None
    return with_month_day(df, column, kind, fill=parts).drop(column)


def month_key(df: DataFrame, column: str = "MON") -> DataFrame:
    """Reduce day.month text to its month number, in place."""
    out = with_month_day(df, column, "day_month", month_name="_month_key", day_name="_day_key")
    return out.withColumn(column, F.col("_month_key")).drop("_month_key", "_day_key")


@dataclass
class DateFill:
    """Fitted fill value for a date text column: its most frequent parseable text."""

    column: str
    kind: str
    value: str | None

    def apply(self, df: DataFrame) -> DataFrame:
        """Replace missing or unparseable text by the fill value."""
        if self.column not in df.columns or self.value is None:
            return df
        keep = is_parseable_date(self.column, self.kind)
        return df.withColumn(self.column, F.when(keep, F.col(self.column)).otherwise(F.lit(self.value)))

    def unfilled(self) -> "DateFill":
        """The same column and format without a fill value, so that undated rows stay null."""
        return DateFill(self.column, self.kind, None)

    def parts(self, spark) -> tuple[int | None, int | None]:
        """(month, day) of the fill value; (None, None) without one."""
        if self.value is None:
            return (None, None)
        month, day = date_month_day(F.lit(self.value), self.kind)
        row = spark.range(1).select(month.alias("m"), day.alias("d")).first()
        return (row["m"], row["d"])

    def month_day(self, df: DataFrame, month_name: str | None = None, day_name: str | None = None) -> DataFrame:
        """Add month and day of the filled text without rewriting the text first."""
        return with_month_day(df, self.column, self.kind, month_name, day_name, fill=self.parts(df.sparkSession))


def fit_date_fill(df: DataFrame, column: str, kind: str = "day_month", value: str | None = None) -> DateFill:
    """Most frequent parseable text of ``column`` (smallest text on ties).

    Nulls and unparseable text are never counted; they are what gets filled.
    A given ``value`` must itself be parseable.
    """
    if value is not None:
        probe = df.sparkSession.range(1).select(is_parseable_date(F.lit(value), kind).alias("ok")).first()
        if not probe["ok"]:
            raise ValueError(f"fill value {value!r} is not a valid {kind} date")
        return DateFill(column, kind, value)
    if column not in df.columns:
        return DateFill(column, kind, None)
    mode = most_frequent_value(df, column, where=is_parseable_date(column, kind))
    return DateFill(column, kind, mode)


def fit_date_fills(df: DataFrame, kinds: dict[str, str]) -> list[DateFill]:
    """What :func:`fit_date_fill` gives for each column, in one pass for all; ``kinds`` has the columns' formats."""
    texts = F.array(*[
        F.struct(F.lit(c).alias("column"), F.when(is_parseable_date(c, kind), F.col(c)).alias("text")) for c, kind in kinds.items()
    ])
    counted = df.select(F.inline(texts)).where("text IS NOT NULL").groupBy("column", "text").agg(F.count(F.lit(1)).alias("n"))
    best = counted.groupBy("column").agg(F.min_by("text", F.struct(-F.col("n"), "text")).alias("text"))
    modes = {r["column"]: r["text"] for r in best.collect()}
    return [DateFill(c, kind, modes.get(c)) for c, kind in kinds.items()]


@dataclass
class MeanStd:
    """Fitted mean and sample standard deviation of numeric columns."""

    stats: dict[str, tuple[float | None, float | None]]
    suffix: str = "_z"

    def apply(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, (mean, sd) in self.stats.items():
            if mean is None or sd is None or sd == 0:
                out[c + self.suffix] = F.lit(None).cast("double")
            else:
                out[c + self.suffix] = (F.col(c) - F.lit(mean)) / F.lit(sd)
        return df.withColumns(out)


def fit_standardize(df: DataFrame, columns: Sequence[str], suffix: str = "_z") -> MeanStd:
    """Mean and sample standard deviation (divisor n - 1) in one pass."""
    exprs = []
    for i, c in enumerate(columns):
        exprs += [F.avg(c).alias(f"m{i}"), F.stddev_samp(c).alias(f"s{i}")]
    row = df.agg(*exprs).first()
    return MeanStd({c: (row[f"m{i}"], row[f"s{i}"]) for i, c in enumerate(columns)}, suffix)


@dataclass
class MedianFill:
    """Fitted per-column fill values (exact or approximate medians)."""

    values: dict[str, float | None]

    def apply(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {
                c: F.coalesce(F.col(c), F.lit(v).cast(dict(df.dtypes)[c]))
                for c, v in self.values.items()
                if v is not None and c in df.columns
            }
        )

    def to_json(self) -> str:
        return json.dumps(self.values)


def fit_median_fill(
    df: DataFrame,
    columns: Sequence[str],
    exact: bool = True,
    only_if_null: bool = False,
    accuracy: int = 1_000,
) -> MedianFill:
    """Median of each listed column over its non-null values.

    ``exact`` uses :func:`exact_medians`; otherwise ``percentile_approx`` with
    a rank error of at most n / ``accuracy``.  ``only_if_null`` first counts
    nulls and computes medians only for the columns that need a fill.
    """
    columns = present(df, columns)
    if only_if_null and columns:
        row = df.agg(
            F.count(F.lit(1)).alias("_rows"), *[F.count(c).alias(f"c{i}") for i, c in enumerate(columns)]
        ).first()
        columns = [c for i, c in enumerate(columns) if row[f"c{i}"] != row["_rows"]]
    if not columns:
        return MedianFill({})
    medians = exact_medians(df, columns) if exact else approx_medians(df, columns, accuracy)
    return MedianFill(medians)


def category_text(value: Column) -> Column:
    """A category code as text: the shortest decimal with at least one fractional digit.

    Spark writes doubles from ten million up, and those below a thousandth,
    with an exponent; they are written out here.  Only numbers that 38 decimal
    digits can't hold keep it.
    """
    number = value.cast("double")
    short = number.cast("string")
    plain = F.regexp_replace(short.try_cast("decimal(38,17)").cast("string"), r"(\.\d+?)0+$", "$1")
    exact = short.contains("E") & (plain.try_cast("double") == number)
    return F.when(exact, plain).otherwise(short)


@dataclass
class LabelEncoding:
    """Fitted category encoding: median fills, and a (column, text, code) table with the number of codes per column."""

    fills: dict[str, float | None]
    sizes: dict[str, int]
    codes: DataFrame

    def apply(self, df: DataFrame, unseen: int | None = None) -> DataFrame:
        """Replace each fitted column by the 0-based position of its text.

        Text not seen while fitting gets ``unseen`` (default: the number of
        fitted codes).  Columns with up to ``LISTED_CODES`` texts are looked up
        in a list; for others the codes are joined.
        """
        small = [c for c in present(df, self.sizes) if self.sizes[c] <= LISTED_CODES]
        texts: dict[str, list[str]] = {c: [] for c in small}
        for r in self.codes.where(F.col("column").isin(small)).orderBy("code").collect():
            texts[r["column"]].append(r["text"])

        def category(c: str) -> Column:
            return category_text(F.coalesce(F.col(c).cast("double"), F.lit(self.fills.get(c)).cast("double")))

        def code(found: Column, text: Column, c: str) -> Column:
            return F.when(text.isNotNull(), F.coalesce(found, F.lit(self.sizes[c] if unseen is None else unseen))).cast("int")

        listed = lambda c: F.nullif(F.array_position(F.array(*map(F.lit, texts[c])).cast("array<string>"), category(c)), F.lit(0)) - 1
        names, df = df.columns, df.withColumns({c: code(listed(c), category(c), c) for c in small})
        for c in present(df, self.sizes):
            if c not in small:
                own = self.codes.where(F.col("column") == c).select(F.col("text").alias("_text"), F.col("code").alias("_code"))
                joined = df.withColumn("_category", category(c)).join(own, F.col("_category") == F.col("_text"), "left")
                df = joined.withColumn(c, code(F.col("_code"), F.col("_category"), c)).select(*names)
        return df

    def save(self, path: str) -> None:
        save_table(self.codes, path, metadata={"fills": self.fills, "sizes": self.sizes})

    @staticmethod
    def load(spark: SparkSession, path: str) -> "LabelEncoding":
        meta = table_metadata(spark, path)
        return LabelEncoding(meta["fills"], meta["sizes"], load_table(spark, path))


def fit_label_encoding(df: DataFrame, columns: Sequence[str]) -> LabelEncoding:
    """Fit median fills, then number the distinct texts of each category in byte order.

    The texts stay in a saved table, whatever their number.
    """
    columns = present(df, columns)
    fills = fit_median_fill(df, columns, exact=True).values
    filled = MedianFill(fills).apply(df)
    pairs = [F.struct(F.lit(c).alias("column"), category_text(F.col(c)).alias("text")) for c in columns]
    none = df.sparkSession.createDataFrame([], "column string, text string, code int")
    if not pairs:
        return LabelEncoding({}, {}, none)
    texts = filled.select(F.inline(F.array(*pairs))).where("text IS NOT NULL").distinct()
    numbered = consecutive_index(texts, [F.col("text")], "position", partition_by=["column"])
    codes = saved(numbered.select("column", "text", (F.col("position") - 1).cast("int").alias("code")), "category-codes")
    sizes = {r["column"]: r["count"] for r in codes.groupBy("column").count().collect()}
    return LabelEncoding(fills, {c: sizes.get(c, 0) for c in columns}, codes)


def distinct_count_report(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: distinct values, with null counting as one more value.

    One aggregate job for all columns.  Returns (column, n_distinct, kept)
    where kept means at least two distinct values.
    """
    columns = list(columns or df.columns)
    row_exprs = []
    for i, c in enumerate(columns):
        row_exprs += [
            F.count_distinct(F.col(c)).alias(f"d{i}"),
            F.max(F.col(c).isNull().cast("int")).alias(f"z{i}"),
        ]
    wide = df.agg(*row_exprs)
    entries = [
        F.struct(
            F.lit(c).alias("column"),
            (F.col(f"d{i}") + F.coalesce(F.col(f"z{i}"), F.lit(0))).cast("long").alias("n_distinct"),
        )
        for i, c in enumerate(columns)
    ]
    return wide.select(F.inline(F.array(*entries))).withColumn("kept", F.col("n_distinct") >= 2)


def informative_columns(df: DataFrame, protect: Sequence[str] = ()) -> list[str]:
    """Columns with at least two distinct values (null counting as a value).

    Uses min, max and counts only, so it is one cheap aggregate at any size.
    """
    exprs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        exprs += [F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}"), F.count(c).alias(f"n{i}")]
    row = df.agg(*exprs).first()
    keep = []
    for i, c in enumerate(df.columns):
        varies = row[f"lo{i}"] is not None and row[f"lo{i}"] != row[f"hi{i}"]
        partly_null = 0 < row[f"n{i}"] < row["_rows"]
        if c in protect or varies or partly_null:
            keep.append(c)
    return keep


def drop_constant_columns(df: DataFrame, protect: Sequence[str] = ()) -> DataFrame:
    """Drop columns with fewer than two distinct values, null counting as a value."""
    return df.select(*informative_columns(df, protect))


def null_count_report(df: DataFrame, label: str | None = "CSI") -> DataFrame:
    """Per column: null count over all rows and whether the column is kept.

    A column is kept when it has no null or is the label.
    """
    exprs = [F.count(F.lit(1)).alias("_rows")] + [F.count(c).alias(f"n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*exprs)
    entries = [
        F.struct(F.lit(c).alias("column"), (F.col("_rows") - F.col(f"n{i}")).cast("long").alias("null_count"))
        for i, c in enumerate(df.columns)
    ]
    out = wide.select(F.inline(F.array(*entries)))
    return out.withColumn("kept", (F.col("null_count") == 0) | (F.col("column") == F.lit(label)))


def complete_columns(df: DataFrame, label: str | None = "CSI") -> list[str]:
    kept = {r["column"] for r in null_count_report(df, label).where("kept").collect()}
    return [c for c in df.columns if c in kept]


def drop_incomplete_columns(df: DataFrame, label: str | None = "CSI") -> DataFrame:
    """Drop every column that has a null, except the label."""
    return df.select(*complete_columns(df, label))


_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def numeric_column_report(df: DataFrame, group_key: str, drop: Sequence[str] = ()) -> list[tuple[str, bool]]:
    """Which columns a per-key profile uses: the key plus numeric columns.

    Named columns and other id columns (names containing the key's name) are
    left out.  Decided from the schema alone, without a job.
    """
    out = []
    for f in df.schema.fields:
        if f.name == group_key:
            keep = True
        elif f.name in drop or group_key in f.name:
            keep = False
        else:
            keep = isinstance(f.dataType, _NUMERIC)
        out.append((f.name, keep))
    return out


def select_numeric_columns(df: DataFrame, group_key: str, drop: Sequence[str] = ()) -> DataFrame:
    return df.select(*[c for c, keep in numeric_column_report(df, group_key, drop) if keep])


def split_label(df: DataFrame, label: str = "CSI", drop_missing: bool = True) -> DataFrame:
    """Keep features and an integer label in one frame so rows stay aligned.

    Rows with a missing label are removed (or, with ``drop_missing=False``,
    labelled 0).
    """
    if drop_missing:
        df = df.where(F.col(label).isNotNull())
    else:
        df = df.withColumn(label, F.coalesce(F.col(label), F.lit(0)))
    return df.withColumn(label, F.col(label).cast("int"))
