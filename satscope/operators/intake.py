"""Checks on raw values before a run: what the ingest can't read, and the rows that hold it.

Measures and dates arrive as text, and the parsers turn text that they can't
read into null.  Here such values are found first, in one pass over a table.
Null is fine; empty and blank text is unreadable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from satscope.functions.parsing import is_parseable_date, parse_measure

Readable = Callable[[Column], Column]


class UnreadableValues(ValueError):
    """Raised in strict mode if a table has values that can't be read."""


def readable_measure(value: Column) -> Column:
    return parse_measure(value).isNotNull()


def readable_date(kind: str) -> Readable:
    """A test for dates of a format in :mod:`satscope.functions.parsing`; 29.02 needs a leap year if there is a year."""

    def test(value: Column) -> Column:
        fine = is_parseable_date(value, kind)
        if kind != "day_month_year":
            return fine
        year = F.regexp_extract(value, r"([0-9]{2})\s*$", 1).try_cast("int")
        return fine & ~(value.rlike(r"^\s*29[.]0?2[.]") & (year % 4 != 0))

    return test


def date_fields(value: Column, kind: str) -> dict[str, Column]:
    """year, month, day and time (``HH:mm:ss``) of a readable date; null where it has none or can't be read."""
    numbers = F.when(readable_date(kind)(value), F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0)))
    part = lambda i: F.get(numbers, F.lit(i)).cast("int")
    none = F.lit(None)
    clock = F.concat_ws(":", *[F.lpad(F.get(numbers, F.lit(i)), 2, "0") for i in (2, 3, 4)])
    return {
        "year": (2000 + part(2) if kind == "day_month_year" else none).cast("int"), "month": part(1), "day": part(0),
        "time": (F.when(numbers.isNotNull(), clock) if kind == "day_month_time" else none).cast("string"),
    }


def repeated_records(df: DataFrame, keys: list[str], date: str, kind: str) -> DataFrame:
    """Records that at least two rows hold: ``keys``, the date's fields, n_rows and n_versions.

    A record is what its keys and its date, compared by meaning, identify.
    Versions are the distinct contents of all other columns, null being equal
    to null.  Equal rows are counted first, so a record with very many copies is
    no more work than another.  Rows with a null key or no readable date are
    left out.
    """
    fields = date_fields(F.col(date), kind)
    others = [F.col(c).alias(f"content_{i}") for i, c in enumerate(df.columns) if c not in (*keys, date)]
    rows = df.select(*keys, *[c.alias(name) for name, c in fields.items()], *others).dropna(subset=[*keys, "month"])
    record = [*keys, *fields]
    versions = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("n"))
    return versions.groupBy(*record).agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_versions")).where("n_rows > 1")


def one_of(*values: int) -> Readable:
    return lambda value: value.try_cast("int").isin(*values)


def set_aside(df: DataFrame, checks: dict[str, Readable]) -> tuple[DataFrame, DataFrame]:
    """(rows that can be read, other rows), the latter with ``unreadable``: (column_name, value) of each bad value."""
    bad = F.filter(
        F.array(*[
            F.when(F.col(c).isNotNull() & ~test(F.col(c)), F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")))
            for c, test in checks.items()
        ]),
        lambda x: x.isNotNull(),
    )
    tested = df.withColumn("unreadable", bad)
    empty = F.size("unreadable") == 0
    return tested.where(empty).drop("unreadable"), tested.where(~empty)


def count_values(rows: DataFrame) -> DataFrame:
    """(column_name, value, n_rows) of every value for which :func:`set_aside` set rows aside."""
    return rows.select(F.inline("unreadable")).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))
