"""Headed ``;``-separated text exports: writing, reading, and comparing them with their tables.

Numbers have a decimal comma, and null is an empty field.  All other text comes
back byte for byte, also with separators, quotes, line breaks or outer spaces in
it; empty text comes back as null.  Column names can have ``#`` for ``_``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from satscope.functions.parsing import parse_measure
from satscope.sources.schemas import CELL, EXPORT_NAME_CHAR, KEY

FORMAT = {
    "header": "true", "sep": ";", "quote": '"', "escape": '"', "lineSep": "\n", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}
FRACTIONS = (T.DoubleType, T.FloatType, T.DecimalType)


def write_export(table: DataFrame, path: str, compression: str = "none") -> None:
    """Write ``table`` as a folder of export files, one for each of its partitions.

    With ``compression`` (such as ``gzip``) the files take much less space, but
    only one task can read each of them.
    """
    def field(f: T.StructField) -> Column:
        text = F.col(f.name).cast("string")
        return (F.translate(text, ".", ",") if isinstance(f.dataType, FRACTIONS) else text).alias(f.name)

    table.select(*[field(f) for f in table.schema.fields]).write.options(quoteAll="true", compression=compression, **FORMAT).csv(path)


def read_export(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = True) -> DataFrame:
    """Read an export with a declared schema, whatever the order of its columns.

    Columns that it lacks are null, and others are left out.  A fraction that
    isn't a number becomes null; a whole number must be one.  Fields may hold
    line breaks, so each file is read by one task.  Spark can share out large
    files if ``line_breaks`` is false, which is right only for exports without
    any.
    """
    raw = spark.read.options(inferSchema="false", multiLine=str(line_breaks).lower(), **FORMAT).csv(path)
    raw = raw.toDF(*[c.replace(EXPORT_NAME_CHAR, "_") for c in raw.columns])

    def field(f: T.StructField) -> Column:
        if f.name not in raw.columns:
            return F.lit(None).cast(f.dataType).alias(f.name)
        text = F.nullif(F.col(f.name), F.lit(""))
        return (parse_measure(text) if isinstance(f.dataType, FRACTIONS) else text).cast(f.dataType).alias(f.name)

    return raw.select(*[field(f) for f in schema.fields])


def export_rows(table: DataFrame, name: str) -> DataFrame:
    """One layout for all raw tables: (export, SK_ID, CELL_LAC_ID, date_text, numbers).

    ``numbers`` are all columns but keys and the date, in their order, null
    where one can't be read as a number.  Empty date text is null.
    """
    date = next(f.name for f in table.schema.fields if f.name.endswith(("DATE", "TIME")) or f.name == "MON")
    key = lambda c: (F.col(c) if c in table.columns else F.lit(None)).cast("long").alias(c)
    numbers = [parse_measure(c) for c in table.columns if c not in (KEY, CELL, date)]
    return table.select(
        F.lit(name).alias("export"), key(KEY), key(CELL), F.nullif(F.col(date), F.lit("")).alias("date_text"),
        F.array(*numbers).cast("array<double>").alias("numbers"),
    )


def row_differences(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """Rows that one table has more often than the other, with ``surplus``: how many more ``ours`` has.

    Both tables have the same columns; null equals null.  Rows are counted
    before they are shuffled, so repeated ones cost little.
    """
    sign = lambda df, n: df.withColumn("surplus", F.lit(n).cast("long"))
    return sign(ours, 1).unionByName(sign(theirs, -1)).groupBy(*ours.columns).agg(F.sum("surplus").alias("surplus")).where("surplus <> 0")
