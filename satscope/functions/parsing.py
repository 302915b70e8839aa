"""Column expressions that turn the operator's text exports into numbers.

Measures arrive as locale-formatted text (decimal comma, dropped leading
zero, rare exponents and junk such as ``n/a`` or ``#VALUE!``).  Dates carry
no year (``d.M``), a two-digit year (``d.M.yy``) or a time of day
(``d.M H:m:s``).  Everything here is a plain Spark SQL expression, so it runs
inside whole-stage codegen and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A signed decimal with optional fraction, leading dot or exponent, after
# surrounding white space is stripped and commas are turned into dots.
MEASURE_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# The same rule for text as it stands, with either decimal sign.  It never goes
# back over what it has matched.
MEASURE_TEXT = r"^\s*+[+-]?(?:[0-9]++[.,]?[0-9]*+|[.,][0-9]++)(?:[eE][+-]?[0-9]++)?\s*+$"

# Days in each month of a leap year, January to December.  Yearless dates are
# read against a leap year so that 29.02 is valid.
LEAP_YEAR_MONTH_DAYS = [31, 29, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31]

# Valid yearless day.month text, one or two digits each.
_DAY_MONTH = (
    r"(?:(?:0?[1-9]|[12][0-9])[.](?:0?[1-9]|1[0-2])|30[.](?:0?[13-9]|1[0-2])|31[.](?:0?[13578]|1[02]))"
)
# A time of day, one or two digits per field.
_TIME = r"(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"

# Text that is a date of each format, whatever white space is around it.
DATE_PATTERNS = {
    "day_month": rf"^\s*{_DAY_MONTH}\s*$",
    "day_month_year": rf"^\s*{_DAY_MONTH}[.][0-9]{{2}}\s*$",
    "day_month_time": rf"^\s*{_DAY_MONTH}\s+{_TIME}\s*$",
}


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: Column | str) -> Column:
    """Remove white space at both ends (tabs and newlines included)."""
    return F.regexp_replace(_as_col(c), r"^\s+|\s+$", "")


def parse_measure(c: Column | str) -> Column:
    """Locale measure text to double; junk, blank and null give null.

    ``',5'`` is 0.5, ``'-1,5'`` is -1.5, ``'1,5E-3'`` is 0.0015 and
    ``'1,2,3'`` is null.  Numeric input is passed through as double.  For many
    columns at once use :func:`with_measures`.
    """
    text = _as_col(c).cast("string")
    return F.when(text.rlike(MEASURE_TEXT), F.replace(text, F.lit(","), F.lit("."))).try_cast("double")


def measure_or_zero(c: Column | str) -> Column:
    """:func:`parse_measure`, with missing or unparseable values as 0."""
    return F.coalesce(parse_measure(c), F.lit(0.0))


def with_measures(df: DataFrame, columns: Sequence[str], fill: float | None = None) -> DataFrame:
    """:func:`parse_measure` for each of ``columns``, in place; missing values take ``fill`` if given.

    The rule is applied to one array of all columns.  Written out per column,
    dozens of measures make a generated method too long for the JVM to compile,
    and every row is then interpreted.
    """
    if not columns:
        return df
    values = F.transform(F.array(*[F.col(c).cast("string") for c in columns]), parse_measure)
    each = {c: F.get(F.col("_measures"), F.lit(i)) for i, c in enumerate(columns)}
    if fill is not None:
        each = {c: F.coalesce(v, F.lit(float(fill))) for c, v in each.items()}
    return df.withColumn("_measures", values).withColumns(each).drop("_measures")


def _valid_date(text: Column, kind: str) -> Column:
    return F.when(text.rlike(DATE_PATTERNS[kind]), text)


def _month_day(valid: Column) -> tuple[Column, Column]:
    """Month and day of valid date text: one or two digits on each side of the first dot."""
    after_dot = F.substr(valid, F.instr(valid, F.lit(".")) + 1, F.lit(2))
    return F.rtrim(after_dot, F.lit(".")).cast("int"), F.substring_index(valid, ".", 1).cast("int")


def date_month_day(c: Column | str, kind: str = "day_month") -> tuple[Column, Column]:
    """Month and day numbers of yearless date text, or nulls if unparseable.

    ``kind`` is ``'day_month'`` (``01.10``), ``'day_month_year'``
    (``01.10.20``; the year is dropped) or ``'day_month_time'``
    (``01.10 12:30:00``).  Out-of-range dates such as ``31.04`` give null.
    """
    return _month_day(_valid_date(_as_col(c), kind))


def is_parseable_date(c: Column | str, kind: str = "day_month") -> Column:
    """True when :func:`date_month_day` would return a month for the text."""
    return F.coalesce(_as_col(c).rlike(DATE_PATTERNS[kind]), F.lit(False))


def with_month_day(
    df: DataFrame,
    column: str,
    kind: str = "day_month",
    month_name: str | None = None,
    day_name: str | None = None,
    fill: tuple[int | None, int | None] | None = None,
) -> DataFrame:
    """Add month and day numbers parsed from date text ``column``.

    Same rules as :func:`date_month_day`, but the text is matched once for
    both columns.  Text that does not parse takes the ``fill`` (month, day)
    pair when given; the columns are then never null, so joins on them infer
    no null filters that would match the text again.
    Columns default to ``<column>_month`` and ``<column>_day``.
    """
    month_name = month_name or f"{column}_month"
    day_name = day_name or f"{column}_day"
    tmp = f"_{column}_valid"
    month, day = _month_day(F.col(tmp))
    if fill is not None and fill[0] is not None:
        month, day = F.coalesce(month, F.lit(fill[0])), F.coalesce(day, F.lit(fill[1]))
    valid = _valid_date(F.col(column).cast("string"), kind)
    return df.withColumn(tmp, valid).withColumns({month_name: month, day_name: day}).drop(tmp)
