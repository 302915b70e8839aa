"""Small derived-column expressions used by the feature build."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_if_null(c: Column | str) -> Column:
    return F.coalesce(_as_col(c).cast("double"), F.lit(0.0))


def safe_ratio(numerator: Column | str, divisor: Column | str) -> Column:
    """``numerator / divisor``, and 0 when the divisor is 0."""
    n, d = _as_col(numerator), _as_col(divisor)
    return F.when(d == 0, F.lit(0.0)).otherwise(F.try_divide(n, d))


def first_max_position(*cols: Column | str) -> Column:
    """1-based position of the first maximum among ``cols`` (earlier wins ties)."""
    cs = [_as_col(c) for c in cols]
    return F.array_position(F.array(*cs), F.greatest(*cs)).cast("int")


def sum_of(*cols: Column | str) -> Column:
    """Plain sum of the columns (null if any is null)."""
    cs = [_as_col(c) for c in cols]
    out = cs[0]
    for c in cs[1:]:
        out = out + c
    return out
