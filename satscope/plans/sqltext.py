"""SQL text for DuckDB that restates the parsing rules of the library.

The reference SQL of a job (a module-level constant beside the job) is built
from these pieces, so that the measure and date rules are written once for
the SQL side too.  The pattern of measures is the one in
:mod:`satscope.functions.parsing`; dates are checked field by field.
"""

from __future__ import annotations

from satscope.functions.parsing import LEAP_YEAR_MONTH_DAYS, MEASURE_PATTERN

_PATTERNS = {
    "day_month": r"^\s*([0-9]{1,2})[.]([0-9]{1,2})\s*$",
    "day_month_year": r"^\s*([0-9]{1,2})[.]([0-9]{1,2})[.]([0-9]{2})\s*$",
    "day_month_time": r"^\s*([0-9]{1,2})[.]([0-9]{1,2})\s+([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\s*$",
}


def q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def measure(col: str) -> str:
    """A measure parsed to double; junk is null."""
    t = f"replace(regexp_replace(CAST({col} AS VARCHAR), {q(r'^\s+|\s+$')}, '', 'g'), ',', '.')"
    return f"(CASE WHEN regexp_matches({t}, {q(MEASURE_PATTERN)}) THEN TRY_CAST({t} AS DOUBLE) END)"


def measure0(col: str) -> str:
    return f"coalesce({measure(col)}, 0.0)"


def _part(col: str, kind: str, group: int) -> str:
    return f"TRY_CAST(NULLIF(regexp_extract({col}, {q(_PATTERNS[kind])}, {group}), '') AS INTEGER)"


def valid_date(col: str, kind: str) -> str:
    d, m = _part(col, kind, 1), _part(col, kind, 2)
    days = "[" + ", ".join(str(n) for n in LEAP_YEAR_MONTH_DAYS) + "]"
    cond = (
        f"regexp_matches({col}, {q(_PATTERNS[kind])}) AND {m} BETWEEN 1 AND 12 "
        f"AND {d} >= 1 AND {d} <= {days}[CASE WHEN {m} BETWEEN 1 AND 12 THEN {m} ELSE 1 END]"
    )
    if kind == "day_month_time":
        cond += (
            f" AND {_part(col, kind, 3)} <= 23 AND {_part(col, kind, 4)} <= 59"
            f" AND {_part(col, kind, 5)} <= 59"
        )
    return f"coalesce({cond}, false)"


def month(col: str, kind: str = "day_month") -> str:
    return f"(CASE WHEN {valid_date(col, kind)} THEN {_part(col, kind, 2)} END)"


def day(col: str, kind: str = "day_month") -> str:
    return f"(CASE WHEN {valid_date(col, kind)} THEN {_part(col, kind, 1)} END)"


def mode_fill(col: str, kind: str, source: str) -> str:
    """``col`` unless unparseable, else the most frequent valid text of ``source``."""
    mode = (
        f"(SELECT {col} FROM {source} WHERE {valid_date(col, kind)} "
        f"GROUP BY {col} ORDER BY count(*) DESC, {col} ASC LIMIT 1)"
    )
    return f"(CASE WHEN {valid_date(col, kind)} THEN {col} ELSE {mode} END)"


def cols(names, fmt: str = "{c}", sep: str = ", ") -> str:
    return sep.join(fmt.format(c=c) for c in names)
