"""Expressions on texts that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

GAP = r"[ \t-\r]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def split_words(text: Column) -> Column:
    """The text's pieces between ASCII white space; an empty array for none or null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    return F.filter(F.split(trimmed, GAP), lambda w: w != "")


def count_words(text: Column) -> Column:
    """How many words :func:`split_words` gives, as a long."""
    return F.size(split_words(text)).cast("long")


def count_matches(text: Column, pattern: str) -> Column:
    """How often a pattern that can't match nothing occurs, as a long.

    ``regexp_count`` copies the text at every match; cutting it there does not.
    """
    return (F.size(F.split(text, pattern)) - 1).cast("long")


def free_name(columns: list[str], base: str) -> str:
    """``base``, with underscores in front until no column has that name."""
    taken = {c.lower() for c in columns}
    while base.lower() in taken:
        base = f"_{base}"
    return base


def broadcast_if(small: bool, df: DataFrame) -> DataFrame:
    """A hint to send ``df`` whole to every task, given only where its checked size allows it."""
    return F.broadcast(df) if small else df
