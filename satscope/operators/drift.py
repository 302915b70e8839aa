"""How far two groups' values lie apart, for many columns at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from satscope.operators.stats import running_totals
from satscope.session import saved


def value_counts(rows: DataFrame, columns: Sequence[str], sides: tuple[str, str]) -> DataFrame:
    """(feature, value, n_a, n_b): how many rows of either side have a value, null included.

    ``sides`` are boolean columns; a row can be on both sides.  Values that
    aren't numbers count as null.
    """
    number = lambda c: F.when(~F.isnan(c), F.col(c).cast("double"))
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), number(c).alias("value")) for c in columns])
    on = lambda side: F.count_if(F.col(side))
    return rows.select(*sides, F.inline(pairs)).groupBy("feature", "value").agg(on(sides[0]).alias("n_a"), on(sides[1]).alias("n_b"))


def distribution_distances(counts: DataFrame, features: Sequence[str]) -> DataFrame:
    """One row for each feature of a :func:`value_counts` table: counts, null shares, means and ``distance``.

    The distance is the largest difference between the two sides' shares of
    values at or below any number (the two-sample Kolmogorov-Smirnov
    statistic).  It is exact: cumulative counts run over the distinct values of
    all features together, which are sorted in ranges, so no task has a feature
    to itself.  Features without rows have counts of 0 and are null otherwise.
    """
    every = counts.sparkSession.createDataFrame([(f,) for f in features], "feature string").select(
        "feature", F.lit(None).cast("double").alias("value"), F.lit(0).cast("long").alias("n_a"), F.lit(0).cast("long").alias("n_b"))
    counts = saved(counts.unionByName(every), "value-counts")
    known = F.col("value").isNotNull()

    def of_side(s: str) -> list:
        n = F.sum(F.when(known, F.col(f"n_{s}")).otherwise(0))
        rows = F.sum(f"n_{s}")
        return [
            n.alias(f"count_{s}"), F.try_divide(rows - n, rows).alias(f"null_{s}"),
            F.try_divide(F.sum(F.col("value") * F.col(f"n_{s}")), n).alias(f"mean_{s}"),
        ]

    totals = counts.groupBy("feature").agg(*of_side("a"), *of_side("b"))
    cumulative = running_totals(
        counts.where(known), [F.col("value")], {"upto_a": F.col("n_a"), "upto_b": F.col("n_b")}, partition_by=["feature"]
    )
    # One row for each of the listed features.
    gaps = cumulative.join(F.broadcast(totals.select("feature", "count_a", "count_b")), "feature").groupBy("feature").agg(
        F.max(F.abs(F.try_divide("upto_a", "count_a") - F.try_divide("upto_b", "count_b"))).alias("distance")
    )
    return totals.join(gaps, "feature", "left")
