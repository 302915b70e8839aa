"""Distributed statistics shared by the cleaning, sampling and evaluation steps.

None of these pulls a column, a group or a table through the driver.  What
reaches the driver is a fitted parameter: a median or a most frequent value.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from satscope.session import saved

#: So many of the most frequent values are tested before all others.
TESTED_FIRST = 1000


def most_frequent_value(df: DataFrame, column: str, where: Column | None = None):
    """Most frequent non-null value of ``column``; the smallest wins ties.

    The count per value is a hash aggregate with map-side combining, and the
    winner is a distributed top-1, so a hot value costs no more than any other.
    ``where`` is a condition on the value.  It is tested on the most frequent
    values first, and on all others only if none of those meets it.  Returns
    None when the column has no (matching) non-null value.
    """
    rows = df.select(column).where(F.col(column).isNotNull())
    order = [F.desc("_n"), F.asc(column)]

    def first(values: DataFrame, matching: Column | None = None):
        ranked = values.groupBy(column).agg(F.count(F.lit(1)).alias("_n")).orderBy(*order)
        if matching is not None:
            ranked = ranked.limit(TESTED_FIRST).where(matching).orderBy(*order)
        return ranked.limit(1).collect()

    top = first(rows, where)
    if not top and where is not None:
        top = first(rows.where(where))
    return top[0][column] if top else None


def exact_medians(
    df: DataFrame,
    columns: Sequence[str],
    max_candidates: int = 100_000,
    accuracy: int = 10_000,
) -> dict[str, float | None]:
    """Exact median of each column over its non-null values.

    An even count gives the mean of the two middle values.  Spark's
    ``median`` aggregate keeps every distinct value of a column in the single
    task of the final merge; this instead narrows a bracket around the middle
    rank with ``percentile_approx`` until at most ``max_candidates`` distinct
    values remain in it.  Running totals of their counts then tell which of
    them have the middle ranks, and only those reach the driver.  Each round is one scan of the data for all columns together; the bracket
    shrinks by about ``accuracy`` per round, so a few rounds reach any size.
    """
    columns = list(columns)
    lo: dict[str, float | None] = {c: None for c in columns}
    hi: dict[str, float | None] = {c: None for c in columns}
    result: dict[str, float | None] = {}
    pending = list(columns)
    margin = 3.0 / accuracy

    def inside(c: str) -> Column:
        x = F.col(c)
        cond = x.isNotNull()
        if lo[c] is not None:
            cond = cond & (x >= F.lit(lo[c]))
        if hi[c] is not None:
            cond = cond & (x <= F.lit(hi[c]))
        return cond

    def below(c: str) -> Column:
        return F.col(c) < F.lit(lo[c]) if lo[c] is not None else F.lit(False)

    for _ in range(64):
        if not pending:
            break
        exprs = []
        for i, c in enumerate(pending):
            exprs += [
                F.count(F.col(c)).alias(f"n{i}"),
                F.count_if(below(c)).alias(f"b{i}"),
                F.count_if(inside(c)).alias(f"m{i}"),
                F.approx_count_distinct(F.when(inside(c), F.col(c)), 0.05).alias(f"d{i}"),
            ]
        stats = df.agg(*exprs).first()
        collect_now, narrow = [], []
        for i, c in enumerate(pending):
            n, b, m, d = stats[f"n{i}"], stats[f"b{i}"], stats[f"m{i}"], stats[f"d{i}"]
            if n == 0:
                result[c] = None
                continue
            k1, k2 = (n + 1) // 2, n // 2 + 1
            if not (b < k1 and b + m >= k2):
                # The bracket missed the middle rank: widen it and try again.
                lo[c], hi[c] = None, None
                narrow.append((c, n, 0, n, True))
            elif d <= max_candidates * 0.9:
                collect_now.append((c, b, k1, k2))
            else:
                narrow.append((c, n, b, m, False))
        if collect_now:
            parts = [
                df.where(inside(c))
                .groupBy(F.col(c).cast("double").alias("v"))
                .agg(F.count(F.lit(1)).alias("n"))
                .select(F.lit(c).alias("c"), "v", "n", F.lit(k1 - b).alias("k1"), F.lit(k2 - b).alias("k2"))
                for c, b, k1, k2 in collect_now
            ]
            seen = F.sum("n").over(Window.partitionBy("c").orderBy("v"))
            middle = reduce(DataFrame.unionByName, parts).withColumn("seen", seen).groupBy("c").agg(
                *[F.min(F.when(F.col("seen") >= F.col(k), F.col("v"))).alias(k) for k in ("k1", "k2")]
            )
            for r in middle.collect():
                result[r["c"]] = r["k1"] if r["k1"] == r["k2"] else 0.5 * r["k1"] + 0.5 * r["k2"]
        if narrow:
            exprs = []
            for i, (c, n, b, m, widened) in enumerate(narrow):
                if widened:
                    continue
                k1, k2 = (n + 1) // 2, n // 2 + 1
                q1 = max(0.0, (k1 - b) / m - margin)
                q2 = min(1.0, (k2 - b) / m + margin)
                exprs.append(
                    F.percentile_approx(
                        F.when(inside(c), F.col(c)), F.array(F.lit(q1), F.lit(q2)), accuracy
                    ).alias(f"q{i}")
                )
            if exprs:
                qs = df.agg(*exprs).first()
                for i, (c, n, b, m, widened) in enumerate(narrow):
                    if not widened:
                        lo[c], hi[c] = qs[f"q{i}"][0], qs[f"q{i}"][1]
        pending = [c for c, *_ in narrow]
    for c in pending:
        raise RuntimeError(f"median of {c} did not converge")
    return result


def approx_medians(df: DataFrame, columns: Sequence[str], accuracy: int = 1_000) -> dict[str, float | None]:
    """Approximate medians in one pass; the rank error is at most n / accuracy."""
    columns = list(columns)
    row = df.agg(*[F.percentile_approx(c, 0.5, accuracy).alias(f"q{i}") for i, c in enumerate(columns)]).first()
    return {c: row[f"q{i}"] for i, c in enumerate(columns)}


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    sums: dict[str, Column],
    partition_by: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Inclusive running sums in a global order, without a single-task window.

    Rows are range-partitioned on ``partition_by`` then ``order_by``; each
    range's totals (one small row per range) give its starting offsets, which
    are broadcast, and a window inside each range adds the rest.  The order
    must be total (unique) for repeatable results.  The output keeps the
    input columns and adds one column per entry of ``sums``.

    Spark samples the range boundaries anew in every shuffle, so the ranges
    are saved once and both steps read the range that is stored with a row.
    """
    keys = [F.col(c) for c in partition_by] + list(order_by)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = saved(df.repartitionByRange(n, *keys).withColumn("_range", F.spark_partition_id()), "ranges")
    pcols = list(partition_by)
    range_totals = ranged.groupBy(*pcols, "_range").agg(
        *[F.sum(expr).alias(f"_t_{name}") for name, expr in sums.items()]
    )
    # One row per partition group and range: bounded by the partition count.
    before = Window.partitionBy(*pcols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = range_totals.select(
        *pcols,
        "_range",
        *[F.coalesce(F.sum(f"_t_{name}").over(before), F.lit(0)).alias(f"_o_{name}") for name in sums],
    )
    within = (
        Window.partitionBy(*pcols, "_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    out = ranged.join(F.broadcast(offsets), [*pcols, "_range"], "inner")
    for name, expr in sums.items():
        out = out.withColumn(name, F.col(f"_o_{name}") + F.sum(expr).over(within))
    return out.drop("_range", *[f"_o_{name}" for name in sums])


def consecutive_index(
    df: DataFrame, order_by: Sequence[Column], name: str = "row_index", partition_by: Sequence[str] = ()
) -> DataFrame:
    """1-based consecutive row numbers in a total order (see :func:`running_totals`)."""
    return running_totals(df, order_by, {name: F.lit(1).cast("long")}, partition_by)
