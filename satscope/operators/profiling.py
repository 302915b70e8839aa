"""Table profiles: correlations, column statistics, class balance.

Each profile is a single aggregate over the whole table that returns one
wide row, then reshaped into a long table with ``inline`` on the driver-free
side; nothing is computed per row in Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def pearson(y: str, x: str) -> tuple[Column, Column]:
    """(pair count, Pearson correlation) as aggregate expressions.

    Over rows where both columns are present; null when fewer than two such
    rows or either column is constant there; clamped to [-1, 1] against
    rounding.  Never raises on a zero variance.  Suited to a few pairs; for
    many pairs use :func:`pairwise_correlations`.
    """
    n = F.regr_count(F.col(y), F.col(x))
    r = F.try_divide(
        F.regr_sxy(F.col(y), F.col(x)),
        F.sqrt(F.regr_sxx(F.col(y), F.col(x)) * F.regr_syy(F.col(y), F.col(x))),
    )
    # greatest/least skip nulls, so clamp only a defined correlation.
    r = F.when((n >= 2) & r.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r)))
    return n, r


_MOMENT_SCHEMA = (
    "column_a string, column_b string, n long, mean_a double, mean_b double, m2_a double, m2_b double, "
    "c_ab double, min_a double, max_a double, min_b double, max_b double"
)


def _task_moments(columns: list[str], pairs: list[tuple[int, int]]):
    """Per-task pairwise moments over rows where both columns are present.

    Values are shifted by a reference value per column (its first non-null
    value in the task) before summing, so that the centred moments derived at
    the end of the task do not lose precision to large means.
    """
    import numpy as np
    import pandas as pd

    p = len(columns)
    ia = np.array([a for a, _ in pairs], dtype=int)
    ib = np.array([b for _, b in pairs], dtype=int)

    def run(batches):
        ref = np.full(p, np.nan)
        n = np.zeros((p, p))
        sa = np.zeros((p, p))
        saa = np.zeros((p, p))
        sab = np.zeros((p, p))
        lo = np.full((p, p), np.inf)
        hi = np.full((p, p), -np.inf)
        for pdf in batches:
            x = pdf[columns].to_numpy(dtype=float)
            present = ~np.isnan(x)
            for j in range(p):
                if np.isnan(ref[j]) and present[:, j].any():
                    ref[j] = x[present[:, j], j][0]
            z = np.where(present, x - np.nan_to_num(ref), 0.0)
            m = present.astype(float)
            n += m.T @ m
            sa += z.T @ m
            saa += (z * z).T @ m
            sab += z.T @ z
            for a in range(p):
                both = present[:, [a]] & present
                col = x[:, [a]]
                lo[a] = np.minimum(lo[a], np.where(both, col, np.inf).min(axis=0, initial=np.inf))
                hi[a] = np.maximum(hi[a], np.where(both, col, -np.inf).max(axis=0, initial=-np.inf))
        cnt = n[ia, ib]
        keep = cnt > 0
        if not keep.any():
            return
        a, b, cnt = ia[keep], ib[keep], cnt[keep]
        s_a, s_b = sa[a, b], sa[b, a]
        out = pd.DataFrame(
            {
                "column_a": [columns[i] for i in a],
                "column_b": [columns[i] for i in b],
                "n": cnt.astype("int64"),
                "mean_a": ref[a] + s_a / cnt,
                "mean_b": ref[b] + s_b / cnt,
                "m2_a": saa[a, b] - s_a * s_a / cnt,
                "m2_b": saa[b, a] - s_b * s_b / cnt,
                "c_ab": sab[a, b] - s_a * s_b / cnt,
                "min_a": lo[a, b],
                "max_a": hi[a, b],
                "min_b": lo[b, a],
                "max_b": hi[b, a],
            }
        )
        yield out

    return run


def pairwise_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Pearson correlation of each (column_a, column_b) pair over rows where both are present.

    One pass over the data: every task folds its Arrow batches into pairwise
    moment matrices with NumPy and emits one row per pair; the per-task rows
    (tasks x pairs, independent of the row count) are merged with the
    parallel variance formula.  A column that is constant over a pair's rows
    (exact min = max) gives a null correlation, as do fewer than two rows.
    Returns (column_a, column_b, n, corr) for every requested pair.
    """
    columns = sorted({c for pair in pairs for c in pair})
    index = {c: i for i, c in enumerate(columns)}
    idx = [(index[a], index[b]) for a, b in pairs]
    values = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    moments = values.mapInPandas(_task_moments(columns, idx), _MOMENT_SCHEMA)
    w = Window.partitionBy("column_a", "column_b")
    total = F.sum("n").over(w)
    centred = moments.select(
        "*",
        (F.sum(F.col("n") * F.col("mean_a")).over(w) / total).alias("g_a"),
        (F.sum(F.col("n") * F.col("mean_b")).over(w) / total).alias("g_b"),
    )
    merged = centred.groupBy("column_a", "column_b").agg(
        F.sum("n").alias("n"),
        F.sum(F.col("m2_a") + F.col("n") * (F.col("mean_a") - F.col("g_a")) ** 2).alias("sxx"),
        F.sum(F.col("m2_b") + F.col("n") * (F.col("mean_b") - F.col("g_b")) ** 2).alias("syy"),
        F.sum(F.col("c_ab") + F.col("n") * (F.col("mean_a") - F.col("g_a")) * (F.col("mean_b") - F.col("g_b"))).alias("sxy"),
        (F.min("min_a") < F.max("max_a")).alias("varies_a"),
        (F.min("min_b") < F.max("max_b")).alias("varies_b"),
    )
    r = F.col("sxy") / F.sqrt(F.col("sxx") * F.col("syy"))
    ok = (F.col("n") >= 2) & F.col("varies_a") & F.col("varies_b") & (F.col("sxx") > 0) & (F.col("syy") > 0)
    result = merged.select(
        "column_a", "column_b", "n", F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))).alias("corr")
    )
    # Every requested pair appears, with n = 0 when no row has both values.
    wanted = df.sparkSession.createDataFrame(list(pairs), "column_a string, column_b string")
    return wanted.join(result, ["column_a", "column_b"], "left").select(
        "column_a", "column_b", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"), "corr"
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation of every unordered pair of ``columns``.

    Output rows are (column_a, column_b, n, corr) with column_a before
    column_b in byte order.
    """
    names = sorted(columns, key=lambda s: s.encode("utf-8"))
    return pairwise_correlations(df, list(combinations(names, 2)))


def target_correlations(df: DataFrame, target: str, candidates: Sequence[str]) -> DataFrame:
    """(feature, corr) of each candidate with ``target``."""
    pairs = [(c, target) for c in candidates]
    return pairwise_correlations(df, pairs).select(F.col("column_a").alias("feature"), "corr")


def top_target_correlations(df: DataFrame, target: str, exclude: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` columns with the highest signed correlation to ``target``.

    Highest first, nulls last, ties by name; ``rank`` runs from 1.
    """
    candidates = [c for c, t in df.dtypes if c != target and c not in exclude and t in ("double", "int", "bigint")]
    corr = target_correlations(df, target, candidates)
    order = [F.desc_nulls_last("corr"), F.asc("feature")]
    top = corr.orderBy(*order).limit(k)
    # The ranking window sees at most k rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "feature", "corr")


def column_profile(df: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Per column: stored type, row count, non-null count and distinct count.

    The distinct count counts distinct non-null values (text byte for byte)
    plus 1 when the column has a null.  ``approximate`` uses HyperLogLog++
    with relative standard deviation ``rsd`` instead of exact distinct sets.
    """
    exprs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        distinct = F.approx_count_distinct(c, rsd) if approximate else F.count_distinct(F.col(c))
        exprs += [F.count(F.col(c)).alias(f"n{i}"), distinct.alias(f"d{i}")]
    wide = df.agg(*exprs)
    types = dict(df.dtypes)
    entries = [
        F.struct(
            F.lit(c).alias("column"),
            F.lit(types[c]).alias("data_type"),
            F.col("_rows").cast("long").alias("row_count"),
            F.col(f"n{i}").cast("long").alias("non_null"),
            (F.col(f"d{i}") + F.when(F.col(f"n{i}") < F.col("_rows"), 1).otherwise(0)).cast("long").alias("n_distinct"),
        )
        for i, c in enumerate(df.columns)
    ]
    return wide.select(F.inline(F.array(*entries)))


def exact_small_distinct(df: DataFrame, profile: DataFrame, threshold: int = 100) -> DataFrame:
    """Replace approximate distinct counts below ``threshold`` by exact ones.

    Only the columns whose estimate is small are recounted, and a small
    distinct count is cheap to count exactly.
    """
    collected = profile.collect()
    rows = {r["column"]: r for r in collected}
    small = [c for c, r in rows.items() if r["n_distinct"] < threshold * 1.2]
    exact = df.agg(*[F.count_distinct(F.col(c)).alias(f"d{i}") for i, c in enumerate(small)]).first() if small else {}
    fixed = []
    for r in collected:
        d = r["n_distinct"]
        if r["column"] in small:
            d = exact[f"d{small.index(r['column'])}"] + (1 if r["non_null"] < r["row_count"] else 0)
        fixed.append((r["column"], r["data_type"], r["row_count"], r["non_null"], d))
    # One row per column of the profiled table.
    return df.sparkSession.createDataFrame(fixed, profile.schema)


def class_balance(df: DataFrame, label: str = "CSI") -> DataFrame:
    """Rows per label value, a missing label forming its own row."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
