"""Mixing document sources to target weights.

Every source gets a share of the corpus's words by its weight, but no more
than ``max_repeats`` times the words it has; what it can't take goes to the
others by weight.  A source's repetition rate is its target divided by its
size.  Each document is then emitted floor(rate) times, plus once more with a
probability equal to the fraction.  That draw comes from a hash of the
document's id, so reruns agree.  Of ``DRAWS`` seeds, each source uses the one
whose total comes nearest to its target, which matters for sources with a few
very long documents.

A null text has no words, and an empty document is emitted like any other.
Documents without a source form a source of their own.  Repeated rows are
emitted independently of each other but draw alike.  An empty table gives an
empty mix.  Other columns pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from satscope.llm.text import count_words, free_name
from satscope.operators.stats import consecutive_index
from satscope.session import saved

WEIGHTS = (1, 2, 3)
MAX_REPEATS = 3
DRAWS = 32


def _draw(doc_id: Column, seed: Column) -> Column:
    """A number in [0, 1) that depends on the id and the seed only."""
    return F.pmod(F.xxhash64(doc_id, seed), F.lit(1 << 53)) / F.lit(float(1 << 53))


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """(source, source_size, target) of a (doc_id, source, size) table.

    Sources in code-point order, null last, weigh ``weights``, repeating.  All
    steps are aggregates over one row per source, whatever their number.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = [F.col("source").isNull(), F.col("source")]
    ranked = consecutive_index(per_source, order, "place")
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("place") - 1) % len(weights)).cast("int"))
    ranked = saved(ranked.select("source", "source_size", weight.alias("weight")), "source-weights")
    cap = F.col("source_size") * float(max_repeats)
    total = ranked.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    per_weight, capped = 0.0, -1
    while True:
        # The share per weight only rises, so a source that is full stays full.
        full = cap < F.col("weight") * per_weight
        row = ranked.agg(
            F.count_if(full).alias("n"),
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)).alias("taken"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("open"),
        ).first()
        if row["n"] == capped or row["open"] == 0:
            break
        capped = row["n"]
        per_weight = (total - row["taken"]) / row["open"]
    return ranked.select("source", "source_size", F.least(cap, F.col("weight") * per_weight).alias("target"))


def _rates(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Adds each source's whole copies, fraction and the seed that comes nearest to its target."""
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    rates = targets.withColumn("whole", F.floor(rate)).withColumn("fraction", rate - F.floor(rate))
    totals = (
        sizes.join(rates.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
        .groupBy("of")
        .agg(*[F.sum(F.when(_draw(F.col("doc_id"), F.lit(k)) < F.col("fraction"), F.col("size")).otherwise(0)).alias(f"d{k}")
               for k in range(DRAWS)])
    )
    both = rates.join(totals, F.col("source").eqNullSafe(F.col("of")))
    short = F.col("target") - F.col("whole") * F.col("source_size")
    misses = F.array(*[F.struct(F.abs(F.col(f"d{k}") - short).alias("miss"), F.lit(k).alias("seed")) for k in range(DRAWS)])
    return both.select("source", "source_size", "target", "whole", "fraction", F.array_min(misses)["seed"].alias("seed"))


def plan_mix(
    docs: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS,
    doc_id: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """One row per document: (doc_id, source, size, source_size, target, copies)."""
    sizes = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), count_words(F.col(text)).alias("size"))
    sizes = saved(sizes, "document-sizes")
    rates = saved(_rates(sizes, source_targets(sizes, weights, max_repeats)), "source-rates").withColumnRenamed("source", "of")
    copies = F.col("whole") + F.when(_draw(F.col("doc_id"), F.col("seed")) < F.col("fraction"), 1).otherwise(0)
    return sizes.join(rates, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", copies.cast("long").alias("copies")
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = WEIGHTS, max_repeats: int = MAX_REPEATS,
    doc_id: str = "doc_id", text: str = "text", source: str = "source", copy: str = "copy",
) -> DataFrame:
    """The mixed corpus: every row as often as the mix takes it, numbered from 1 in ``copy``."""
    sizes = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), count_words(F.col(text)).alias("size"))
    sizes = saved(sizes, "document-sizes")
    rates = saved(_rates(sizes, source_targets(sizes, weights, max_repeats)), "source-rates")
    plan = free_name(docs.columns, "mix_plan")
    rates = rates.select(F.struct(*rates.columns).alias(plan))
    r = F.col(plan)
    copies = r["whole"] + F.when(_draw(docs[doc_id], r["seed"]) < r["fraction"], 1).otherwise(0)
    number = free_name(docs.columns, copy)
    return (
        docs.join(rates, docs[source].eqNullSafe(r["source"]))
        .where(copies > 0)
        .select(*[docs[c] for c in docs.columns], F.explode(F.sequence(F.lit(1), copies.cast("int"))).alias(number))
    )


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix of all sources takes of each document, in words."""
    plan = plan_mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return plan.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"
    )
