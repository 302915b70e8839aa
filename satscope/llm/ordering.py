"""Order and linked lists over whole tables, without a task that sees all rows."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from satscope.session import saved

#: Spark numbers the rows of a task from its partition's number times 2 ** 33.
TASK_BITS = 33


def in_order(df: DataFrame, order: list[str], keep: list[Column], name: str = "place") -> DataFrame:
    """``keep`` of every row with its 0-based consecutive place in the order of ``order``, nulls first.

    Each task sorts a range of the order and numbers its rows.  Only the
    ranges' sizes, one number a task, are added up outside the tasks.  Equal
    rows get neighbouring places.
    """
    numbered = (
        df.repartitionByRange(*order).sortWithinPartitions(*order)
        .select(*keep, F.monotonically_increasing_id().alias(name))
    )
    ranged = saved(numbered, "in-order")
    task = F.shiftright(name, TASK_BITS).cast("int")
    sizes = {r["task"]: r["count"] for r in ranged.groupBy(task.alias("task")).count().collect()}
    starts = [0, *itertools.accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0)))]
    inside = F.col(name).bitwiseAND(F.lit((1 << TASK_BITS) - 1))
    return ranged.withColumn(name, F.get(F.array(*[F.lit(s).cast("long") for s in starts]), task) + inside)


def _tails(values: list[str]):
    """A task that sums up a whole list, which must be short."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if not held:
            return
        table = pa.Table.from_batches(held)
        items = table["item"].to_numpy()
        order = np.argsort(items)
        after = table["after"].fill_null(-1).to_numpy()
        at = np.minimum(np.searchsorted(items, after, sorter=order), len(items) - 1)
        # One more place, which points to itself and adds nothing, stands for the end.
        jump = np.append(np.where(items[order[at]] == after, order[at], len(items)), len(items))
        sums = [np.append(table[v].to_numpy(), 0) for v in values]
        while (jump != len(items)).any():
            sums = [s + s[jump] for s in sums]
            jump = jump[jump]
        yield pa.RecordBatch.from_arrays([pa.array(items), *[pa.array(s[:-1]) for s in sums]], ["item", *values])

    return run


def sums_to_end(links: DataFrame, values: list[str], alone: int = 50_000) -> DataFrame:
    """(item, ``values``) with each value summed from an item to the end of its linked list.

    ``links`` has one row per item, with the ``after`` that follows it (null at
    the end) and whole-number ``values``.  In every round each item draws a
    coin, and heads take over the tails that follow them, which shortens the
    list by about a quarter.  Once ``alone`` items are left, one task sums them
    up.  Then the rounds are undone: an item that was taken over has its own
    values plus the sums of what follows it.  All joins are on unique keys, and
    all rounds together handle about four times the list.
    """
    rest, rounds = saved(links.select("item", "after", *values), "list"), []
    while rest.count() > alone:
        heads = F.xxhash64("item", F.lit(len(rounds))).bitwiseAND(F.lit(1)) == 1
        tails = rest.where(~heads).select([F.col(c).alias(f"gone_{c}") for c in rest.columns])
        met = rest.where(heads).join(tails, F.col("after") == F.col("gone_item"), "full")
        alone_tail, taken = F.col("item").isNull(), F.col("item").isNotNull() & F.col("gone_item").isNotNull()
        pairs = saved(met.select(
            F.coalesce("item", "gone_item").alias("item"),
            F.when(alone_tail | taken, F.col("gone_after")).otherwise(F.col("after")).alias("after"),
            *[(F.coalesce(v, F.lit(0)) + F.coalesce(f"gone_{v}", F.lit(0))).alias(v) for v in values],
            *[F.when(taken, F.col(f"gone_{c}")).alias(f"gone_{c}") for c in rest.columns],
        ), "list")
        rounds.append(pairs.where("gone_item IS NOT NULL").select([F.col(f"gone_{c}").alias(c) for c in rest.columns]))
        rest = pairs.select("item", "after", *values)
    schema = ", ".join(f"{c} long" for c in ["item", *values])
    known = saved(rest.repartition(1).mapInArrow(_tails(values), schema), "list-sums")
    for gone in reversed(rounds):
        later = known.select(F.col("item").alias("later"), *[F.col(v).alias(f"later_{v}") for v in values])
        found = gone.join(later, F.col("after") == F.col("later"), "left").select(
            "item", *[(F.col(v) + F.coalesce(f"later_{v}", F.lit(0))).alias(v) for v in values]
        )
        known = known.unionAll(saved(found, "list-sums"))
    return known
