"""The trie of conversation openings: what conversations share from their first turn on.

Serving or training on conversations that open alike needs each shared opening
only once.  A node stands for a sequence of first turns that at least one
conversation has; its parent has one turn less.  The root is the empty opening.

Turns are put in order by ``turn`` (null first), then role and text.  A null
role or text is an empty one; rows without a conversation id are left out.
Repeated rows are turns of their own.  An empty table has no nodes.

Figures about all that lies below a node come from an Euler tour of the trie: an
arc enters each node and another leaves it, and each arc points to the next.
The sums from every arc to the tour's end are found by ranking that list; what
lies between entering and leaving a node is its subtree.  A conversation, node
or group of copies of any size is shared out over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from satscope.llm.ordering import in_order, sums_to_end
from satscope.session import saved

#: Turns of one conversation that one task adds up.
BLOCK = 1000
#: Ids that differ only in so many last bits are listed together.
LISTED_BITS = 14


@dataclass
class PrefixTrie:
    """``nodes`` has a row per node, and ``ends`` (node, conv_id) the node where each conversation ends."""

    nodes: DataFrame
    ends: DataFrame


def opening_keys(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, a, b, parent_a, parent_b, n_bytes) for each turn of each conversation.

    ``a`` and ``b`` are sums of hashes of all turns up to this one, each hashed
    with its position, so equal openings, and only they, have equal sums.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    placed = in_order(rows, ["conv_id", "turn", "role", "text"], [
        F.col("conv_id"), F.xxhash64("role", "text").alias("x"), F.xxhash64("text", F.lit(1), "role").alias("y"),
        F.octet_length("text").cast("long").alias("n_bytes"),
    ])
    first = placed.groupBy("conv_id").agg(F.min("place").alias("first"))
    depth = (F.col("place") - F.col("first") + 1).alias("depth")
    deep = placed.join(first, "conv_id").select("conv_id", depth, "x", "y", "n_bytes")
    own = [F.xxhash64("depth", *pair).cast("decimal(20,0)").alias(c) for c, pair in (("x", ["x", "y"]), ("y", ["y", "x"]))]
    hashed = deep.select("conv_id", "depth", F.floor((F.col("depth") - 1) / BLOCK).alias("block"), *own, "n_bytes")
    inside = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    summed = hashed.select("*", F.sum("x").over(inside).alias("a"), F.sum("y").over(inside).alias("b"))
    # Long conversations have several blocks, whose totals go into the later ones.
    ends = summed.where(F.col("depth") % BLOCK == 0).select("conv_id", (F.col("block") + 1).alias("block"), "a", "b")
    so_far = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    before = ends.select("conv_id", "block", F.sum("a").over(so_far).alias("before_a"), F.sum("b").over(so_far).alias("before_b"))
    zero = F.lit(0).cast("decimal(38,0)")
    total = {c: (F.col(c) + F.coalesce(f"before_{c}", zero)).cast("decimal(38,0)") for c in "ab"}
    return summed.join(before, ["conv_id", "block"], "left").select(
        "conv_id", "depth", *[total[c].alias(c) for c in "ab"],
        *[(total[c] - F.col(own)).cast("decimal(38,0)").alias(f"parent_{c}") for c, own in (("a", "x"), ("b", "y"))], "n_bytes",
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """The trie of a (conv_id, turn, role, text) table.

    ``conversations`` lists all conv_ids where some have no turns.  Nodes have
    ``node``, the smallest ``conv_id`` with the opening, its ``depth``, its
    parent's smallest ``parent_conv_id``, the number of conversations
    ``n_convs`` and of children ``n_children``.  For all nodes from this one
    down there are the number of childless ones, ``n_leaves``, and
    ``saved_bytes``: how much text is stored once less for each further
    conversation.  ``first_arc`` and ``last_arc`` are places in the tour, so a
    node lies below another if its arcs lie between the other's.
    """
    ids = (turns if conversations is None else conversations).select("conv_id").where("conv_id IS NOT NULL").distinct()
    zero, none = F.lit(0).cast("decimal(38,0)"), F.lit(None).cast("decimal(38,0)")
    empty = ids.select(
        "conv_id", F.lit(0).cast("long").alias("depth"), zero.alias("a"), zero.alias("b"),
        none.alias("parent_a"), none.alias("parent_b"), F.lit(0).cast("long").alias("n_bytes"),
    )
    openings = saved(opening_keys(turns).unionAll(empty), "openings")
    found = saved(openings.groupBy("depth", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.max("n_bytes").alias("n_bytes"),
        F.max("parent_a").alias("parent_a"), F.max("parent_b").alias("parent_b"),
    ), "trie-nodes")
    parents = found.select(
        (F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"),
        F.col("conv_id").alias("parent_conv_id"),
    )
    with_parent = found.join(parents, ["depth", "parent_a", "parent_b"], "left")
    columns = ["depth", "parent_conv_id", "conv_id", "a", "b", "n_convs", "n_bytes"]
    nodes = saved(in_order(with_parent, columns[:3], [F.col(c) for c in columns], "node"), "trie-nodes")

    # Siblings have consecutive numbers, so a family is its first child and its size.
    families = nodes.where("depth > 0").groupBy("depth", "parent_conv_id").agg(
        F.min("node").alias("first"), F.count(F.lit(1)).alias("n_children")
    )
    families = saved(families.join(
        nodes.select((F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"), F.col("node").alias("parent")),
        ["depth", "parent_conv_id"],
    ).select("parent", "first", "n_children"), "trie-families")
    youngest = families.select((F.col("first") + F.col("n_children") - 1).alias("node"), F.col("parent").alias("leave_to"))
    nodes = nodes.join(families.withColumnRenamed("parent", "node"), "node", "left").join(youngest, "node", "left")
    arc = lambda item, after, leaves, saving: F.struct(
        item.alias("item"), after.alias("after"), F.lit(1).cast("long").alias("arcs"),
        leaves.cast("long").alias("leaves"), saving.cast("long").alias("saved_bytes"))
    enter, leave = F.col("node") * 2, F.col("node") * 2 + 1
    sibling = F.when(F.col("depth") > 0, (F.col("node") + 1) * 2)
    tour = nodes.select(F.inline(F.array(
        arc(enter, F.coalesce(F.col("first") * 2, leave), F.col("first").isNull(), (F.col("n_convs") - 1) * F.col("n_bytes")),
        arc(leave, F.coalesce(F.col("leave_to") * 2 + 1, sibling), F.lit(0), F.lit(0)),
    )))
    sums = sums_to_end(tour, ["arcs", "leaves", "saved_bytes"])
    entering = F.col("item") % 2 == 0
    between = lambda c: F.sum(F.when(entering, F.col(c)).otherwise(-F.col(c)))
    below = sums.groupBy(F.floor(F.col("item") / 2).alias("node")).agg(
        between("leaves").alias("n_leaves"), between("saved_bytes").alias("saved_bytes"),
        F.max("arcs").alias("from_enter"), F.min("arcs").alias("from_leave"),
    )
    n_arcs = 2 * found.count()
    ends = openings.groupBy("conv_id").agg(F.max_by(F.struct("depth", "a", "b"), "depth").alias("last")).select("conv_id", "last.*")
    return PrefixTrie(
        nodes.join(below, "node").select(
            "node", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
            "n_leaves", "saved_bytes", (n_arcs - F.col("from_enter")).alias("first_arc"), (n_arcs - F.col("from_leave")).alias("last_arc"),
        ),
        ends.join(nodes.select("depth", "a", "b", "node"), ["depth", "a", "b"]).select("node", "conv_id"),
    )


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's lists, joined in the order in which they come."""
    node, digest = None, None
    for batch in batches:
        done: list[tuple[int, str]] = []
        for of, ids in zip(batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            if of == node:
                digest.update(b",")
            else:
                if digest is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = of, hashlib.sha256()
            digest.update(ids.encode())
        yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.int64()), pa.array([d for _, d in done], pa.string())], ["node", "sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.int64()), pa.array([digest.hexdigest()])], ["node", "sha256"])


def end_digests(ends: DataFrame) -> DataFrame:
    """(node, sha256) of the ascending, comma-joined ids of the conversations that end at a node.

    Tries can be compared by it.  Ids are listed in bounded pieces, and a task
    holds one piece at a time, however many conversations are the same.
    """
    pieces = ends.groupBy("node", F.shiftright("conv_id", LISTED_BITS).alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )
    return pieces.repartition("node").sortWithinPartitions("node", "piece").mapInArrow(_hash_lists, "node long, sha256 string")
