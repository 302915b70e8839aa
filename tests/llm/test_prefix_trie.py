"""The trie of openings and the ranking of linked lists, against plain versions.

All conversations are made up for these tests.
"""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from satscope.llm import prefix_trie as tries
from satscope.llm.ordering import in_order, sums_to_end

SCHEMA = "conv_id long, turn long, role string, text string, node string"


def plain_nodes(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for i, talk in talks.items():
        for d in range(len(talk) + 1):
            members[tuple(talk[:d])].append(i)
        ends[tuple(talk)].append(i)
    below = lambda top: [k for k in members if k[: len(top)] == top]
    children = lambda top: [k for k in below(top) if len(k) == len(top) + 1]
    digest = lambda k: hashlib.sha256(",".join(map(str, sorted(ends[k]))).encode()).hexdigest() if k in ends else None
    return {(
        min(m), len(k), min(members[k[:-1]]) if k else None, len(m), len(children(k)), sum(not children(x) for x in below(k)),
        sum((len(members[x]) - 1) * len(x[-1][1].encode()) for x in below(k) if x), digest(k),
    ) for k, m in list(members.items())}


def found_nodes(trie: tries.PrefixTrie) -> list[tuple]:
    rows = trie.nodes.join(tries.end_digests(trie.ends), "node", "left")
    return [tuple(r) for r in rows.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "sha256").collect()]


def test_trie_equals_the_plain_one(spark, monkeypatch):
    monkeypatch.setattr(tries, "BLOCK", 3)
    monkeypatch.setattr(tries, "LISTED_BITS", 1)
    draw = random.Random(3)
    talks = {i: [(draw.choice("ua"), draw.choice(["ä", "b", "", "ccc"])) for _ in range(draw.randint(1, 9))] for i in range(60)}
    talks |= {i: talks[0] for i in range(100, 130)} | {200: [("u", "b")] * 25, 201: [("u", "b")] * 24, 300: []}
    rows = [(i, None if d == 0 else d, role or None, text or None, "x") for i, talk in talks.items() for d, (role, text) in enumerate(talk)]
    draw.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "u", "lost", "x")], SCHEMA)
    got = found_nodes(tries.prefix_trie(turns, spark.createDataFrame([(i,) for i in talks], "conv_id long")))
    want = plain_nodes(talks)
    assert len(got) == len(want) and set(got) == want


def test_arcs_enclose_the_arcs_of_all_nodes_below(spark):
    rows = [(1, 1, "u", "a", ""), (1, 2, "a", "b", ""), (2, 1, "u", "a", ""), (2, 2, "a", "c", ""), (3, 1, "u", "d", "")]
    nodes = {(r["conv_id"], r["depth"]): (r["first_arc"], r["last_arc"]) for r in tries.prefix_trie(spark.createDataFrame(rows, SCHEMA)).nodes.collect()}
    assert sorted(x for arcs in nodes.values() for x in arcs) == list(range(10)) and nodes[1, 0] == (0, 9)
    inside = lambda x, y: nodes[y][0] < nodes[x][0] and nodes[x][1] < nodes[y][1]
    assert inside((1, 2), (1, 1)) and inside((2, 2), (1, 1)) and not inside((3, 1), (1, 1))


def test_no_conversations_have_no_nodes(spark):
    assert found_nodes(tries.prefix_trie(spark.createDataFrame([], SCHEMA))) == []


def test_list_sums_over_several_rounds(spark):
    order = random.Random(1).sample(range(1000), 1000)
    links = list(zip(order, [*order[1:], None], [i % 7 for i in order], strict=True))
    got = {r["item"]: r["v"] for r in sums_to_end(spark.createDataFrame(links, "item long, after long, v long"), ["v"], alone=20).collect()}
    total, want = 0, {}
    for i in reversed(order):
        total += i % 7
        want[i] = total
    assert got == want


def test_places_are_consecutive_with_nulls_first(spark):
    rows = [(x,) for x in (5, None, 3, 3, 9, 1, None)]
    got = in_order(spark.createDataFrame(rows, "x long").repartition(3), ["x"], [F.col("x")]).orderBy("place").collect()
    assert [tuple(r) for r in got] == [(x, i) for i, x in enumerate((None, None, 1, 3, 3, 5, 9))]
