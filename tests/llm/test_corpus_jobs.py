"""Corpus operators against brute-force versions, on small rows that include odd ones.

All texts, secrets included, are made up for these tests.
"""

from __future__ import annotations

import random
import re

import pytest

import corpus_pipeline
from satscope.llm import decontamination, line_dedup, mixing, quality, secrets, simhash, substring_dedup


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice("abcdefgh") * draw.randint(1, 3) + str(draw.randint(0, 99)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    passage = prose(1, 60)
    texts = [
        passage, passage, f"{prose(2, 70)} {passage}", f"{passage} {prose(3, 5)}", prose(4, 300), None, "", "word", "Ab  c\td",
        f"{prose(5, 60)} password=hunter22x tail", f"key AKIA{'Q7' * 10} and {'0a1b2c' * 5}",
    ]
    rows = [(i, t, "a" if i % 3 else None, "extra") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(3)


def texts_of(docs):
    return {r["doc_id"]: r["text"] or "" for r in docs.collect()}


def test_pattern_secrets_have_exact_spans(docs):
    rules = [(re.compile(p.replace("(?i)", ""), re.I if "(?i)" in p else 0), g, least) for _, p, g, least in secrets.PATTERNS]
    want = {
        i: sorted((m.start(), k, m.end()) for k, (p, g, least) in enumerate(rules) for m in p.finditer(t) if len(m[g]) >= least)
        for i, t in texts_of(docs).items()
    }
    got = {r["doc_id"]: sorted((s["start"], s["rank"], s["end"]) for s in r["base"]) for r in secrets.find_secrets(docs).collect()}
    assert got == want


def test_repeated_passages_go_from_later_documents(docs):
    words = {i: t.split() for i, t in texts_of(docs).items()}
    first: dict[tuple, int] = {}
    for i in sorted(words):
        for a in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][a : a + 50]), i)
    for r in substring_dedup.remove_repeats(docs).collect():
        own = words[r["doc_id"]]
        gone = {k for a in range(len(own) - 49) if first[tuple(own[a : a + 50])] < r["doc_id"] for k in range(a, a + 50)}
        assert (r["n_words"], r["n_removed"]) == (len(own), len(gone))
        assert r["kept"] == " ".join(w for k, w in enumerate(own) if k not in gone)


def test_near_duplicates_share_a_group(docs):
    got = {r["doc_id"]: r["component_id"] for r in simhash.simhash_groups(docs).collect()}
    assert got[1] == got[0] == 0 and got[6] == got[5] == 5 and got[4] == 4


def test_one_row_of_each_group_stays(spark):
    a, b, c, d = (prose(seed, 80) for seed in (11, 12, 13, 14))
    rows = [(1, a), (1, b), (2, a), (2, a), (None, b), (None, c), (None, c), (3, d), (3, d), (None, None), (None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = [(r["doc_id"], r["text"] or "") for r in simhash.keep_one_per_group(docs).collect()]
    assert sorted(got, key=str) == sorted([(1, a), (1, b), (None, c), (3, d), (None, "")], key=str)


def test_benchmark_passages_are_found(spark, docs):
    items = spark.createDataFrame([(1, prose(4, 300)[:200]), (2, None), (3, "not there at all")], "item_id long, text string")
    assert [r["doc_id"] for r in decontamination.contaminated_documents(docs, items).collect()] == [4]


def test_repeated_words_are_counted(docs):
    got = {r["doc_id"]: r for r in quality.judge_documents(docs).collect()}
    assert got[4]["n_words"] == 300 and got[5]["n_words"] == 0 and not got[5]["kept"]


def test_mix_repeats_no_document_over_three_times(docs):
    got = mixing.plan_mix(docs).collect()
    assert len(got) == 11 and all(0 <= r["copies"] <= 3 for r in got)
    assert all(r["target"] <= 3 * r["source_size"] for r in got)


def test_lines_that_a_site_repeats_go(spark):
    rows = [(i, "s", f"menu\nown {i}") for i in range(10)] + [(10, "t", "menu"), (11, None, None)]
    pages = spark.createDataFrame(rows, "id long, site string, text string")
    got = {r["id"]: r["text"] for r in line_dedup.remove_boilerplate(pages, "site", max_ratio=0.5).collect()}
    assert got == {i: f"own {i}" for i in range(10)} | {10: "menu", 11: None}


def test_small_sites_lose_lines_that_all_their_pages_have(spark):
    rows = [(i, "three", f"menu\n{'some' if i else 'none'}\nown {i}") for i in range(3)] + [(3, "one", "menu"), (4, "two", "menu\nx"), (5, "two", "menu")]
    pages = spark.createDataFrame(rows, "id long, site string, text string")
    got = {r["id"]: r["text"] for r in line_dedup.remove_boilerplate(pages, "site").collect()}
    assert got == {0: "none\nown 0", 1: "some\nown 1", 2: "some\nown 2", 3: "menu", 4: "x", 5: ""}
    assert line_dedup.remove_boilerplate(pages.where("id < 0"), "site").collect() == []


def test_pipeline_removes_lines_of_a_fortieth_of_a_source(spark):
    rows = [(i, "s", f"own {i}\nmenu" if i < 5 else f"own {i}", 0) for i in range(200)]
    pages = spark.createDataFrame(rows, "doc_id long, source string, text string, n_chars long")
    got = {r["doc_id"]: r["text"] for r in corpus_pipeline.without_boilerplate(spark, pages, "").collect()}
    assert got == {i: f"own {i}" for i in range(200)}
