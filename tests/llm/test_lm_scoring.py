"""The language model learns from every document that is not held out.

All texts are made up for these tests.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from satscope.llm import lm_scoring, recurrent


def test_network_gets_every_training_document(spark, monkeypatch):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a b c d "), 100).alias("text"))
    got = []

    def fit(texts, counts):
        got.append(texts.count())
        return recurrent.new_weights(counts)

    monkeypatch.setattr(lm_scoring, "fit_network", fit)
    lm_scoring.score_documents(docs)
    assert got == [docs.where(~lm_scoring.held_out(F.col("doc_id"))).count()]


def test_training_reads_all_batches():
    start = recurrent.new_weights(np.zeros(recurrent.VOCABULARY))
    first, second = [np.array([2, 3] * 40)] * 64, [np.array([70, 90] * 40)] * 64
    one, both = recurrent.train(start, iter([first])), recurrent.train(start, iter([first, second]))
    assert recurrent.score(both, second[:1])[0] > recurrent.score(one, second[:1])[0] + 10


def test_fitted_network_beats_word_counts(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a b c d "), 20).alias("text"))
    sums = lm_scoring.score_documents(docs).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > sums[1] / 2


def test_lanes_score_like_single_texts():
    draw = np.random.default_rng(3)
    weights = recurrent.new_weights(np.zeros(recurrent.VOCABULARY))
    texts = [draw.integers(0, recurrent.VOCABULARY, size=n) for n in (40, 0, 3, 17, 1, 1, 30)]
    alone = [recurrent.score(weights, [t])[0] for t in texts]
    assert np.allclose(recurrent.score(weights, texts, width=2), alone, atol=1e-3)
    assert len(recurrent.score(weights, [])) == 0


def test_counts_and_base_score_equal_the_plain_ones(spark):
    texts = ["a b c", None, "", "A a  b", "x y", "b " * 50, "a b c", "rare"]
    rows = [(i, texts[i % len(texts)], "own") for i in range(40)]
    docs = spark.createDataFrame([*rows, (3, "b a", "own")], "doc_id long, text string, words string").repartition(3)
    held = lambda i: zlib.crc32(str(i).encode()) % 7 == 2
    tokens = lambda t: [*(t or "").lower().split(), None]
    counts = Counter(w for i, t, _ in docs.collect() if not held(i) for w in tokens(t))
    n, size = sum(counts.values()), len(counts)
    want = sorted((
        i, held(i), len(tokens(t)), sum(w in counts for w in tokens(t)), n,
        round(sum(math.log10((counts[w] + 1) / (n + size + 1)) for w in tokens(t)), 6),
    ) for i, t, _ in docs.collect())
    got = lm_scoring.score_documents(docs).collect()
    assert sorted((*r[:5], round(r["base_score"], 6)) for r in got) == want and all(r["score"] < 0 for r in got)
    assert lm_scoring.score_documents(docs.limit(0)).count() == 0
