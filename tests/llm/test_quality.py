"""Quality voting against plain counts, and words learned from labels; all texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from satscope.llm import quality


def plain_repeats(words: list[str]) -> int:
    windows = Counter(zip(words, words[1:], words[2:]))
    return len({i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)})


@pytest.mark.parametrize("position_bits", [24, 4])
def test_counts_match_plain_ones(spark, monkeypatch, position_bits):
    # With few bits for positions, longer texts go the way of those with millions of words.
    monkeypatch.setattr(quality, "POSITION", (1 << position_bits) - 1)
    draw = random.Random(1)
    texts = [" ".join(draw.choice("abcde") for _ in range(n)) for n in (1, 2, 3, 4, 15, 17, 18, 19, 60, 500)]
    texts += [None, "", " \n\t", "a b\na b\n\n\na b\n#x <y>", "ä ö ü ä ö ü"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in quality.judge_documents(docs).collect()}
    for i, text in enumerate(texts):
        words = (text or "").split()
        lines = [line for line in (text or "").split("\n") if line.strip()]
        repeats = plain_repeats(words)
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"]) == (len(words), sum(map(len, words)), repeats)
        assert (got[i]["n_dup_lines"], got[i]["n_symbols"]) == (len(lines) - len(set(lines)), sum((text or "").count(c) for c in "#*$%&|<>"))
        assert got[i]["base_failed"] == (len(words) < 50 or 100 * repeats > 50 * len(words))


def test_words_learned_from_labels_find_other_toxic_texts(spark):
    draw = random.Random(2)
    common = [a + b + c for a in "bdfgk" for b in "aeiou" for c in ("lon", "mer", "sti", "rand")]

    def text(toxic: bool) -> str:
        words = [draw.choice(common) for _ in range(80)]
        return " ".join(words + (draw.sample(["Grumfel!", "snorvik,", "blaxen"], 2) if toxic else []))

    rows = [(i, text(i % 5 == 0), i % 5 == 0) for i in range(600)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(None, None), (1000, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(bad)) for i, _, bad in rows if i < 300] + [(None, 1), (1000, 1), (7, None)], "doc_id long, toxic int")
    words = quality.learn_abusive_words(docs, labels)
    assert words == ["blaxen", "grumfel", "snorvik"]
    kept = {r["doc_id"]: r["kept"] for r in quality.judge_documents(docs, words).collect()}
    assert sum(kept[i] for i, _, bad in rows if bad and i >= 300) == 0
    assert all(kept[i] for i, _, bad in rows if not bad and i >= 300)
    assert quality.learn_abusive_words(docs, labels.where("toxic = 0")) == quality.learn_abusive_words(docs, labels.limit(0)) == []
