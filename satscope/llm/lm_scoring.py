"""Scoring documents with a language model learned from the corpus.

All training documents are counted word by word.  The most frequent words are
the vocabulary of a recurrent network (:mod:`satscope.llm.recurrent`); all
others share one of its tokens, and a word's probability among them is its
smoothed share of the corpus counts.  So every word of a text has a
probability, and a text's score is the log10 probability of all of it.

The network reads every training document once.  The documents are dealt into
``ROUNDS`` rounds; a round is shared out to tasks, one for about ``TASK_WORDS``
words, whose weights are averaged at its end and are where the next begins.

Counts of up to ``COMMON`` frequent words go to every task; the counts of other
words are joined.  A document is held out when the CRC-32 of its id as text
leaves 2 when divided by 7; one without an id is not.  A null text is an empty
one, whose only token is its end.  Repeated rows are scored one by one.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from satscope.llm import recurrent
from satscope.llm.text import GAP
from satscope.session import saved

TASK_WORDS = 1_000_000
ROUNDS = 4
#: Sets of weights that one task adds up.
ADDED = 32
COMMON = 500_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The network's tokens for a text's end and for words outside its vocabulary.
END, OTHER = 0, 1


def _word_hashes(text: Column) -> Column:
    # Without white space at its ends, only an empty text has an empty word.
    trimmed = F.btrim(F.translate(text, UPPER, LOWER), F.lit(" \t\n\x0b\f\r"))
    none = F.array().cast("array<bigint>")
    return F.when(trimmed != "", F.transform(F.split(trimmed, GAP), lambda w: F.xxhash64(w))).otherwise(none)


def held_out(doc_id: Column) -> Column:
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


class Words:
    """Frequent words by hash, with their counts and network tokens."""

    def __init__(self, hashes: np.ndarray, counts: np.ndarray):
        order = np.argsort(hashes)
        self.hashes, self.counts = hashes[order], counts[order]
        self.tokens = np.full(len(hashes), OTHER, dtype=np.int64)
        top = np.lexsort((self.hashes, -self.counts))[: recurrent.VOCABULARY - 2]
        self.tokens[top] = np.arange(len(top)) + 2

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's count (0 if it isn't among these) and network token."""
        if len(self.hashes) == 0:
            return np.zeros(len(words), dtype=np.int64), np.full(len(words), OTHER)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        hit = self.hashes[at] == words
        return np.where(hit, self.counts[at], 0), np.where(hit, self.tokens[at], OTHER)


def _texts(tokens: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Each document's network tokens, its end last."""
    return [np.append(tokens[a:b], END) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]


def _average(learned: DataFrame, tasks: int) -> recurrent.Weights | None:
    """The mean of all tasks' weights, which are added up ``ADDED`` at a time, as often as it takes."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = {}, 0
        for batch in batches:
            for value in batch.column(0):
                weights, of = pickle.loads(value.as_py())
                total = {k: total.get(k, 0) + w.astype(np.float64) for k, w in weights.items()}
                n += of
        if n:
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps((total, n))], pa.binary())], ["weights"])

    while tasks > 1:
        tasks = math.ceil(tasks / ADDED)
        learned = saved(learned.repartition(tasks).mapInArrow(add, "weights binary"), "task-weights")
    last = learned.first()
    if last is None:
        return None
    total, n = pickle.loads(last["weights"])
    return {k: (w / n).astype(np.float32) for k, w in total.items()}


def fit_network(texts: DataFrame, counts: np.ndarray) -> recurrent.Weights:
    """Train on all rows of a (tokens) table; ``counts`` are the tokens' frequencies in it."""
    spark, weights = texts.sparkSession, recurrent.new_weights(counts)
    tasks = math.ceil(counts.sum() / TASK_WORDS / ROUNDS)
    dealt = texts.select("tokens", F.pmod(F.xxhash64("tokens", F.size("tokens")), F.lit(ROUNDS)).alias("round"))
    for i in range(ROUNDS):
        start = spark.sparkContext.broadcast(weights)

        def learn(batches: Iterator[pa.RecordBatch], start: Broadcast = start) -> Iterator[pa.RecordBatch]:
            first = next(batches, None)
            if first is not None:
                texts = (_texts(b.column(0).values.to_numpy(), b.column(0).offsets.to_numpy()) for b in chain([first], batches))
                learned = pickle.dumps((recurrent.train(start.value, texts), 1))
                yield pa.RecordBatch.from_arrays([pa.array([learned], pa.binary())], ["weights"])

        own = dealt.where(F.col("round") == i).select("tokens").repartition(max(tasks, 1))
        weights = _average(saved(own.mapInArrow(learn, "weights binary"), "task-weights"), max(tasks, 2)) or weights
    return weights


def score_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) of every row."""
    spark, kind = docs.sparkSession, docs.schema[doc_id].dataType.simpleString()
    rows = saved(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), held_out(F.col(doc_id)).alias("held_out"),
        _word_hashes(F.col(text)).alias("words"),
    ), "word-hashes")
    learned = rows.where("NOT held_out")
    counts = saved(learned.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("c")), "word-counts")
    n_docs = learned.count()
    sizes = {r["size"]: (r["n"], r["c"]) for r in counts.groupBy(F.floor(F.log2("c")).alias("size")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("c").alias("c")).collect()}
    n_words, n_distinct = sum(c for _, c in sizes.values()), sum(n for n, _ in sizes.values())
    least = max(sizes, default=0) + 1
    while least > 0 and sum(n for size, (n, _) in sizes.items() if size >= least - 1) <= COMMON:
        least -= 1
    common = counts.where(F.col("c") >= 2**least).toPandas()
    words = Words(common["word"].to_numpy(np.int64), common["c"].to_numpy(np.int64))
    in_network = words.tokens != OTHER
    by_token = np.zeros(recurrent.VOCABULARY)
    by_token[words.tokens[in_network]] = words.counts[in_network]
    by_token[END], by_token[OTHER] = n_docs, n_words - words.counts[in_network].sum()
    # What a word outside the network's vocabulary is a share of; 1 is for words never seen.
    others = float(by_token[OTHER] + n_distinct - in_network.sum() + 1)
    known = spark.sparkContext.broadcast(words)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(3)
            own, offsets = column.values.to_numpy(), column.offsets.to_numpy()
            c, tokens = known.value.find(own)
            per_text = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[offsets])
            rare, logs = c == 0, np.log10(c + 1.0)
            ends = np.concatenate([[0], np.cumsum(rare)])[offsets].astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1), batch.column(2), pa.array(per_text(c > 0).astype(np.int64)), pa.array(per_text(logs)),
                pa.array(per_text(np.where(tokens == OTHER, logs - np.log10(others), 0.0))),
                pa.ListArray.from_arrays(column.offsets, pa.array(tokens.astype(np.int16))), pa.ListArray.from_arrays(pa.array(ends), pa.array(own[rare])),
            ], ["row", "doc_id", "held_out", "known", "logs", "fixed", "tokens", "rare"])

    numbered = saved(rows.mapInArrow(
        number, f"row long, doc_id {kind}, held_out boolean, known long, logs double, fixed double, tokens array<short>, rare array<long>"
    ), "numbered-texts")
    weights = spark.sparkContext.broadcast(fit_network(numbered.where("NOT held_out").select("tokens"), by_token))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(0)
            found = recurrent.score(weights.value, _texts(column.values.to_numpy(), column.offsets.to_numpy())) / np.log(10)
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(found)], [*batch.schema.names[1:], "found"])

    kept = ["row", "doc_id", "held_out", "known", "logs", "fixed", "n_tokens"]
    # Saved before it is joined, so that no text is scored twice if Spark changes the join while it runs.
    scored = saved(numbered.withColumn("n_tokens", F.size("tokens").cast("long") + 1).select("tokens", *kept).mapInArrow(
        score, f"row long, doc_id {kind}, held_out boolean, known long, logs double, fixed double, n_tokens long, found double"
    ), "network-scores")
    rare = (
        numbered.select("row", F.explode("rare").alias("word")).join(counts.where(F.col("c") < 2**least), "word")
        .groupBy(F.col("row").alias("of")).agg(F.count(F.lit(1)).alias("rare_known"), F.sum(F.log10(F.col("c") + 1)).alias("rare_logs"))
    )
    logs = F.coalesce("rare_logs", F.lit(0.0))
    total = n_words + n_docs + (n_distinct + (n_docs > 0)) + 1
    return scored.join(rare, F.col("row") == F.col("of"), "left").select(
        "doc_id", "held_out", "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0)) + int(n_docs > 0)).cast("long").alias("n_known"),
        F.lit(n_words + n_docs).cast("long").alias("train_tokens"),
        (F.col("logs") + logs + float(np.log10(n_docs + 1)) - F.col("n_tokens") * float(np.log10(total))).alias("base_score"),
        (F.col("found") + F.col("fixed") + logs).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable every document is under a language model of the corpus."""
    return score_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))
