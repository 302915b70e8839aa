"""Removing long word sequences that an earlier document already has.

A window is ``WINDOW`` consecutive words of one document.  A document loses
every word covered by a window that also starts in a document with a smaller
id.  Only a small part of all windows repeats, so a count-min sketch finds
those that may, and only they are grouped exactly:

1. Each task counts its documents' windows in sketch cells; the cells are
   summed over all tasks and those counted twice or more are kept as bits.  A
   window is counted under its smallest half-length word sequence, which
   neighbouring windows mostly share.  Equal windows have equal smallest
   sequences, so this can overestimate a window's count but never miss one.
2. A second pass emits the windows whose cells are all set, by a 96-bit key.
   Grouping by that key gives the smallest document id of each window, and a
   join tells every later document which of its windows to remove.

The sketch has about four cells for each sequence it counts, up to
``MAX_CELLS``; a fuller sketch lets more windows through to the exact step and
loses none.

A null text has no words.  Rows without an id lose nothing and take nothing
from others.  Rows that repeat an id are one document each, and none of them is
earlier than the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from satscope.llm.text import let, split_words
from satscope.session import saved

WINDOW = 50
MAX_CELLS = 1 << 29
BLOCK = 1 << 16
WORDS_AT_ONCE = 1_000_000
#: Hits whose merged ranges are sent to every task; beyond that, texts are shuffled to them.
MAX_BROADCAST_RANGES = 1_000_000
#: Odd multipliers of the rolling hashes: of half windows, and of both halves of a window's key.
HALF, FIRST, SECOND = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93


def _rolling(words: np.ndarray, n: int, multiplier: int) -> np.ndarray:
    """A hash of every ``n`` consecutive values, from one running sum."""
    powers = np.cumprod(np.full(len(words), multiplier, dtype=np.uint64))
    back = np.cumprod(np.full(len(words), pow(multiplier, -1, 1 << 64), dtype=np.uint64))
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(words * powers)])
    mixed = (sums[n:] - sums[:-n]) * back[: len(words) - n + 1]
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(32))


def _smallest(values: np.ndarray, n: int) -> np.ndarray:
    """The minimum of every ``n`` consecutive values."""
    span = 1
    while span * 2 <= n:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (n - span)], values[n - span :]) if n > span else values


def _windows(batch: pa.RecordBatch, window: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Word hashes, and each window's row, place among them, start in its document and smallest half.

    The last column of ``batch`` has each document's word hashes; some
    documents are taken at a time.
    """
    column = batch.column(batch.num_columns - 1)
    offsets, words = column.offsets.to_numpy(), column.values.to_numpy().view(np.uint64)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + WORDS_AT_ONCE, side="right")) - 1)
        to = min(to, len(column))
        own, ends = words[offsets[at] : offsets[to]], offsets[at + 1 : to + 1] - offsets[at]
        if len(own) >= window:
            rows = np.repeat(np.arange(to - at), np.diff(ends, prepend=0))
            places = np.flatnonzero(rows[: len(own) - window + 1] == rows[window - 1 :])
            half = window // 2
            anchors = _smallest(_rolling(own, half, HALF), window - half + 1)[places]
            rows = rows[places] + at
            yield own, rows, places, places - (offsets[rows] - offsets[at]), anchors
        at = to


def _cells(anchors: np.ndarray, cells: int) -> list[np.ndarray]:
    """The anchors' cells in both rows of the sketch."""
    return [(anchors & np.uint64(cells - 1)).astype(np.int64), ((anchors >> np.uint64(32)) & np.uint64(cells - 1)).astype(np.int64) + cells]


def _word_hashes(text: Column) -> Column:
    return F.transform(split_words(text), lambda w: F.xxhash64(w))


def repeated_cells(texts: DataFrame, cells: int, window: int = WINDOW) -> np.ndarray:
    """The merged sketch of a (text) table: a bit for every cell that was counted twice or more."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, rows, _, _, anchors in _windows(batch, window):
                # Neighbours with the same smallest half are counted once.
                new = np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])])[: len(anchors)]
                hit, times = np.unique(np.concatenate(_cells(anchors[new], cells)), return_counts=True)
                first = np.flatnonzero(np.diff(hit // BLOCK, prepend=-1))
                parts = list(zip(first, [*first[1:], len(hit)], strict=True))
                yield pa.RecordBatch.from_arrays([
                    pa.array(hit[first] // BLOCK),
                    pa.array([(hit[a:b] % BLOCK).astype(np.uint16).tobytes() for a, b in parts], pa.binary()),
                    pa.array([np.packbits(times[a:b] > 1).tobytes() for a, b in parts], pa.binary()),
                ], ["block", "cells", "again"])

    def merge(key: tuple, parts: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(BLOCK, dtype=np.int32)
        for own, again in zip(parts["cells"], parts["again"], strict=True):
            own = np.frombuffer(own, dtype=np.uint16)
            counts[own] += 1 + np.unpackbits(np.frombuffer(again, dtype=np.uint8), count=len(own))
        return pd.DataFrame({"block": [key[0]], "bits": [np.packbits(counts > 1).tobytes()]})

    partial = texts.select(_word_hashes(F.col("text"))).mapInArrow(count, "block long, cells binary, again binary")
    merged = partial.groupBy("block").applyInPandas(merge, "block long, bits binary")
    bits = np.zeros(2 * cells // 8, dtype=np.uint8)
    for row in merged.toLocalIterator():
        bits[row["block"] * BLOCK // 8 :][: BLOCK // 8] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits


def repeated_ranges(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, version, begins, ends): the word ranges to remove from each (doc_id, text) row.

    ``version`` tells apart the texts of rows that repeat an id.
    """
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    cells = min(MAX_CELLS, max(BLOCK, 1 << (size // 20).bit_length()))
    shared = docs.sparkSession.sparkContext.broadcast(repeated_cells(docs, cells, window))

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = shared.value
        for batch in batches:
            for own, rows, places, starts, anchors in _windows(batch, window):
                seen = np.ones(len(anchors), dtype=bool)
                for cell in _cells(anchors, cells):
                    seen &= (bits[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
                rows, places = pa.array(rows[seen]), places[seen]
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(rows),
                    batch.column(1).take(rows),
                    pa.array(starts[seen], pa.int32()),
                    pa.array(_rolling(own, window, FIRST)[places].view(np.int64)),
                    pa.array((_rolling(own, window, SECOND)[places] >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                ], ["doc_id", "version", "start", "k1", "k2"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    hashed = docs.where("doc_id IS NOT NULL").select("doc_id", F.hash("text").alias("version"), _word_hashes(F.col("text")))
    found = saved(hashed.mapInArrow(candidates, f"doc_id {kind}, version int, start int, k1 long, k2 int"), "windows")
    owner = found.groupBy("k1", "k2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    later = found.join(owner.drop("last"), ["k1", "k2"]).where("first < doc_id")
    starts = later.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("start")).alias("starts"))
    s = F.col("starts")
    begins = F.filter(s, lambda x, i: (i == 0) | (x - F.get(s, i - 1) > window))
    ends = F.filter(s, lambda x, i: (i == F.size(s) - 1) | (F.get(s, i + 1) - x > window))
    return starts.select("doc_id", "version", begins.alias("begins"), F.transform(ends, lambda x: x + window).alias("ends"))


def remove_repeats(docs: DataFrame, window: int = WINDOW, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept) of every row; kept has the words that stay, joined by one space."""
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    ranges = saved(repeated_ranges(texts, window), "repeated-ranges")
    if ranges.agg(F.coalesce(F.sum(F.size("begins") + 4), F.lit(0))).first()[0] <= MAX_BROADCAST_RANGES:
        ranges = F.broadcast(ranges)
    rows = texts.withColumn("version", F.hash("text")).join(ranges, ["doc_id", "version"], "left")
    none = F.array().cast("array<int>")
    begins, ends = F.coalesce("begins", none), F.coalesce("ends", none)

    def keep(words: Column) -> Column:
        gaps = F.zip_with(
            F.concat(F.array(F.lit(0)), ends), F.concat(begins, F.array(F.size(words))),
            lambda end, begin: F.slice(words, end + 1, begin - end),
        )
        kept = F.flatten(gaps)
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            (F.size(words) - F.size(kept)).cast("long").alias("n_removed"),
            F.array_join(kept, " ").alias("kept"),
        )

    return rows.select("doc_id", let(split_words(F.col("text")), keep).alias("r")).select("doc_id", "r.*")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document an earlier one has, and a digest of those that stay."""
    rows = remove_repeats(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
