"""Token counts of documents under a tokenizer file.

A tokenizer that cuts at white space and drops it gives a word the same pieces
wherever it stands.  So a worker counts the pieces of each distinct word once
and keeps the count for later tasks: the words of a batch are encoded as a
dictionary, its new entries are counted, and the counts are joined to every
document's words by their codes and summed.
No token ids are kept.  Tokenizers that treat white space otherwise get whole
texts.

A null text counts as empty.  Special strings inside a text are handled as the
tokenizer does by default.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOKENIZER = "word_bpe_49k.json"
#: Distinct words whose counts a worker remembers before it starts anew.
REMEMBERED = 2_000_000
CHARS_AT_ONCE = 2_000_000


class PieceCounter:
    """Counts the pieces of texts; remembers each distinct word's count."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known: dict[bytes, int] = {}
        added = self.tokenizer.get_added_tokens_decoder().values()
        apart = [len(self._encode(t)) for t in ("a b", "a", "b", " ")]
        self.by_word = apart[0] == apart[1] + apart[2] and apart[3] == 0 and not any(
            t.lstrip or t.rstrip or t.single_word or len(t.content.split()) != 1 for t in added
        )

    def _encode(self, text: str):
        return self.tokenizer.encode(text, add_special_tokens=False)

    def _learn(self, words: list[bytes]) -> None:
        """Encode the words as one text and give each piece to the word it starts in."""
        text = b" ".join(words).decode("utf-8")
        word_at = np.cumsum(np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32) == ord(" "))
        starts = np.array([start for start, _ in self._encode(text).offsets], dtype=np.int64)
        self.known.update(zip(words, np.bincount(word_at[starts], minlength=len(words)).tolist(), strict=True))

    def _pieces(self, words: list[bytes]) -> np.ndarray:
        if len(self.known) > REMEMBERED:
            self.known.clear()
        if new := [w for w in words if w not in self.known]:
            self._learn(new)
        return np.array([self.known[w] for w in words], dtype=np.int64)

    def count(self, texts: list[str]) -> np.ndarray:
        if not self.by_word:
            return np.array([len(self._encode(t)) for t in texts], dtype=np.int64)
        split = [t.encode("utf-8").split() for t in texts]
        coded = pa.array([w for words in split for w in words], pa.binary()).dictionary_encode()
        pieces = self._pieces(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        ends = np.concatenate([[0], np.cumsum(pieces)])[np.cumsum([len(words) for words in split])]
        return np.diff(ends, prepend=0)


@lru_cache(maxsize=2)
def _worker_counter(definition: str) -> PieceCounter:
    return PieceCounter(definition)


def count_tokens(docs: DataFrame, definition: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every text, under the tokenizer that ``definition`` (JSON) describes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _worker_counter(definition)
        for batch in batches:
            texts = batch.column(2).to_pylist()
            totals, start, chars = [], 0, 0
            for i, t in enumerate(texts):
                chars += len(t)
                if chars > CHARS_AT_ONCE or i == len(texts) - 1:
                    totals.append(counter.count(texts[start : i + 1]))
                    start, chars = i + 1, 0
            n = np.concatenate(totals) if totals else np.zeros(0, dtype=np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n)], ["doc_id", "n_bytes", "n_tokens"])

    whole = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.octet_length(whole).cast("long").alias("n_bytes"), whole.alias("text"))
    kind = docs.schema[doc_id].dataType.simpleString()
    return rows.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None, limit: int = 2048
) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``limit`` tokens."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as f:
        definition = f.read()
    counts = count_tokens(spark.read.parquet(f"{data_dir}/documents.parquet"), definition)
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
