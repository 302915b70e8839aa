"""Finding benchmark texts inside training documents, by winnowing.

A document is contaminated when it has a window of an item: ``WINDOW``
consecutive words of it, or the whole item if that is shorter.  To find shared
windows without comparing all of them, every window is marked by the smallest
hash among its ``GRAM``-word sequences.  Neighbouring windows mostly share
their smallest hash, so a document has few distinct marks, and equal windows
always have equal marks: none is missed.  Marks of documents and items are
joined; around each shared mark, the windows themselves are compared as text,
and the matching ones extend each other to whole passages.  Items shorter than
a window are marked by the hash of all their words.

A null text has no words.  Items without words or without an id match nothing.
Repeated items count once.  Rows that repeat a document id are judged one by
one.  Without items, no document is contaminated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from satscope.llm.text import broadcast_if, free_name, let
from satscope.session import saved

WINDOW = 10
GRAM = 5
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
SEPARATORS_ANY_CASE = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Rows that are sent to every task; larger tables are joined by a shuffle.
MAX_BROADCAST_ROWS = 2_000_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _pieces(text: Column, separators: str) -> Column:
    return F.filter(F.split(text, separators), lambda w: w != "")


def content_words(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, with A-Z in lower case."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return _pieces(lowered, SEPARATORS)


def _sequence_hashes(words: Column, n: int) -> Column:
    """A hash of every ``n`` consecutive words."""
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, n)]))
    return F.slice(hashes, 1, F.greatest(F.size(words) - (n - 1), F.lit(0)))


def window_marks(words: Column, length: int) -> Column:
    """The mark of every window of ``length`` words."""
    if length < WINDOW:
        return _sequence_hashes(words, length)
    grams = WINDOW - GRAM + 1

    def smallest(h: Column) -> Column:
        windows = F.slice(h, 1, F.greatest(F.size(h) - (grams - 1), F.lit(0)))
        return F.transform(windows, lambda x, i: F.least(x, *[F.get(h, i + k) for k in range(1, grams)]))

    return let(_sequence_hashes(words, GRAM), smallest)


def _item_windows(items: DataFrame, item_id: str, text: str) -> DataFrame:
    """(item_id, length, mark, window) of every distinct item window."""
    words = items.select(F.col(item_id).alias("item_id"), content_words(F.col(text)).alias("words")).where("size(words) > 0")
    rows = None
    for length in range(1, WINDOW + 1):
        fits = F.size("words") >= length if length == WINDOW else F.size("words") == length
        windows = F.transform(window_marks(F.col("words"), length), lambda m, i: F.struct(
            m.alias("mark"), F.array_join(F.slice("words", i + 1, length), " ").alias("window")))
        own = words.where(fits).select("item_id", F.lit(length).alias("length"), F.inline(windows))
        rows = own if rows is None else rows.unionByName(own)
    return rows.where("item_id IS NOT NULL").distinct()


def contaminated_documents(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """(doc_id, version, n_hit, items) of the documents that share a window with an item.

    ``n_hit`` counts the words inside shared windows; ``version`` is the hash of
    the text, which tells apart rows that repeat an id.
    """
    windows = saved(_item_windows(items, item_id, item_text), "benchmark-windows")
    sizes = {r["length"]: r["count"] for r in windows.groupBy("length").count().collect()}
    few_windows = sum(sizes.values()) <= MAX_BROADCAST_ROWS
    lengths = sorted(sizes) or [WINDOW]
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.hash(text).alias("version"), F.col(text).alias("text"))

    def marks_of(words: Column, n: int) -> Column:
        return F.transform(F.array_distinct(window_marks(words, n)), lambda m: F.struct(F.lit(n).alias("length"), m.alias("mark")))

    def marks(words: Column) -> Column:
        return F.concat(*[marks_of(words, n) for n in lengths])

    known = broadcast_if(few_windows, windows.select("length", "mark").distinct())
    shared = (
        texts.select("doc_id", "version", F.inline(let(content_words(F.col("text")), marks)))
        .join(known, ["length", "mark"])
        .groupBy("doc_id", "version").agg(F.collect_set(F.struct("length", "mark")).alias("shared"))
    )
    shared = saved(shared, "shared-marks")
    few_marks = shared.agg(F.coalesce(F.sum(F.size("shared")), F.lit(0))).first()[0] <= MAX_BROADCAST_ROWS
    of = shared.select(F.col("doc_id").alias("of"), F.col("version").alias("of_version"), "shared")

    def windows_of(words: Column, n: int) -> Column:
        """The windows with shared marks: start, length and words."""
        numbered = F.transform(window_marks(words, n), lambda m, i: F.struct(i.alias("start"), m.alias("mark")))
        near = F.filter(numbered, lambda x: F.array_contains("shared", F.struct(F.lit(n).alias("length"), x["mark"].alias("mark"))))
        return F.transform(near, lambda x: F.struct(
            x["start"].alias("start"), F.lit(n).alias("length"), F.array_join(F.slice(words, x["start"] + 1, n), " ").alias("window")))

    def candidates(words: Column) -> Column:
        return F.concat(*[windows_of(words, n) for n in lengths])

    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version"))
    hits = (
        texts.join(broadcast_if(few_marks, of), same)
        .select("doc_id", "version", F.inline(let(content_words(F.col("text")), candidates)))
        .join(broadcast_if(few_windows, windows.select("length", "window", "item_id").distinct()), ["length", "window"])
    )
    covered = F.collect_set(F.struct("start", "length"))
    per_document = hits.groupBy("doc_id", "version").agg(covered.alias("spans"), F.collect_set("item_id").alias("items"))
    positions = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    return per_document.select("doc_id", "version", F.size(F.array_distinct(positions)).cast("long").alias("n_hit"), "items")


def remove_contaminated(docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that share no window with any item."""
    found = saved(contaminated_documents(docs, items, doc_id, text).select("doc_id", "version"), "contaminated-documents")
    of, version = free_name(docs.columns, "of"), free_name(docs.columns, "of_version")
    found = broadcast_if(found.count() <= MAX_BROADCAST_ROWS, found.toDF(of, version))
    same = docs[doc_id].eqNullSafe(F.col(of)) & (F.hash(docs[text]) == F.col(version))
    return docs.join(found, same, "left_anti")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the benchmark items it contains and how many of its words they cover."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = saved(contaminated_documents(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")), "contamination")
    found = broadcast_if(found.count() <= MAX_BROADCAST_ROWS, found.toDF("of", "of_version", "n_hit", "items"))
    rows = docs.select(
        "doc_id", F.hash("text").alias("version"),
        F.size(_pieces(F.coalesce("text", F.lit("")), SEPARATORS_ANY_CASE)).cast("long").alias("n_words"),
    )
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("version") == F.col("of_version"))
    names = F.array_join(F.sort_array(F.transform(F.coalesce("items", F.array().cast("array<long>")), lambda x: x.cast("string"))), ",")
    n_hit = F.coalesce("n_hit", F.lit(0))
    return rows.join(found, same, "left").select(
        "doc_id", "n_words", n_hit.cast("long").alias("n_hit"),
        F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
    )
