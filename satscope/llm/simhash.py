"""SimHash near-duplicates, found through distances to reference fingerprints.

A document's fingerprint has 64 bits; a bit is set when it is set in over half
of the hashes of the document's word shingles.  Two documents are linked when
their fingerprints differ in at most two bits, and a group is what links reach.

Finding linked fingerprints without comparing all pairs: the distance of every
fingerprint to each of ``REFERENCES`` random fingerprints is tabled, for each
quarter of the 64 bits.  Two differing bits leave at least two quarters equal,
and equal quarters have equal distances to all references.  So fingerprints
meet only where the distance tables of two quarters agree.  Pairs whose whole
distances to some reference differ by more than two are discarded, since the
distance between the two is at least that difference, and the rest is verified
bit by bit.

Where over ``CROWD`` different fingerprints meet, comparing them in pairs would
grow with the square of the crowd.  Those are linked through shared points
instead: fingerprints within two bits have a common point within one bit of
both, so each names its 65 points, and all that name a point are linked to the
smallest of them.  That is exact, and its work grows with the crowd.

A null text is an empty one.  Texts without words have fingerprint zero and are
linked like any other.  Repeated rows share a fingerprint.  A null id never
becomes a group's id unless the whole group has none.
"""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from satscope.llm.components import connected_components
from satscope.llm.text import free_name
from satscope.session import saved

SHINGLE = 3
MAX_BITS = 2
REFERENCES = 12
CROWD = 64
QUARTERS = (0xFFFF, 0xFFFF0000, 0xFFFF00000000, 0xFFFF000000000000)


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def reference_fingerprints(n: int = REFERENCES, seed: int = 1) -> list[int]:
    draw = random.Random(seed)
    return [draw.getrandbits(64) for _ in range(n)]


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The SimHash of a text, as a signed 64-bit number."""
    import xxhash

    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    starts = [0]
    for w in words:
        starts.append(starts[-1] + len(w) + 1)
    last = max(1, len(words) - shingle + 1)
    ends = starts[min(shingle, len(words)):]
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(64, dtype=np.int64)
    for at in range(0, last, 65536):
        to = min(at + 65536, last)
        hashes = np.array([digest(line[a : b - 1], 42) for a, b in zip(starts[at:to], ends[at:to])], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > last, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, fp) of every row."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = pa.array([fingerprint(t.as_py(), shingle) for t in batch.column(1)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), fps], ["doc_id", "fp"])

    kind = docs.schema[doc_id].dataType.simpleString()
    return docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(
        compute, f"doc_id {kind}, fp long"
    )


def _distance(a: Column, b: Column | int) -> Column:
    return F.bit_count(a.bitwiseXOR(b if isinstance(b, Column) else F.lit(_signed(b))))


def _distance_tables(fps: DataFrame) -> DataFrame:
    """Adds each quarter's distances to all references, packed by five bits each."""
    references = reference_fingerprints()
    packed = []
    for mask in QUARTERS:
        quarter = F.col("fp").bitwiseAND(F.lit(_signed(mask)))
        table = F.lit(0).cast("long")
        for i, r in enumerate(references):
            table = table + F.shiftleft(_distance(quarter, r & mask).cast("long"), 5 * i)
        packed.append(table)
    return fps.select("fp", F.array(*packed).alias("near"))


def fingerprint_links(fps: DataFrame) -> DataFrame:
    """Links (a, b) that connect exactly the fingerprints within ``MAX_BITS`` bits of each other.

    ``fps`` has distinct values in ``fp``.
    """
    pairs_of_quarters = list(combinations(range(len(QUARTERS)), len(QUARTERS) - MAX_BITS))
    meeting = _distance_tables(fps).select(
        "fp",
        F.explode(F.array(*[
            F.struct(F.lit(k).alias("k"), F.get("near", F.lit(i)).alias("p"), F.get("near", F.lit(j)).alias("q"))
            for k, (i, j) in enumerate(pairs_of_quarters)
        ])).alias("place"),
    ).select("fp", "place.*")
    places = meeting.groupBy("k", "p", "q").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    met = saved(meeting.join(places, ["k", "p", "q"]), "meeting-fingerprints")

    few = met.where(F.col("n") <= CROWD)
    a, b = few.alias("a"), few.alias("b")
    same_place = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("k", "p", "q")]
    near_references = F.lit(True)
    for r in reference_fingerprints():
        near_references &= F.abs(_distance(F.col("a.fp"), r) - _distance(F.col("b.fp"), r)) <= MAX_BITS
    pairs = (
        a.join(b, [*same_place, F.col("a.fp") < F.col("b.fp"), near_references])
        .where(_distance(F.col("a.fp"), F.col("b.fp")) <= MAX_BITS)
        .select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))
    )

    crowded = met.where(F.col("n") > CROWD).select("fp").distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(64)])
    points = crowded.select("fp", F.explode(F.transform(flips, lambda bit: F.col("fp").bitwiseXOR(bit))).alias("point"))
    centre = points.groupBy("point").agg(F.min("fp").alias("b"), F.max("fp").alias("top")).where("b < top")
    through = points.join(centre, "point").where("fp <> b").select(F.col("fp").alias("a"), "b")
    return pairs.union(through).distinct()


def simhash_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """(doc_id, fp, component_id) of every row; component_id is the smallest id in the row's group."""
    marked = saved(fingerprints(docs, doc_id, text, shingle), "fingerprints")
    firsts = saved(marked.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    nodes = connected_components(fingerprint_links(firsts.select("fp")))
    grouped = firsts.join(nodes, F.col("fp") == F.col("node"), "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("component")
    )
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = grouped.join(smallest, "component").select("fp", "component_id")
    return marked.join(labels, "fp").select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """One row of ``docs`` for each group: the one with the smallest id, and of its texts the one with the smallest hash.

    Rows that share an id but not a text are judged apart.  Rows without an id
    stay only where their whole group has none.
    """
    key = free_name(docs.columns, "row_key")
    kept = free_name([*docs.columns, key], "kept_key")
    content = F.xxhash64(F.coalesce(F.col(text).cast("string"), F.lit("")))
    # A null sorts first, so a flag in front puts rows without an id last.
    keyed = docs.withColumn(key, F.struct(F.col(doc_id).isNull().alias("unnamed"), F.col(doc_id).alias("id"), content.alias("content")))
    groups = simhash_groups(keyed, key, text, shingle)
    firsts = groups.where("doc_id = component_id").select(F.col("doc_id").alias(kept)).distinct()
    return keyed.join(firsts, F.col(key) == F.col(kept), "left_semi").dropDuplicates([key]).drop(key)


def document_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    groups = simhash_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
