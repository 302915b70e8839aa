"""Document quality from rules that vote, weighed by how they agree.

Each rule looks at one property of a text and votes good, bad or not at all.
Which rules to trust isn't set by hand.  The votes are taken as noisy signs of
a hidden kind of document: good, or bad in one of the ways in ``KINDS``.
Expectation-maximisation estimates how common each kind is and how often each
rule votes bad on it.  A document's quality is then the probability that it is
of the good kind, given all its votes, and one odd property no longer throws it
out.

The estimation needs only how often each combination of votes occurs, which is
at most 3 ** len(RULES) rows whatever the size of the corpus.

The rule on abuse goes by a list of words.  :func:`learn_abusive_words` learns
it from documents that people have labelled; without a list the rule abstains.

A null text has no words.  Repeated rows are judged alike, each on its own.  An
empty table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from satscope.llm.text import count_matches, let, split_words
from satscope.session import saved

#: Abusive words are learned from this many labelled documents at most, and so many words are kept.
MAX_LABELLED, MAX_WORDS = 20_000, 1_000
#: An abusive word is in this many toxic texts at least, and its share of them is so many times its share of the others.
MIN_TOXIC_TEXTS, MIN_LIFT = 5, 20.0
KINDS = ("good", "repetitive", "marked up", "garbled", "shouting", "abusive")
#: name, kind that it detects, measured value, bad above, good up to; between the two the rule abstains.
RULES = (
    ("repeated_words", "repetitive", "n_repeat_words / n_words", 0.3, 0.15),
    ("repeated_lines", "repetitive", "n_dup_lines / n_lines", 0.5, 0.2),
    ("symbols", "marked up", "n_symbols / n_words", 0.1, 0.02),
    ("word_length", "garbled", "abs(word_chars / n_words - 6.5)", 4.5, 3.5),
    ("capitals", "shouting", "n_capitals / word_chars", 0.4, 0.2),
    ("exclamations", "shouting", "n_exclamations / n_words", 0.2, 0.05),
    ("abusive_words", "abusive", "1000 * n_abusive / n_words", 1.0, 0.0),
)
#: The bits of a window's sort key that hold its position, in texts whose positions fit into them.
POSITION = (1 << 24) - 1
ROUNDS = 50
#: The starting guesses count as much as this share of the documents, so small and large tables are judged alike.
PRIOR_SHARE = 1e-5


def _repeated(words: Column) -> Column:
    """Words in 3-word windows that occur twice or more; 0 for fewer than four words.

    The windows' hashes are sorted together with their positions, so equal ones
    are neighbours, and their positions then tell how many words they cover.
    """
    hashes = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))

    def covered(h: Column) -> Column:
        # One number sorts faster than a pair, but holds only so large a position.
        packed = F.transform(h, lambda x, i: x.bitwiseAND(F.lit(~POSITION)).bitwiseOR(i.cast("long")))
        packed = F.transform(F.sort_array(packed), lambda x: x.bitwiseAND(F.lit(POSITION)).cast("int"))
        pairs = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        by_hash = F.when(F.size(h) <= POSITION, packed).otherwise(F.transform(pairs, lambda x: x["at"]))

        def pick(s: Column) -> Column:
            def same(x: Column, y: Column) -> Column:
                return F.coalesce(F.get(h, x) == F.get(h, y), F.lit(False))

            return F.sort_array(F.filter(s, lambda x, i: same(x, F.get(s, i + 1)) | same(x, F.get(s, i - 1))))

        def count(p: Column) -> Column:
            new = F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3))))
            return F.aggregate(new, F.lit(0), lambda a, b: a + b)

        return let(let(by_hash, pick), count)

    return F.when(F.size(words) < 4, 0).otherwise(let(F.slice(hashes, 1, F.greatest(F.size(words) - 2, F.lit(0))), covered))


def _letter_runs(text: Column) -> Column:
    return F.split(F.lower(text), r"[^\p{L}]+")


def learn_abusive_words(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text") -> list[str]:
    """Words that mark toxic texts, from a (doc_id, toxic 0 or 1) table of labels.

    At most ``MAX_LABELLED`` labelled documents are used, chosen by a hash of
    their id.  Equal texts count once.  Labels that are null or have no id are
    skipped; where labels of one document differ, it is toxic.  No labelled
    document of either sort gives no words.
    """
    known = labels.where(F.col(doc_id).isNotNull() & F.col("toxic").isNotNull())
    known = known.groupBy(F.col(doc_id).alias("labelled")).agg(F.max("toxic").alias("toxic"))
    known = known.orderBy(F.xxhash64("labelled"), "labelled").limit(MAX_LABELLED)
    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("whole")).where("whole IS NOT NULL")
    rows = rows.join(F.broadcast(known), F.col("id") == F.col("labelled"))
    texts = rows.groupBy(F.xxhash64("whole")).agg(F.max("toxic").alias("toxic"), F.first(F.array_distinct(_letter_runs(F.col("whole")))).alias("words"))
    texts = saved(texts.select("toxic", "words"), "labelled-words")
    n, n_toxic = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if n_toxic in (0, n):
        return []
    counts = texts.select("toxic", F.explode("words").alias("word")).where("word != ''").groupBy("word").agg(
        F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("other"))
    lift = (F.col("bad") / n_toxic) / ((F.col("other") + 1) / (n - n_toxic + 1))
    marked = counts.where((F.col("bad") >= MIN_TOXIC_TEXTS) & (lift >= MIN_LIFT))
    return sorted(r["word"] for r in marked.orderBy(F.desc("bad"), "word").limit(MAX_WORDS).collect())


def measures(text: Column, abusive_words: Sequence[str] = ()) -> Column:
    """A struct of the counts that the rules use."""
    whole = F.coalesce(text, F.lit(""))

    def of_words(w: Column) -> Column:
        return F.struct(F.size(w).alias("n"), F.char_length(F.array_join(w, "")).alias("chars"), _repeated(w).alias("repeat"))

    def of_lines(lines: Column) -> Column:
        return F.struct(F.size(lines).alias("n"), F.size(F.array_distinct(lines)).alias("distinct"))

    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    parts = F.struct(let(split_words(text), of_words).alias("w"), let(lines, of_lines).alias("l"))
    abusive = F.size(F.filter(_letter_runs(whole), lambda w: w.isin(*abusive_words))) if abusive_words else F.lit(None)
    return let(parts, lambda p: F.struct(
        p["w"]["n"].cast("long").alias("n_words"),
        p["w"]["chars"].cast("long").alias("word_chars"),
        count_matches(whole, "[#*$%&|<>]").alias("n_symbols"),
        (p["l"]["n"] - p["l"]["distinct"]).cast("long").alias("n_dup_lines"),
        p["w"]["repeat"].cast("long").alias("n_repeat_words"),
        p["l"]["n"].cast("long").alias("n_lines"),
        count_matches(whole, r"\p{Lu}").alias("n_capitals"),
        count_matches(whole, "!").alias("n_exclamations"),
        abusive.cast("long").alias("n_abusive"),
    ))


def _votes() -> Column:
    """All rules' votes as one number, a base-3 digit each: 0 for none, 1 for good, 2 for bad."""
    code = F.lit(0)
    for i, (_, _, value, bad, good) in enumerate(RULES):
        vote = let(F.expr(f"CASE WHEN n_words > 0 THEN {value} END"), lambda x: F.when(x > bad, 2).when(x <= good, 1).otherwise(0))
        code = code + vote * 3**i
    return code


def _digits(code: int) -> list[int]:
    return [code // 3**i % 3 for i in range(len(RULES))]


def quality_by_votes(counts: dict[int, int]) -> list[float]:
    """The probability of the good kind for every possible combination of votes.

    ``counts`` has how many documents show a combination.  A rule that doesn't
    vote on a document says nothing about it.
    """
    share = start_share = [0.8] + [0.2 / (len(KINDS) - 1)] * (len(KINDS) - 1)
    bad = start_bad = [[0.8 if r[1] == kind else 0.01 if kind == "good" else 0.1 for r in RULES] for kind in KINDS]

    def odds(votes: list[int]) -> list[float]:
        chance = lambda p, v: (1.0, 1 - p, p)[v]
        return [s * math.prod(map(chance, row, votes)) for s, row in zip(share, bad, strict=True)]

    prior = PRIOR_SHARE * max(1, sum(counts.values()))
    for _ in range(ROUNDS):
        weight = [prior * s for s in start_share]
        voted = [[prior] * len(RULES) for _ in KINDS]
        voted_bad = [[prior * p for p in row] for row in start_bad]
        for code, n in counts.items():
            votes = _digits(code)
            of_kind = odds(votes)
            for k, o in enumerate(of_kind):
                part = n * o / sum(of_kind)
                weight[k] += part
                for r, v in enumerate(votes):
                    if v:
                        voted[k][r] += part
                        voted_bad[k][r] += part * (v == 2)
        share = [w / sum(weight) for w in weight]
        bad = [[b / v for b, v in zip(x, y, strict=True)] for x, y in zip(voted_bad, voted, strict=True)]
    every = [odds(_digits(code)) for code in range(3 ** len(RULES))]
    return [o[0] / sum(o) for o in every]


def judge(measured: DataFrame, columns: list[Column], min_quality: float = 0.5) -> DataFrame:
    """``columns`` of a saved table with a struct ``measured``, with its counts, quality and verdict.

    A text of under 50 words, or with over half of its words in repeated
    windows, fails whatever its votes.
    """
    flat = measured.select(*columns, "measured.*")
    voted = flat.withColumn("votes", _votes())
    counts = {row["votes"]: row["count"] for row in voted.groupBy("votes").count().collect()}
    quality = F.get(F.lit(quality_by_votes(counts)), F.col("votes"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return voted.withColumn("quality", quality).withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= min_quality)
    )


def judge_documents(
    docs: DataFrame, abusive_words: Sequence[str] = (), doc_id: str = "doc_id", text: str = "text", min_quality: float = 0.5
) -> DataFrame:
    """One row per document: its counts, votes, quality probability and verdict."""
    rows = docs.select(F.col(doc_id).alias("doc_id"), measures(F.col(text), abusive_words).alias("measured"))
    return judge(saved(rows, "quality-measures"), [F.col("doc_id")], min_quality)


def keep_good_documents(
    docs: DataFrame, abusive_words: Sequence[str] = (), text: str = "text", min_quality: float = 0.5
) -> DataFrame:
    """The rows of ``docs`` that are judged good, unchanged."""
    row = "row"
    rows = docs.select(F.struct(*docs.columns).alias(row), measures(F.col(text), abusive_words).alias("measured"))
    judged = judge(saved(rows, "measured-documents"), [F.col(row)], min_quality)
    return judged.where("kept").select(f"{row}.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents the voting rules keep, with the counts behind their votes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    judged = judge_documents(docs, learn_abusive_words(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )
