"""Finding secrets in texts: by pattern, and by how random a string looks.

Three patterns find assigned passwords and tokens, access keys and long hex
strings.  Other secrets have no fixed form but look random.  Two Markov models
of neighbouring characters are learned from labelled samples, one of random
strings and one of ordinary identifiers.  What the patterns leave of a text is
searched for long strings, and one is reported as ``random`` when the mean
log-likelihood ratio of its character pairs exceeds ``MIN_RATIO``.

Spans count code points and exclude their end.  A null or empty text has none.
Repeated rows are searched one by one, and an empty table gives an empty
result.  Without samples of both labels, only patterns are used.
"""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from satscope.llm.text import let
from satscope.session import saved

#: Kind, pattern, the group whose length counts, and its least length.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}", 0, 24),
)
MIN_CHARS = 16
STRINGS = ("random", rf"[A-Za-z0-9+/_=]{{{MIN_CHARS},}}", 0, MIN_CHARS)
KINDS = [kind for kind, *_ in (*PATTERNS, STRINGS)]
ALPHABET = string.ascii_letters + string.digits + "+/_="
MIN_RATIO = 2.0
#: The models learn from this many random strings, and from the identifiers of this many texts at most.
RANDOM_SAMPLES, TEXT_SAMPLES = 20_000, 1_000


def _starts(lengths: Column) -> Column:
    """The sum of all lengths before each one, by way of the sums of blocks of them."""
    total = lambda numbers: F.aggregate(numbers, F.lit(0), lambda a, b: a + b)
    block = F.ceil(F.sqrt(F.size(lengths))).cast("int")

    def of_blocks(size: Column) -> Column:
        sums = F.transform(F.sequence(F.lit(0), size - 1), lambda j: total(F.slice(lengths, j * size + 1, size)))
        before = let(sums, lambda s: F.transform(s, lambda _, j: total(F.slice(s, F.lit(1), j))))
        return let(before, lambda b: F.transform(lengths, lambda _, i: F.get(b, F.floor(i / size).cast("int")) + total(
            F.slice(lengths, F.floor(i / size).cast("int") * size + 1, i % size))))

    return let(block, of_blocks)


def _found(text: Column, rank: int) -> Column:
    """The spans of one kind: start, end, rank of the kind, and the secret itself."""
    _, pattern, group, least = (*PATTERNS, STRINGS)[rank]

    def place(parts: Column) -> Column:
        between, whole, secret = parts["between"], parts["whole"], parts["secret"]
        lengths = F.transform(between, lambda b, i: F.char_length(b) + F.coalesce(F.char_length(F.get(whole, i)), F.lit(0)))

        def span(m: Column, i: Column, starts: Column) -> Column:
            start = F.get(starts, i) + F.char_length(F.get(between, i))
            return F.struct(start.alias("start"), (start + F.char_length(m)).alias("end"), F.lit(rank).alias("rank"), F.get(secret, i).alias("secret"))

        spans = let(let(lengths, _starts), lambda starts: F.transform(whole, lambda m, i: span(m, i, starts)))
        return F.filter(spans, lambda s: F.char_length(s["secret"]) >= least)

    parts = F.struct(
        F.split(text, pattern).alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("secret"),
    )
    none = F.array().cast("array<struct<start:int,end:int,rank:int,secret:string>>")
    return F.when(text.rlike(pattern), let(parts, place)).otherwise(none)


def _blanked(text: Column) -> Column:
    """The text with blanks in place of all that a pattern matches, so that places stay."""
    for _, pattern, *_ in PATTERNS:
        parts = F.struct(F.split(text, pattern).alias("between"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"))
        blanks = lambda p: F.transform(p["between"], lambda b, i: F.concat(b, F.repeat(F.lit(" "), F.coalesce(F.char_length(F.get(p["whole"], i)), F.lit(0)))))
        text = F.when(text.rlike(pattern), let(parts, lambda p: F.array_join(blanks(p), ""))).otherwise(text)
    return text


def _pairs(s: Column) -> Column:
    """A number for every two neighbouring characters."""
    codes = F.transform(F.split(s, ""), lambda c: F.instr(F.lit(ALPHABET), c))
    return let(codes, lambda c: F.transform(F.slice(c, 2, F.greatest(F.size(c) - 1, F.lit(0))), lambda x, i: F.get(c, i) * (len(ALPHABET) + 1) + x))


def random_strings(spark: SparkSession, n: int = RANDOM_SAMPLES) -> DataFrame:
    """``n`` strings as key generators write them: Base64, letters with digits, or hex digits in capitals."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    base64 = F.regexp_replace(F.base64(F.unhex(digest)), "=", "")
    forms = F.array(base64, F.regexp_replace(base64, "[+/]", ""), F.lower(F.regexp_replace(base64, "[+/]", "")), F.upper(digest))
    return spark.range(n).select(F.get(forms, (F.col("id") % 4).cast("int")).alias("value"), F.lit(1).alias("is_random"))


def ordinary_identifiers(docs: DataFrame, text: str = "text", n: int = TEXT_SAMPLES) -> DataFrame:
    """Names as programmers build them, from the words and numbers of ``n`` texts chosen by their hash.

    Only pieces too short to be secrets are used: joined by underscores, also
    in capitals, joined by slashes, and run together with capitals in front.
    """
    chosen = docs.select(F.col(text).alias("whole")).where("whole IS NOT NULL").orderBy(F.xxhash64("whole")).limit(n)
    pieces = F.filter(F.split("whole", "[^A-Za-z0-9]+"), lambda p: F.char_length(p) < MIN_CHARS)
    snake, camel = F.array_join(pieces, "_"), F.replace(F.initcap(F.array_join(pieces, " ")), F.lit(" "), F.lit(""))
    names = F.array(snake, F.upper(snake), F.replace(snake, F.lit("_"), F.lit("/")), camel)
    return chosen.select(F.explode(names).alias("value"), F.lit(0).alias("is_random"))


def learn_ratios(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio of every character pair, from a (value, is_random) table.

    The pair counts are a table of bounded size, whatever the number of samples.
    A character that was seldom seen before others leans on how common those are.
    """
    n = len(ALPHABET) + 1
    counts = [[[0] * n for _ in range(n)] for _ in range(2)]
    pairs = samples.select("is_random", F.explode(_pairs(F.col("value"))).alias("pair")).groupBy("is_random", "pair").count()
    seen = set()
    for row in pairs.collect():
        counts[row["is_random"]][row["pair"] // n][row["pair"] % n] += row["count"]
        seen.add(row["is_random"])
    if len(seen) < 2:
        return [0.0] * (n * n)

    def log_chances(count: list[list[int]]) -> list[float]:
        common = [(sum(row[b] for row in count) + 0.5) / (sum(map(sum, count)) + 0.5 * n) for b in range(n)]
        return [math.log((row[b] + common[b]) / (sum(row) + 1)) for row in count for b in range(n)]

    return [one - zero for zero, one in zip(*map(log_chances, counts), strict=True)]


def find_secrets(docs: DataFrame, samples: DataFrame | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, base, added) of every row: arrays of spans (start, end, rank in ``KINDS``, secret).

    ``samples`` has labelled strings (value, is_random).  By default these are
    :func:`random_strings` and :func:`ordinary_identifiers` of ``docs``.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    base = F.array_sort(F.concat(*[_found(whole, rank) for rank in range(len(PATTERNS))]))
    strings = let(_blanked(whole), lambda rest: _found(rest, len(PATTERNS)))
    if samples is None:
        samples = random_strings(docs.sparkSession).unionAll(ordinary_identifiers(docs, text))
    # One literal for the whole table, which Spark turns into an array once.
    ratios = F.split(F.lit(",".join(f"{x:.6f}" for x in learn_ratios(samples))), ",").cast("array<double>")
    total = lambda s: F.aggregate(_pairs(s), F.lit(0.0), lambda sum_, pair: sum_ + F.get(ratios, pair))
    random = F.filter(strings, lambda s: total(s["secret"]) > MIN_RATIO * (F.char_length(s["secret"]) - 1))
    # Saved first, as the spans of a row are used several times.
    return saved(docs.select(F.col(doc_id).alias("doc_id"), base.alias("base"), random.alias("added")), "secrets")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many secrets of each kind every document has, and where."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))
    names = F.lit(KINDS)
    line = lambda spans: F.array_join(F.transform(
        F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda rank: F.size(F.filter("base", lambda s: s["rank"] == rank)).cast("long")
    return found.select(
        "doc_id", *[count(rank).alias(f"n_{kind}") for rank, (kind, *_) in enumerate(PATTERNS)],
        F.sha2(line(_by_start(F.col("base"))), 256).alias("base_sha256"),
        line(_by_start(F.concat("base", "added"))).alias("spans"), F.size("added").cast("long").alias("n_random"),
    )


def _by_start(spans: Column) -> Column:
    """Spans with the kind before the end, so that sorting goes by start, then kind."""
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end")))
