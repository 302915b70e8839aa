"""Blocking pages by URL: rules for known sites, and a learned model for all others.

A rule names a host, with all its subdomains, and the start of a path.  Where
several fit, the longest decides.  URLs without a rule are judged by logistic
regression on the character sequences of their host and path, learned from a
table of labelled URLs.

The host is what stands after the first ``://``, with A-Z in lower case, up to
``/``, ``?``, ``#`` or the end; the path goes on to ``?``, ``#`` or the end.  A
null URL, or one without ``://``, has neither; no rule fits it, and the model's
verdict on an empty URL holds.  Repeated rows are judged alike, and an empty
table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from satscope.llm.text import let

LENGTHS = (3, 4, 5)
#: Places for hashed sequences, and how strongly weights are held near zero.
BUCKETS, RIDGE = 1 << 16, 0.001


@dataclass(frozen=True)
class UrlRule:
    """What to do with URLs on ``host`` or its subdomains whose path starts with ``path``."""

    host: str
    path: str
    block: bool

    def __str__(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host and path of a URL; both are empty where it has none."""
    part = lambda pattern: F.coalesce(F.regexp_extract(url, pattern, 1), F.lit(""))
    host = part(r"(?s)^.*?://([^/?#]*)")
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(r"(?s)^.*?://[^/?#]*([^?#]*)")


def fitting_rule(host: Column, path: Column, rules: list[UrlRule]) -> Column:
    """The position in ``rules`` of the longest that fits, or null."""
    found = F.lit(None).cast("int")
    for i, rule in sorted(enumerate(rules), key=lambda x: len(str(x[1]))):
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path)
        found = F.when(fits, F.lit(i)).otherwise(found)
    return found


def _sequences(text: Column, mark: str) -> Column:
    """All runs of 3 to 5 characters, those at both ends marked, with ``mark`` in front."""

    def runs(chars: Column) -> Column:
        of_length = lambda n: F.transform(chars, lambda _, i: F.array_join(F.slice(chars, i + 1, F.lit(n)), ""))
        return F.transform(F.concat(*map(of_length, LENGTHS)), lambda s: F.concat(F.lit(mark), s))

    return F.when(text == "", F.array().cast("array<string>")).otherwise(let(F.split(F.concat(F.lit("^"), text, F.lit("$")), ""), runs))


def _with_sequences(urls: DataFrame, host: str, path: str, out: str) -> DataFrame:
    return urls.withColumn(out, F.concat(_sequences(F.col(host), "h"), _sequences(F.col(path), "p")))


def fit_url_model(labelled: DataFrame) -> PipelineModel:
    """Learn from a (url, blocked) table, blocked being true or false; rows with a null are left out.

    The table is meant to be small: all of it is read once a step.
    """
    host, path = host_and_path(F.col("url"))
    rows = labelled.where("url IS NOT NULL AND blocked IS NOT NULL").select(host.alias("host"), path.alias("path"), F.col("blocked").cast("double").alias("blocked"))
    hashing = HashingTF(inputCol="url_sequences", outputCol="url_features", numFeatures=BUCKETS, binary=True)
    learned = LogisticRegression(
        featuresCol="url_features", labelCol="blocked", probabilityCol="url_probability", rawPredictionCol="url_margin",
        predictionCol="url_blocked", regParam=RIDGE, standardization=False,
    ).fit(hashing.transform(_with_sequences(rows, "host", "path", "url_sequences")).cache())
    return PipelineModel([hashing, learned])


def judge_urls(pages: DataFrame, model: PipelineModel, rules: list[UrlRule], url: str = "url", min_block: float = 0.5) -> DataFrame:
    """``pages`` as a struct ``page``, with host, path, rule, p_block and verdict of each row.

    ``p_block`` is the model's probability, also where a rule decides.
    """
    host, path = host_and_path(F.col(url))
    rows = pages.select(F.struct(*pages.columns).alias("page"), host.alias("host"), path.alias("path"))
    judged = model.transform(_with_sequences(rows, "host", "path", "url_sequences"))
    at = fitting_rule(F.col("host"), F.col("path"), rules)
    p = vector_to_array("url_probability")[1]
    of_rule = lambda values: F.get(F.array(*[F.lit(v) for v in values]), at) if rules else F.lit(None)
    block = F.coalesce(of_rule([r.block for r in rules]).cast("boolean"), p >= min_block)
    return judged.select(
        "page", "host", "path", of_rule([str(r) for r in rules]).cast("string").alias("rule"), p.alias("p_block"),
        F.when(block, "block").otherwise("allow").alias("verdict"),
    )
