"""Removing a site's boilerplate lines.

A line is boilerplate on a site when the share of the site's pages that have
it exceeds ``max_ratio``, and at least ``min_pages`` pages have it.  On a site
with fewer pages than that, but two at least, all of them must have it.  Pages
with the same text count once, so copies don't make their own content boilerplate.

A site can have no more than (lines per page / max_ratio) such lines, so each
site's are kept as one short list that its pages are joined to.  Lines are
compared without white space at their ends; blank lines always stay.

A null text has no lines and stays null.  Pages without a site form one site.
Repeated rows are treated alike.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from satscope.llm.text import broadcast_if, free_name
from satscope.session import saved

MAX_RATIO = 0.02
MIN_PAGES = 5
MAX_BROADCAST_LINES = 2_000_000
#: HTML elements that start a new line.
BLOCKS = "address article aside blockquote br dd div dl dt footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol p pre section table td th title tr ul".split()


def host_of(url: Column) -> Column:
    """The host of a URL in lower case, without user and port; empty if there is none."""
    return F.coalesce(F.regexp_extract(F.lower(url), r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit(""))


def html_lines(html: Column) -> Column:
    """The visible text of a page, with a line for every block element."""
    text = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>", "")
    text = F.regexp_replace(text, rf"(?i)</?(?:{'|'.join(BLOCKS)})\b[^>]*>", "\n")
    text = F.regexp_replace(text, r"<[^>]*>", "")
    for entity, sign in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(sign))
    return F.regexp_replace(F.btrim(text, F.lit(" \n\r\t")), r"[ \t\r]*\n\s*", "\n")


def _key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def boilerplate(pages: DataFrame, max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES) -> DataFrame:
    """(site, lines): hashes of each site's boilerplate lines, from a (site, text) table."""
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(" \t\r")) != "")
    keyed = saved(pages.where("text IS NOT NULL").select(
        "site", F.xxhash64("text").alias("page"), F.array_distinct(F.transform(lines, _key)).alias("keys")
    ).distinct(), "page-lines")
    totals = keyed.groupBy("site").agg(F.count(F.lit(1)).alias("pages"))
    counts = keyed.select("site", F.explode("keys").alias("line")).groupBy("site", "line").agg(F.count(F.lit(1)).alias("n"))
    often = counts.where("n > 1").join(totals.withColumnRenamed("site", "of"), F.col("site").eqNullSafe(F.col("of")))
    enough = F.col("n") >= F.least(F.lit(min_pages), F.col("pages"))
    return often.where(enough & (F.col("n") > max_ratio * F.col("pages"))).groupBy("site").agg(F.collect_set("line").alias("lines"))


def remove_boilerplate(
    pages: DataFrame, site: str, text: str = "text", max_ratio: float = MAX_RATIO, min_pages: int = MIN_PAGES,
    removed: str | None = None,
) -> DataFrame:
    """``pages`` with boilerplate lines taken out of ``text``; ``removed`` names a column for their number."""
    found = saved(boilerplate(pages.select(F.col(site).alias("site"), F.col(text).alias("text")), max_ratio, min_pages), "boilerplate")
    few = found.agg(F.coalesce(F.sum(F.size("lines")), F.lit(0))).first()[0] <= MAX_BROADCAST_LINES
    own = free_name(pages.columns, "boilerplate")
    found = broadcast_if(few, found.select(F.struct("site", "lines").alias(own)))
    joined = pages.join(found, pages[site].eqNullSafe(F.col(own)["site"]), "left")
    every = F.split(pages[text], "\n")
    kept = F.filter(every, lambda line: (F.btrim(line, F.lit(" \t\r")) == "") | ~F.array_contains(F.col(own)["lines"], _key(line)))
    kept = F.when(F.col(own).isNull(), every).otherwise(kept)
    columns = [F.array_join(kept, "\n").alias(c) if c == text else pages[c] for c in pages.columns]
    if removed:
        columns.append(F.coalesce(F.size(every) - F.size(kept), F.lit(0)).cast("long").alias(removed))
    return joined.select(*columns)


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text of every web page without the lines that its host repeats."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    texts = pages.select("page_id", host_of(F.col("url")).alias("host"), html_lines(F.col("html")).alias("text"))
    # Saved first, so that counting and removing lines don't both parse the HTML.
    return remove_boilerplate(saved(texts, "page-texts"), "host", removed="n_removed")
