"""URL rules against a plain version, and the model on sites that it didn't learn from.

All URLs are made up for these tests.
"""

from __future__ import annotations

import re

import pytest

from satscope.llm.url_filters import UrlRule, fit_url_model, judge_urls

RULES = [UrlRule("net", "/", True), UrlRule("a.net", "/en/", False), UrlRule("a.net", "/en/x", True)]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (f"http://{word}-{more}.example/{i}", word in ("casino", "poker"))
        for i, more in enumerate(["best", "my", "new", "top"]) for word in ("casino", "poker", "garden", "library", "school", "museum")
    ]
    return fit_url_model(spark.createDataFrame([*rows, (None, True), ("http://x.example", None)], "url string, blocked boolean"))


def plain_rule(url: str | None) -> tuple[str, str, str | None]:
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [r for r in RULES if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)]
    return host, path, str(max(fits, key=lambda r: len(str(r)))) if fits else None


def test_longest_rule_decides(spark, model):
    urls = [
        "http://A.net/en/1", "http://b.a.net/en/xy?/q", "http://ba.net/en/", "http://a.net", "HTTP://a.NET/de#/en/", "a.net/en/", "", None,
        "http://net/", "http://a.net?x=://b.com/", "x\n://a.net/en/x\ny", "http://" + "long/" * 20_000, "http://a.net/en/1",
    ]
    pages = spark.createDataFrame([(i, u, "own") for i, u in enumerate(urls)], "id long, url string, host string")
    got = {r["page"]["id"]: r for r in judge_urls(pages, model, RULES).collect()}
    assert [(r["host"], r["path"], r["rule"]) for _, r in sorted(got.items())] == [plain_rule(u) for u in urls]
    assert [got[i]["verdict"] for i in range(3)] == ["allow", "block", "block"] and got[0]["page"]["host"] == "own"


def test_model_judges_new_sites(spark, model):
    urls = {f"https://{word}-{more}.example/a": word == "casino" for word in ("casino", "library", "museum") for more in ("world", "now")}
    pages = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r["page"]["url"]: r["verdict"] == "block" for r in judge_urls(pages, model, []).collect()} == urls
    assert judge_urls(pages.limit(0), model, RULES).count() == 0
