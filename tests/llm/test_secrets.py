"""Secret scanning; all secrets and names are made up for these tests."""

from __future__ import annotations

import argparse
import doctest
import hashlib
import inspect
import random
import re
import string
import subprocess
import tarfile
import typing
import unittest.case
import unittest.mock

import pytest

from satscope.llm import secrets

def source(*modules) -> list[str]:
    return [inspect.getsource(m) for m in modules]


@pytest.fixture(scope="module")
def samples(spark):
    code = spark.createDataFrame([(s,) for s in [*source(argparse, inspect, tarfile, typing), None, ""]], "text string")
    return secrets.random_strings(spark, 2000).unionAll(secrets.ordinary_identifiers(code)).cache()


def test_random_strings_are_told_from_names(spark, samples):
    draw = random.Random(3)
    forms = (string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/", string.ascii_lowercase + string.digits)
    planted = ["".join(draw.choice(forms[i % 3]) for _ in range(draw.randint(16, 40))) for i in range(600)]
    names = sorted(set(re.findall(r"\b[A-Za-z_]\w{15,}\b", " ".join(source(doctest, subprocess, unittest.case, unittest.mock)), re.ASCII)))
    rows = [(i, f"Größe: {s}, mehr") for i, s in enumerate(planted)] + [(-1 - i, f"see {name} here") for i, name in enumerate(names)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: [(s["start"], s["secret"]) for s in r["added"]] for r in secrets.find_secrets(docs, samples).collect()}
    assert sum(got[i] == [(7, s)] for i, s in enumerate(planted)) >= 0.95 * len(planted)
    assert len(names) > 200 and sum(bool(got[-1 - i]) for i in range(len(names))) <= 0.01 * len(names)


def test_long_text_of_digests_has_exact_spans(spark, samples):
    digests = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(20_000)]
    docs = spark.createDataFrame([(1, "é " + " ".join(digests))], "doc_id long, text string")
    found = secrets.find_secrets(docs, samples).first()
    assert found["added"] == []
    assert [(s["start"], s["end"], s["secret"]) for s in found["base"]] == [(2 + 65 * i, 66 + 65 * i, d) for i, d in enumerate(digests)]


def test_texts_without_secrets(spark, samples):
    docs = spark.createDataFrame([(None, None), (1, ""), (1, "")], "doc_id long, text string")
    assert [(r["base"], r["added"]) for r in secrets.find_secrets(docs, samples).collect()] == [([], [])] * 3
    assert secrets.find_secrets(docs.where("doc_id > 1")).collect() == []
